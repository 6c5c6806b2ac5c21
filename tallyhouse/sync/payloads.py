"""Track which report payloads have been applied so each run parses only new ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.scratch import materialized
from tallyhouse.warehouse.store import Warehouse

APPLIED_PAYLOADS_TABLE = "applied_payloads"

_PAYLOAD_KEY = ["report", "payload_id"]


def apply_new_payloads(
    warehouse: Warehouse,
    payloads_df: DataFrame,
    reports: Sequence[str],
    apply_fn: Callable[[DataFrame], dict[str, int]],
) -> dict[str, int]:
    """Call `apply_fn` on the unapplied payloads of `reports`, including any with older ids.

    Returns the counts from `apply_fn`, or an empty dict if there are no new payloads. Payloads are
    marked as applied last, so an interrupted run replays them and `apply_fn` must be idempotent.
    """
    payloads_df = payloads_df.filter(col("report").isin(*reports))
    warehouse.create(APPLIED_PAYLOADS_TABLE, payloads_df.select(_PAYLOAD_KEY).schema)
    applied_df = warehouse.read(APPLIED_PAYLOADS_TABLE)
    min_pending_id = (
        payloads_df.join(applied_df, _PAYLOAD_KEY, "left_anti")
        .agg(F.min("payload_id"))
        .first()[0]
    )
    if min_pending_id is None:
        return {}
    # Only key columns have been read so far. The lower bound lets the scan skip older payload bodies.
    pending_df = payloads_df.filter(col("payload_id") >= min_pending_id).join(
        applied_df, _PAYLOAD_KEY, "left_anti"
    )
    with materialized(pending_df, "payloads") as new_payloads_df:
        counts = apply_fn(new_payloads_df)
        warehouse.append(APPLIED_PAYLOADS_TABLE, new_payloads_df)
    return counts
