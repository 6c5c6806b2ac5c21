"""Maintain the task status history (SCD Type 2), since the task sync keeps only current values.

`SPELLS` holds one row per interval that a task spent in a status. `HEADS` holds one checkpoint per
task, with its last accepted fetch and its open interval. A run reads checkpoints only for the
fetched tasks and updates them last, so a retry after an interruption derives the same intervals.
Upserting an interval is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnull,
    lit,
    shiftright,
    unix_micros,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sequences import with_lag, with_running_aggregates
from tallyhouse.operators.versions import BLOCK_BITS, UNCHANGED, with_upsert_outcome
from tallyhouse.scratch import materialized
from tallyhouse.sources import tasks
from tallyhouse.warehouse.compaction import upsert
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.store import Warehouse

SPELLS = "task_status_history"
HEADS = "task_status_heads"

_SPELL_BASE_SCHEMA = "task_id string, spell_no int, status string, entered_at timestamp"
# Schema and versioning for each table. A closed interval supersedes its open version.
_TABLES = {
    SPELLS: (
        f"""{_SPELL_BASE_SCHEMA}, left_at timestamp, next_status string, hours double, is_current boolean,
        spell_id string""",
        Versioning(["spell_id"], ["left_at"]),
    ),
    HEADS: (
        f"{_SPELL_BASE_SCHEMA}, fetch_id bigint, date_updated timestamp",
        Versioning(["task_id"], ["fetch_id"]),
    ),
}
_MICROS_PER_HOUR = 3_600_000_000


def extend_status_history(warehouse: Warehouse, fetches: DataFrame) -> int:
    """Apply new and updated task fetches and return the number of intervals opened or closed.

    An interval starts at the `date_updated` of its first fetch, falling back to `fetched_at`, but
    never before the start of the previous interval.
    """
    for table, (schema_ddl, versioning) in _TABLES.items():
        warehouse.create(
            table, StructType.fromDDL(schema_ddl), versioning=versioning, bucketed=True
        )
    fetches = tasks.with_version_columns(fetches)
    checkpoints_df = warehouse.lookup(HEADS, fetches.select("task_id"))
    outcomes_df = with_upsert_outcome(
        fetches, **tasks.VERSIONING, stored=checkpoints_df
    )
    accepted_ids_df = outcomes_df.filter(col("outcome") != UNCHANGED).select("fetch_id")
    new_events_df = fetches.join(accepted_ids_df, "fetch_id").select(
        *tasks.VERSIONING.values(),
        col("status.status").alias("status"),
        coalesce("date_updated", "fetched_at").alias("entered_at"),
    )
    with (
        materialized(
            union_all([checkpoints_df, new_events_df]), "sightings"
        ) as events_df,
        materialized(_find_spell_starts(events_df), "spells") as starts_df,
    ):
        changed_count = upsert(warehouse, SPELLS, _build_spell_updates(starts_df))
        latest_per_task_args = ["task_id"], [desc("fetch_id")]
        latest_fetches_df = first_per_group(
            events_df.filter(isnull("spell_no")), *latest_per_task_args
        )
        open_intervals_df = first_per_group(starts_df, *latest_per_task_args).drop(
            "fetch_id"
        )
        checkpoint_updates_df = latest_fetches_df.select(
            *tasks.VERSIONING.values()
        ).join(open_intervals_df, "task_id")
        upsert(warehouse, HEADS, checkpoint_updates_df)
    return changed_count


def _fetch_order_args() -> dict:
    segment = shiftright("fetch_id", BLOCK_BITS)
    return {"keys": ["task_id"], "order": ["fetch_id"], "segment": segment}


def _find_spell_starts(events_df: DataFrame) -> DataFrame:
    """Return the first row of each interval, numbered onward from the task's checkpoint, if any."""
    lagged_df = with_lag(
        events_df, **_fetch_order_args(), columns=["fetch_id", "status"]
    )
    has_changed = ~col("status").eqNullSafe(col("previous_status"))
    starts_df = lagged_df.filter(isnull("previous_fetch_id") | has_changed).select(
        "task_id",
        "fetch_id",
        "status",
        "entered_at",
        isnull("spell_no").alias("is_new"),
        coalesce("spell_no", lit(1)).alias("spell_no"),
    )
    return with_running_aggregates(
        starts_df, **_fetch_order_args(), sums=["spell_no"], maxima=["entered_at"]
    )


def _build_spell_updates(starts_df: DataFrame) -> DataFrame:
    """Return an open row for each new interval and a closed row for its predecessor."""
    interval_columns = ["spell_no", "status", "entered_at"]
    opened_df = with_lag(
        starts_df, **_fetch_order_args(), columns=interval_columns
    ).filter("is_new")
    closed_df = opened_df.filter(col("previous_spell_no").isNotNull()).select(
        "task_id",
        *(col(f"previous_{name}").alias(name) for name in interval_columns),
        col("entered_at").alias("left_at"),
        col("status").alias("next_status"),
    )
    return union_all(
        [opened_df.select("task_id", *interval_columns), closed_df]
    ).withColumns(
        {
            "hours": (unix_micros("left_at") - unix_micros("entered_at"))
            / _MICROS_PER_HOUR,
            "is_current": isnull("left_at"),
            "spell_id": concat_ws("#", "task_id", "spell_no"),
        }
    )
