"""Emit one alert per user and day when a free user reaches the daily unlock cap."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.reports import product
from tallyhouse.reports.activity import filter_by_plan, filter_by_url, filter_signed_in
from tallyhouse.streaming.runner import MaterializedTable
from tallyhouse.warehouse.layouts import by_day
from tallyhouse.warehouse.store import Warehouse

CAP_ALERTS = "unlock_cap_alerts"

_USER_DAY_KEY = ["email", "date"]


def start_cap_alerts(
    warehouse: Warehouse,
    requests: DataFrame,
    cap: int = product.DAILY_UNLOCK_CAP,
    partitioning: Callable[[str], str] = by_day,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `unlock_cap_alerts`. A late-arriving unlock updates the alert for its day."""
    unlocks = filter_by_url(
        filter_signed_in(filter_by_plan(requests, product.FREE)), product.UNLOCK
    )
    table = MaterializedTable(
        CAP_ALERTS,
        facts="free_unlocks",
        fact_keys=["id"],
        partition_by=partitioning("date"),
        derive=lambda facts_df: build_cap_alerts(facts_df, cap),
    )
    return table.start(
        warehouse, unlocks.select("id", *_USER_DAY_KEY, "timestamp"), interval
    )


def build_cap_alerts(unlocks: DataFrame, cap: int) -> DataFrame:
    """Return the unlock that reached the cap for each user and day. Expects deduplicated input."""
    ranked_unlocks = top_n_per_group(unlocks, _USER_DAY_KEY, ["timestamp", "id"], cap)
    unlocks_at_cap = ranked_unlocks.filter(col("rank") == cap)
    totals = unlocks.groupBy(*_USER_DAY_KEY).agg(count("*").alias("unlocks"))
    return unlocks_at_cap.join(totals, _USER_DAY_KEY).select(
        *_USER_DAY_KEY,
        col("id").alias("request_id"),
        col("timestamp").alias("reached_at"),
        "unlocks",
    )
