"""Backfill a very large history table by day, or store only its monthly snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.reports.catalogue import build_monthly_snapshots
from tallyhouse.warehouse.cursors import loading_from, read_cursor
from tallyhouse.warehouse.layouts import by_day
from tallyhouse.warehouse.store import Warehouse

HISTORY = "domain_history"
MONTHLY_SNAPSHOTS = "catalogue_monthly_snapshots"


def backfill_by_day(
    warehouse: Warehouse,
    source_df: DataFrame,
    table: str = HISTORY,
    key: str = "domain",
    time_column: str = "observed_at",
    days_per_commit: int = 128,
) -> DataFrame:
    """Load daily partitions from the date of the table's latest row onward.

    Earlier partitions are unchanged. Partitions are overwritten in full, oldest first, so resuming
    an interrupted load neither duplicates nor drops rows. Each partition is bucketed and sorted by
    `key`, so a lookup reads one bucket per day. Returns daily counts of the rows planned, the rows
    newer than the previous cursor, and the rows now stored.
    """
    warehouse.create(
        table, source_df.schema, by_day(time_column), sort_by=[key], lookup_key=key
    )
    event_time = col(time_column)
    day = to_date(event_time).alias("day")
    cursor = read_cursor(warehouse, table, time_column).time
    if cursor:
        source_df = source_df.filter(event_time >= lit(cursor.date()))
    is_new = event_time > lit(cursor) if cursor else lit(True)
    counts_df = (
        source_df.filter(event_time.isNotNull())
        .groupBy(day)
        .agg(count("*"), count_if(is_new))
    )
    daily_counts = sorted(counts_df.collect())

    days = [row.day for row in daily_counts]
    for offset in range(0, len(days), days_per_commit):
        batch_days = days[offset : offset + days_per_commit]
        with loading_from(
            warehouse, table, read_cursor(warehouse, table, time_column).time
        ):
            warehouse.replace_partitions(
                table, _filter_to_days(source_df, time_column, batch_days)
            )

    stored_df = (
        warehouse.read(table, map(str, days))
        .groupBy(day)
        .agg(count("*").alias("stored"))
    )
    planned_df = create_literal_df(
        warehouse.spark, daily_counts, "day date, planned_rows long, added_rows long"
    )
    return planned_df.join(stored_df, "day", "left").select(
        *planned_df.columns, coalesce("stored", lit(0)).alias("stored_rows")
    )


def refresh_monthly_snapshots(warehouse: Warehouse, history_df: DataFrame) -> int:
    """Overwrite the snapshots, unless the history is empty, and return the row count."""
    return warehouse.replace(
        MONTHLY_SNAPSHOTS, build_monthly_snapshots(history_df), keep_if_empty=True
    )


def _filter_to_days(df: DataFrame, time_column: str, days: Sequence[date]) -> DataFrame:
    event_time = col(time_column)
    return df.filter(
        (event_time >= lit(days[0])) & (event_time < lit(days[-1] + timedelta(days=1)))
    )
