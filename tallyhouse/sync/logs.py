"""Incrementally load the append-only event logs by event time."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import union_with_label
from tallyhouse.sources.landing import EVENT_MONTH, Landing
from tallyhouse.warehouse.layouts import by_month
from tallyhouse.warehouse.merges import append_newer
from tallyhouse.warehouse.store import Warehouse

# Event time column for each log table.
LOG_TIME_COLUMNS = {
    "activity_logs": "timestamp",
    "modal_opens": "timestamp",
    "not_found_domains": "created_at",
}
DATE_COLUMN = "date"


def sync_log(
    warehouse: Warehouse,
    table: str,
    source_df: DataFrame,
    full: bool = False,
    lookback: timedelta | None = None,
) -> int:
    """Append rows newer than the latest stored event time and return the number added.

    Logs with a `date` column are partitioned by it, and others by month. With `full`, the table is
    reloaded, and the new data becomes visible only once the reload completes.
    """
    partition_by = (
        DATE_COLUMN
        if DATE_COLUMN in source_df.columns
        else by_month(LOG_TIME_COLUMNS[table])
    )
    with warehouse.rebuilding([table] if full else []) as target:
        target.create(table, source_df.drop(EVENT_MONTH).schema, partition_by)
        return append_newer(target, table, source_df, LOG_TIME_COLUMNS[table], lookback)


def sync_logs(
    warehouse: Warehouse,
    landing: Landing,
    tables: Iterable[str] = tuple(LOG_TIME_COLUMNS),
    full: bool = False,
    lookback: timedelta | None = None,
) -> dict[str, int]:
    """Sync the given log tables (all by default) and return the number of rows added to each."""
    return run_concurrently(
        warehouse.spark,
        tables,
        lambda table: sync_log(warehouse, table, landing.read(table), full, lookback),
    )


def compute_table_stats(df: DataFrame, time_column: str) -> DataFrame:
    """Return a single row with the row count and the earliest and latest timestamps."""
    return df.agg(
        count("*").alias("source_rows"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    )


def sync_status(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Compare source and target row counts for each log, treating a missing table as empty."""

    def compare_counts(table: str) -> DataFrame:
        target_count = lit(0).cast("bigint")
        if warehouse.exists(table):
            target_count = warehouse.read(table).agg(count("*")).scalar()
        return compute_table_stats(
            landing.read(table), LOG_TIME_COLUMNS[table]
        ).withColumn("target_rows", target_count)

    rows_behind = col("source_rows") - col("target_rows")
    return union_with_label(
        {table: compare_counts(table) for table in LOG_TIME_COLUMNS}, "log_name"
    ).withColumns({"behind": rows_behind, "up_to_date": rows_behind <= 0})


def get_daily_log_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the earliest and latest event times per log table and day."""
    event_time_dfs = {
        table: warehouse.read(table).select(col(column).alias("at"))
        for table, column in LOG_TIME_COLUMNS.items()
    }
    return (
        union_with_label(event_time_dfs, "log_name")
        .groupBy("log_name", to_date("at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            F.min("at").alias("first_time"),
            F.max("at").alias("last_time"),
        )
    )
