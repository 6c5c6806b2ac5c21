"""Trend and top-N reports over the user experience snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, to_date

from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.ranking import descending_order, top_n_per_group
from tallyhouse.operators.sequences import with_group_position


def get_latest_snapshots(snapshots: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest `count` snapshots for each site."""
    newest_first = [desc("snapshot_time"), desc("payload_id")]
    return top_n_per_group(snapshots, ["site"], newest_first, count).drop("rank")


def build_snapshot_trend(snapshots: DataFrame) -> DataFrame:
    """Return key metrics per snapshot, with a per-site sequence number and an `is_latest` flag."""
    snapshot_date = to_date("snapshot_time")
    return with_group_position(
        snapshots, ["site"], ["snapshot_time", "payload_id"], snapshot_date
    ).select(
        "payload_id",
        "site",
        snapshot_date.alias("date"),
        col("position").cast("int").alias("seq"),
        "total_sessions",
        "distinct_users",
        "rage_click_pct",
        (col("position") == col("group_size")).alias("is_latest"),
    )


def rank_top_entries(
    breakdown: DataFrame, label_col: str, count_col: str, limit: int
) -> DataFrame:
    """Rank a breakdown's entries per site by their total across all snapshots.

    Daily snapshots cover overlapping three-day windows, so the totals are suitable for ranking but
    count each visit about three times.
    """
    totals = breakdown.groupBy("site", col(label_col).alias("name")).agg(
        F.sum(count_col).alias("total")
    )
    return top_n_per_group(totals, ["site"], descending_order("total", "name"), limit)


def get_top_countries_and_pages(countries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the union of each site's top 10 countries and top 20 pages."""
    rankings = {
        "countries": rank_top_entries(countries, "name", "sessions", 10),
        "pages": rank_top_entries(pages, "url", "visits", 20),
    }
    return union_with_label(rankings, "list_name").select(
        "site", "list_name", "rank", "name", "total"
    )
