"""Parse user-experience (UX) payloads, each a list of named metric groups, into six tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    try_element_at,
)

from tallyhouse.functions.casts import as_double, as_long
from tallyhouse.functions.json_text import parse_as
from tallyhouse.operators.frames import with_column_evaluated_once

# The service supports a lookback window of one to three days.
MIN_DAYS, MAX_DAYS = 1, 3

# Snapshot column -> (metric group, source field, cast function).
SNAPSHOT_COLUMNS = {
    "total_sessions": ("Traffic", "totalSessionCount", as_long),
    "bot_sessions": ("Traffic", "totalBotSessionCount", as_long),
    "distinct_users": ("Traffic", "distinctUserCount", as_long),
    "pages_per_session": ("Traffic", "pagesPerSessionPercentage", as_double),
    "avg_scroll_depth": ("ScrollDepth", "averageScrollDepth", as_double),
    "total_time_sec": ("EngagementTime", "totalTime", as_long),
    "active_time_sec": ("EngagementTime", "activeTime", as_long),
    "dead_click_pct": ("DeadClickCount", "sessionsWithMetricPercentage", as_double),
    "dead_clicks": ("DeadClickCount", "subTotal", as_long),
    "rage_click_pct": ("RageClickCount", "sessionsWithMetricPercentage", as_double),
    "rage_clicks": ("RageClickCount", "subTotal", as_long),
    "quickback_pct": ("QuickbackClick", "sessionsWithMetricPercentage", as_double),
    "quickbacks": ("QuickbackClick", "subTotal", as_long),
    "script_error_pct": ("ScriptErrorCount", "sessionsWithMetricPercentage", as_double),
}

# Breakdown table -> (metric group, dimension field, count metric).
BREAKDOWNS = {
    "ux_devices": ("Device", "name", "sessions"),
    "ux_countries": ("Country", "name", "sessions"),
    "ux_browsers": ("Browser", "name", "sessions"),
    "ux_os": ("OS", "name", "sessions"),
    "ux_pages": ("PopularPages", "url", "visits"),
}

REPORT = "ux"
SNAPSHOTS = "ux_snapshots"
TABLES = (SNAPSHOTS, *BREAKDOWNS)
PAYLOAD_COLUMNS = ("payload_id", "site", "snapshot_time")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Filter report payloads to UX responses and parse each body into metric `groups`."""
    responses = payloads.filter(col("report") == REPORT)
    groups = parse_as(
        col("body"),
        "array<struct<metricName: string, information: array<map<string, string>>>>",
    )
    return (
        with_column_evaluated_once(responses, "groups", groups)
        .withColumnRenamed("fetched_at", "snapshot_time")
        .select(*PAYLOAD_COLUMNS, "num_days", "groups")
    )


def build_table_rows(parsed_df: DataFrame, table: str) -> DataFrame:
    """Build the rows for one of the six UX tables from parsed payloads."""
    return (
        _build_snapshots(parsed_df)
        if table == SNAPSHOTS
        else _build_breakdown(parsed_df, *BREAKDOWNS[table])
    )


def _build_snapshots(parsed_df: DataFrame) -> DataFrame:
    group_names = list(
        dict.fromkeys(group for group, _, _ in SNAPSHOT_COLUMNS.values())
    )

    def get_non_empty_groups(*names: str) -> Column:
        return F.filter(
            "groups",
            lambda group: group["metricName"].isin(*names)
            & (array_size(group["information"]) > 0),
        )

    # For duplicate groups, use the last non-empty occurrence. Only its first entry is read.
    entries = {
        name: get(try_element_at(get_non_empty_groups(name), lit(-1))["information"], 0)
        for name in group_names
    }
    days = greatest(least(col("num_days"), lit(MAX_DAYS)), lit(MIN_DAYS))
    return (
        parsed_df.filter(array_size(get_non_empty_groups(*group_names)) > 0)
        .withColumns(entries)
        .select(
            *PAYLOAD_COLUMNS,
            (days * 24).cast("bigint").alias("period_hours"),
            *[
                coalesce(cast_fn(col(group)[key]), lit(0)).alias(column)
                for column, (group, key, cast_fn) in SNAPSHOT_COLUMNS.items()
            ],
        )
    )


def _build_breakdown(
    parsed_df: DataFrame, group: str, dimension: str, metric: str
) -> DataFrame:
    entry = col("entry")
    return (
        parsed_df.select(*PAYLOAD_COLUMNS, inline("groups"))
        .filter(col("metricName") == group)
        .withColumn("entry", explode("information"))
        .select(
            *PAYLOAD_COLUMNS,
            entry[dimension].alias(dimension),
            coalesce(as_long(entry[f"{metric}Count"]), lit(0)).alias(metric),
        )
    )
