"""Web traffic reports, computed from raw events.

A session is identified by visitor ID and session ID. It is engaged if it meets the duration or
page view threshold, evaluated over all its events in the report's date range; otherwise it is a
bounce. A session counts once in every report row in which it has an event.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import descending_order, top, top_n_per_report
from tallyhouse.sources.web_events import VISITOR_ID, filter_by_date_range, is_page_view

METRICS = (
    "sessions",
    "users",
    "new_users",
    "pageviews",
    "engaged_sessions",
    "avg_session_duration",
    "bounce_rate",
)

# Dimensions nested in a struct. All others are top-level event columns or `date`.
NESTED_DIMENSIONS = {
    name: f"traffic_source.{name}" for name in ("source", "medium", "campaign")
}

# Dimensions and row limit for each standard breakdown.
BREAKDOWNS = {
    "sources": (("source", "medium", "campaign"), 1000),
    "geo": (("country", "city"), 2000),
    "devices": (("device",), 10),
}
BREAKDOWN_METRICS = ("sessions", "users", "new_users", "pageviews", "bounce_rate")

_SESSION_KEYS = [VISITOR_ID, "session_id"]


@dataclass(frozen=True)
class EngagementThresholds:
    """A session is engaged if it lasts more than `seconds` or has at least `views` page views."""

    seconds: float = 10
    views: int = 2


def build_traffic_report(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    start: date | None = None,
    end: date | None = None,
    limit: int | None = None,
    engagement: EngagementThresholds = EngagementThresholds(),
) -> DataFrame:
    """Compute any of `METRICS` by any dimensions; `limit` keeps the top rows by the first metric."""
    events = filter_by_date_range(events, start, end)
    keyed_events = events.withColumns(
        {name: _resolve_dimension(name) for name in dimensions}
    )
    report = _aggregate_metrics(
        keyed_events, _aggregate_sessions(events, engagement), dimensions, metrics
    )
    return top(report, descending_order(metrics[0], *dimensions), limit)


def compute_breakdowns(
    events: DataFrame,
    start: date | None = None,
    end: date | None = None,
    reports: Mapping[str, tuple[Sequence[str], int]] = BREAKDOWNS,
    engagement: EngagementThresholds = EngagementThresholds(),
) -> DataFrame:
    """Compute several reports together, with their dimensions in `dim_1`, `dim_2` and so on."""
    dim_columns = [
        f"dim_{i + 1}"
        for i in range(max(len(dimensions) for dimensions, _ in reports.values()))
    ]

    def build_group_key(report: str, dimensions: Sequence[str]) -> Column:
        padded_pairs = zip_longest(
            map(_resolve_dimension, dimensions), dim_columns, fillvalue=lit(None)
        )
        fields = [
            value.cast("string").alias(dim_column) for value, dim_column in padded_pairs
        ]
        return struct(lit(report).alias("report"), *fields)

    group_keys = array(
        *[
            build_group_key(report, dimensions)
            for report, (dimensions, _) in reports.items()
        ]
    )
    events = filter_by_date_range(events, start, end)
    keyed_events = events.select("*", inline(group_keys))
    totals = _aggregate_metrics(
        keyed_events,
        _aggregate_sessions(events, engagement),
        ["report", *dim_columns],
        BREAKDOWN_METRICS,
    )
    limits = {report: limit for report, (_, limit) in reports.items()}
    return top_n_per_report(totals, descending_order("sessions", *dim_columns), limits)


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate events by day, approximating `sessions` as distinct visitor-timestamp pairs."""
    visitor_timestamp_key = concat(VISITOR_ID, col("event_timestamp").cast("string"))
    return (
        filter_by_date_range(events)
        .groupBy("date")
        .agg(
            count("*").alias("events"),
            count_distinct(VISITOR_ID).alias("users"),
            count_distinct(visitor_timestamp_key).alias("sessions"),
            count_if(is_page_view()).alias("pageviews"),
        )
    )


def _resolve_dimension(name: str) -> Column:
    return col(NESTED_DIMENSIONS.get(name, name))


def _aggregate_sessions(
    events: DataFrame, engagement: EngagementThresholds
) -> DataFrame:
    duration_seconds = (F.max("event_timestamp") - F.min("event_timestamp")) / 1_000_000
    is_engaged = (duration_seconds > engagement.seconds) | (
        count_if(is_page_view()) >= engagement.views
    )
    return (
        events.dropna(subset=_SESSION_KEYS)
        .groupBy(*_SESSION_KEYS)
        .agg(duration_seconds.alias("seconds"), is_engaged.alias("is_engaged"))
    )


def _aggregate_metrics(
    events: DataFrame,
    sessions: DataFrame,
    group_keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Compute metrics by `group_keys`, aggregating per session, then per visitor, then per group.

    Each step rolls up the previous one, which avoids distinct counts. Skewed sessions (e.g.
    crawlers) are partially aggregated before the first shuffle, and split in the join if they
    span very many groups.
    """
    per_session = events.groupBy(*_SESSION_KEYS, *group_keys).agg(
        count_if(is_page_view()).alias("views"),
        bool_or(col("event_name") == "first_visit").alias("is_new"),
    )
    per_visitor = (
        join_null_safe(per_session, sessions, _SESSION_KEYS, "left")
        .groupBy(VISITOR_ID, *group_keys)
        .agg(
            count("seconds").alias("visits"),
            count_if("is_engaged").alias("engaged"),
            F.sum("seconds").alias("seconds"),
            F.sum("views").alias("views"),
            bool_or("is_new").alias("is_new"),
        )
    )
    metric_exprs = {
        "sessions": F.sum("visits"),
        "users": count(VISITOR_ID),
        "new_users": count(when(col("is_new"), col(VISITOR_ID))),
        "pageviews": F.sum("views"),
        "engaged_sessions": F.sum("engaged"),
        "avg_session_duration": try_divide(F.sum("seconds"), F.sum("visits")),
        "bounce_rate": 1 - try_divide(F.sum("engaged"), F.sum("visits")),
    }
    return per_visitor.groupBy(*group_keys).agg(
        *[metric_exprs[name].alias(name) for name in metrics]
    )
