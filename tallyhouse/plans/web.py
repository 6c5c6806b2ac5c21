"""Query plans for web analytics: traffic, search, signups and user experience (UX)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.rules import Like
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.inputs import AS_OF, table, tables
from tallyhouse.reports import journeys, search_performance, traffic, ux
from tallyhouse.reports.activity import count_requests_and_users, filter_by_url
from tallyhouse.reports.periods import compare_periods
from tallyhouse.reports.web_requests import (
    Request,
    SearchRequest,
    TrafficRequest,
    run_requests,
)

_VISIT_METRICS = ("sessions", "users", "bounce_rate")
DEFAULT_REQUESTS = {
    "recent": TrafficRequest(["date", "device"], _VISIT_METRICS),
    "spring": TrafficRequest(
        ["country", "page_path"], _VISIT_METRICS, "2025-03-01", "30daysAgo", 10_000
    ),
    "buyers": SearchRequest(
        ["query", "page", "country"],
        start="90daysAgo",
        limit=25_000,
        filters=[("query", "contains", "BUY"), ("device", "equals", "MOBILE")],
    ),
    "abroad": SearchRequest(
        ["date", "device"],
        start="2025-02-01",
        end="2025-05-31",
        filters=[("country", "notEquals", "usa"), ("page", "notContains", "/blog/")],
    ),
}


def traffic_daily_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Report daily sessions, users, page views and engagement over the lookback window."""
    events = table(spark, data_dir, "web_events")
    report = traffic.build_traffic_report(
        events, ["date"], traffic.METRICS, *_get_lookback_range(as_of, days)
    )
    return report.withColumnRenamed("users", "total_users")


def traffic_pages_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 30,
    dimensions: Sequence[str] = ("page_path", "page_title"),
    metrics: Sequence[str] = (
        "pageviews",
        "users",
        "avg_session_duration",
        "bounce_rate",
    ),
    limit: int = 5000,
) -> DataFrame:
    """Report the most viewed pages, or top values of other dimensions, in the lookback window."""
    events = table(spark, data_dir, "web_events")
    return traffic.build_traffic_report(
        events, dimensions, metrics, *_get_lookback_range(as_of, days), limit
    )


def traffic_breakdowns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Break down traffic in the lookback window by source, location and device."""
    return traffic.compute_breakdowns(
        table(spark, data_dir, "web_events"), *_get_lookback_range(as_of, days)
    )


def search_performance_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 7,
    query_text: str = "free",
) -> DataFrame:
    """Report search performance in the lookback window by day, query, page, country and device."""
    impressions = table(spark, data_dir, "search_impressions")
    return search_performance.compute_overview(
        impressions, *_get_lookback_range(as_of, days), query_text
    )


def web_report_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 6, 14),
    requests: Mapping[str, Request] = DEFAULT_REQUESTS,
) -> DataFrame:
    """Run traffic and search report requests, each with its own date range and row limit."""
    return run_requests(requests, lambda name: table(spark, data_dir, name), as_of)


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 60,
    reports: Sequence[str] = ("traffic", "search", "usage"),
    traffic_by: Sequence[str] = ("medium", "device"),
    traffic_metrics: Sequence[str] = ("sessions", "users", "pageviews", "bounce_rate"),
    search_by: Sequence[str] = ("page", "country"),
    search_metrics: Sequence[str] = search_performance.METRICS,
    usage_by: Sequence[str] = ("subscription_type", "method"),
    usage_metrics: Sequence[str] = ("requests", "users"),
    urls: str = "%/api/domains/%",
) -> DataFrame:
    """Compare traffic, search and URL usage in the last `days` days with the previous period."""

    def compute_traffic(start: date, end: date) -> DataFrame:
        events = table(spark, data_dir, "web_events")
        return traffic.build_traffic_report(
            events, traffic_by, traffic_metrics, start, end
        )

    def compute_search(start: date, end: date) -> DataFrame:
        impressions = table(spark, data_dir, "search_impressions")
        return search_performance.build_search_report(
            impressions, search_by, start, end, keep_withheld=True
        )

    def compute_usage(start: date, end: date) -> DataFrame:
        logs = table(spark, data_dir, "activity_logs").filter(
            col("date").between(start, end)
        )
        return count_requests_and_users(filter_by_url(logs, Like(urls)), *usage_by)

    report_specs = {
        "traffic": (compute_traffic, traffic_by, traffic_metrics),
        "search": (compute_search, search_by, search_metrics),
        "usage": (compute_usage, usage_by, usage_metrics),
    }
    if not reports or set(reports) - report_specs.keys():
        raise ValueError(f"Choose reports from {', '.join(report_specs)}.")
    comparisons = {
        name: compare_periods(*report_specs[name], *_get_lookback_range(as_of, days))
        for name in reports
    }
    return union_with_label(comparisons, "report")


def signup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events on the signup success page."""
    return journeys.get_signup_events(table(spark, data_dir, "web_events"))


def signup_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the journey from first touch to signup for each visitor who registered."""
    return journeys.signup_journeys(table(spark, data_dir, "web_events"))


def acquisition_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups and subscribers per first-touch channel."""
    return journeys.acquisition_channels(
        *tables(spark, data_dir, "web_events", "subscriptions")
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by linking browsers that signed in to the same accounts."""
    return journeys.resolve_identities(table(spark, data_dir, "web_events"))


def page_signup_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each page leads to a signup."""
    return journeys.compute_signup_probability(table(spark, data_dir, "web_events"))


def ux_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's UX snapshots in chronological order."""
    return ux.build_snapshot_trend(table(spark, data_dir, "ux_snapshots"))


def ux_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics from each site's latest UX snapshot."""
    return ux.get_latest_snapshots(table(spark, data_dir, "ux_snapshots"))


def ux_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top countries and pages."""
    return ux.get_top_countries_and_pages(
        *tables(spark, data_dir, "ux_countries", "ux_pages")
    )


def _get_lookback_range(as_of: date, days: int) -> tuple[date, date]:
    """Return the inclusive start and end dates of the `days` full days before `as_of`."""
    return as_of - timedelta(days), as_of - timedelta(1)
