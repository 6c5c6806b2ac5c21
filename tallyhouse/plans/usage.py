"""Query plans for the activity log: features, searches, exports, limits and filters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.rules import Like
from tallyhouse.plans.inputs import AS_OF, read_recent_logs, table, tables
from tallyhouse.reports import (
    accounts,
    active_users,
    exports,
    filters,
    limits,
    searches,
    usage,
)
from tallyhouse.reports.activity import (
    DEFAULT_LOOKBACK_DAYS,
    filter_by_plan,
    filter_recent,
)
from tallyhouse.reports.catalogue import get_latest_metrics
from tallyhouse.reports.product import FREE, WEB_SCAN_TOOL
from tallyhouse.reports.tiers import assign_tiers


def plan_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count active users and requests per plan."""
    logs = read_recent_logs(spark, data_dir, as_of, days)
    return usage.plan_segments(logs, table(spark, data_dir, "users"))


def views_versus_actions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count page views and unit-consuming actions separately for each metered tool."""
    return usage.count_tool_actions(read_recent_logs(spark, data_dir, as_of, days))


def feature_adoption(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute adoption and usage intensity per feature and plan."""
    return usage.feature_adoption(read_recent_logs(spark, data_dir, as_of, days))


def endpoint_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count requests and users per endpoint and plan."""
    return usage.compute_endpoint_usage(read_recent_logs(spark, data_dir, as_of, days))


def url_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
    urls: str = "%/api/domains/%",
) -> DataFrame:
    """Count requests and users per plan for URLs matching a `LIKE` pattern."""
    return usage.usage_by_plan(
        read_recent_logs(spark, data_dir, as_of, days), Like(urls)
    )


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most requested URLs of all time."""
    return usage.top_urls(table(spark, data_dir, "activity_logs"))


def detail_view_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by the number of detail views they opened."""
    return usage.detail_view_leaders(table(spark, data_dir, "modal_opens"))


def power_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Rank the most active free users to identify upgrade candidates."""
    return usage.power_users(_read_recent_free_logs(spark, data_dir, as_of, days))


def usage_before_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature usage in the 30 days before each user's first subscription."""
    return usage.compute_usage_before_upgrade(
        *tables(spark, data_dir, "activity_logs", "subscriptions")
    )


def usage_with_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's web scan tool usage with their billing status."""
    input_dfs = tables(spark, data_dir, "activity_logs", "users", "subscriptions")
    return accounts.compute_usage_with_subscription(*input_dfs, WEB_SCAN_TOOL)


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response times per endpoint."""
    return usage.estimate_response_percentiles(table(spark, data_dir, "activity_logs"))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active users, including the mean and peak."""
    return active_users.count_weekly_active_users(
        table(spark, data_dir, "activity_logs")
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-, 30- and 90-day active users for each day."""
    return active_users.estimate_rolling_active_users(
        table(spark, data_dir, "activity_logs")
    )


def export_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count exports per plan and format, overall and by feature."""
    return exports.compute_export_usage(read_recent_logs(spark, data_dir, as_of, days))


def export_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute free users' exports to either a search or the catalogue list."""
    return exports.attribute_exports(
        filter_by_plan(table(spark, data_dir, "activity_logs"), FREE)
    )


def search_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the domains in each price search made on the free plan."""
    return searches.compute_request_sizes(
        filter_by_plan(table(spark, data_dir, "activity_logs"), FREE)
    )


def users_over_limits(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count free users who would exceed limits of 50 domains per search and 200 per day."""
    return searches.users_over_limits(
        _read_recent_free_logs(spark, data_dir, as_of, days)
    )


def search_volume_histograms(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute histograms of price search size, daily volume and active days per plan."""
    return searches.compute_volume_histograms(
        read_recent_logs(spark, data_dir, as_of, days)
    )


def plan_gap(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare per-user activity between the standard and free plans."""
    return searches.plan_gap(read_recent_logs(spark, data_dir, as_of, days))


def daily_cap_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a free user reached the daily unlock cap."""
    return limits.daily_cap_hits(
        filter_by_plan(table(spark, data_dir, "activity_logs"), FREE)
    )


def unlock_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Measure how often free users return to unlock and how often they hit the cap."""
    return limits.unlock_demand(_read_recent_free_logs(spark, data_dir, as_of, days))


def view_to_unlock_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Segment free users by detail views per unlock to identify frustrated users."""
    modal_opens = filter_recent(table(spark, data_dir, "modal_opens"), as_of, days)
    return limits.view_to_unlock_segments(
        modal_opens, _read_recent_free_logs(spark, data_dir, as_of, days)
    )


def paywall_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the free users and requests that each proposed cap would have blocked."""
    return limits.compute_paywall_impact(
        _read_recent_free_logs(spark, data_dir, as_of, days)
    )


def monthly_credit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's monthly credit usage with its allowance and suggest a plan."""
    return limits.compute_monthly_credit_usage(table(spark, data_dir, "activity_logs"))


def starter_tier_fit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Assign each free user the cheapest tier whose proposed limits cover their peak usage."""
    *project_dfs, payments = tables(
        spark, data_dir, "projects", "prospects", "unit_payments"
    )
    recent_payments = payments.filter(col("created_at") >= lit(as_of - timedelta(days)))
    return assign_tiers(
        _read_recent_free_logs(spark, data_dir, as_of, days),
        *project_dfs,
        recent_payments,
    )


def filter_usage_by_segment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compare free and paid usage of each catalogue filter."""
    return filters.compute_usage_by_segment(
        read_recent_logs(spark, data_dir, as_of, days)
    )


def filter_adoption_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute an adoption score and a priority tier for each filter key."""
    return filters.compute_adoption_scores(
        read_recent_logs(spark, data_dir, as_of, days)
    )


def filter_usage_by_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count requests per filter key and plan."""
    return filters.compute_usage_by_plan(read_recent_logs(spark, data_dir, as_of, days))


def filter_combinations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Find frequent combinations of catalogue filters among free and paid users."""
    return filters.find_frequent_combinations(
        read_recent_logs(spark, data_dir, as_of, days)
    )


def catalogue_filter_results(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the current catalogue domains matching each range filter setting in the logs."""
    catalogue = get_latest_metrics(table(spark, data_dir, "domain_history"))
    return filters.count_range_filter_results(
        read_recent_logs(spark, data_dir, as_of, days), catalogue
    )


def _read_recent_free_logs(
    spark: SparkSession, data_dir: str, as_of: date, days: int
) -> DataFrame:
    return filter_by_plan(read_recent_logs(spark, data_dir, as_of, days), FREE)
