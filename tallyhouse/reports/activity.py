"""Filters and aggregations shared by the activity log reports.

A user is identified by a non-null email. Distinct user counts never collect a user's requests:
Spark partially aggregates to one row per group and email before the shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.rules import Like

DEFAULT_LOOKBACK_DAYS = 90


def filter_recent(
    logs: DataFrame, as_of: date, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return rows dated on or after `as_of` minus `days`."""
    return logs.filter(col("date") >= lit(as_of - timedelta(days)))


def filter_by_url(logs: DataFrame, url_rule: Like) -> DataFrame:
    """Return requests whose URL matches the rule."""
    return logs.filter(url_rule.matches(col("url")))


def filter_by_plan(logs: DataFrame, plan_name: str) -> DataFrame:
    """Return requests made on the given subscription plan."""
    return logs.filter(col("subscription_type") == plan_name)


def filter_signed_in(logs: DataFrame) -> DataFrame:
    """Drop anonymous rows (those with a null email)."""
    return logs.filter(col("email").isNotNull())


def plan() -> Column:
    """Return the request's subscription type, aliased as `plan`."""
    return col("subscription_type").alias("plan")


def count_requests_and_users(logs: DataFrame, *keys: Column | str) -> DataFrame:
    """Count `requests` and distinct `users` per group."""
    return logs.groupBy(*keys).agg(
        count("*").alias("requests"), count_distinct("email").alias("users")
    )
