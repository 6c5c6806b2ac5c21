"""Usage measured against current and proposed caps and credit allowances."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    trunc,
    when,
)

from tallyhouse.functions.numbers import percentage, assign_tier
from tallyhouse.functions.rules import Like, first_match, lookup, tag
from tallyhouse.functions.urls import strip_query_string
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.reports import product
from tallyhouse.reports.activity import filter_by_url, filter_signed_in


@dataclass(frozen=True)
class UsageCap:
    """A cap of `limit` requests to matching URLs per calendar period; 0 disables the feature."""

    urls: Like
    limit: int
    period: Literal["day", "week", "month"]

    def period_start(self, day: Column) -> Column:
        """Truncate a date to the start of its cap period."""
        return day if self.period == "day" else trunc(day, self.period)


# Proposed caps for the free plan.
PROPOSED_CAPS = {
    "details": UsageCap(product.FEATURES["details"], 10, "day"),
    "unlock": UsageCap(product.FEATURES["unlock_action"], 3, "month"),
    "price_search": UsageCap(product.FEATURES["price_search"], 20, "day"),
    "csv_export": UsageCap(product.FEATURES["csv_export"], 0, "day"),
    "web_scan": UsageCap(Like("/api/google-search/%"), 10, "day"),
}

# Segment lower bounds: days with an unlock, and detail views per unlock, respectively.
RETURN_SEGMENTS = {"1": 1, "2": 2, "3+": 3}
BROWSING_SEGMENTS = {"low": 1, "moderate": 5, "frustrated": 10, "very_frustrated": 20}

WARNING_PCT = 80
ALL_USERS_LABEL = "all"


def daily_cap_hits(logs: DataFrame, cap: int = product.DAILY_UNLOCK_CAP) -> DataFrame:
    """Return one row per user and day on which the unlock cap was reached."""
    return _count_unlocks(logs, "date", "email").filter(col("unlocks") >= cap)


def unlock_demand(logs: DataFrame, cap: int = product.DAILY_UNLOCK_CAP) -> DataFrame:
    """Segment users by their number of days with an unlock, and count cap hits per segment."""
    per_user = (
        _count_unlocks(filter_signed_in(logs), "email", "date")
        .groupBy("email")
        .agg(
            F.sum("unlocks").alias("unlocks"),
            count("*").alias("unlock_days"),
            count_if(col("unlocks") >= cap).alias("capped_days"),
        )
    )
    segment_labels = array(
        assign_tier(col("unlock_days"), RETURN_SEGMENTS), lit(ALL_USERS_LABEL)
    )
    counts = (
        per_user.withColumn("segment", explode(segment_labels))
        .groupBy("segment")
        .agg(
            count("*").alias("users"),
            *[
                F.sum(name).alias(name)
                for name in ("unlocks", "unlock_days", "capped_days")
            ],
            count_if(col("capped_days") > 0).alias("capped_users"),
        )
    )
    segments = create_literal_df(
        logs.sparkSession, zip([*RETURN_SEGMENTS, ALL_USERS_LABEL]), "segment string"
    )
    return (
        segments.join(counts, "segment", "left")
        .fillna(0)
        .withColumn("capped_pct", percentage(col("capped_days"), col("unlock_days")))
    )


def view_to_unlock_segments(
    detail_views: DataFrame,
    logs: DataFrame,
    segments: Mapping[str, float] = BROWSING_SEGMENTS,
) -> DataFrame:
    """Segment users with at least one unlock by their ratio of detail views to unlocks."""
    view_counts = (
        filter_signed_in(detail_views).groupBy("email").agg(count("*").alias("views"))
    )
    return (
        view_counts.join(_count_unlocks(logs, "email"), "email")
        .groupBy(assign_tier(col("views") / col("unlocks"), segments).alias("segment"))
        .agg(count("*").alias("users"), avg("views").alias("mean_views"))
        .dropna(subset="segment")
    )


def compute_paywall_impact(
    logs: DataFrame, caps: Mapping[str, UsageCap] = PROPOSED_CAPS
) -> DataFrame:
    """Count the users and requests that each cap would have blocked."""
    feature = col("feature")
    period_start = lookup(
        feature, {name: cap.period_start(col("date")) for name, cap in caps.items()}
    )
    limit = lookup(feature, {name: cap.limit for name, cap in caps.items()})
    matched_features = tag(col("url"), {name: cap.urls for name, cap in caps.items()})
    impact = (
        filter_signed_in(logs)
        .withColumn("feature", explode(matched_features))
        .groupBy("feature", "email", period_start.alias("period_start"))
        .count()
        .groupBy("feature", "email")
        .agg(F.sum(greatest(col("count") - limit, lit(0))).alias("blocked"))
        .groupBy("feature")
        .agg(
            count("*").alias("users"),
            count_if(col("blocked") > 0).alias("affected_users"),
            F.sum("blocked").alias("blocked_requests"),
        )
    )
    cap_definitions = create_literal_df(
        logs.sparkSession,
        [(name, cap.limit, cap.period) for name, cap in caps.items()],
        "feature string, cap int, period string",
    )
    return cap_definitions.join(impact, "feature", "left").fillna(0)


def compute_monthly_credit_usage(
    logs: DataFrame,
    costs: Mapping[str, int] = product.CREDIT_COSTS,
    allowances: Mapping[str, int] = product.CREDIT_ALLOWANCES,
) -> DataFrame:
    """Compare each account's monthly credit usage with its highest plan's allowance that month."""
    plans = sorted(allowances, key=allowances.get)
    plan_rank = lookup(
        col("subscription_type"), {name: rank for rank, name in enumerate(plans)}, 0
    )
    monthly_usage = (
        filter_signed_in(logs)
        .groupBy("email", trunc("date", "month").alias("month"))
        .agg(
            get(lit(plans), F.max(plan_rank)).alias("plan"),
            F.sum(lookup(strip_query_string(col("url")), costs, 0)).alias("credits"),
        )
        .withColumn("allowance", lookup(col("plan"), allowances).cast("bigint"))
    )
    credits = col("credits")
    allowance = col("allowance")
    state = (
        when(credits > allowance, "over")
        .when(credits * 100 > allowance * WARNING_PCT, "warning")
        .otherwise("ok")
    )
    recommended_plan = first_match(
        ((credits <= allowances[name], name) for name in plans), plans[-1]
    )
    return monthly_usage.withColumns(
        {
            "remaining": allowance - credits,
            "used_pct": least(percentage(credits, allowance), lit(100.0)),
            "state": state,
            "fitting_plan": recommended_plan,
        }
    )


def _count_unlocks(logs: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_by_url(logs, product.UNLOCK)
        .groupBy(*keys)
        .agg(count("*").alias("unlocks"))
    )
