"""Point-in-time usage features for each user and cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sqrt,
    to_date,
    when,
)

from tallyhouse.functions.numbers import total
from tallyhouse.reports import product

# Request categories whose share of a user's requests indicates their interests.
INTEREST_URL_PATTERNS = {
    "unlock": product.UNLOCK,
    "search": product.PRICE_SEARCH,
    "export": product.FILE_EXPORT,
    "project": product.PROJECT_REQUEST,
    "web_scan": product.WEB_SCAN_TOOL,
}
RECENT_WINDOW_DAYS = (7, 30)

# Every feature is 0 for a user without requests.
FEATURE_COLUMNS = [
    "freshness",
    "novelty",
    *(
        f"{metric}_last_{days}"
        for days in RECENT_WINDOW_DAYS
        for metric in ("requests", "days")
    ),
    *(f"{name}_share" for name in INTEREST_URL_PATTERNS),
]


def expand_by_cutoff(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Repeat each row once per `cutoff`."""
    return df.withColumn("cutoff", explode(lit(list(cutoffs))))


def exponential_decay(age_days: Column, half_life: int) -> Column:
    """Map an age in days to a weight that decays exponentially from 1 towards 0."""
    return F.pow(0.5, age_days / half_life)


def build_usage_features(logs: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return one feature row per `user_id` and `cutoff`, using only requests before that date.

    Logs are scanned once and aggregated by user and day before being expanded by cutoff.
    """
    daily_usage = (
        logs.filter(col("user_id").isNotNull() & (col("timestamp") < lit(max(cutoffs))))
        .groupBy("user_id", to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("requests"),
            *[
                count_if(pattern.matches(col("url"))).alias(name)
                for name, pattern in INTEREST_URL_PATTERNS.items()
            ],
        )
    )
    age = datediff("cutoff", "day")
    requests = col("requests")
    feature_exprs = [
        exponential_decay(F.min(age), half_life=7),
        exponential_decay(F.max(age), half_life=14),
    ]
    for days in RECENT_WINDOW_DAYS:
        feature_exprs += [
            log1p(total(when(age <= days, requests))),
            log1p(count_if(age <= days)),
        ]
    feature_exprs += [
        sqrt(F.sum(name) / F.sum(requests)) for name in INTEREST_URL_PATTERNS
    ]
    return (
        expand_by_cutoff(daily_usage, cutoffs)
        .filter(age > 0)
        .groupBy("user_id", "cutoff")
        .agg(
            *[
                expr.alias(name)
                for name, expr in zip(FEATURE_COLUMNS, feature_exprs, strict=True)
            ]
        )
    )
