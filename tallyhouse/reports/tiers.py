"""Assign users to proposed pricing tiers by comparing their usage with each tier's limits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, when

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rules import Like, all_of, first_match
from tallyhouse.reports import product
from tallyhouse.reports.searches import is_search, search_size

# Proposed tiers, cheapest first, and each metric's limits in that order. The last tier is unlimited.
TIERS = (product.FREE, "starter", product.STANDARD, product.BUSINESS)
TIER_LIMITS = {
    "search_size": (50, 200, 1_000),
    "monthly_unlocks": (40, 400, math.inf),
    "daily_scans": (5, 30, math.inf),
    "csv_exports": (0, math.inf, math.inf),
    "sheet_exports": (0, 0, math.inf),
    "projects": (1, 2, 3),
    "project_size": (100, 500, 3_000),
    "monthly_units": (120, 1_200, 5_000),
}

_COUNTED_REQUESTS = {
    "unlocks": product.UNLOCK,
    "scans": product.WEB_SCAN,
    "csv_exports": Like("%download-csv%"),
    "sheet_exports": Like("%/google-sheet%"),
}


def assign_tiers(
    logs: DataFrame,
    projects: DataFrame,
    prospects: DataFrame,
    unit_payments: DataFrame,
    limits: Mapping[str, Sequence[float]] = TIER_LIMITS,
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Return peak usage per metric and the cheapest `tier` covering it for each user in the logs."""
    tier_rules = (
        (
            all_of(
                col(metric) <= thresholds[tier_index]
                for metric, thresholds in limits.items()
            ),
            name,
        )
        for tier_index, name in enumerate(tiers[:-1])
    )
    return (
        _compute_request_peaks(logs)
        .join(_compute_project_peaks(projects, prospects), "user_id", "left")
        .join(_compute_spending_peaks(unit_payments), "user_id", "left")
        .fillna(0)
        .withColumn("tier", first_match(tier_rules, tiers[-1]))
    )


def _compute_request_peaks(logs: DataFrame) -> DataFrame:
    """Compute usage peaks and export totals by aggregating requests per day, month, then user."""
    url = col("url")
    max_search_size = F.max("search_size").alias("search_size")
    request_counts = [
        count_if(rule.matches(url)).alias(name)
        for name, rule in _COUNTED_REQUESTS.items()
    ]
    export_totals = [
        F.sum(name).alias(name) for name in ("csv_exports", "sheet_exports")
    ]
    return (
        logs.dropna(subset="user_id")
        .withColumn("search_size", when(is_search(), search_size()))
        .groupBy("user_id", "date")
        .agg(max_search_size, *request_counts)
        .groupBy("user_id", trunc("date", "month"))
        .agg(
            max_search_size,
            F.sum("unlocks").alias("unlocks"),
            F.max("scans").alias("scans"),
            *export_totals,
        )
        .groupBy("user_id")
        .agg(
            max_search_size,
            F.max("unlocks").alias("monthly_unlocks"),
            F.max("scans").alias("daily_scans"),
            *export_totals,
        )
    )


def _compute_project_peaks(projects: DataFrame, prospects: DataFrame) -> DataFrame:
    prospect_counts = prospects.groupBy(col("project_id").alias("id")).count()
    return (
        projects.join(prospect_counts, "id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("projects"), F.max("count").alias("project_size"))
    )


def _compute_spending_peaks(unit_payments: DataFrame) -> DataFrame:
    return (
        unit_payments.filter(col("status") == "PAID")
        .groupBy("user_id", trunc("created_at", "month"))
        .agg(total("amount").alias("units"))
        .groupBy("user_id")
        .agg(F.max("units").alias("monthly_units"))
    )
