"""Data export usage and attribution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    stack,
    unix_seconds,
    when,
)

from tallyhouse.functions.rules import Like, classify, tag
from tallyhouse.operators.sequences import with_lag
from tallyhouse.reports import product
from tallyhouse.reports.activity import plan, count_requests_and_users

OTHER = "other"

# Two definitions of an export: the supported file formats, or any request that exports data.
EXPORT_REPORTS = {
    "by_format": product.FILE_EXPORT,
    "by_feature": Like("%download%", "%export%", "%google-sheet%", unless=["%import%"]),
}
# Features with dedicated export endpoints.
EXPORT_FEATURE_PATTERNS = {
    "catalogue": Like("%/domains/%"),
    "web_scan": Like("%/google-search/%"),
    "projects": Like("%/project-prospects/%"),
}
# Export endpoints shared by search and list, and the preceding requests that distinguish them.
SHARED_EXPORT_URLS = Like("%/domains/download-csv%", "%/domains/google-sheet%")
EXPORT_ORIGINS = {"search": product.PRICE_SEARCH, "list": product.CATALOGUE_LIST}


def compute_export_usage(logs: DataFrame) -> DataFrame:
    """Count exports and exporting users per plan and format, overall and per feature."""
    url = col("url")
    feature = when(
        col("report") == "by_feature", classify(url, EXPORT_FEATURE_PATTERNS, OTHER)
    )
    return count_requests_and_users(
        logs.withColumn("report", explode(tag(url, EXPORT_REPORTS))),
        "report",
        plan(),
        feature.alias("feature"),
        classify(url, {"sheet": product.SHEET_EXPORT}, "csv").alias("format"),
    ).withColumnRenamed("requests", "exports")


def attribute_exports(
    logs: DataFrame,
    export_rule: Like = SHARED_EXPORT_URLS,
    origins: Mapping[str, Like] = EXPORT_ORIGINS,
) -> DataFrame:
    """Attribute each export to the user's preceding request on the same day.

    Duplicate requests are first aggregated into one row. The first occurrence is attributed to the
    preceding request, and each remaining duplicate to the request itself.
    """
    url = col("url")
    requests = logs.groupBy(
        "email",
        "date",
        "timestamp",
        "id",
        classify(url, origins, OTHER).alias("origin"),
        export_rule.matches(url).alias("is_export"),
    ).agg(count("*").alias("copies"))
    lagged = with_lag(
        requests,
        keys=["email", "date"],
        order=["timestamp", "id"],
        segment=floor(unix_seconds("timestamp") / 600),
        columns=["origin"],
    )
    attributions = stack(
        lit(2),
        *(coalesce("previous_origin", lit(OTHER)), lit(1).cast("bigint")),
        *(col("origin"), col("copies") - 1),
    )
    return (
        lagged.filter("is_export")
        .select(attributions.alias("export_source", "exports"))
        .groupBy("export_source")
        .agg(F.sum("exports").alias("exports"))
        .filter(col("exports") > 0)
    )
