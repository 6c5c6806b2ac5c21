"""Domain catalogue reports: price and metric history, and missing domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    sequence,
    struct,
    to_date,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from tallyhouse.functions.numbers import nan_to_null, percentage
from tallyhouse.functions.urls import bare_domain
from tallyhouse.operators.joins import join_as_of
from tallyhouse.operators.sequences import with_lag

MICROS_PER_HOUR = 3_600_000_000
METRICS = ("price", "dr", "authority", "organic_traffic", "ref_domains")


def get_domain_history(history: DataFrame, domain: str) -> DataFrame:
    """Return all observations for one domain. The predicate is pushed down to the scan."""
    return history.filter(col("domain") == domain)


def get_latest_metrics(history: DataFrame) -> DataFrame:
    """Return each metric's latest non-missing value per domain, breaking ties by highest value."""
    value = nan_to_null(col("value"))

    def latest_value(metric: str) -> Column:
        has_value = (col("metric") == metric) & value.isNotNull()
        return F.max(when(has_value, struct("observed_at", "value")))["value"].alias(
            metric
        )

    return history.groupBy("domain").agg(*map(latest_value, METRICS))


def detect_changes(history: DataFrame) -> DataFrame:
    """Return observations whose value differs from the previous one for that domain and metric.

    Deduplication and ordering share a single shuffle, partitioned by series and month.
    """
    series_keys = ["domain", "metric"]
    month = trunc("observed_at", "month")
    partitioned = history.withColumn("month", month).repartition(*series_keys, "month")
    lagged = with_lag(
        _deduplicate_observations(partitioned, "month"),
        keys=series_keys,
        order=["observed_at"],
        segment=col("month"),
        columns=["observed_at", "value"],
    )
    old_value = col("previous_value")
    new_value = col("value")
    return lagged.filter(old_value != new_value).select(
        "domain",
        "metric",
        col("observed_at").alias("changed_at"),
        col("previous_observed_at").alias("previous_at"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
        percentage(new_value - old_value, old_value).alias("change_pct"),
    )


def build_monthly_snapshots(history: DataFrame) -> DataFrame:
    """Build month-end metric snapshots per domain, with each month's min/max statistics.

    Metrics are forward-filled from a domain's first observed month to the latest month of any
    domain. Observations are aggregated first, so each domain's window has at most one row a month.
    """
    observed_at = col("observed_at")
    value = col("value")

    def when_metric(metric: str, column: Column) -> Column:
        return when(col("metric") == metric, column)

    range_aggs = {
        "min_price": F.min(when_metric("price", value)),
        "max_price": F.max(when_metric("price", value)),
        "min_organic_traffic": F.min(when_metric("organic_traffic", value)),
    }
    history = _drop_missing_values(history).filter(col("metric").isin(*METRICS))
    monthly_metrics = (
        _deduplicate_observations(history)
        .groupBy("domain", trunc(observed_at, "month").alias("observed"))
        .agg(
            F.min(observed_at).alias("first_seen"),
            *[
                F.max(when_metric(metric, struct(observed_at, value))).alias(metric)
                for metric in METRICS
            ],
            *[column.alias(name) for name, column in range_aggs.items()],
        )
    )
    domain_window = Window.partitionBy("domain").orderBy("observed")
    window_columns = {metric: F.max(metric).over(domain_window) for metric in METRICS}
    window_columns["first_seen"] = F.min("first_seen").over(domain_window)
    window_columns["quiet_until"] = add_months(lead("observed").over(domain_window), -1)
    latest_month = history.agg(trunc(F.max(observed_at), "month")).scalar()
    months = sequence("observed", "quiet_until", expr("INTERVAL 1 MONTH"))
    is_observed = col("month") == col("observed")
    return (
        monthly_metrics.withColumns(window_columns)
        .withColumn("quiet_until", coalesce("quiet_until", latest_month))
        .withColumn("month", explode(months))
        .select(
            "domain",
            "month",
            *[col(metric)["value"].alias(metric) for metric in METRICS],
            col("price")["observed_at"].alias("price_observed_at"),
            *[when(is_observed, col(name)).alias(name) for name in range_aggs],
            "first_seen",
        )
    )


def flag_stale_views(detail_views: DataFrame, history: DataFrame) -> DataFrame:
    """Return detail views between two price observations, with `is_stale` set if the price rose."""
    price_intervals = with_lag(
        _deduplicate_observations(history.filter(col("metric") == "price")),
        keys=["domain"],
        order=["observed_at"],
        segment=trunc("observed_at", "week"),
        columns=["observed_at", "value"],
    ).select(
        "domain",
        col("previous_observed_at").alias("listed_at"),
        col("observed_at").alias("replaced_at"),
        (col("value") > col("previous_value")).alias("is_stale"),
    )
    views = (
        detail_views.select("id", "user_id", "domain", "timestamp").dropna().distinct()
    )
    joined = join_as_of(views, price_intervals, ["domain"], "timestamp", "listed_at")
    return joined.filter(col("timestamp") < col("replaced_at"))


def compute_price_staleness(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each order's price with the listed price as of the order time, regardless of age."""
    listings = _deduplicate_observations(
        history.filter(col("metric") == "price")
    ).select(
        "domain",
        col("observed_at").alias("listed_at"),
        col("value").alias("listed_price"),
    )
    order_prices = orders.select(
        col("id").alias("order_doc_id"),
        "domain",
        col("created_at").alias("ordered_at"),
        "price",
    )
    age_micros = unix_micros("ordered_at") - unix_micros("listed_at")
    return join_as_of(
        order_prices, listings, ["domain"], "ordered_at", "listed_at"
    ).select(
        *order_prices.columns,
        "listed_price",
        "listed_at",
        (age_micros / MICROS_PER_HOUR).alias("age_hours"),
        try_divide("price", "listed_price").alias("price_ratio"),
    )


def count_missing_domain_searches(
    not_found: DataFrame, history: DataFrame
) -> DataFrame:
    """Count searches for each domain that has never appeared in the catalogue."""
    search_counts = (
        not_found.select(bare_domain(col("domain")).alias("domain"), "created_at")
        .filter(col("domain").contains("."))
        .groupBy("domain")
        .agg(
            count("*").alias("searches"),
            count_distinct(to_date("created_at")).alias("days"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return search_counts.join(
        history.select("domain").distinct(), "domain", "left_anti"
    )


def _drop_missing_values(history: DataFrame) -> DataFrame:
    return history.filter(nan_to_null(col("value")).isNotNull())


def _deduplicate_observations(history: DataFrame, *derived_columns: str) -> DataFrame:
    """Keep the maximum value per domain, metric and timestamp, plus columns derived from them."""
    return (
        _drop_missing_values(history)
        .groupBy("domain", "metric", "observed_at", *derived_columns)
        .agg(F.max("value").alias("value"))
    )
