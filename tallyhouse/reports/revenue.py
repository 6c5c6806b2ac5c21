"""Recurring revenue, churn and subscription lifetime reports.

A subscription is active if its billing status is `active`. Otherwise it churned at `ended_at`,
falling back to `canceled_at`. If both are null, it is neither active nor churned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lead,
    lit,
    median,
    posexplode,
    sequence,
    trunc,
    when,
)

from tallyhouse.functions.numbers import percentage, rounded_percentage, total
from tallyhouse.functions.rules import first_match, lookup
from tallyhouse.operators.frames import create_literal_df, union_all, global_window
from tallyhouse.reports import product

DAYS_PER_MONTH = 30
# Inclusive upper bound of each lifetime bucket, in days.
LIFETIME_BIN_EDGES = (30, 60, 90, 180)


def is_active() -> Column:
    """Return whether a subscription's billing status is active; never null."""
    return col("stripe_status").eqNullSafe("active")


def churned_at() -> Column:
    """Return a subscription's churn timestamp, or null if it has not churned."""
    return when(~is_active(), coalesce("ended_at", "canceled_at"))


def recurring_revenue(
    subscriptions: DataFrame, prices: Mapping[str, int] = product.MONTHLY_PRICES
) -> DataFrame:
    """Compute MRR, MRR at risk from pending cancellations, and churn, per plan and in total."""
    revenue = when(is_active(), lookup(col("type"), prices, 0))
    rollup_rows = subscriptions.select(
        explode(lit([False, True])).alias("is_total"), lit(1).alias("counted"), "*"
    )
    # The placeholder ensures the report has a total row even when there are no subscriptions.
    placeholder_row = create_literal_df(
        subscriptions.sparkSession, [(True,)], "is_total boolean"
    )
    churned_count = count(churned_at())
    subscription_count = count("counted")
    return (
        union_all([rollup_rows, placeholder_row])
        .groupBy("is_total", when(~col("is_total"), col("type")).alias("plan"))
        .agg(
            subscription_count.alias("subscriptions"),
            count_if(is_active()).alias("active"),
            churned_count.alias("churned"),
            rounded_percentage(churned_count, subscription_count).alias("churn_pct"),
            total(revenue).alias("mrr"),
            total(when(col("cancel_at_period_end"), revenue)).alias("at_risk"),
        )
    )


def monthly_net_change(subscriptions: DataFrame) -> DataFrame:
    """Count the subscriptions that started and churned, per month and plan."""
    return _count_starts_and_churns(subscriptions, "plan").withColumn(
        "net", col("started") - col("churned")
    )


def monthly_churn(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly churn as a percentage of the subscriptions active at the start of the month.

    The month of `as_of` is incomplete, so it is flagged as partial and excluded from the mean.
    """
    month = col("month")
    current_month = lit(as_of.replace(day=1))
    month_window = global_window().orderBy("month")
    gap_end = coalesce(add_months(lead("month").over(month_window), -1), current_month)
    months_covered = sequence("month", "quiet_until", expr("INTERVAL 1 MONTH"))
    monthly_counts = (
        _count_starts_and_churns(subscriptions)
        .filter(month <= current_month)
        .withColumn("quiet_until", gap_end)
        .select(
            "started",
            "churned",
            posexplode(months_covered).alias("months_later", "month"),
        )
        .withColumns(
            {
                name: when(col("months_later") == 0, col(name)).otherwise(0)
                for name in ("started", "churned")
            }
        )
    )
    net_change = col("started") - col("churned")
    mean_churn_pct = avg(when(~col("is_partial"), col("churn_pct"))).over(
        global_window()
    )
    return (
        monthly_counts.select(
            month,
            (F.sum(net_change).over(month_window) - net_change).alias(
                "active_at_start"
            ),
            "churned",
        )
        .withColumn("churn_pct", percentage(col("churned"), col("active_at_start")))
        .withColumn("is_partial", month == current_month)
        .withColumn("mean_churn_pct", mean_churn_pct)
    )


def compute_lifetimes(
    subscriptions: DataFrame,
    as_of: date,
    prices: Mapping[str, int] = product.MONTHLY_PRICES,
) -> DataFrame:
    """Compute, per plan, the lifetime and LTV of churned subscriptions and tenure of active ones.

    Exact medians are cheap here: the aggregation state is one count per distinct number of days.
    """
    lifetime = col("lifetime")
    tenure = when(is_active(), datediff(lit(as_of), "start_date"))
    return (
        get_subscription_spans(subscriptions)
        .groupBy("plan")
        .agg(
            count(lifetime).alias("churned"),
            avg(lifetime).alias("mean_lifetime"),
            median(lifetime).alias("median_lifetime"),
            (lookup(col("plan"), prices) * avg(lifetime) / DAYS_PER_MONTH).alias("ltv"),
            count(tenure).alias("active"),
            avg(tenure).alias("mean_tenure"),
            median(tenure).alias("median_tenure"),
        )
    )


def churn_timing(
    subscriptions: DataFrame, edges: Sequence[int] = LIFETIME_BIN_EDGES
) -> DataFrame:
    """Bucket each plan's churned subscriptions by lifetime in days."""
    lower_bounds = [0, *(edge + 1 for edge in edges)]
    bucket = first_match(
        (
            (col("lifetime") <= upper, f"{lower}-{upper}")
            for lower, upper in zip(lower_bounds, edges)
        ),
        default=f"{lower_bounds[-1]}+",
    )
    plan_total = F.sum("churned").over(Window.partitionBy("plan"))
    return (
        get_subscription_spans(subscriptions)
        .dropna(subset="lifetime")
        .groupBy("plan", bucket.alias("bucket"))
        .agg(count("*").alias("churned"))
        .withColumn("pct", percentage(col("churned"), plan_total))
    )


def get_subscription_spans(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with a valid date range, adding `plan`, `churned_at` and `lifetime`."""
    start = col("start_date")
    end = col("churned_at")
    return (
        subscriptions.withColumns({"plan": col("type"), "churned_at": churned_at()})
        .filter(coalesce(end, start) >= start)
        .withColumn("lifetime", datediff(end, start))
    )


def _count_starts_and_churns(subscriptions: DataFrame, *keys: str) -> DataFrame:
    is_start = col("event") == 0
    return (
        get_subscription_spans(subscriptions)
        .select(
            *keys, posexplode(array("start_date", "churned_at")).alias("event", "at")
        )
        .dropna(subset="at")
        .groupBy(trunc("at", "month").alias("month"), *keys)
        .agg(count_if(is_start).alias("started"), count_if(~is_start).alias("churned"))
    )
