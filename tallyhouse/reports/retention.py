"""Cohort retention, subscription survival, and churn by exposure to stale prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    product,
    sequence,
    to_date,
    trunc,
    when,
)

from tallyhouse.functions.numbers import percentage, total
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.sequences import with_group_position
from tallyhouse.reports.catalogue import flag_stale_views
from tallyhouse.reports.revenue import is_active, get_subscription_spans


def compute_cohort_retention(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute retention per weekly signup cohort for every week of the log from signup onward.

    `active` counts users with a request in that week; `remaining` those with one that week or later.
    """
    cohort = col("cohort_week")
    week = col("week_start")
    accounts = users.select(
        col("id").alias("user_id"), trunc("created_at", "week").alias("cohort_week")
    ).dropna(subset="cohort_week")
    request_weeks = logs.select("user_id", trunc("date", "week").alias("week_start"))
    calendar = request_weeks.agg(
        sequence(F.min(week), F.max(week), expr("INTERVAL 7 DAYS"))
    ).scalar()
    activity = (
        request_weeks.groupBy("user_id")
        .agg(collect_set(week).alias("weeks"))
        .join(accounts, "user_id")
        .select(
            cohort,
            array_max("weeks").alias("last"),
            explode("weeks").alias("week_start"),
        )
        .groupBy(cohort, week)
        .agg(count("*").alias("active"), count_if(week == col("last")).alias("leaving"))
    )
    remaining = F.sum("leaving").over(Window.partitionBy(cohort).orderBy(week.desc()))
    return (
        accounts.groupBy(cohort)
        .agg(count("*").alias("accounts"))
        .withColumn("weeks", calendar)
        .withColumn("week_start", explode("weeks"))
        .filter(week >= cohort)
        .join(activity, ["cohort_week", "week_start"], "left")
        .fillna(0)
        .select(
            cohort,
            week,
            (datediff(week, cohort) / 7).cast("int").alias("week_no"),
            "accounts",
            "active",
            remaining.alias("remaining"),
        )
        .withColumn("active_pct", percentage(col("active"), col("accounts")))
        .withColumn("remaining_pct", percentage(col("remaining"), col("accounts")))
    )


def estimate_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Estimate the subscription survival curve per plan (Kaplan and Meier, 1958).

    Unlike a mean lifetime, this includes ongoing subscriptions as right-censored observations.
    """
    churn_date = to_date("churned_at")
    as_of_date = lit(as_of)
    has_churned = coalesce(churn_date <= as_of_date, lit(False))
    age = datediff(least(churn_date, as_of_date), "start_date")
    plan_window = Window.partitionBy("plan")
    churned = col("churned")
    at_risk = F.sum(churned + col("running")).over(
        plan_window.orderBy(desc("age_days"))
    )
    survival = product(1 - churned / col("at_risk")).over(
        plan_window.orderBy("age_days")
    )
    return (
        get_subscription_spans(subscriptions)
        .filter(to_date("start_date") <= as_of_date)
        .groupBy("plan", age.alias("age_days"))
        .agg(
            count_if(has_churned).alias("churned"),
            count_if(~has_churned).alias("running"),
        )
        .select("plan", "age_days", at_risk.alias("at_risk"), churned, "running")
        .withColumn("survival", survival)
    )


def stale_price_churn(
    subscriptions: DataFrame, opens: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Compare, per plan, how often active and churned subscribers saw a price about to rise."""
    outcome = when(is_active(), "active").when(col("churned_at").isNotNull(), "churned")
    labeled_spans = (
        get_subscription_spans(subscriptions)
        .withColumn("outcome", outcome)
        .dropna(subset="outcome")
    )
    return (
        _count_views_while_subscribed(
            labeled_spans, flag_stale_views(opens, price_history)
        )
        .groupBy("plan", "outcome")
        .agg(
            count("*").alias("subscriptions"),
            count_if(col("stale_views") > 0).alias("exposed"),
            F.sum("views").alias("views"),
            F.sum("stale_views").alias("stale_views"),
        )
        .withColumn("stale_pct", percentage(col("stale_views"), col("views")))
    )


def _count_views_while_subscribed(
    subscriptions: DataFrame, views: DataFrame
) -> DataFrame:
    """Count views per subscription as the user's cumulative views at its end minus at its start.

    This avoids a range join, which would fan out for users with many views and subscriptions.
    """
    boundary_events = subscriptions.withColumn(
        "is_stale", explode(lit([False, True]))
    ).select(
        *("id", "plan", "outcome", "user_id", "is_stale"),
        posexplode(array("start_date", "churned_at")).alias("end", "timestamp"),
        lit(0).alias("seen"),
    )
    view_events = views.select("user_id", "is_stale", "timestamp", lit(1).alias("seen"))
    cumulative_counts = with_group_position(
        union_all([boundary_events, view_events]),
        keys=["user_id", "is_stale"],
        order=["timestamp", "seen"],
        segment=to_date("timestamp"),
        weight=col("seen"),
    )
    prior_views = when(col("timestamp").isNull(), col("group_size")).otherwise(
        col("position")
    )
    signed_views = when(col("end") == 0, -prior_views).otherwise(prior_views)
    return (
        cumulative_counts.filter(col("seen") == 0)
        .groupBy("id", "plan", "outcome")
        .agg(
            total(signed_views).alias("views"),
            total(when(col("is_stale"), signed_views)).alias("stale_views"),
        )
    )
