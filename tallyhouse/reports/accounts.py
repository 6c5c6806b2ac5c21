"""Account reports: balances, spending and billing status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rules import Like
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import left_join_skewed
from tallyhouse.reports.activity import plan, filter_by_url
from tallyhouse.reports.revenue import is_active


def find_low_balance_users(
    users: DataFrame, subscriptions: DataFrame, threshold: float = 100
) -> DataFrame:
    """Return users whose unit balance is below `threshold`.

    Each user has one row per subscription, or a single row if they have none.
    """
    subscription_details = subscriptions.select(
        "user_id",
        col("id").alias("subscription_doc_id"),
        col("type").alias("plan"),
        "stripe_status",
        "canceled_at",
    )
    return left_join_skewed(
        _select_accounts(users).filter(col("balance") < threshold),
        subscription_details,
        "user_id",
    )


def find_paid_users(
    payments: DataFrame, orders: DataFrame, subscriptions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return distinct emails with a completed payment, a paid order or an active subscription."""
    completed_payments = payments.filter(col("payment_status") == "completed")
    paid_orders = orders.filter(col("status").isin("completed", "paid"))
    subscriber_ids = subscriptions.filter(is_active()).select("user_id").distinct()
    subscribers = _select_accounts(users).join(subscriber_ids, "user_id")
    return union_all(
        [
            completed_payments.select("email"),
            paid_orders.select(col("buyer_email").alias("email")),
            subscribers.select("email"),
        ]
    ).distinct()


def compute_unit_spend(users: DataFrame, unit_payments: DataFrame) -> DataFrame:
    """Sum paid units per user and action type, and derive each user's starting balance."""
    spend_by_action = (
        unit_payments.filter(col("status") == "PAID")
        .groupBy("user_id", "action_type")
        .agg(count("*").alias("payments"), total("amount").alias("units"))
    )
    total_units = F.sum("units").over(Window.partitionBy("user_id"))
    return (
        _select_accounts(users)
        .join(spend_by_action, "user_id", "left")
        .fillna(0, ["payments", "units"])
        .select(
            "user_id",
            "action_type",
            "email",
            "payments",
            "units",
            total_units.alias("total_units"),
            "balance",
            (col("balance") + total_units).alias("implied_starting_balance"),
        )
    )


def compute_usage_with_subscription(
    logs: DataFrame, users: DataFrame, subscriptions: DataFrame, url_rule: Like
) -> DataFrame:
    """Count requests and active days on matching URLs per user, plan and billing status."""
    return count_activity_by_subscription(
        filter_by_url(logs, url_rule), users, subscriptions, "stripe_status", plan()
    ).select("email", "plan", "stripe_status", "requests", "active_days")


def count_activity_by_subscription(
    logs: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
    subscription_column: str,
    *group_keys: Column,
) -> DataFrame:
    """Count `requests` and `active_days` by email, `group_keys` and `subscription_column`.

    A request counts once for every (account, subscription) pair that matches its email.
    Pairs are pre-aggregated and applied as a multiplier to avoid join fan-out on high-volume emails.
    """
    activity = logs.groupBy("email", *group_keys).agg(
        count("*").alias("requests"), count_distinct("date").alias("active_days")
    )
    pair_counts = (
        _select_accounts(users)
        .join(
            subscriptions.groupBy("user_id", subscription_column).count(),
            "user_id",
            "left",
        )
        .groupBy("email", subscription_column)
        .agg(F.sum(coalesce("count", lit(1))).alias("pairs"))
    )
    return (
        activity.join(pair_counts, "email", "left")
        .withColumn("requests", col("requests") * coalesce("pairs", lit(1)))
        .drop("pairs")
    )


def _select_accounts(users: DataFrame) -> DataFrame:
    return users.select(col("id").alias("user_id"), "email", "balance")
