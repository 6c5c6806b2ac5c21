"""Reports on projects, their prospects and their completed orders.

Child tables are always aggregated per project before joining, to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    to_date,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rules import Like, classify
from tallyhouse.operators.ranking import descending_order, top
from tallyhouse.reports import product
from tallyhouse.reports.accounts import count_activity_by_subscription
from tallyhouse.reports.activity import count_requests_and_users, filter_by_url
from tallyhouse.reports.funnels import compute_status_shares
from tallyhouse.reports.revenue import is_active

# Every page loads the project list, so that request does not count as project activity.
PROJECT_ACTIVITY_URLS = Like(
    *product.PROJECT_REQUEST.patterns, unless=product.PROJECT_LISTING.patterns
)

# URL patterns per project action. The first matching rule applies.
PROJECT_ACTIONS = {
    "Manage prospects": Like("%/project-prospects%"),
    "Update status config": Like("%/projects/%/status%"),
    "Manage participants": Like("%/projects/%/participants%"),
    "Competitor analysis": Like("%/project-competitor%"),
    "List projects": product.PROJECT_LISTING,
    "View/edit project": Like("/api/projects/%"),
}


def compute_overview(
    projects: DataFrame, prospects: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    """Count projects, owners, prospects and completed orders, excluding orphaned records."""
    return _with_completed_order_counts(
        _with_prospect_counts(projects, prospects), completed_orders
    ).agg(
        count("*").alias("projects"),
        count_distinct("user_id").alias("owners"),
        total("prospects").alias("prospects"),
        total("completed_orders").alias("completed_orders"),
    )


def prospect_funnel(prospects: DataFrame) -> DataFrame:
    """Compute the distribution of prospects by status."""
    return compute_status_shares(prospects, "prospects")


def find_largest_projects(
    projects: DataFrame, prospects: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the projects with the most prospects."""
    project_counts = _with_prospect_counts(projects, prospects).select(
        "project_id", "name", "domain", "prospects", "done"
    )
    return top(project_counts, descending_order("prospects", "project_id"), limit)


def empty_projects(
    users: DataFrame, projects: DataFrame, prospects: DataFrame
) -> DataFrame:
    """Find projects that belong to a known user and have no prospects."""
    return (
        projects.withColumnRenamed("id", "project_id")
        .join(prospects.select("project_id").distinct(), "project_id", "left_anti")
        .join(_select_owners(users), "user_id")
        .select("project_id", "email", "name", to_date("created_at").alias("created"))
    )


def rank_top_owners(
    users: DataFrame,
    projects: DataFrame,
    prospects: DataFrame,
    completed_orders: DataFrame,
    subscriptions: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Rank users by the number of prospects in their projects, with one row per active plan.

    For consistency with previously published figures, `prospects` and `done` count a prospect once
    per completed order in its project and per active subscription. The `true_` columns count it once.
    """
    order_multiplier = greatest("completed_orders", lit(1))
    per_owner = (
        _with_completed_order_counts(
            _with_prospect_counts(projects, prospects), completed_orders
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("projects"),
            F.sum(col("prospects") * order_multiplier).alias("prospects"),
            F.sum(col("done") * order_multiplier).alias("done"),
            F.sum("completed_orders").alias("completed_orders"),
            F.sum("prospects").alias("true_prospects"),
            F.sum("done").alias("true_done"),
        )
    )
    active_subscription_counts = (
        subscriptions.filter(is_active()).groupBy("user_id", "type").count()
    )
    subscription_multiplier = coalesce("count", lit(1))
    owner_totals = (
        per_owner.join(_select_owners(users), "user_id")
        .join(active_subscription_counts, "user_id", "left")
        .groupBy("email", col("type").alias("subscription"))
        .agg(
            F.sum("projects").alias("projects"),
            F.sum(col("prospects") * subscription_multiplier).alias("prospects"),
            F.sum(col("done") * subscription_multiplier).alias("done"),
            F.sum("completed_orders").alias("completed_orders"),
            F.sum("true_prospects").alias("true_prospects"),
            F.sum("true_done").alias("true_done"),
        )
    )
    return top(
        owner_totals, descending_order("prospects", "email", "subscription"), limit
    )


def find_most_active_users(
    logs: DataFrame, users: DataFrame, subscriptions: DataFrame, limit: int = 10
) -> DataFrame:
    """Find the users with the most project activity, with one row per active plan."""
    activity = count_activity_by_subscription(
        filter_by_url(logs, PROJECT_ACTIVITY_URLS),
        users,
        subscriptions.filter(is_active()),
        "type",
    ).select(
        "email",
        col("type").alias("subscription"),
        col("requests").alias("project_actions"),
        "active_days",
    )
    return top(
        activity, descending_order("project_actions", "email", "subscription"), limit
    )


def count_endpoint_actions(logs: DataFrame) -> DataFrame:
    """Count requests and users per project action."""
    action = classify(col("url"), PROJECT_ACTIONS, "Other").alias("action")
    return count_requests_and_users(
        filter_by_url(logs, product.PROJECT_REQUEST), action
    )


def _select_owners(users: DataFrame) -> DataFrame:
    return users.select(col("id").alias("user_id"), "email")


def _with_prospect_counts(projects: DataFrame, prospects: DataFrame) -> DataFrame:
    counts = prospects.groupBy("project_id").agg(
        count("*").alias("prospects"), count_if(col("status") == "done").alias("done")
    )
    renamed_projects = projects.withColumnRenamed("id", "project_id")
    return renamed_projects.join(counts, "project_id", "left").fillna(
        0, ["prospects", "done"]
    )


def _with_completed_order_counts(
    projects: DataFrame, completed_orders: DataFrame
) -> DataFrame:
    counts = completed_orders.groupBy("project_id").agg(
        count("*").alias("completed_orders")
    )
    return projects.join(counts, "project_id", "left").fillna(0, ["completed_orders"])
