"""Query plans for projects and their prospects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inputs import AS_OF, read_recent_logs, table, tables
from tallyhouse.reports import projects


def projects_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects, owners, prospects and completed orders."""
    return projects.compute_overview(
        *tables(spark, data_dir, "projects", "prospects", "completed_orders")
    )


def prospect_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospects per workflow status."""
    return projects.prospect_funnel(table(spark, data_dir, "prospects"))


def project_prospect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten projects with the most prospects."""
    return projects.find_largest_projects(
        *tables(spark, data_dir, "projects", "prospects")
    )


def empty_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects that have no prospects, along with their owners."""
    return projects.empty_projects(
        *tables(spark, data_dir, "users", "projects", "prospects")
    )


def top_project_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most prospects."""
    table_names = (
        "users",
        "projects",
        "prospects",
        "completed_orders",
        "subscriptions",
    )
    return projects.rank_top_owners(*tables(spark, data_dir, *table_names))


def active_project_users(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten users with the most project activity in the last week."""
    logs = read_recent_logs(spark, data_dir, as_of, days=7)
    return projects.find_most_active_users(
        logs, *tables(spark, data_dir, "users", "subscriptions")
    )


def project_endpoint_actions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the last week's project requests by action."""
    return projects.count_endpoint_actions(
        read_recent_logs(spark, data_dir, as_of, days=7)
    )
