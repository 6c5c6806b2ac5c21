"""Query plans for purchase orders, fulfilment tasks and the domain catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.inputs import AS_OF, table, tables, read_task_statuses
from tallyhouse.reports import catalogue, orders, workflow
from tallyhouse.sources.task_titles import ORDER_FIELDS, with_order_fields
from tallyhouse.sync.history import HISTORY
from tallyhouse.sync.task_history import SPELLS
from tallyhouse.warehouse.store import Warehouse

_ORDER_AND_TASK_TABLES = ("purchase_orders", "order_tasks")


def task_title_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order fields from the title of each fetched task."""
    parsed_tasks = with_order_fields(table(spark, data_dir, "task_payloads"))
    return parsed_tasks.select("fetch_id", "parse_form", *ORDER_FIELDS)


def unified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders with tasks to show each order's payment and fulfilment status."""
    return orders.unified_orders(*tables(spark, data_dir, *_ORDER_AND_TASK_TABLES))


def order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match coverage between orders and fulfilment tasks."""
    return orders.compute_task_coverage(
        *tables(spark, data_dir, *_ORDER_AND_TASK_TABLES)
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no matching fulfilment task, by status."""
    return orders.unmatched_orders(*tables(spark, data_dir, *_ORDER_AND_TASK_TABLES))


def buyer_order_lookup(
    spark: SparkSession,
    data_dir: str,
    order_id: int = 122,
    buyer: str = "feed@bulkbuyer.example",
) -> DataFrame:
    """Look up one order and one buyer's orders, with fulfilment status and assignees."""
    return orders.look_up_orders(
        *tables(spark, data_dir, *_ORDER_AND_TASK_TABLES), order_id, buyer
    )


def orders_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and spend per buyer."""
    return orders.compute_totals_by_buyer(table(spark, data_dir, "purchase_orders"))


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks per fulfilment stage."""
    return orders.fulfilment_funnel(read_task_statuses(spark, data_dir))


def task_status_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and longest wait times per status, and the most common next status."""
    return workflow.compute_status_waits(table(spark, data_dir, SPELLS))


def task_daily_flow(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Count tasks entering, leaving and waiting in each status per day to find bottlenecks."""
    return workflow.compute_daily_flow(table(spark, data_dir, SPELLS), as_of, days)


def history_lookup(
    spark: SparkSession, data_dir: str, domain: str = "frontpage.example"
) -> DataFrame:
    """Return one domain's full history. Warehouse reads are pruned to that domain's buckets."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(HISTORY):
        return warehouse.lookup(
            HISTORY, create_literal_df(spark, [(domain,)], "domain string")
        )
    return catalogue.get_domain_history(table(spark, data_dir, HISTORY), domain)


def history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each domain's price or metrics."""
    return catalogue.detect_changes(table(spark, data_dir, "domain_history"))


def order_price_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's price with the latest catalogue price observed before the order."""
    return catalogue.compute_price_staleness(
        *tables(spark, data_dir, "purchase_orders", "domain_history")
    )


def missing_domain_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches for domains that are missing from the catalogue."""
    return catalogue.count_missing_domain_searches(
        *tables(spark, data_dir, "not_found_domains", "domain_history")
    )
