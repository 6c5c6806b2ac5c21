"""Reports on purchase orders and their tasks on the fulfilment board.

An order matches every task whose title contains its order number. This join key is not unique on
either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, to_date, when

from tallyhouse.functions.numbers import total
from tallyhouse.functions.rules import labels_where, lookup
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import join_null_safe, left_join_skewed
from tallyhouse.reports.funnels import compute_status_shares
from tallyhouse.scratch import materialize

ABANDONED_CART_STATUS = "created"
PAID_STATUSES = ("paid", "published")

# Fulfilment board statuses, in workflow order.
FULFILMENT_STAGES = (
    "new orders",
    "outreach",
    "review + capture",
    "sent to seller/marketplace",
    "edits",
    "stuck/delay",
    "completed",
    "cancelled",
)


def unified_orders(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return payment and fulfilment status, with one row per matching order and task."""
    return orders.join(_select_task_columns(tasks), "order_id").select(
        col("id").alias("order_doc_id"),
        "order_id",
        col("domain").alias("publisher"),
        "buyer_email",
        "price",
        col("status").alias("order_status"),
        "payment_status",
        "task_id",
        col("fulfilment").alias("task_status"),
        col("date_done").alias("completed_at"),
    )


def look_up_orders(
    orders: DataFrame,
    tasks: DataFrame,
    order_id: int | None = None,
    buyer: str | None = None,
) -> DataFrame:
    """Look up orders by order number, buyer or both, and left join their tasks.

    The `lookup` column identifies which criterion matched. Each table is scanned once and filtered
    to the matching rows.
    """
    conditions = {
        "order": col("order_id") == order_id,
        "buyer": col("buyer_email") == buyer,
    }
    matched_orders = materialize(
        orders.withColumn("lookup", explode(labels_where(conditions))), "orders"
    )
    order_ids = matched_orders.select("order_id").dropna().distinct()
    matched_tasks = materialize(
        join_null_safe(
            _select_task_columns(tasks), order_ids, ["order_id"], "left_semi"
        ),
        "tasks",
    )
    return left_join_skewed(matched_orders, matched_tasks, "order_id").select(
        "lookup",
        col("id").alias("order_doc_id"),
        "order_id",
        "domain",
        "price",
        col("status").alias("order_status"),
        "payment_status",
        to_date("created_at").alias("order_date"),
        "task_id",
        "fulfilment",
        "date_done",
        "assignee_names",
    )


def compute_task_coverage(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count orders without a task, tasks without an order, and matching pairs.

    Per-key counts from both sides are multiplied, so the many-to-many join is never materialized.
    """
    sides = {
        "order": orders.select("order_id"),
        "task": _select_task_columns(tasks).select("order_id"),
    }
    counts_by_order_id = (
        union_with_label(sides, "side")
        .groupBy("order_id")
        .agg(*[count_if(col("side") == side).alias(side) for side in sides])
    )
    pair_count = when(
        col("order_id").isNotNull(), col("order") * col("task")
    ).otherwise(0)
    return counts_by_order_id.agg(
        total(when(pair_count == 0, col("order"))).alias("orders_only"),
        total(when(pair_count == 0, col("task"))).alias("tasks_only"),
        total(pair_count).alias("both"),
    ).unpivot([], None, "source", "total")


def unmatched_orders(orders: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count orders with no matching task, by order status and payment status."""
    task_order_ids = _select_task_columns(tasks).select("order_id").dropna().distinct()
    return (
        join_null_safe(orders, task_order_ids, ["order_id"], "left_anti")
        .groupBy("status", "payment_status")
        .agg(count("*").alias("order_count"))
    )


def compute_totals_by_buyer(orders: DataFrame) -> DataFrame:
    """Compute total, submitted and paid order counts, revenue and spend per buyer."""
    is_submitted = col("status") != ABANDONED_CART_STATUS
    is_paid = col("payment_status").isin(*PAID_STATUSES)
    return orders.groupBy("buyer_email").agg(
        count("*").alias("total_orders"),
        count_if(is_submitted).alias("submitted_orders"),
        count_if(is_paid).alias("paid_orders"),
        total(when(is_paid, col("price"))).alias("total_revenue"),
        total(when(is_submitted, col("price"))).alias("total_spent"),
    )


def fulfilment_funnel(
    tasks: DataFrame, stages: Sequence[str] = FULFILMENT_STAGES
) -> DataFrame:
    """Count tasks per status; `stage` is the 1-based workflow position of each known status."""
    stage = lookup(
        col("status"), {name: position for position, name in enumerate(stages, start=1)}
    )
    return compute_status_shares(tasks, "tasks").select(
        "status", stage.alias("stage"), "tasks", "pct"
    )


def _select_task_columns(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        col("order_number").alias("order_id"),
        "task_id",
        col("status").alias("fulfilment"),
        "date_done",
        "assignee_names",
    )
