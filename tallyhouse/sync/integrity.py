"""Check synced tables for orphaned foreign keys and duplicate business keys.

Each table is aggregated once into value counts for its audited columns, and all checks run on those
counts. This reduces even a heavily skewed key to one row and avoids joining raw tables together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, count_if, isnull, lit, when

from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize, materialized
from tallyhouse.sources.documents import COLLECTIONS
from tallyhouse.sync.tasks import TASKS
from tallyhouse.warehouse.store import Warehouse

FINDINGS_TABLE = "integrity_findings"
REFERENCE, UNIQUE = "reference", "unique"
# These logs may contain exact duplicate rows, which are counted once.
AUDITED_LOGS = ("activity_logs", "modal_opens")


class IntegrityCheck(NamedTuple):
    """A referential integrity or uniqueness check on a single column."""

    kind: str
    table_name: str
    column_name: str
    target_table: str | None = None
    target_column: str | None = None


# Foreign key columns in the document tables, mapped to the tables they reference.
_PARENT_TABLES = {
    "user_id": "users",
    "owner_id": "users",
    "company_id": "companies",
    "project_id": "projects",
    "stripe_payment_id": "payments",
}
CHECKS = (
    *(
        IntegrityCheck(REFERENCE, table, column, _PARENT_TABLES[column], "id")
        for table, collection in COLLECTIONS.items()
        for column in map(collection.column_name, collection.fields)
        if column in _PARENT_TABLES
    ),
    *(
        IntegrityCheck(REFERENCE, table, "user_id", "users", "id")
        for table in AUDITED_LOGS
    ),
    *(
        IntegrityCheck(REFERENCE, table, "email", "users", "email")
        for table in AUDITED_LOGS
    ),
    IntegrityCheck(REFERENCE, TASKS, "order_number", "purchase_orders", "order_id"),
    IntegrityCheck(UNIQUE, "users", "email"),
    IntegrityCheck(UNIQUE, "subscriptions", "subscription_id"),
    IntegrityCheck(UNIQUE, "payments", "payment_intent_id"),
    IntegrityCheck(UNIQUE, "purchase_orders", "order_id"),
    IntegrityCheck(UNIQUE, TASKS, "order_number"),
)

_COLUMN_KEY = ["table_name", "column_name"]
_CHECK_KEY = ["kind", *_COLUMN_KEY]
_CELL_SCHEMA = "table_name string, column_name string, row_id string, value string"


def run_integrity_checks(
    warehouse: Warehouse, checks: Sequence[IntegrityCheck] = CHECKS
) -> DataFrame:
    """Overwrite `integrity_findings` with all failing rows and return summary counts per check.

    Nulls are counted as `missing` and never fail. Values are compared as exact strings. A missing
    table is treated as empty. The audited tables are not modified.
    """
    checks_schema = ", ".join(f"{name} string" for name in IntegrityCheck._fields)
    checks_df = create_literal_df(warehouse.spark, checks, checks_schema)
    source_columns = {(check.table_name, check.column_name) for check in checks}
    target_columns = {(check.target_table, check.target_column) for check in checks} - {
        (None, None)
    }
    grouped = _unpivot_columns(
        warehouse, source_columns | target_columns, once_per_id=True
    ).groupBy(*_COLUMN_KEY, "value")

    with materialized(grouped.count(), "values") as value_counts_df:
        evaluated_df = _evaluate_checks(value_counts_df, checks_df, target_columns)
        with materialized(evaluated_df, "verdicts") as results_df:
            failures_df = results_df.filter("fails").select(*_CHECK_KEY, "value")
            findings_df = join_null_safe(
                _unpivot_columns(warehouse, source_columns),
                failures_df,
                [*_COLUMN_KEY, "value"],
            )
            warehouse.replace(
                FINDINGS_TABLE,
                findings_df.select(*_CHECK_KEY, "row_id", "value").distinct(),
            )
            summary_df = (
                checks_df.select(_CHECK_KEY)
                .join(_summarize_checks(results_df), _CHECK_KEY, "left")
                .fillna(0)
            )
            return materialize(summary_df, "audit")


def _unpivot_columns(
    warehouse: Warehouse, columns: set[tuple[str, str]], once_per_id: bool = False
) -> DataFrame:
    """Unpivot the given (table, column) pairs into long format, reading each table once."""
    dfs = [create_literal_df(warehouse.spark, [], _CELL_SCHEMA)]
    for table in filter(warehouse.exists, sorted({table for table, _ in columns})):
        column_names = sorted(
            name for table_name, name in columns if table_name == table
        )
        row_id = (
            col("task_id" if table == TASKS else "id").cast("string").alias("row_id")
        )
        df = warehouse.read(table).select(
            row_id, *(col(name).cast("string") for name in column_names)
        )
        df = df.distinct() if once_per_id and table in AUDITED_LOGS else df
        unpivoted_df = df.unpivot("row_id", column_names, "column_name", "value")
        dfs.append(unpivoted_df.withColumn("table_name", lit(table)))
    return union_all(dfs)


def _evaluate_checks(
    value_counts_df: DataFrame,
    checks_df: DataFrame,
    target_columns: set[tuple[str, str]],
) -> DataFrame:
    """Return one row per check and distinct column value, with a boolean `fails` column."""
    join_keys = ["target_table", "target_column", "value"]
    is_target = concat_ws(".", *_COLUMN_KEY).isin(
        [".".join(pair) for pair in target_columns]
    )
    target_values_df = value_counts_df.filter(is_target).toDF(*join_keys, "partners")
    is_violation = when(col("kind") == UNIQUE, col("count") > 1).otherwise(
        isnull("partners")
    )
    joined_df = join_null_safe(
        value_counts_df.join(broadcast(checks_df), _COLUMN_KEY),
        target_values_df,
        join_keys,
        "left",
    )
    is_failure = col("value").isNotNull() & is_violation
    return joined_df.select(*_CHECK_KEY, "value", "count", is_failure.alias("fails"))


def _summarize_checks(results_df: DataFrame) -> DataFrame:
    count = col("count")
    return results_df.groupBy(_CHECK_KEY).agg(
        total(count).alias("checked"),
        total(when(isnull("value"), count)).alias("missing"),
        total(when(col("fails"), count)).alias("failed"),
        count_if("fails").alias("failed_values"),
    )
