"""Load the input tables for plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.activity import DEFAULT_LOOKBACK_DAYS, filter_recent
from tallyhouse.sources import ux
from tallyhouse.sources.documents import COLLECTIONS, parse_collection
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tasks import current_statuses, current_tasks
from tallyhouse.sync.task_history import SPELLS, extend_status_history
from tallyhouse.sync.tasks import TASKS
from tallyhouse.warehouse.store import Warehouse

# Default reference date that plans treat as "today".
AS_OF = date(2025, 6, 16)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the warehouse, or derive it on the fly from the landing zone."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(name):
        return warehouse.read(name)
    landing = Landing(spark, data_dir)
    if name in COLLECTIONS:
        return parse_collection(landing.read("app_documents"), COLLECTIONS[name])
    if name in ux.TABLES:
        return ux.build_table_rows(
            ux.parse_payloads(landing.read("report_payloads")), name
        )
    if name == TASKS:
        return current_tasks(landing.read("task_payloads"))
    if name == SPELLS:
        extend_status_history(
            temp_warehouse := Warehouse.temporary(spark), landing.read("task_payloads")
        )
        return temp_warehouse.read(name)
    return landing.read(name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables."""
    return [table(spark, data_dir, name) for name in names]


def read_recent_logs(
    spark: SparkSession, data_dir: str, as_of: date, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Read the last `days` days of the activity log; older warehouse partitions are pruned."""
    return filter_recent(table(spark, data_dir, "activity_logs"), as_of, days)


def read_task_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status of every fulfilment task."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(TASKS):
        return warehouse.read(TASKS).select("task_id", "status")
    return current_statuses(Landing(spark, data_dir).read("task_payloads"))
