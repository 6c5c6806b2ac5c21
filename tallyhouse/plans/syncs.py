"""Query plans that sync a landing directory into a temporary warehouse and return the result.

These are dry runs: they preview a sync's output for a given input without modifying real tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.inputs import table
from tallyhouse.reports.searches import compute_demand_by_domain
from tallyhouse.scratch import materialize
from tallyhouse.sources import ux
from tallyhouse.sources.documents import COLLECTIONS
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.task_titles import ORDER_FIELDS
from tallyhouse.sources.web_reports import (
    DATE_RANGE_COLUMNS,
    SEARCH_METRICS,
    SEARCH_REPORTS,
    TRAFFIC_REPORTS,
)
from tallyhouse.sync.backlog import split_into_runs
from tallyhouse.sync.daily import inventory, sync_sources
from tallyhouse.sync.documents import sync_documents
from tallyhouse.sync.history import (
    HISTORY,
    MONTHLY_SNAPSHOTS,
    backfill_by_day,
    refresh_monthly_snapshots,
)
from tallyhouse.sync.integrity import AUDITED_LOGS, run_integrity_checks
from tallyhouse.sync.logs import (
    LOG_TIME_COLUMNS,
    get_daily_log_stats,
    sync_log,
    sync_logs,
)
from tallyhouse.sync.search_entries import SEARCH_ENTRIES, sync_search_entries
from tallyhouse.sync.task_history import SPELLS, extend_status_history
from tallyhouse.sync.tasks import (
    ATTACHMENTS,
    COMMENTS,
    TASKS,
    compute_run_counts,
    sync_tasks,
)
from tallyhouse.sync.ux import copy_ux_tables, sync_ux
from tallyhouse.sync.web_reports import sync_search, sync_traffic
from tallyhouse.warehouse.store import Warehouse

PAST_LOG_SYNC_TIMES = [
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (5, 6)
]

_FETCH_ORDER_COLUMNS = {"task_payloads": "fetch_id", "report_payloads": "payload_id"}
_MAIN_COLUMNS = """
    id user_id company_id project_id email domain order_id amount price balance
    cancel_at_period_end start_date canceled_at created_at
""".split()
_DEFAULTED_COLUMNS = (
    "id balance is_publisher amount currency cancel_at_period_end price".split()
)
_MONTHLY_TRAFFIC_SQL = """
    SELECT site, date_month AS month, count(*) AS days, sum(sessions) AS sessions,
           sum(pageviews) AS pageviews
    FROM traffic_daily
    WHERE date_month >= :since
    GROUP BY site, date_month
"""


def warehouse_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all sources in order and return the size of each resulting table."""
    warehouse = Warehouse.temporary(spark)
    sync_sources(warehouse, Landing(spark, data_dir))
    return inventory(warehouse).dropna(subset="source")


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, then check each join path for orphaned rows and each business key for duplicates."""
    warehouse = Warehouse.temporary(spark)
    landing = Landing(spark, data_dir)
    sync_logs(warehouse, landing, AUDITED_LOGS)
    sync_documents(warehouse, landing.read("app_documents"))
    sync_tasks(warehouse, landing.read("task_payloads"), with_children=False)
    return run_integrity_checks(warehouse)


def searched_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and quoted prices for each searched domain."""
    warehouse = Warehouse.temporary(spark)
    sync_search_entries(warehouse, table(spark, data_dir, "activity_logs"))
    return compute_demand_by_domain(warehouse.read(SEARCH_ENTRIES))


def log_sync_with_lookback(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Replay past syncs with a lookback for late-arriving rows and return daily log stats."""
    warehouse = Warehouse.temporary(spark)
    landing = Landing(spark, data_dir)

    def replay_syncs(name: str) -> None:
        log = landing.read(name)
        for batch in (
            *(log.filter(col("landed_at") < cutoff) for cutoff in PAST_LOG_SYNC_TIMES),
            log,
        ):
            sync_log(warehouse, name, batch, lookback=timedelta(days))

    run_concurrently(spark, LOG_TIME_COLUMNS, replay_syncs)
    return get_daily_log_stats(warehouse)


def catalogue_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of each domain's price and metrics from its history."""
    warehouse = Warehouse.temporary(spark)
    refresh_monthly_snapshots(
        warehouse, Landing(spark, data_dir).read("domain_history")
    )
    return warehouse.read(MONTHLY_SNAPSHOTS)


def ordered_domain_history(
    spark: SparkSession, data_dir: str, buyer: str = "feed@bulkbuyer.example"
) -> DataFrame:
    """Look up the full history of one buyer's ordered domains in the backfilled table."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists(HISTORY):
        warehouse = Warehouse.temporary(spark)
        backfill_by_day(warehouse, table(spark, data_dir, HISTORY))
    orders = table(spark, data_dir, "purchase_orders").filter(
        col("buyer_email") == buyer
    )
    return warehouse.lookup(
        HISTORY, materialize(orders.select("domain").distinct(), "domains")
    )


def document_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the ten document collections into typed tables and union their main columns."""
    warehouse = Warehouse.temporary(spark)
    synced_tables = sync_documents(
        warehouse, Landing(spark, data_dir).read("app_documents")
    )
    return _union_tables(
        {name: warehouse.read(name) for name in synced_tables},
        "table_name",
        _MAIN_COLUMNS,
    )


def document_sync_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all collections with defaults and return the stored values of the defaulted fields."""
    specs_with_defaults = {
        name: spec for name, spec in COLLECTIONS.items() if spec.defaults
    }
    warehouse = Warehouse.temporary(spark)
    documents = Landing(spark, data_dir).read("app_documents")
    sync_documents(warehouse, documents, with_defaults=True)
    collection_dfs = {
        spec.name: warehouse.read(name).select(
            "id", *map(spec.column_name, [*spec.defaults, *spec.fixed])
        )
        for name, spec in specs_with_defaults.items()
    }
    return _union_tables(collection_dfs, "collection", _DEFAULTED_COLUMNS)


def task_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all task fetches and return the resulting fulfilment tasks."""
    sync = partial(sync_tasks, with_children=False)
    tasks = _sync_in_batches(spark, data_dir, "task_payloads", sync).read(TASKS)
    leading_columns = ["task_id", "name", *ORDER_FIELDS]
    return tasks.select(
        *leading_columns,
        *tasks.drop(*leading_columns, "fetch_id", "parse_form").columns,
    )


def task_children_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the comments and attachments from accepted task fetches."""
    warehouse = _sync_in_batches(spark, data_dir, "task_payloads", sync_tasks)
    child_dfs = {
        kind: warehouse.read(name).withColumnRenamed(f"{kind}_id", "child_id")
        for kind, name in {"comment": COMMENTS, "attachment": ATTACHMENTS}.items()
    }
    return union_with_label(child_dfs, "kind").drop(
        "synced_at", "fetch_id", "list_position"
    )


def task_sync_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state before and after the latest sync run for each task that run fetched."""
    warehouse = Warehouse.temporary(spark)
    fetches = Landing(spark, data_dir).read("task_payloads")
    latest_run_start = (
        fetches.orderBy(desc("fetched_at"), "fetch_id").select("fetch_id").first()
    )
    is_latest = col("fetch_id") >= (
        latest_run_start.fetch_id if latest_run_start else 0
    )
    task_ids = fetches.filter(is_latest).select(col("id").alias("task_id"))
    snapshots = []
    for batch in (fetches.filter(~is_latest), fetches.filter(is_latest)):
        sync_tasks(warehouse, batch, with_children=False)
        snapshots.append(
            warehouse.lookup(TASKS, task_ids).select("task_id", "fetch_id", "status")
        )
    before, after = snapshots
    return after.join(
        before.toDF("task_id", "old_fetch_id", "old_status"), "task_id", "left"
    )


def task_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each task spent in each workflow status, to show where orders wait."""
    warehouse = _sync_in_batches(
        spark, data_dir, "task_payloads", extend_status_history
    )
    return warehouse.read(SPELLS).drop("spell_id")


def task_sync_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated and unchanged tasks per sync run."""
    return compute_run_counts(Landing(spark, data_dir).read("task_payloads"))


def traffic_daily_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync daily traffic per site, keeping the latest values for restated days."""
    report_name = "traffic_daily"
    sync = partial(sync_traffic, reports=[report_name])
    daily_traffic = _sync_in_batches(spark, data_dir, "report_payloads", sync).read(
        report_name
    )
    return daily_traffic.select("site", "date", *TRAFFIC_REPORTS[report_name].metrics)


def traffic_monthly_totals(
    spark: SparkSession, data_dir: str, since: date = date(2025, 3, 1), runs: int = 6
) -> DataFrame:
    """Aggregate traffic per site and month in SQL after the sync compacts restated months."""
    sync = partial(sync_traffic, reports=["traffic_daily"])
    warehouse = _sync_in_batches(spark, data_dir, "report_payloads", sync, runs)
    return warehouse.sql(_MONTHLY_TRAFFIC_SQL, {"since": since})


def traffic_range_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the latest page, source and country snapshots per site and date range."""
    reports = {
        name: report for name, report in TRAFFIC_REPORTS.items() if not report.is_daily
    }
    sync = partial(sync_traffic, reports=reports)
    warehouse = _sync_in_batches(spark, data_dir, "report_payloads", sync)
    dim_columns = ("dim_1", "dim_2", "dim_3")
    report_dfs = {
        name: _rename_columns(warehouse.read(name), report.dimensions, dim_columns)
        for name, report in reports.items()
    }
    metrics = (
        "sessions",
        "users",
        "new_users",
        "pageviews",
        "avg_session_duration",
        "bounce_rate",
    )
    return union_with_label(report_dfs, "report").select(
        "site", "report", *DATE_RANGE_COLUMNS, *dim_columns, *metrics
    )


def search_report_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the five search reports: the daily series and the latest snapshot per date range."""
    warehouse = _sync_in_batches(spark, data_dir, "report_payloads", sync_search)
    report_dfs = {
        name: _rename_columns(warehouse.read(name), report.dimensions, ["dimension"])
        for name, report in SEARCH_REPORTS.items()
    }
    return union_with_label(report_dfs, "report").select(
        "site", "report", *DATE_RANGE_COLUMNS, "dimension", *SEARCH_METRICS
    )


def ux_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync UX snapshots and return one wide row of metrics per payload."""
    warehouse = Warehouse.temporary(spark)
    sync_ux(warehouse, Landing(spark, data_dir).read("report_payloads"), [ux.SNAPSHOTS])
    return warehouse.read(ux.SNAPSHOTS)


def ux_breakdown_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five UX breakdowns, copy them into the warehouse and return their union."""
    staging = Warehouse.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    sync_ux(
        staging, Landing(spark, data_dir).read("report_payloads"), list(ux.BREAKDOWNS)
    )
    copy_ux_tables(staging, warehouse)
    breakdown_dfs = {
        name: _rename_columns(
            warehouse.read(name), [label_column, count_column], ["name", "quantity"]
        )
        for name, (_, label_column, count_column) in ux.BREAKDOWNS.items()
    }
    return union_with_label(breakdown_dfs, "table_name")


def _sync_in_batches(
    spark: SparkSession,
    data_dir: str,
    raw: str,
    sync: Callable[[Warehouse, DataFrame], object],
    runs: int = 3,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    backlog = Landing(spark, data_dir).read(raw)
    for batch in split_into_runs(backlog, _FETCH_ORDER_COLUMNS[raw], runs):
        sync(warehouse, batch)
    return warehouse


def _union_tables(
    tables: Mapping[str, DataFrame], label_column: str, columns: Sequence[str]
) -> DataFrame:
    """Union tables on the given columns, filling missing columns with nulls."""
    projected_dfs = {
        name: df.select([column for column in columns if column in df.columns])
        for name, df in tables.items()
    }
    return union_with_label(projected_dfs, label_column).select(label_column, *columns)


def _rename_columns(
    rows: DataFrame, old: Iterable[str], new: Iterable[str]
) -> DataFrame:
    return rows.withColumnsRenamed(dict(zip(old, new)))
