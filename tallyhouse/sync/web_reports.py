"""Upsert the traffic and search reports, so that restated figures replace earlier ones.

Daily reports are upserted by site and date. Other reports keep one snapshot per site and exact
date range, so overlapping ranges coexist. Each row records its payload ID, and the latest payload
takes precedence regardless of how payloads are split across runs. Each run parses and appends only
new payloads. Tables are partitioned by the month of the report's end date, and a run compacts only
the partitions restated by that run or the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.web_reports import (
    DATE_RANGE_COLUMNS,
    SEARCH_REPORTS,
    TRAFFIC_REPORTS,
    ReportSpec,
    search_rows,
    traffic_rows,
)
from tallyhouse.sync.payloads import apply_new_payloads
from tallyhouse.warehouse.compaction import upsert
from tallyhouse.warehouse.layouts import Versioning, by_month
from tallyhouse.warehouse.store import Warehouse

_DAILY_VERSIONING = Versioning(["site", "date"], ["payload_id", "list_position"])
_SNAPSHOT_VERSIONING = Versioning(
    ["site", *DATE_RANGE_COLUMNS], ["payload_id"], member=["list_position"]
)


def sync_traffic(
    warehouse: Warehouse,
    payloads: DataFrame,
    reports: Iterable[str] = tuple(TRAFFIC_REPORTS),
) -> dict[str, int]:
    """Upsert payloads into the given traffic tables (all by default); return rows per table."""
    specs = {name: TRAFFIC_REPORTS[name] for name in reports}
    return _sync_reports(warehouse, payloads, specs, traffic_rows)


def sync_search(
    warehouse: Warehouse,
    payloads: DataFrame,
    reports: Iterable[str] = tuple(SEARCH_REPORTS),
) -> dict[str, int]:
    """Upsert payloads into the given search tables (all by default); return rows per table."""
    specs = {name: SEARCH_REPORTS[name] for name in reports}
    return _sync_reports(warehouse, payloads, specs, search_rows)


def _sync_reports(
    warehouse: Warehouse,
    payloads: DataFrame,
    reports: Mapping[str, ReportSpec],
    parse_rows: Callable[[DataFrame, str], DataFrame],
) -> dict[str, int]:
    def create_table(name: str) -> None:
        if not warehouse.exists(name):
            versioning = (
                _DAILY_VERSIONING if reports[name].is_daily else _SNAPSHOT_VERSIONING
            )
            schema = parse_rows(payloads, name).schema
            date_expr = versioning.keys[-1]
            # The search service sends dates as strings.
            if schema[date_expr].dataType != DateType():
                date_expr = f"try_cast({date_expr} AS date)"
            warehouse.create(name, schema, by_month(date_expr), versioning=versioning)

    def upsert_reports(new_payloads: DataFrame) -> dict[str, int]:
        return run_concurrently(
            spark,
            reports,
            lambda name: upsert(warehouse, name, parse_rows(new_payloads, name)),
        )

    spark = warehouse.spark
    run_concurrently(spark, reports, create_table)
    return dict.fromkeys(reports, 0) | apply_new_payloads(
        warehouse, payloads, list(reports), upsert_reports
    )
