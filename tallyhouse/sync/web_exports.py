"""Refresh the warehouse tables loaded from the bulk search, UX and web event exports."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, zeroifnull

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.rules import lookup
from tallyhouse.operators.frames import union_with_label
from tallyhouse.reports.traffic import compute_daily_totals
from tallyhouse.scratch import cached
from tallyhouse.sources import ux
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.web_events import filter_by_date_range, read_shards
from tallyhouse.sync.ux import replace_ux_table
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

SEARCH_EXPORT = "search_impressions"
WEB_DAILY = "web_daily"
# The search service exports per URL and per site. Maps each table to its raw landing input.
SEARCH_EXPORTS = {
    "url_impressions": SEARCH_EXPORT,
    "site_impressions": "site_impressions",
}

# Maps each source to its tables and their date column.
SOURCES = {
    "search": (tuple(SEARCH_EXPORTS), "data_date"),
    "ux": (ux.TABLES, "snapshot_time"),
    "web": ((WEB_DAILY,), "date"),
}
_MEASURES = ("clicks", "impressions", "events")


class Refreshed(NamedTuple):
    """Row counts written per table, and error messages per failed source."""

    saved: dict[str, int]
    failures: dict[str, str]


def refresh_exports(
    warehouse: Warehouse,
    landing: Landing,
    as_of: date,
    days: int | None = None,
    sources: Iterable[str] = tuple(SOURCES),
) -> Refreshed:
    """Overwrite the tables of the given sources (all by default).

    `days` sets the lookback window for search and web. A table is left unchanged if no rows are
    selected for it. The web export is often enabled later than the others, so its failure is
    reported instead of raised.
    """
    selected_sources = {name: SOURCES[name] for name in sources}
    result = Refreshed({}, {})
    if "search" in selected_sources:
        result.saved.update(_refresh_search_exports(warehouse, landing, as_of, days))
    if "ux" in selected_sources:
        result.saved.update(_refresh_ux(warehouse, landing.read("report_payloads")))
    if "web" in selected_sources:
        try:
            totals = compute_daily_totals(
                filter_by_date_range(
                    landing.read("web_events"), _get_start_date(as_of, days)
                )
            )
            result.saved[WEB_DAILY] = warehouse.replace(
                WEB_DAILY, totals, keep_if_empty=True
            )
        except (PySparkException, Py4JJavaError) as exc:
            log.error("The web export failed: %s", exc)
            result.failures["web"] = str(exc)
    return result


def refresh_search_export(
    warehouse: Warehouse,
    impressions: DataFrame,
    as_of: date,
    days: int | None = None,
    table: str = SEARCH_EXPORT,
) -> int:
    """Overwrite a search export table and return the number of rows written.

    If `days` is set, only that lookback window is loaded and older rows are lost. The table is
    left unchanged if no rows are selected.
    """
    if start_date := _get_start_date(as_of, days):
        impressions = impressions.filter(col("data_date") >= lit(start_date))
    return warehouse.replace(table, impressions, keep_if_empty=True)


def refresh_web_daily(
    warehouse: Warehouse, shard_root: str, as_of: date, days: int | None = None
) -> int:
    """Overwrite the daily totals from event shards and return the number of days written.

    If `days` is set, only shards in that lookback window are read. The table is left unchanged if
    no shards match.
    """
    events = read_shards(warehouse.spark, shard_root, _get_start_date(as_of, days))
    return warehouse.replace(
        WEB_DAILY, compute_daily_totals(events), keep_if_empty=True
    )


def get_daily_export_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the totals of the available measures per export table and day."""

    def read_measures(name: str, date_col: str) -> DataFrame:
        df = warehouse.read(name)
        null_value = lit(None).cast("bigint")
        measures = {
            m: zeroifnull(m) if m in df.columns else null_value for m in _MEASURES
        }
        return df.withColumns(measures).select(
            to_date(date_col).alias("day"), *_MEASURES
        )

    source_by_table = {
        name: source for source, (tables, _) in SOURCES.items() for name in tables
    }
    measures_by_table = {
        name: read_measures(name, date_col)
        for tables, date_col in SOURCES.values()
        for name in filter(warehouse.exists, tables)
    }
    return (
        union_with_label(measures_by_table, "table_name")
        .groupBy(
            lookup(col("table_name"), source_by_table).alias("source"),
            "table_name",
            "day",
        )
        .agg(
            count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in _MEASURES],
        )
    )


def _get_start_date(as_of: date, days: int | None) -> date | None:
    return None if days is None else as_of - timedelta(days)


def _refresh_search_exports(
    warehouse: Warehouse, landing: Landing, as_of: date, days: int | None
) -> dict[str, int]:
    def refresh_table(table: str) -> int:
        export = landing.read(SEARCH_EXPORTS[table])
        return refresh_search_export(warehouse, export, as_of, days, table)

    return run_concurrently(warehouse.spark, SEARCH_EXPORTS, refresh_table)


def _refresh_ux(warehouse: Warehouse, payloads: DataFrame) -> dict[str, int]:
    with cached(ux.parse_payloads(payloads)) as parsed:

        def refresh_table(table: str) -> int:
            return replace_ux_table(
                warehouse, table, ux.build_table_rows(parsed, table)
            )

        return run_concurrently(warehouse.spark, ux.TABLES, refresh_table)
