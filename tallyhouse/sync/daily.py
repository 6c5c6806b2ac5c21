"""Entry point for the daily job, which syncs every source in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.rules import lookup
from tallyhouse.sources import ux
from tallyhouse.sources.documents import COLLECTIONS
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.web_reports import SEARCH_REPORTS, TRAFFIC_REPORTS
from tallyhouse.sync.documents import sync_documents
from tallyhouse.sync.logs import LOG_TIME_COLUMNS, sync_logs
from tallyhouse.sync.tasks import ATTACHMENTS, COMMENTS, TASKS, sync_tasks
from tallyhouse.sync.ux import sync_new_ux
from tallyhouse.sync.web_reports import sync_search, sync_traffic
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncSource:
    """A sync function, called with (warehouse, landing, full), and the tables it writes."""

    tables: tuple[str, ...]
    sync: Callable[[Warehouse, Landing, bool], Mapping[str, int]]


SOURCES = {
    "logs": SyncSource(
        tuple(LOG_TIME_COLUMNS),
        lambda warehouse, landing, full: sync_logs(warehouse, landing, full=full),
    ),
    "documents": SyncSource(
        tuple(COLLECTIONS),
        lambda warehouse, landing, _: sync_documents(
            warehouse, landing.read("app_documents")
        ),
    ),
    "tasks": SyncSource(
        (TASKS, COMMENTS, ATTACHMENTS),
        lambda warehouse, landing, full: sync_tasks(
            warehouse, landing.read("task_payloads"), full
        ),
    ),
    "search": SyncSource(
        tuple(SEARCH_REPORTS),
        lambda warehouse, landing, _: sync_search(
            warehouse, landing.read("report_payloads")
        ),
    ),
    "traffic": SyncSource(
        tuple(TRAFFIC_REPORTS),
        lambda warehouse, landing, _: sync_traffic(
            warehouse, landing.read("report_payloads")
        ),
    ),
    "ux": SyncSource(
        ux.TABLES,
        lambda warehouse, landing, _: sync_new_ux(
            warehouse, landing.read("report_payloads")
        ),
    ),
}


class SyncError(RuntimeError):
    """Raised when a source fails. Earlier sources have completed; later ones were not started."""

    def __init__(self, source: str, cause: Exception):
        super().__init__(f"Sync of {source} failed: {cause}")
        self.source = source


def sync_sources(
    warehouse: Warehouse,
    landing: Landing,
    source_names: Iterable[str] = tuple(SOURCES),
    full: bool = False,
) -> dict[str, Mapping[str, int]]:
    """Sync the named sources (all by default) and return the counts reported by each.

    Stops at the first failure. Each sync resumes from its own tables, so rerun to recover. With
    `full`, the log and task tables are rebuilt and swapped in once the rebuild completes.
    """
    selected_sources = {name: SOURCES[name] for name in source_names}
    counts = {}
    for name, source in selected_sources.items():
        try:
            counts[name] = source.sync(warehouse, landing, full)
        except Exception as exc:
            raise SyncError(name, exc) from exc
        log.info("Synced %s: %s", name, counts[name])
    return counts


def inventory(warehouse: Warehouse) -> DataFrame:
    """List the non-empty tables with their sizes and the source that populates each."""
    source_by_table = {
        table: name for name, source in SOURCES.items() for table in source.tables
    }
    source = lookup(col("table_name"), source_by_table).alias("source")
    return warehouse.sizes().filter(col("row_count") > 0).select(source, "*")
