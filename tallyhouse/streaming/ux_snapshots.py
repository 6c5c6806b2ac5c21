"""Stream user-experience (UX) payloads into the six UX tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.ux import SNAPSHOTS
from tallyhouse.streaming import runner
from tallyhouse.sync.ux import create_ux_tables, sync_ux
from tallyhouse.warehouse.store import Warehouse


def start_ux_snapshots(
    warehouse: Warehouse, payloads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends payloads to each table, skipping those it already contains."""
    create_ux_tables(warehouse, payloads)
    return runner.start(
        warehouse,
        SNAPSHOTS,
        payloads,
        lambda batch_df, _: sync_ux(warehouse, batch_df),
        interval,
    )
