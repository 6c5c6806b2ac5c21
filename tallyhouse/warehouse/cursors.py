"""Track the high-water mark of tables that are loaded incrementally in time order.

The cursor is the table's maximum timestamp. However, a commit moves files one at a time, so a load
that fails mid-commit can leave later rows without earlier ones. Each load therefore keeps its
starting point in a marker file until it completes, and the next load resumes from that if set.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from tallyhouse import filesystem
from tallyhouse.warehouse.layouts import NULL_PARTITION
from tallyhouse.warehouse.store import Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FULL_RELOAD_MARKER = "scratch"


class Cursor(NamedTuple):
    """A table's high-water mark, if any, and whether a failed load may have left rows after it."""

    time: datetime | None
    interrupted: bool = False


def read_cursor(warehouse: Warehouse, table: str, time_column: str) -> Cursor:
    """Return the resume point for a table that is partitioned by its time column."""
    marker = filesystem.read_text(warehouse.spark, _load_marker_path(warehouse, table))
    if not marker:
        return Cursor(_get_max_time(warehouse, table, time_column))
    return Cursor(
        None if marker == _FULL_RELOAD_MARKER else datetime.fromisoformat(marker),
        interrupted=True,
    )


def list_partitions_since(
    warehouse: Warehouse, table: str, time: datetime | None
) -> list[str]:
    """List partitions that may hold rows at or after `time`. Each is named by its start date."""
    partitions = warehouse.partitions(table)
    next_index = bisect_right(partitions, time.date().isoformat()) if time else 0
    return partitions[max(next_index - 1, 0) :]


def is_interrupted(warehouse: Warehouse, table: str) -> bool:
    """Return whether the table's last load is incomplete."""
    return bool(
        filesystem.read_text(warehouse.spark, _load_marker_path(warehouse, table))
    )


@contextmanager
def loading_from(
    warehouse: Warehouse, table: str, time: datetime | None
) -> Iterator[None]:
    """Record a load's starting point in a marker file, and clear it only on success."""
    path = _load_marker_path(warehouse, table)
    filesystem.write_text(
        warehouse.spark, path, time.isoformat() if time else _FULL_RELOAD_MARKER
    )
    yield
    filesystem.write_text(warehouse.spark, path, "")


def _load_marker_path(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.location(table)}/_loading_from"


def _get_max_time(
    warehouse: Warehouse, table: str, time_column: str
) -> datetime | None:
    date_partitions = [
        name for name in warehouse.partitions(table) if name != NULL_PARTITION
    ]
    for partition in reversed(date_partitions):
        max_row = (
            warehouse.read(table, [partition])
            .agg(unix_micros(F.max(time_column)))
            .first()
        )
        if max_row[0] is not None:
            return _EPOCH + timedelta(microseconds=max_row[0])
    return None
