"""Compact keyed tables on write, at a cost proportional to the amount of changed data.

- A partition is rewritten without its superseded versions once it has accumulated several writes,
  and again when it stops receiving writes. It can then be read without a shuffle.
- A bucketed table's delta is merged into a new base once it exceeds a fraction of the current
  base's size. This amortizes each rewrite over a proportional amount of change.

Both write a new folder and switch to it atomically, so an interruption never changes the data and
in-flight readers keep their files. `Warehouse.unused_folders` lists the obsolete folders.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import filesystem
from tallyhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction thresholds: writes per partition and delta-to-base size ratio."""

    max_writes: int = 8
    max_delta_share: float = 0.25


# Streams write frequently, so allow more writes between compactions.
STREAMING_POLICY = CompactionPolicy(max_writes=64)


def upsert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    policy: CompactionPolicy = CompactionPolicy(),
) -> int:
    """Append to a versioned table, compact it if needed, and return the appended row count."""
    result = warehouse.append_to_partitions(table, df)
    files = warehouse.files(table)
    if not result.rows or files.definition.generations is None:
        return result.rows
    if files.definition.base_buckets:
        base_size, delta_size = files.sizes()
        if delta_size > policy.max_delta_share * base_size:
            warehouse.rewrite(table, warehouse.read(table))
            return result.rows

    # This marker file avoids listing all partitions. Losing it only delays compaction.
    marker = f"{files.location}/_last_written"
    limits = dict.fromkeys(
        json.loads(filesystem.read_text(warehouse.spark, marker) or "[]"), 1
    )
    limits |= dict.fromkeys(result.partitions, policy.max_writes)
    to_compact = [
        name for name, limit in limits.items() if files.writes_in(name) > limit
    ]
    compact_partitions(warehouse, table, to_compact)
    filesystem.write_text(warehouse.spark, marker, json.dumps(result.partitions))
    return result.rows


def compact_partitions(
    warehouse: Warehouse, table: str, partitions: Iterable[str]
) -> int:
    """Compact the given partitions of a versioned table and return the retained row count."""
    files = warehouse.files(table)
    partitions = list(partitions)
    if files.definition.generations is None:
        raise ValueError(f"Table {table} can only be compacted as a whole.")
    return (
        warehouse.replace_partitions(table, files.appended(partitions))
        if partitions
        else 0
    )
