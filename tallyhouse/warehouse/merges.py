"""Idempotent incremental writes that never modify or delete existing data files.

An upsert is an append to a table with `Versioning`; `compaction.upsert` also compacts afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.landing import prune_months_before
from tallyhouse.warehouse.cursors import (
    is_interrupted,
    loading_from,
    list_partitions_since,
    read_cursor,
)
from tallyhouse.warehouse.store import Warehouse

_STORED = "_stored"


def append_newer(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    time_column: str,
    lookback: timedelta | None = None,
) -> int:
    """Append rows newer than the table's high-water mark, or all rows if the table is empty.

    Late-arriving rows are skipped unless they fall within the `lookback` window. Rows in that
    window are compared with the table and appended if missing, scanning only the window's
    partitions. Regardless of input distribution, each partition gets as few files as its size
    allows.
    """
    cursor, interrupted = read_cursor(warehouse, table, time_column)
    event_time = col(time_column)
    in_range = lit(True)
    start = None
    if cursor:
        start = cursor - (lookback or timedelta())
        in_range = event_time >= start if lookback else event_time > start
        df = prune_months_before(df, start)
    df = df.filter(in_range)
    if interrupted or (cursor and lookback):
        existing_df = warehouse.read(
            table, list_partitions_since(warehouse, table, start)
        ).filter(in_range)
        df = df.to(existing_df.schema)
        may_exist = lit(True) if interrupted else event_time <= cursor
        df = df.filter(may_exist).exceptAll(existing_df).union(df.filter(~may_exist))
    with loading_from(warehouse, table, cursor):
        return warehouse.append(table, df)


def append_distinct(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    existing_df: DataFrame,
) -> int:
    """Append one row per key not in `existing_df`, the part of the table that could contain it."""
    combined_df = union_with_label(
        {False: df, True: existing_df.select(*keys)}, _STORED
    )
    deduplicated_df = first_per_group(combined_df, keys, [desc(_STORED)])
    return warehouse.append(table, deduplicated_df.filter(~col(_STORED)))


def append_missing(
    warehouse: Warehouse, table: str, df: DataFrame, key: str, partitions: Sequence[str]
) -> int:
    """Append all rows whose key is not already in the target `partitions`."""
    existing_keys = warehouse.read(table, partitions).select(key)
    return warehouse.append(table, df.join(existing_keys, key, "left_anti"))


def compact(warehouse: Warehouse, table: str) -> int:
    """Compact a table's files, drop superseded versions, and return the row count."""
    if is_interrupted(warehouse, table):
        raise ValueError(f"The last load of {table} is incomplete; run it again first.")
    return warehouse.rewrite(table, warehouse.read(table))
