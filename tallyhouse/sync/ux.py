"""Load user-experience (UX) payloads into append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.scratch import cached
from tallyhouse.sources import ux
from tallyhouse.sync.payloads import apply_new_payloads
from tallyhouse.warehouse.layouts import by_month
from tallyhouse.warehouse.merges import append_missing
from tallyhouse.warehouse.store import Warehouse

_MONTH_PARTITION = by_month("snapshot_time")


def create_ux_tables(
    warehouse: Warehouse, payloads_df: DataFrame, tables: Sequence[str] = ux.TABLES
) -> None:
    """Create the given UX tables if they do not exist."""
    for table in tables:
        if not warehouse.exists(table):
            schema = ux.build_table_rows(ux.parse_payloads(payloads_df), table).schema
            warehouse.create(table, schema, _MONTH_PARTITION)


def sync_ux(
    warehouse: Warehouse, payloads_df: DataFrame, tables: Sequence[str] = ux.TABLES
) -> dict[str, int]:
    """Append the payloads missing from each table and return the number of rows added to each.

    Each payload is parsed once. No files are written for a table with no new rows.
    """
    create_ux_tables(warehouse, payloads_df, tables)
    table_by_layout = {warehouse.partitioning(table): table for table in tables}
    with cached(ux.parse_payloads(payloads_df)) as parsed_df:
        partitions_by_layout = {
            layout: warehouse.partitions_for(table, parsed_df)
            for layout, table in table_by_layout.items()
        }

        def append_to_table(table: str) -> int:
            df = ux.build_table_rows(parsed_df, table)
            partitions = partitions_by_layout[warehouse.partitioning(table)]
            return append_missing(warehouse, table, df, "payload_id", partitions)

        return run_concurrently(warehouse.spark, tables, append_to_table)


def sync_new_ux(warehouse: Warehouse, payloads_df: DataFrame) -> dict[str, int]:
    """Sync all six tables from the full payload history, parsing only new payloads."""
    create_ux_tables(warehouse, payloads_df)
    added_counts = apply_new_payloads(
        warehouse, payloads_df, [ux.REPORT], lambda new_df: sync_ux(warehouse, new_df)
    )
    return dict.fromkeys(ux.TABLES, 0) | added_counts


def replace_ux_table(warehouse: Warehouse, table: str, df: DataFrame) -> int:
    """Overwrite a UX table, unless `df` is empty, and return the row count."""
    return warehouse.replace(
        table, df, keep_if_empty=True, partition_by=_MONTH_PARTITION
    )


def copy_ux_tables(
    source_warehouse: Warehouse, target_warehouse: Warehouse
) -> dict[str, int]:
    """Copy the UX tables in full from the source warehouse and return the row count per table."""
    return run_concurrently(
        target_warehouse.spark,
        filter(source_warehouse.exists, ux.TABLES),
        lambda table: replace_ux_table(
            target_warehouse, table, source_warehouse.read(table)
        ),
    )
