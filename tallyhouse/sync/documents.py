"""Fully refresh the typed tables parsed from the document collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from tallyhouse.concurrency import run_concurrently
from tallyhouse.sources.documents import COLLECTIONS, parse_collection
from tallyhouse.warehouse.store import Warehouse


class DuplicateIdError(ValueError):
    """Raised when a collection contains a duplicate id, indicating an unreliable extract."""


def sync_documents(
    warehouse: Warehouse,
    documents_df: DataFrame,
    tables: Iterable[str] = tuple(COLLECTIONS),
    with_defaults: bool = False,
) -> dict[str, int]:
    """Overwrite each table and return the row count per table.

    An empty collection leaves its table unchanged, since it may indicate a failed extract.
    A duplicate id raises `DuplicateIdError` before any table is written.
    """
    tables = list(tables)
    _require_unique_ids(documents_df, [COLLECTIONS[table].name for table in tables])

    def overwrite_table(table: str) -> int:
        df = parse_collection(documents_df, COLLECTIONS[table], with_defaults)
        df = df.withColumn("synced_at", current_timestamp())
        return warehouse.replace(table, df, keep_if_empty=True)

    return run_concurrently(warehouse.spark, tables, overwrite_table)


def _require_unique_ids(documents_df: DataFrame, collections: list[str]) -> None:
    duplicate = (
        documents_df.filter(col("collection").isin(collections))
        .groupBy("collection", "doc_id")
        .count()
        .filter(col("count") > 1)
        .orderBy("collection", "doc_id")
        .first()
    )
    if duplicate:
        raise DuplicateIdError(
            f"Collection {duplicate.collection} repeats id {duplicate.doc_id!r}."
        )
