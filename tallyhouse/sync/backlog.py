"""Process a backlog in consecutive runs, so a failure loses only the run in progress."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count_if, lit, when, xxhash64

from tallyhouse import filesystem
from tallyhouse.warehouse.store import Warehouse


def split_into_runs(
    backlog_df: DataFrame, order: str, max_runs: int = 3
) -> list[DataFrame]:
    """Split a backlog into at most `max_runs` consecutive ranges of the integer `order` column."""
    min_value, max_value = backlog_df.agg(F.min(order), F.max(order)).first()
    if min_value is None:
        return [backlog_df]
    range_size = (max_value - min_value) // max_runs + 1
    return [
        backlog_df.filter(
            col(order).between(start, min(start + range_size - 1, max_value))
        )
        for start in range(min_value, max_value + 1, range_size)
    ]


@contextmanager
def beyond_last_run(
    warehouse: Warehouse,
    table: str,
    landed: DataFrame,
    order: str,
    start_over: bool = False,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the rows not processed by the table's last run, and the number of rows skipped.

    `order` must be a unique integer column. A successful run checkpoints its maximum as a
    high-water mark, along with the row count and a checksum of its values. Rows up to that mark
    are skipped only if they still match the checkpoint, so an out-of-order arrival causes one run
    to reprocess all rows.
    """

    def build_checkpoint_expr(condition: Column) -> Column:
        checksum = bit_xor(when(condition, xxhash64(order)))
        return array(F.max(when(condition, col(order))), count_if(condition), checksum)

    spark = warehouse.spark
    checkpoint_path = f"{warehouse.root}/_runs/{table}.json"
    if start_over or not warehouse.exists(table):
        filesystem.write_text(spark, checkpoint_path, "")
    checkpoint = watermark, processed_count, _ = json.loads(
        filesystem.read_text(spark, checkpoint_path) or "[null, 0, 0]"
    )
    recomputed, next_checkpoint = landed.agg(
        build_checkpoint_expr(col(order) <= watermark), build_checkpoint_expr(lit(True))
    ).first()
    yield (
        (landed.filter(col(order) > watermark), processed_count)
        if recomputed == checkpoint
        else (landed, 0)
    )
    filesystem.write_text(spark, checkpoint_path, json.dumps(next_checkpoint))
