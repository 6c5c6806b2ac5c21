"""DataFrame helpers for document keys, intermediate tables and joining results to the input."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, sequence, when, xxhash64

from tallyhouse.operators.ranking import first_per_group
from tallyhouse.scratch import materialized
from tallyhouse.session import configure_session

# Ids may be null or duplicated, so the document key combines the id with a hash of the text.
KEY = ["doc_id", "text_key"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame, str], DataFrame]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text, replacing null texts with empty strings."""
    return docs.select(*_key_columns(), coalesce("text", lit("")).alias("text"))


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Keep one row per document key, with its original columns in the `row` struct."""
    return first_per_group(
        docs.select(*_key_columns(), F.struct("*").alias("row")), KEY, KEY
    )


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_struct: Callable[[Column], Column],
    are_few: bool = False,
) -> DataFrame:
    """Add result columns by left-joining `results`, which has at most one row per document key.

    `build_struct` maps the joined row (a struct, or null if unmatched) to a struct of new columns.
    Results grow with the corpus, so set `are_few` only after counting them. It broadcasts them to
    avoid shuffling the texts; otherwise a shuffle hash join is used to avoid sorting the texts.
    """
    keyed = docs.withColumn(text_key := unused_column_name(docs), xxhash64("text"))
    result = col(struct_name := unused_column_name(keyed))
    join_condition = col("doc_id").eqNullSafe(result["doc_id"]) & (
        col(text_key) == result["text_key"]
    )
    packed = results.select(F.struct("*").alias(struct_name))
    packed = packed.hint("broadcast" if are_few else "shuffle_hash")
    return with_struct_fields(
        keyed.join(packed, join_condition, "left"), build_struct(result)
    ).drop(text_key, struct_name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same name."""
    packed = df.withColumn(struct_name := unused_column_name(df), struct)
    fields = packed.schema[struct_name].dataType.names
    return packed.withColumns(
        {field: col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_work{n}") not in existing
    )


def window_starts(values: Column, size: Column | int) -> Column:
    """Return the zero-based start index of each sliding window of `size` array elements."""
    last_start = F.size(values) - size
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows to a fixed count that AQE will not coalesce."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame for the duration of the `with` block.

    Tables are written to the shared checkpoint directory. A materialized table no longer needs its
    upstream shuffle files, so those are cleaned up immediately.
    """
    previous_setting = configure_session(spark).conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    with ExitStack() as stack:
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, previous_setting)
        yield lambda df, label: stack.enter_context(materialized(df, label))
