"""Base files of a keyed table: one row per key, bucketed by that key.

Changes are appended to a separate delta. Joining the two shuffles only the delta, to match the
base's buckets, and filters on the key benefit from bucket pruning.

Spark supports bucketing only through a catalog, so the base is temporarily registered as an
external table for each read or write. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct

from tallyhouse.warehouse.layouts import TableDefinition


def write_base(df: DataFrame, path: str, definition: TableDefinition) -> int:
    """Write one sorted file per bucket to a new folder and return the row count."""
    (key,), buckets, metrics = (
        definition.versioning.keys,
        definition.base_buckets,
        Observation(),
    )
    bucketed_df = df.to(definition.schema).repartition(buckets, key)
    writer = bucketed_df.observe(metrics, count("*").alias("rows")).write.bucketBy(
        buckets, key
    )
    with _temporary_catalog_table(df.sparkSession) as temp_table:
        writer.sortBy(key).saveAsTable(temp_table, "parquet", path=path)
    return metrics.get["rows"]


def read_base(spark: SparkSession, path: str, definition: TableDefinition) -> DataFrame:
    """Read the base files as a bucketed table."""
    (key,) = definition.versioning.keys
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as temp_table:
        spark.sql(f"""
            CREATE TABLE {temp_table} ({definition.schema.toDDL()}) USING parquet
            CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {definition.base_buckets} BUCKETS
            LOCATION '{escaped_path}'
        """)
        return spark.table(temp_table)


def merge_base_and_delta(
    base: DataFrame, delta: DataFrame, definition: TableDefinition
) -> DataFrame:
    """Return the latest version of each key. Both inputs must have one row per key."""
    (key,), version = definition.versioning.keys, struct(*definition.versioning.version)
    # If the delta had more partitions, Spark would shuffle the base to match it.
    delta = delta.repartition(definition.base_buckets, key)

    def select_versions(df: DataFrame) -> DataFrame:
        return df.select(col(key).alias("_key"), version.alias("_version"))

    same_key = col(key) == col("_key")
    other_version = col("_version")
    unchanged = base.join(
        select_versions(delta), same_key & (version < other_version), "left_anti"
    )
    upserts = delta.join(
        select_versions(base), same_key & (version <= other_version), "left_anti"
    )
    return unchanged.union(upserts)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"tallyhouse_base_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
