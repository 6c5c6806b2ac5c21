"""Export a warehouse table or the result of a query. An existing path is never overwritten."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sources import files
from tallyhouse.warehouse.store import Warehouse

_TEXT_WRITERS = {"csv": files.write_csv, "json": files.write_json}
FORMATS = ("parquet", *_TEXT_WRITERS)


def export(
    warehouse: Warehouse,
    table_or_query: str,
    path: str,
    file_format: str = "parquet",
    args: Mapping[str, Any] | None = None,
) -> bool:
    """Export a named table or a SQL query result, and return whether any files were written.

    An empty result is written for Parquet, which preserves the schema, but not for CSV or JSON.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}."
        )
    if filesystem.exists(spark := warehouse.spark, path):
        raise ValueError(f"{path} already exists.")
    df = _resolve_table_or_query(warehouse, table_or_query.strip(), args)
    if file_format == "parquet":
        df.write.parquet(path)
        return True
    # Run the query once into a sibling staging folder, and move the output only if it has rows.
    metrics = Observation()
    parent = posixpath.dirname(path.rstrip("/")) or "."
    with filesystem.TemporaryFolder(spark, parent, "export") as staging_path:
        observed_df = df.observe(metrics, count("*").alias("rows"))
        _TEXT_WRITERS[file_format](observed_df, f"{staging_path}/rows")
        if metrics.get["rows"]:
            filesystem.rename(spark, f"{staging_path}/rows", path)
    return metrics.get["rows"] > 0


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an export. A missing path, as when there were no rows, yields an empty DataFrame."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    if file_format == "csv":
        return files.read_csv(spark, path, schema)
    return spark.read.schema(schema).format(file_format).load(path)


def _resolve_table_or_query(
    warehouse: Warehouse, source: str, args: Mapping[str, Any] | None
) -> DataFrame:
    return (
        warehouse.read(source) if source.isidentifier() else warehouse.sql(source, args)
    )
