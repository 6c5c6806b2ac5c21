"""Load files or DataFrames into warehouse tables. Every load returns its row count."""

from __future__ import annotations

from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.warehouse.store import Warehouse

if TYPE_CHECKING:
    import pandas as pd


class TableExistsError(ValueError):
    """Raised when the target table already exists and `replace` is False."""


def load_frame(
    warehouse: Warehouse, table: str, df: DataFrame | pd.DataFrame, replace: bool = True
) -> int:
    """Load a Spark or pandas DataFrame. Raise if the table exists and `replace` is False."""
    if not replace and warehouse.exists(table):
        raise TableExistsError(f"Table {table!r} already exists.")
    if not isinstance(df, DataFrame):
        df = warehouse.spark.createDataFrame(df)
    if not df.columns:
        raise ValueError(
            f"The input for {table!r} has no rows to infer columns from; give a schema."
        )
    return warehouse.replace(table, df)


def load_parquet(
    warehouse: Warehouse, table: str, path: str, replace: bool = True
) -> int:
    """Load Parquet files into a table."""
    return load_frame(warehouse, table, warehouse.spark.read.parquet(path), replace)


def load_csv(
    warehouse: Warehouse,
    table: str,
    path: str,
    replace: bool = True,
    schema: StructType | str | None = None,
    **options: Any,
) -> int:
    """Load CSV files with a header row, passing `options` to Spark's CSV reader."""
    df = files.read_csv(warehouse.spark, path, schema, **options)
    return load_frame(warehouse, table, df, replace)


def load_json(
    warehouse: Warehouse,
    table: str,
    path: str,
    replace: bool = True,
    schema: StructType | str | None = None,
) -> int:
    """Load JSON Lines files, or files that each contain a single JSON array."""
    return load_frame(
        warehouse, table, files.read_json(warehouse.spark, path, schema), replace
    )
