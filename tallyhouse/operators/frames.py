"""Helpers for creating, combining and extending DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from config values, such as plan prices or filter names."""
    schema = StructType.fromDDL(ddl)
    columns = [pa.array(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("blank"))
        .select("blank.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str | bool, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a regular column's expression into every filter and join condition that
    references it, which would parse the same JSON repeatedly. A generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def global_window() -> WindowSpec:
    """Return an unpartitioned window for computing totals and shares over an aggregated report.

    Use only when the result size is independent of the input size: plans, statuses, months, top k.
    """
    return Window.partitionBy()
