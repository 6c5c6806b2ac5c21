"""Top-N and ranking operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    sort_array,
    struct,
)

from tallyhouse.functions.rules import lookup
from tallyhouse.operators.frames import global_window


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order of `measure` descending, then `tie_breakers` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def top(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    """Return the top `limit` rows, or all rows if it is None. Each task keeps only its top rows."""
    return df if limit is None else df.orderBy(*order).limit(limit)


def top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank` column."""
    rank = F.row_number().over(global_window().orderBy(*order))
    return top(df, order, limit).withColumn("rank", rank)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group with a 1-based `rank` column.

    Spark applies the limit before the shuffle, so a hot key shuffles only `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n_per_report(
    df: DataFrame, order: Sequence[Column], limits: Mapping[str, int]
) -> DataFrame:
    """Return the top rows per `report` in a union of reports, using each report's own limit."""
    ranked = top_n_per_group(df, ["report"], order, max(limits.values()))
    return ranked.filter(col("rank") <= lookup(col("report"), limits)).drop("rank")


def collect_in_rank_order(value: Column | str) -> Column:
    """Collect the values of a group bounded by `top_n_per_group` into an array in `rank` order."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group; a hot key shuffles only one row per task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def rank_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct value of `count_col` with its descending `rank`; ties share a rank.

    Each row also has `grand_total`, the sum of all counts, and `entrants`, the row count of `df`.
    Counts that sum to n have at most sqrt(2n) distinct values (1.4 million for a trillion
    rows), so the result is small enough to sort in one task and to broadcast.
    """
    rank_window = global_window().orderBy(desc(count_col))
    tie_count = col("_tied")
    return (
        df.groupBy(count_col)
        .agg(count("*").alias("_tied"))
        .select(
            count_col,
            (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("rank"),
            F.sum(tie_count * col(count_col))
            .over(global_window())
            .alias("grand_total"),
            F.sum(tie_count).over(global_window()).alias("entrants"),
        )
    )
