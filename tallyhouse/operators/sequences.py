"""Skew-tolerant window functions for groups that may be too large for one task.

Each operator takes a `segment`: a column that is non-decreasing in the sort order, such as the
date of a timestamp. Rows are sorted only within their segment. A second, small window then links
each group's segments using one or two rows per segment. The result matches a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    signum,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import join_null_safe


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous_<column>`, the value in the group's previous row. Requires a total order."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": lag(name).over(window) for name in columns}

    segment_window = Window.partitionBy(*keys, "_segment").orderBy(*order)
    flagged = df.withColumn("_segment", segment).withColumns(
        {
            **build_lag_columns(segment_window),
            "_opens": lag(lit(False), default=True).over(segment_window),
            "_closes": lead(lit(False), default=True).over(segment_window),
        }
    )
    first_rows = (
        flagged.filter(col("_opens") | col("_closes"))
        .withColumns(build_lag_columns(Window.partitionBy(*keys).orderBy(*order)))
        .filter("_opens")
    )
    remaining_rows = flagged.filter(~col("_opens"))
    return remaining_rows.unionByName(first_rows).drop("_segment", "_opens", "_closes")


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add the 1-based `position` within the group and the `group_size`.

    A weighted row counts as `weight` rows and gets the position of the last of them.
    """
    weight = lit(1) if weight is None else weight
    segmented = df.withColumn("_segment", segment)
    group_window = Window.partitionBy(*keys)
    segment_size = col("_size")
    offsets = (
        segmented.groupBy(*keys, "_segment")
        .agg(F.sum(weight).alias("_size"))
        .select(
            *keys,
            "_segment",
            (
                F.sum(segment_size).over(group_window.orderBy("_segment"))
                - segment_size
            ).alias("_offset"),
            F.sum(segment_size).over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_segment")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_null_safe(segmented, offsets, [*keys, "_segment"])
        .withColumn("position", col("_offset") + F.sum(weight).over(running_window))
        .drop("_segment", "_offset")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sum or maximum per group. Requires a total order."""
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    segmented = df.withColumn("_segment", segment)
    segment_keys = [*keys, "_segment"]
    preceding_window = Window.partitionBy(*keys).orderBy("_segment")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = struct(
        *(
            func(name).over(preceding_window).alias(name)
            for name, func in agg_funcs.items()
        )
    )
    totals = segmented.groupBy(segment_keys).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )

    segment_window = Window.partitionBy(segment_keys).orderBy(*order)
    carry_over = col("_carried")
    running_cols = {
        name: zeroifnull(carry_over[name]) + F.sum(name).over(segment_window)
        for name in sums
    }
    running_cols |= {
        name: greatest(carry_over[name], F.max(name).over(segment_window))
        for name in maxima
    }
    joined = join_null_safe(
        segmented,
        totals.select(*segment_keys, preceding_totals.alias("_carried")),
        segment_keys,
    )
    return joined.withColumns(running_cols).drop("_segment", "_carried")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median of finite values; groups with only nulls are omitted.

    The built-in `median` holds all distinct values of a group in one task's memory. Here they
    are split into segments that each span about 0.1% of their magnitude.
    """
    positions = _compute_value_positions(df, keys, value_col)
    last_position = col("position")
    group_size = col("group_size")
    is_middle_value = (last_position * 2 >= group_size) & (
        (last_position - col("count")) * 2 <= group_size
    )
    return (
        positions.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's exact percentiles using the nearest-rank method.

    `percents` maps output columns to percentages. Segmenting and nulls work as in `exact_median`.
    """
    scaled_position = col("position") * 100
    group_size = col("group_size")
    percentiles = (
        F.min(when(scaled_position >= group_size * percent, col(value_col))).alias(name)
        for name, percent in percents.items()
    )
    return (
        _compute_value_positions(df, keys, value_col).groupBy(*keys).agg(*percentiles)
    )


def _compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value with its `count`, its last `position` and the `group_size`."""
    value = col(value_col)
    value_counts = df.filter(value.isNotNull()).groupBy(*keys, value_col).count()
    segment = floor(signum(value) * log1p(F.abs(value)) * 1000)
    return with_group_position(
        value_counts, keys, [value_col], segment, weight=col("count")
    )
