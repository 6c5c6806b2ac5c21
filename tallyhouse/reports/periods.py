"""Period-over-period comparison for any report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    try_divide,
    when,
)

from tallyhouse.operators.frames import union_with_label

# These metrics stay null when there is no data. All others are counts or sums and default to 0.
RATE_METRICS = ("avg_session_duration", "bounce_rate", "ctr", "position")


def compare_periods(
    report_fn: Callable[[date, date], DataFrame],
    dimensions: Sequence[str],
    metrics: Sequence[str],
    start: date,
    end: date,
) -> DataFrame:
    """Run a report for `start` to `end` inclusive, and for the preceding period of equal length.

    Returns one row per `metric` and combination of dimension values (`dim_1`, `dim_2`, ...) present
    in either period, with its `current_value`, `previous_value` and their `ratio`.
    """
    if start > end:
        raise ValueError(f"The period cannot start on {start} and end on {end}.")
    duration = end - start + timedelta(1)
    periods = {
        "current": report_fn(start, end),
        "previous": report_fn(start - duration, end - duration),
    }
    dim_columns = [
        col(name).cast("string").alias(f"dim_{n}")
        for n, name in enumerate(dimensions, 1)
    ]
    metric_map = create_map(
        *(part for name in metrics for part in (lit(name), col(name) * 1.0))
    )

    def get_period_value(period: str) -> Column:
        value = F.max(when(col("period") == period, col("value")))
        return coalesce(value, when(~col("metric").isin(*RATE_METRICS), 0.0))

    return (
        union_with_label(periods, "period")
        .select("*", explode(metric_map).alias("metric", "value"))
        .groupBy(*dim_columns, "metric")
        .agg(*[get_period_value(period).alias(f"{period}_value") for period in periods])
        .withColumn("ratio", try_divide("current_value", "previous_value"))
    )
