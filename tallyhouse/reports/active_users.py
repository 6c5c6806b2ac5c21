"""Active user metrics over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from tallyhouse.operators.frames import global_window
from tallyhouse.operators.ranking import descending_order

ROLLING_WINDOWS = (7, 30, 90)
# 2**14 registers take 8 KB per daily sketch and give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def count_weekly_active_users(logs: DataFrame) -> DataFrame:
    """Count distinct users per week (starting Monday), add the weekly mean and flag the peak."""
    week_start = trunc("date", "week").alias("week_start")
    rank = row_number().over(
        global_window().orderBy(*descending_order("users", "week_start"))
    )
    return (
        logs.groupBy(week_start)
        .agg(count_distinct("email").alias("users"))
        .withColumns(
            {"mean_users": avg("users").over(global_window()), "is_peak": rank == 1}
        )
    )


def estimate_rolling_active_users(
    logs: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Estimate distinct users over trailing N-day windows for every day in the log's date range.

    The log is scanned once to build one HyperLogLog sketch per day. Only those sketches are
    shuffled, and each window is the union of its daily sketches.
    """
    # Hash the email because HLL sketches ignore empty strings.
    user_hash = when(col("email").isNotNull(), xxhash64("email"))
    date_window = global_window().orderBy("date")
    fill_end_date = coalesce(date_sub(lead("date").over(date_window), 1), "date")
    daily_sketches = (
        logs.groupBy("date")
        .agg(hll_sketch_agg(user_hash, HLL_PRECISION_BITS).alias("sketch"))
        .withColumn("until", fill_end_date)
        .withColumn("day", explode(sequence("date", "until")))
        .select("day", when(col("day") == col("date"), col("sketch")).alias("sketch"))
    )
    day_window = global_window().orderBy("day")
    estimates = [
        struct(
            lit(days).alias("window_days"),
            hll_sketch_estimate(
                hll_union_agg("sketch").over(day_window.rowsBetween(1 - days, 0))
            ).alias("users"),
        )
        for days in windows
    ]
    return daily_sketches.withColumn("rows", array(*estimates)).select(
        "day", inline("rows")
    )
