"""Time-in-status and daily flow reports for fulfilment tasks.

Each input row is an interval that a task spent in one status. It has `status` and `entered_at`
and, once closed, `left_at`, `hours` and `next_status`. A null status is treated as its own group.
The data is skewed because most tasks end in the same status, so each report aggregates before
sorting within a status.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.sequences import exact_percentiles

WAIT_PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99}


def compute_status_waits(intervals: DataFrame) -> DataFrame:
    """Return interval counts, closed interval durations and the most common next status per status.

    Ties for the next status are broken by name, with nulls last. A status with no closed intervals
    has only its counts populated.
    """
    finished = col("finished")
    next_status = col("next_status")
    transitions = intervals.groupBy("status", "next_status").agg(
        count("*").alias("spells"),
        count("left_at").alias("finished"),
        F.sum("hours").alias("hours"),
    )
    sort_key = struct(-finished, next_status.isNull(), next_status, finished)
    top_transition = F.min(when(finished > 0, sort_key))
    totals = transitions.groupBy("status").agg(
        F.sum("spells").alias("spells"),
        F.sum(col("spells") - finished).alias("open_spells"),
        try_divide(F.sum("hours"), F.sum(finished)).alias("mean_hours"),
        top_transition["next_status"].alias("usual_next_status"),
        try_divide(top_transition["finished"], F.sum(finished)).alias(
            "usual_next_share"
        ),
    )
    percentiles = exact_percentiles(intervals, ["status"], "hours", WAIT_PERCENTILES)
    return join_null_safe(totals, percentiles, ["status"], "left")


def compute_daily_flow(intervals: DataFrame, as_of: date, days: int) -> DataFrame:
    """Count `arrivals`, `departures` and tasks `waiting` at end of day, per status and day.

    The report covers the `days` days ending on `as_of`, and lists a status from the day it is first
    used. Earlier events are aggregated into one opening balance row, so each status has at most
    `days` + 1 rows to sort.
    """
    if days < 1:
        raise ValueError(f"A flow report needs at least one day, not {days}.")
    opening_day = lit(as_of - timedelta(days))
    day = col("day")

    def build_event(time_col: str, is_arrival: bool) -> Column:
        return struct(
            to_date(time_col).alias("day"), lit(is_arrival).alias("is_arrival")
        )

    daily_counts = (
        intervals.select(
            "status",
            inline(
                array(build_event("entered_at", True), build_event("left_at", False))
            ),
        )
        .filter(day <= as_of)
        .groupBy("status", greatest(day, opening_day).alias("day"))
        .agg(
            count_if("is_arrival").alias("arrivals"),
            count_if(~col("is_arrival")).alias("departures"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "waiting": F.sum(col("arrivals") - col("departures")).over(status_window),
            "holds_until": coalesce(
                date_sub(lead(day).over(status_window), 1), lit(as_of)
            ),
        }
    )
    zero_filled_counts = (
        when(col("date") == day, col(name)).otherwise(0).alias(name)
        for name in ("arrivals", "departures")
    )
    return (
        running_totals.withColumn("date", explode(sequence(day, "holds_until")))
        .filter(col("date") > opening_day)
        .select("date", "status", *zero_filled_counts, "waiting")
    )
