"""Tests for fulfilment task wait times and daily flow, using synthetic tasks and hand-computed results."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from tallyhouse.operators.sequences import exact_percentiles
from tallyhouse.plans import orders
from tallyhouse.reports import workflow
from tallyhouse.sync.task_history import SPELLS
from tests.support import make_df, sort_rows, rows, count_shuffled_rows, utc

START_TIME = utc("2025-06-01")


def make_status_intervals(spark, *intervals):
    """Build a status interval DataFrame from (status, entry hour, exit hour, next status) tuples."""

    def make_row(index, status, entry_hour, exit_hour=None, next_status=None):
        timestamps = [
            None if hour is None else START_TIME + timedelta(hours=hour)
            for hour in (entry_hour, exit_hour)
        ]
        return (
            f"t{index}",
            status,
            *timestamps,
            next_status,
            None if exit_hour is None else exit_hour - entry_hour,
        )

    schema = """task_id string, status string, entered_at timestamp, left_at timestamp,
        next_status string, hours double"""
    return make_df(
        spark,
        schema,
        (make_row(index, *interval) for index, interval in enumerate(intervals)),
    )


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    percentiles = {"least": 0, "p7": 7, "p50": 50, "p90": 90, "most": 100}
    groups = {
        "spread": [rng.gauss(0, 1e3) for _ in range(3000)],
        "tied": [float(rng.randrange(3)) for _ in range(500)],
        "hundred": [float(n) for n in range(100)],
        None: [4.0],
    }
    input_rows = [(key, value) for key in groups for value in groups[key]] + [
        ("no values", None)
    ]
    values_df = make_df(spark, "key string, value double", input_rows)

    def nearest_rank(values, percentile):
        return sorted(values)[
            max(math.ceil(Fraction(percentile, 100) * len(values)), 1) - 1
        ]

    assert rows(
        exact_percentiles(values_df, ["key"], "value", percentiles)
    ) == sort_rows(
        (
            key,
            *(
                nearest_rank(groups[key], percentile)
                for percentile in percentiles.values()
            ),
        )
        for key in groups
    )


def test_status_waits_use_only_closed_intervals_and_break_ties_by_name(spark):
    intervals = [
        ("open", 0, 1, "review"),
        ("open", 0, 2, "done"),
        ("open", 0, 9, None),
        ("open", 0),
    ]
    intervals += [
        (None, 0, 4, None),
        (None, 0, 4, None),
        (None, 0, 1, "done"),
        ("done", 5),
    ]
    assert rows(
        workflow.compute_status_waits(make_status_intervals(spark, *intervals))
    ) == [
        ("done", 1, 1, None, None, None, None, None, None),
        ("open", 4, 1, 4, "done", 1 / 3, 2, 9, 9),
        (None, 3, 0, 3, None, 2 / 3, 4, 4, 4),
    ]


def test_daily_flow_includes_prior_backlog_and_excludes_later_transitions(spark):
    intervals = [
        ("open", -9000),
        ("open", -30, 24),
        ("open", 25, 26),
        ("open", -50, -1),
    ]
    intervals += [("review", 24, 72), ("done", 72)]
    assert rows(
        workflow.compute_daily_flow(
            make_status_intervals(spark, *intervals), date(2025, 6, 3), days=3
        )
    ) == [
        (date(2025, 6, 1), "open", 0, 0, 2),
        (date(2025, 6, 2), "open", 1, 2, 1),
        (date(2025, 6, 2), "review", 1, 0, 1),
        (date(2025, 6, 3), "open", 0, 0, 1),
        (date(2025, 6, 3), "review", 0, 0, 1),
    ]


def test_daily_flow_rejects_zero_days(spark):
    with pytest.raises(ValueError, match="at least one day"):
        workflow.compute_daily_flow(
            make_status_intervals(spark), date(2025, 6, 3), days=0
        )


def test_daily_flow_aggregates_skewed_status_by_day_before_shuffle(spark, warehouse):
    warehouse.replace(
        SPELLS,
        make_status_intervals(spark, *(("done", -hour) for hour in range(20_000))),
    )
    flow_df = orders.task_daily_flow(spark, warehouse.root, date(2025, 6, 1), days=2)
    assert rows(flow_df, "arrivals", "waiting") == [(1, 20_000), (24, 19_999)]
    assert count_shuffled_rows(flow_df) < 100
