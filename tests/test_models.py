"""Test forecasts for accuracy on held-out outcomes and for leakage of future data."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models import forecasts
from tallyhouse.models.quality import evaluate_predictions
from tallyhouse.plans import business
from tallyhouse.plans.cross_checks import load_cross_check_sql
from tallyhouse.plans.inputs import tables
from tallyhouse.reports.revenue import churned_at
from tests.support import assert_matches_sql, column, make_df, rows, sample_dir

CUTOFF = business.FORECAST_CUTOFF


def test_forecasts_meet_auc_thresholds_on_held_out_outcomes(spark):
    auc = dict(
        rows(business.forecast_quality(spark, sample_dir("sf0.1")), "forecast", "auc")
    )
    assert auc["churn"] >= 0.6 and auc["upgrade"] >= 0.68


def check_churn_cases(spark, folder):
    scored_df = business.churn_risk_model(spark, folder)
    expected_sql = f"""
        SELECT id AS subscription_doc_id, user_id,
               coalesce(churned_at < DATE '2025-06-15', false) AS churned
        FROM ({load_cross_check_sql("subscriptions")})
        WHERE started_at < DATE '2025-05-01' AND coalesce(churned_at >= DATE '2025-05-01', true)"""
    assert_matches_sql(scored_df.drop("risk"), folder, expected_sql)
    assert all(0 < risk < 1 for risk in column(scored_df, "risk"))


def test_churn_model_scores_every_active_subscription(spark, on_every_input):
    on_every_input(partial(check_churn_cases, spark))


def check_upgrade_cases(spark, folder):
    scored_df = business.upgrade_propensity_model(spark, folder)
    expected_sql = f"""
        SELECT user_id, coalesce(min(started_at) < DATE '2025-06-15', false) AS upgraded
        FROM activity_logs LEFT JOIN ({load_cross_check_sql("subscriptions")}) USING (user_id)
        WHERE user_id IS NOT NULL AND timestamp < TIMESTAMPTZ '2025-05-01 00:00:00+00'
        GROUP BY user_id
        HAVING coalesce(min(started_at) >= DATE '2025-05-01', true)"""
    assert_matches_sql(scored_df.drop("propensity"), folder, expected_sql)
    assert all(0 < propensity < 1 for propensity in column(scored_df, "propensity"))


def test_upgrade_model_scores_every_active_non_subscriber(spark, on_every_input):
    on_every_input(partial(check_upgrade_cases, spark))


@pytest.mark.parametrize(
    "forecast", [forecasts.churn_risk, forecasts.upgrade_propensity]
)
def test_scores_do_not_depend_on_data_after_cutoff(spark, forecast):
    logs_df, subscriptions_df = tables(
        spark, sample_dir("sf0.01"), "activity_logs", "subscriptions"
    )
    known_churn = when(churned_at() < CUTOFF, churned_at())
    snapshot_df = subscriptions_df.filter(col("start_date") < CUTOFF).select(
        "id",
        "user_id",
        "start_date",
        known_churn.alias("ended_at"),
        known_churn.alias("canceled_at"),
        when(known_churn.isNull(), "active").alias("stripe_status"),
    )

    def compute_scores(*inputs):
        return {row[0]: row[-2] for row in rows(forecast(*inputs, CUTOFF))}

    point_in_time_scores = compute_scores(
        logs_df.filter(col("timestamp") < CUTOFF), snapshot_df
    )
    assert compute_scores(logs_df, subscriptions_df) == pytest.approx(
        point_in_time_scores, abs=1e-9
    )


def test_auc_gives_half_credit_for_tied_scores(spark):
    predictions = [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    metrics_df = evaluate_predictions(
        make_df(spark, "p double, y boolean", predictions), "p", "y"
    )
    assert rows(metrics_df) == [(4, 2, 0.875, pytest.approx(0.13))]


def test_auc_distinguishes_very_small_probabilities(spark):
    predictions = [
        (0.0, False),
        (1e-9, False),
        (1.0001e-9, True),
        (2e-9, False),
        (1.0, True),
    ]
    metrics_df = evaluate_predictions(
        make_df(spark, "p double, y boolean", predictions), "p", "y"
    )
    assert rows(metrics_df, "auc") == [(pytest.approx(5 / 6),)]
