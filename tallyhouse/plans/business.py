"""Account and subscription plans: revenue, churn, balances and forecasts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import forecasts
from tallyhouse.models.quality import evaluate_predictions
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.inputs import AS_OF, table, tables
from tallyhouse.reports import accounts, retention, revenue

log = logging.getLogger(__name__)

# The latest month start whose forecast horizon has fully elapsed by `AS_OF`.
FORECAST_CUTOFF = date(2025, 5, 1)


def recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recurring revenue, revenue at risk and all-time churn."""
    return revenue.recurring_revenue(table(spark, data_dir, "subscriptions"))


def monthly_churn(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the churn rate per month and its mean."""
    return revenue.monthly_churn(table(spark, data_dir, "subscriptions"), as_of)


def monthly_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and churned subscriptions per month and plan."""
    return revenue.monthly_net_change(table(spark, data_dir, "subscriptions"))


def subscription_lifetimes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute lifetime, lifetime value and tenure per plan."""
    return revenue.compute_lifetimes(table(spark, data_dir, "subscriptions"), as_of)


def churn_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to churn per plan."""
    return revenue.churn_timing(table(spark, data_dir, "subscriptions"))


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the subscription survival curve for each plan."""
    return retention.estimate_survival(table(spark, data_dir, "subscriptions"), as_of)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly signup cohort."""
    return retention.compute_cohort_retention(
        *tables(spark, data_dir, "users", "activity_logs")
    )


def stale_price_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often churned and retained subscribers saw stale prices."""
    table_names = ("subscriptions", "modal_opens", "domain_history")
    return retention.stale_price_churn(*tables(spark, data_dir, *table_names))


def unit_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units spent per user and action, and each user's implied starting balance."""
    return accounts.compute_unit_spend(
        *tables(spark, data_dir, "users", "unit_payments")
    )


def low_balance_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with fewer than 100 units left, along with their subscriptions."""
    return accounts.find_low_balance_users(
        *tables(spark, data_dir, "users", "subscriptions")
    )


def paid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails of all users who have made any payment."""
    table_names = ("payments", "purchase_orders", "subscriptions", "users")
    return accounts.find_paid_users(*tables(spark, data_dir, *table_names))


def churn_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Predict each active subscription's risk of churning within 45 days."""
    inputs = tables(spark, data_dir, "activity_logs", "subscriptions")
    return _select_evaluation_rows(
        forecasts.churn_risk(*inputs, cutoff), "risk", "churned"
    )


def upgrade_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Predict each non-subscriber's probability of subscribing within 45 days."""
    inputs = tables(spark, data_dir, "activity_logs", "subscriptions")
    return _select_evaluation_rows(
        forecasts.upgrade_propensity(*inputs, cutoff), "propensity", "upgraded"
    )


def forecast_quality(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Evaluate the churn and upgrade forecasts against outcomes after the cutoff."""
    inputs = tables(spark, data_dir, "activity_logs", "subscriptions")
    predict_churn = forecasts.churn_risk
    predict_upgrade = forecasts.upgrade_propensity
    metrics = {
        "churn": evaluate_predictions(
            predict_churn(*inputs, cutoff), "risk", "churned"
        ),
        "upgrade": evaluate_predictions(
            predict_upgrade(*inputs, cutoff), "propensity", "upgraded"
        ),
    }
    return union_with_label(metrics, "forecast")


def _select_evaluation_rows(
    predictions: DataFrame, chance: str, label_col: str
) -> DataFrame:
    metrics = evaluate_predictions(predictions, chance, label_col).first()
    log.info("Quality of %s on later outcomes: %s", chance, metrics.asDict())
    return predictions
