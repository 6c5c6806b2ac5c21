"""Predict churn and upgrades within a horizon after a cutoff date.

Both models train on earlier cutoffs whose horizons end by the scoring cutoff, so neither features
nor labels leak future data. The actual outcome is returned for evaluation only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    lit,
)

from tallyhouse.models.usage_features import (
    FEATURE_COLUMNS,
    expand_by_cutoff,
    exponential_decay,
    build_usage_features,
)
from tallyhouse.reports.revenue import churned_at
from tallyhouse.scratch import materialize

HORIZON_DAYS = 45
TRAINING_CUTOFFS, DAYS_BETWEEN_CUTOFFS = 3, 15
REGULARIZATION = 0.1


def churn_risk(
    logs: DataFrame, subscriptions: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the predicted `risk` and `churned` label of each subscription active at the cutoff."""
    cutoffs = _get_cutoff_dates(cutoff, horizon)
    active_subscriptions = (
        expand_by_cutoff(subscriptions.withColumn("event_at", churned_at()), cutoffs)
        .filter((col("start_date") < col("cutoff")) & _is_at_risk())
        .select(
            col("id").alias("subscription_doc_id"),
            "user_id",
            "cutoff",
            exponential_decay(datediff("cutoff", "start_date"), half_life=30).alias(
                "youth"
            ),
            _event_within_horizon(horizon).alias("outcome"),
        )
    )
    examples = active_subscriptions.join(
        build_usage_features(logs, cutoffs), ["user_id", "cutoff"], "left"
    )
    scored = _fit_and_score(
        examples.fillna(0, FEATURE_COLUMNS), [*FEATURE_COLUMNS, "youth"], cutoff
    )
    return scored.select(
        "subscription_doc_id",
        "user_id",
        col("chance").alias("risk"),
        col("outcome").alias("churned"),
    )


def upgrade_propensity(
    logs: DataFrame, subscriptions: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return the `propensity` and `upgraded` label of users who had not subscribed by the cutoff."""
    upgrades = subscriptions.groupBy("user_id").agg(
        F.min("start_date").alias("event_at")
    )
    examples = (
        build_usage_features(logs, _get_cutoff_dates(cutoff, horizon))
        .join(upgrades, "user_id", "left")
        .filter(_is_at_risk())
        .withColumn("outcome", _event_within_horizon(horizon))
    )
    return _fit_and_score(examples, FEATURE_COLUMNS, cutoff).select(
        "user_id", col("chance").alias("propensity"), col("outcome").alias("upgraded")
    )


def _get_cutoff_dates(cutoff: date, horizon: int) -> list[date]:
    training_offsets = (
        horizon + i * DAYS_BETWEEN_CUTOFFS for i in range(TRAINING_CUTOFFS)
    )
    return [cutoff, *(cutoff - timedelta(days) for days in training_offsets)]


def _is_at_risk() -> Column:
    return col("event_at").isNull() | (col("event_at") >= col("cutoff"))


def _event_within_horizon(horizon: int) -> Column:
    return coalesce(col("event_at") < date_add("cutoff", horizon), lit(False))


def _fit_and_score(
    examples: DataFrame, feature_cols: Sequence[str], cutoff: date
) -> DataFrame:
    """Fit a logistic regression on earlier cutoffs and score the rows at `cutoff` as `chance`."""
    examples = materialize(examples, "examples")
    is_current = col("cutoff") == lit(cutoff)
    training_df = examples.filter(~is_current).withColumn(
        "label", col("outcome").cast("double")
    )
    scoring_df = examples.filter(is_current)

    num_rows, num_positives = training_df.agg(count("*"), count_if("outcome")).first()
    if num_positives in (0, num_rows):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "chance", lit((num_positives + 1) / (num_rows + 2))
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        assembler.transform(training_df)
    )

    # Score with a column expression to stay in codegen. `transform` would also send the model's
    # session to the tasks, which Spark 4.1 cannot serialize once it has observed any metrics.
    weights = zip(feature_cols, model.coefficients.toArray())
    log_odds = model.intercept + sum(col(name) * weight for name, weight in weights)
    return scoring_df.withColumn("chance", 1 / (1 + exp(-log_odds)))
