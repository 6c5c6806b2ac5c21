"""Evaluate predicted probabilities against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log, try_divide

from tallyhouse.functions.numbers import total
from tallyhouse.operators.sequences import with_group_position
from tallyhouse.scratch import materialize


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with `cases`, `positives`, the exact ROC AUC and the Brier score.

    Distinct probabilities are ranked in buckets that each span about 0.1% of their odds.
    """
    error = col(probability_col) - col(label_col).cast("double")
    positives, negatives = col("yes"), col("no")
    score_counts = predictions.groupBy(probability_col).agg(
        count_if(label_col).alias("yes"),
        count_if(~col(label_col)).alias("no"),
        F.sum(error * error).alias("squared_error"),
    )
    score_counts = materialize(score_counts, "scores")
    log_odds = log(col(probability_col) + 1e-30) - log(1 - col(probability_col) + 1e-30)
    negatives_below = col("position") - negatives / 2
    return with_group_position(
        score_counts, [], [probability_col], floor(log_odds * 1000), weight=negatives
    ).agg(
        total(positives + negatives).alias("cases"),
        total(positives).alias("positives"),
        try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives * 1.0) * F.sum(negatives),
        ).alias("auc"),
        try_divide(F.sum("squared_error"), F.sum(positives + negatives)).alias(
            "brier_score"
        ),
    )
