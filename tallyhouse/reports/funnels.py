"""Distribution of items across workflow statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.numbers import rounded_percentage
from tallyhouse.operators.frames import global_window


def compute_status_shares(items: DataFrame, count_col: str) -> DataFrame:
    """Count items per `status`, with each status's percentage of the total in `pct`."""
    total_count = F.sum(count_col).over(global_window())
    return (
        items.groupBy("status")
        .agg(count("*").alias(count_col))
        .withColumn("pct", rounded_percentage(col(count_col), total_count))
    )
