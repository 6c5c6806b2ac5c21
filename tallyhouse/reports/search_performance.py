"""Web search performance reports: clicks, impressions, click-through rate and position."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, try_divide, when

from tallyhouse.functions.numbers import nan_to_null, total
from tallyhouse.functions.rules import all_of
from tallyhouse.operators.ranking import descending_order, top, top_n_per_report

METRICS = ("clicks", "impressions", "ctr", "position")
# Row limit per dimension in the overview.
TOP_LIMITS = {"query": 25, "page": 25, "country": 15, "device": 25}


def contains(dimension: str, text: str) -> Column:
    """Build a case-insensitive substring filter on a dimension."""
    return lower(dimension).contains(lower(lit(text)))


def build_search_report(
    impressions: DataFrame,
    dimensions: Sequence[str],
    start: date,
    end: date,
    filters: Iterable[Column] = (),
    limit: int | None = None,
    keep_withheld: bool = False,
) -> DataFrame:
    """Aggregate `METRICS` by any of `date`, `query`, `page`, `country` and `device`.

    Rows with a withheld (null) dimension are dropped, or grouped under null if `keep_withheld`.
    Position is averaged, weighted by impressions. `limit` keeps the top rows by clicks.
    """
    position = nan_to_null(col("position"))
    impression_count = col("impressions")
    not_null_filters = (
        [] if keep_withheld else [col(name).isNotNull() for name in dimensions]
    )
    report = (
        impressions.withColumnRenamed("data_date", "date")
        .filter(all_of([col("date").between(start, end), *not_null_filters, *filters]))
        .groupBy(*dimensions)
        .agg(
            total("clicks").alias("clicks"),
            total(impression_count).alias("impressions"),
            try_divide(total("clicks"), total(impression_count)).alias("ctr"),
            try_divide(
                F.sum(position * impression_count),
                F.sum(when(position.isNotNull(), impression_count)),
            ).alias("position"),
        )
    )
    return top(report, descending_order("clicks", *dimensions), limit)


def compute_overview(
    impressions: DataFrame, start: date, end: date, query_text: str
) -> DataFrame:
    """Report daily totals, top values per dimension, and top queries containing `query_text`.

    The dimensions are unpivoted so that all six reports share a single scan of the impressions.
    """
    report_dimensions = {
        "date": col("data_date").cast("string"),
        **{name: col(name) for name in TOP_LIMITS},
        "query_contains": when(contains("query", query_text), col("query")),
    }
    limits = {
        "date": (end - start).days + 1,
        **TOP_LIMITS,
        "query_contains": TOP_LIMITS["query"],
    }
    unpivoted = impressions.unpivot(
        ["data_date", "clicks", "impressions", "position"],
        [column.alias(report) for report, column in report_dimensions.items()],
        "report",
        "dimension",
    )
    totals = build_search_report(unpivoted, ["report", "dimension"], start, end)
    return top_n_per_report(totals, descending_order("clicks", "dimension"), limits)
