"""Numeric expressions for ratios, sums and bucketing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit, try_divide, when

from tallyhouse.functions.rules import first_match


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator * 100.0, denominator)


def scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `scale * numerator / denominator` for two counts, rounded half up to an integer.

    Integer arithmetic avoids floating-point rounding errors on exact ties.
    """
    return call_function(
        "div",
        numerator * (2 * scale) + denominator,
        when(denominator != 0, denominator * 2),
    )


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a percentage with one decimal, or null if `denominator` is 0."""
    return scaled_ratio(numerator, denominator, 1000) / 10


def upper_edge(value: Column, edges: Sequence[int]) -> Column:
    """Return the smallest bucket edge at or above the value, or null if there is none."""
    return first_match((value <= edge, edge) for edge in sorted(edges))


def assign_tier(
    value: Column, thresholds: Mapping[str, float], default: str | None = None
) -> Column:
    """Return the highest tier whose threshold the value meets, or `default` if there is none."""
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    return first_match(
        ((value >= thresholds[name], name) for name in tiers_desc), default
    )
