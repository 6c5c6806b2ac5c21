"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.rules import all_of
from tallyhouse.operators.frames import union_all


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group aggregates, treating null keys as equal, as `groupBy` does.

    Null-safe keys also force a separate shuffle on each side. Adaptive query execution needs that
    to split a skewed key, which it cannot do when an aggregate feeds a plain equi-join directly.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def left_join_skewed(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join a DataFrame that may be skewed on the join key.

    Spark cannot split a skewed key on the right side of a left outer join, so this runs an inner
    join and unions in the unmatched left rows.
    """
    unmatched = join_null_safe(
        left, right.select(key).dropna().distinct(), [key], "left_anti"
    )
    return union_all([left.join(right, key), unmatched])


def replicate_for_block_join(
    df: DataFrame,
    keys: Sequence[str],
    this_side: tuple[str, int],
    other_side: tuple[str, int],
) -> DataFrame:
    """Hash each row to a block on this side and replicate it for every block on the other side.

    Each side is a tuple of (block column name, number of blocks).
    """
    return df.withColumn(
        this_side[0], pmod(F.hash(*keys), lit(this_side[1]))
    ).withColumn(other_side[0], explode(sequence(lit(0), lit(other_side[1] - 1))))


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    `right` must be unique by key and timestamp. Unmatched rows get nulls. The lookup is partitioned
    by key and day, and each day is seeded with the latest earlier right row. This avoids generating
    row pairs and spreads a hot key across up to one task per day.
    """
    payload_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*keys, right_time_col)),
    ]
    timeline = union_all(
        [
            right.select(
                *keys,
                col(right_time_col).alias("_at"),
                struct(*payload_cols).alias("_point"),
            ).dropna(subset=[*keys, "_at"]),
            left.select(
                *keys, col(left_time_col).alias("_at"), struct("*").alias("_row")
            ),
        ]
    )
    can_match = all_of(col(name).isNotNull() for name in (*keys, "_at"))
    # Rows with a null key or timestamp never match, so salt them with a row hash to avoid skew.
    day = when(can_match, unix_date(to_date("_at"))).otherwise(F.hash("_row"))
    timeline = timeline.withColumn("_day", day)

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.filter(can_match)
        .groupBy(*keys, "_day")
        .agg(F.max("_point").alias("_point"), count("_row").alias("_rows"))
        .withColumn("_point", F.max("_point").over(prior_days_window))
        .filter(col("_rows") > 0)
        .drop("_rows")
    )
    intraday_window = Window.partitionBy(*keys, "_day").orderBy(asc_nulls_first("_at"))
    return (
        union_all([timeline, carried_forward])
        .withColumn("_point", when(can_match, F.max("_point").over(intraday_window)))
        .filter(col("_row").isNotNull())
        .select("_row.*", "_point.*")
    )
