"""Assign row numbers in integer key order with a distributed least-significant-digit radix sort.

Each pass is a stable counting sort on one digit (Zagha and Blelloch, Supercomputing 1991). The
current order is split into blocks, and a row's new position is the sum of three counts: rows with a
smaller digit, rows with the same digit in earlier blocks, and preceding rows with the same digit in
its own block. No sampling is needed, and no group is larger than a block, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    struct,
)

from tallyhouse.scratch import materialize, materialized, succession

DIGIT_BITS = 12
BLOCK_BITS = 20


class _Digit(NamedTuple):
    """One digit of the composite key, with a value in [0, `radix`)."""

    value: Column | int
    radix: int


_ZERO_DIGIT = _Digit(0, 1)


def with_sorted_position(
    rows: DataFrame,
    keys: Sequence[str],
    digit_bits: int = DIGIT_BITS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add `position`, the zero-based row number in ascending order of `keys` (primary key first).

    Keys must be non-null integers. The sort is stable, so ties keep their input order. Only digits
    that can differ between rows require a pass. Blocks hold at most 2 ** `block_bits` rows, and are
    made smaller if some tasks would otherwise be idle.
    """
    # These ids are not consecutive, but they are increasing and never overfill a block.
    numbered_df = rows.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("at")
    )
    with succession("radix-pass") as materialize_pass:
        placed = materialize_pass(numbered_df)
        key_columns = [col("row")[key].cast("long") for key in reversed(keys)]
        min_max_exprs = (array(F.min(key), F.max(key)) for key in key_columns)
        row_count, *key_ranges = placed.agg(count("*"), *min_max_exprs).first()
        digits = _composite_digits(
            key_columns, key_ranges if row_count else [], digit_bits
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block_bits = min(block_bits, (row_count // num_partitions).bit_length())
        with materialized(
            _compute_digit_offsets(placed, digits), "digit-starts"
        ) as starts:
            for pass_index, digit in enumerate(digits):
                pass_starts = starts.filter(col("pass") == pass_index)
                placed = materialize_pass(placed) if pass_index else placed
                placed = _counting_sort(
                    placed, lit(digit.value), pass_starts, block_bits
                )
            result_df = placed.select(
                col("row").withField("position", col("at")).alias("row")
            )
            return materialize(result_df.select("row.*"), "sorted")


def _composite_digits(
    keys: list[Column], key_ranges: list[list[int]], digit_bits: int
) -> list[_Digit]:
    """Pack keys, least significant first, into as few digits as their value ranges allow.

    Only the most significant part of a key is signed. It is stored as an offset from its minimum,
    which avoids overflow.
    """
    digits = [_ZERO_DIGIT]
    for key, (min_value, max_value) in zip(keys, key_ranges):
        while min_value < max_value:
            if 2 * digits[-1].radix > 1 << digit_bits:
                digits.append(_ZERO_DIGIT)
            lower = digits.pop()
            capacity = (1 << digit_bits) // lower.radix
            if max_value - min_value < capacity:
                upper = _Digit(key - min_value, max_value - min_value + 1)
                min_value = max_value
            else:
                width = capacity.bit_length() - 1
                upper = _Digit(key.bitwiseAND((1 << width) - 1), 1 << width)
                key = shiftright(key, width)
                min_value = min_value >> width
                max_value = max_value >> width
            digits.append(
                _Digit(
                    upper.value * lower.radix + lower.value, upper.radix * lower.radix
                )
            )
    return digits


def _compute_digit_offsets(placed: DataFrame, digits: Sequence[_Digit]) -> DataFrame:
    """Compute the start offset of each digit value in each pass. Row order does not affect these."""
    digit_values = array(*(lit(digit.value) for digit in digits))
    exploded_df = placed.select(posexplode(digit_values).alias("pass", "digit"))
    counts_df = exploded_df.groupBy("pass", "digit").count()
    return counts_df.select(
        "pass", "digit", _exclusive_running_count("pass", "digit").alias("start")
    )


def _counting_sort(
    placed: DataFrame, digit: Column, starts: DataFrame, block_bits: int
) -> DataFrame:
    group_keys = ["digit", "block"]
    placed = placed.withColumns({"digit": digit, "block": shiftright("at", block_bits)})
    # Safe to broadcast: `starts` has one row per digit value, regardless of the input size.
    counts_df = placed.groupBy(group_keys).count().join(broadcast(starts), "digit")
    offsets_df = counts_df.select(
        *group_keys,
        (col("start") + _exclusive_running_count(*group_keys)).alias("offset"),
    )
    index_in_group = row_number().over(Window.partitionBy(group_keys).orderBy("at")) - 1
    return placed.join(offsets_df.hint("shuffle_hash"), group_keys).select(
        "row", (col("offset") + index_in_group).alias("at")
    )


def _exclusive_running_count(partition_col: str, order: str) -> Column:
    return F.sum("count").over(Window.partitionBy(partition_col).orderBy(order)) - col(
        "count"
    )
