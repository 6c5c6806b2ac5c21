"""Tests for the distributed radix sort against Python's stable sort."""

from __future__ import annotations

import pytest

from tallyhouse.llm import radix_sort
from tallyhouse.llm.radix_sort import with_sorted_position
from tests.support import make_df, rows

INPUT_SCHEMA = "major long, minor long, arrival long"


def sorted_positions(input_rows):
    return [
        (*row, pos)
        for pos, row in enumerate(sorted(input_rows, key=lambda row: row[:2]))
    ]


def test_sort_is_stable_with_small_digits_and_blocks(spark, draw):
    majors = [draw.choice([3, draw.randint(-9, 9)]) for _ in range(400)]
    input_rows = [
        (major, draw.randint(-20, 40), index) for index, major in enumerate(majors)
    ]

    result_df = with_sorted_position(
        make_df(spark, INPUT_SCHEMA, input_rows), ["major", "minor"], 3, block_bits=4
    )

    assert rows(result_df) == sorted_positions(input_rows)


def test_supports_full_64_bit_key_range(spark):
    minors = [2**63 - 1, 0, -(2**63), -1, 1, 2**40, -(2**40)]
    input_rows = [(0, minor, index) for index, minor in enumerate(minors)]
    result_df = with_sorted_position(
        make_df(spark, INPUT_SCHEMA, input_rows), ["major", "minor"], digit_bits=16
    )
    assert rows(result_df) == sorted_positions(input_rows)


def test_narrow_key_ranges_sort_in_one_pass_regardless_of_magnitude(spark, monkeypatch):
    passes = []
    counting_sort = radix_sort._counting_sort
    monkeypatch.setattr(
        radix_sort,
        "_counting_sort",
        lambda *args: passes.append(1) or counting_sort(*args),
    )
    input_rows = [(2**50 - n % 7, -(2**50) + n % 11, n) for n in range(50)]
    result_df = with_sorted_position(
        make_df(spark, INPUT_SCHEMA, input_rows), ["major", "minor"]
    )
    assert rows(result_df) == sorted_positions(input_rows) and len(passes) == 1


@pytest.mark.parametrize("given", [[], [(5, 5, 0), (5, 5, 1)]])
def test_handles_empty_input_and_identical_keys(spark, given):
    result_df = with_sorted_position(
        make_df(spark, INPUT_SCHEMA, given), ["major", "minor"]
    )
    assert rows(result_df) == sorted_positions(given)
