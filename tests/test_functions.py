"""Unit tests for column expressions, using hand-picked inputs."""

from __future__ import annotations

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import casts, json_text, numbers, rules, text, urls
from tests.support import make_df, rows, utc


def evaluate(spark, function, values, data_type="string"):
    input_df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    return [result for _, result in rows(input_df.select("n", function(col("value"))))]


CASES = {
    casts.as_long: {
        "12": 12,
        "12.0": 12,
        "1e3": 1000,
        "12.5": None,
        "9" * 20: None,
        "n/a": None,
    },
    casts.as_int: {"-7": -7, "3000000000": None, "": None},
    casts.as_double: {
        "61.5": 61.5,
        ".5": 0.5,
        "NaN": None,
        "Infinity": None,
        "1f": None,
    },
    casts.as_boolean: {"true": True, "false": False, "yes": None, "1": None},
    casts.as_timestamp: {
        "2025-06-07T08:15:57.330Z": utc("2025-06-07T08:15:57.330"),
        "2025-06-07T01:00:00+02:00": utc("2025-06-06T23:00"),
        "10:30": None,
        "2025": None,
    },
    casts.compact_date: {
        "20240229": date(2024, 2, 29),
        "20250229": None,
        "2025011": None,
    },
    casts.epoch_seconds: {
        "86400": utc("1970-01-02"),
        "0": None,
        "1e30": None,
        "NaN": None,
    },
    casts.epoch_millis: {
        "1500": utc("1970-01-01T00:00:01.5"),
        "": None,
        "9" * 18: None,
    },
    text.strip: {" \t a b \n": "a b", " ": ""},
    text.words: {"Café, ЦІНА 12x_y": ["café", "ціна", "x", "y"], "42": []},
    urls.bare_domain: {
        " HTTPS://WWW.A.example/x/y ": "a.example",
        "www.www.b": "www.b",
    },
    urls.endpoint: {f"/a/{'f' * 24}/{'0' * 24}?x=1": "/a/:id/:id", "f" * 25: "f" * 25},
    urls.email_domain: {"a@b@C.example": "c.example", "c.example": None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parses_string_input(spark, function):
    expected = {**CASES[function], None: None}
    assert evaluate(spark, function, expected) == list(expected.values())


JSON_READERS = [
    pytest.param(
        lambda doc: json_text.object_fields(doc, ["a", "b"])["a"], id="object_fields"
    ),
    pytest.param(lambda doc: json_text.parse_as(doc, "string", "$.a"), id="parse_as"),
]


@pytest.mark.parametrize("read_field", JSON_READERS)
def test_json_readers_match_strict_parser_on_malformed_input(spark, read_field):
    # Build synthetic test documents by deliberately corrupting valid JSON.
    valid = '{"a": "x\\"y", "b": [1, {"c": null}], "d": true, "a2": 1.5}'
    rng = Random(0)
    corrupted = [valid[:end] for end in range(len(valid) + 1)]
    corrupted += [valid + suffix for suffix in ("}", "]", " x", ",", valid, " \n")]
    corrupted += [
        valid + suffix
        for suffix in (',"page":"2"', "}] junk", "] junk", f",{valid}", ",{}]")
    ]
    for _ in range(400):
        pos = rng.randrange(len(valid))
        corrupted.append(
            valid[:pos]
            + rng.choice("\"'{}[],:\\x\n")
            + valid[pos + rng.randint(0, 1) :]
        )

    def parse_strict(document):
        try:
            return json.loads(document).get("a")
        except ValueError:
            return None

    assert evaluate(spark, read_field, corrupted) == list(map(parse_strict, corrupted))


@pytest.mark.parametrize("read_field", JSON_READERS)
def test_duplicate_json_key_uses_last_value(spark, read_field):
    assert evaluate(spark, read_field, ['{"a": "first", "a": "last"}']) == ["last"]


def test_percentages_round_half_up(spark):
    def percentage_of_2000(numerator):
        return numbers.rounded_percentage(numerator, lit(2000))

    assert evaluate(spark, percentage_of_2000, [1, 3, 23, 2000], "long") == [
        0.1,
        0.2,
        1.2,
        100.0,
    ]
    assert evaluate(spark, lambda n: numbers.rounded_percentage(n, n), [0], "long") == [
        None
    ]


def test_bucket_and_tier_bounds_are_inclusive(spark):
    values = [0, 5, 6, 10, 11]
    upper_bounds = evaluate(
        spark, lambda n: numbers.upper_edge(n, [5, 10]), values, "int"
    )
    tiers = evaluate(
        spark,
        lambda n: numbers.assign_tier(n, {"mid": 5, "top": 10}, "low"),
        values,
        "int",
    )
    assert upper_bounds == [5, 5, 10, 10, None]
    assert tiers == ["low", "mid", "mid", "top", "top"]


def test_classify_returns_first_match_and_tag_returns_all_matches(spark):
    url_rules = {
        "list": rules.Like("%list%", unless=["%black%"]),
        "api": rules.Like("/api?%"),
    }
    values = ["/api?list", "/api?blacklist", "/apis", None]
    assert evaluate(spark, lambda url: rules.classify(url, url_rules, "-"), values) == [
        "list",
        "api",
        "-",
        "-",
    ]
    assert evaluate(spark, lambda url: rules.tag(url, url_rules), values) == [
        ["list", "api"],
        ["api"],
        [],
        [],
    ]
