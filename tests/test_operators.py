"""Compare generic operators with brute-force results on random input with a hot key and nulls."""

from __future__ import annotations

import statistics
from itertools import pairwise
from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lag,
    lit,
    row_number,
    sort_array,
    when,
)

from tallyhouse import scratch
from tallyhouse.operators import markov
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import count_itemset_owners, find_frequent_itemsets
from tallyhouse.operators.joins import join_as_of, left_join_skewed
from tallyhouse.operators.neighbours import find_approximate_neighbours, nearest_exact
from tallyhouse.operators.ranking import rank_counts
from tallyhouse.operators.sequences import exact_median, with_group_position, with_lag
from tallyhouse.operators.versions import (
    BLOCK_BITS,
    get_current_versions,
    with_upsert_outcome,
)
from tests.support import column, make_df, sort_rows, rows, utc

KEYS = [None, "hot", "hot", "hot", "a", "b"]


@pytest.fixture
def draw() -> Random:
    return Random(7)


@pytest.fixture
def series(spark, draw):
    values = [
        (draw.choice(KEYS), ts, draw.choice([None, 1, 2])) for ts in range(0, 900, 3)
    ]
    return make_df(spark, "key string, at int, value int", values)


def test_lag_matches_window_function_across_segment_boundaries(series):
    expected_lag = lag("value").over(Window.partitionBy("key").orderBy("at"))
    result_df = with_lag(series, ["key"], ["at"], floor(col("at") / 20), ["value"])
    assert rows(result_df) == rows(series.select("*", expected_lag))


def test_group_position_matches_row_number_across_segment_boundaries(series):
    window = Window.partitionBy("key")
    expected_df = series.select(
        "*", F.count("*").over(window), row_number().over(window.orderBy("at"))
    )
    assert rows(
        with_group_position(series, ["key"], ["at"], floor(col("at") / 20))
    ) == rows(expected_df)


def test_median_is_exact_for_odd_and_even_groups_with_ties(spark, draw):
    groups = {
        size: [
            draw.choice([0.0, 1.0, draw.uniform(-1e6, 1e6)]) for _ in range(size or 5)
        ]
        for size in [None, *range(1, 30)]
    }
    values = [
        (key, value) for key, members in groups.items() for value in [*members, None]
    ]
    medians_df = exact_median(
        make_df(spark, "key int, x double", values), ["key"], "x", "median"
    )
    assert dict(rows(medians_df)) == pytest.approx(
        {k: statistics.median(v) for k, v in groups.items()}
    )


def test_as_of_join_matches_latest_record_with_unbounded_lookback(spark, draw):
    def random_timestamp():
        return utc(f"2025-01-{draw.randint(1, 28):02}T{draw.choice(['00', '12'])}:00")

    history = {(draw.choice(KEYS), random_timestamp()): value for value in range(40)}
    probes = [
        (n, draw.choice(KEYS), draw.choice([None, *[random_timestamp()] * 5]))
        for n in range(300)
    ]

    def lookup_as_of(key, ts):
        candidates = [
            (t, v)
            for (k, t), v in history.items()
            if key and ts and k == key and t <= ts
        ]
        return max(candidates, default=(None, None))

    joined_df = join_as_of(
        make_df(spark, "n int, key string, at timestamp", probes),
        make_df(
            spark,
            "key string, seen timestamp, v int",
            [(*k, v) for k, v in history.items()],
        ),
        ["key"],
        "at",
        "seen",
    )
    assert rows(joined_df) == [
        (n, key, ts, *lookup_as_of(key, ts)) for n, key, ts in probes
    ]


def test_skewed_left_join_matches_standard_left_join(spark, series):
    left_df = make_df(
        spark, "key string, n int", [(None, 1), ("hot", 2), ("hot", 3), ("alone", 4)]
    )
    assert rows(left_join_skewed(left_df, series, "key")) == rows(
        left_df.join(series, "key", "left")
    )


def test_tied_counts_share_a_rank(spark):
    counts_df = make_df(spark, "n long", [(5,), (5,), (2,), (1,), (1,), (1,)])
    assert rows(rank_counts(counts_df, "n")) == [
        (1, 4, 15, 6),
        (2, 3, 15, 6),
        (5, 1, 15, 6),
    ]


@pytest.mark.parametrize("per_block", [1, 12, 1000])
def test_versions_match_sequential_upsert_replay(spark, draw, per_block):
    fetches = [
        (
            draw.choice(KEYS[1:]),
            (n << BLOCK_BITS) // per_block,
            draw.choice([None, *range(9)]),
        )
        for n in range(-50, 350)
    ]
    current_by_key, outcomes = {}, []
    for fetch in fetches:
        key, _, version = fetch
        existing = current_by_key.get(key)
        is_stale = (
            existing and None not in (existing[2], version) and existing[2] >= version
        )
        outcomes.append(
            (*fetch, "unchanged" if is_stale else "updated" if existing else "new")
        )
        current_by_key[key] = existing if is_stale else fetch

    history_df = make_df(
        spark, "key string, n long, version int", draw.sample(fetches, len(fetches))
    )
    assert rows(with_upsert_outcome(history_df, "key", "n", "version")) == sort_rows(
        outcomes
    )
    assert rows(get_current_versions(history_df, "key", "n", "version")) == sort_rows(
        current_by_key.values()
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, draw):
    chain = [f"c{n}" for n in draw.sample(range(80), 80)]
    spokes = [f"s{n}" for n in range(40)]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("self", "self")]

    labels_df = connected_components(make_df(spark, "a string, b string", edges))

    components_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(members for _, members in rows(components_df)) == [
        sorted(chain),
        sorted(["hub", *spokes]),
        ["x", "y"],
    ]


@pytest.fixture
def solve(spark, monkeypatch):
    """Provide a Markov chain solver that returns hitting probabilities and its pass count."""
    materialized_spy = mock.Mock(wraps=scratch.materialized)
    monkeypatch.setattr(scratch, "materialized", materialized_spy)

    def run(transitions):
        transitions_df = make_df(
            spark, "source string, target string, weight long", transitions
        )
        return (
            markov.compute_hitting_probability(transitions_df, "goal"),
            materialized_spy.call_count,
        )

    return run


def test_high_weight_cycle_converges_in_few_passes(solve):
    transitions = [(None, "a", 2), ("a", "b", 1_000_000), ("b", "a", 999_999)]
    result_df, passes = solve([*transitions, ("b", "goal", 1), ("a", "away", 1)])
    half = pytest.approx(0.5, abs=1e-6)
    assert column(result_df.orderBy("state").limit(3), "probability") == [0, half, half]
    assert passes <= 7


def test_long_paths_and_cycles_converge_in_few_passes(solve):
    pages = [None, *(f"page{n}" for n in range(500)), "goal"]
    cycle = [(None, "x", 1), ("x", "y", 1_000_000), ("y", "x", 999_999)]
    result_df, passes = solve(
        [*((source, target, 1) for source, target in pairwise(pages)), *cycle]
    )
    assert column(result_df, "probability") == [0, 0, *[1] * 501]
    assert passes <= 13


def test_long_bidirectional_chain_converges_in_few_passes(solve):
    pages = ["away", *(f"page{n:03}" for n in range(1, 301)), "goal"]
    transitions = [
        (pages[n], pages[n + step], 1) for n in range(1, 301) for step in (-1, 1)
    ]
    result_df, passes = solve(
        [(None, pages[1], 1), (None, pages[300], 1), *transitions]
    )
    assert column(result_df, "probability") == pytest.approx(
        [n / 301 for n in range(302)], abs=1e-9
    )
    assert passes < 30


def test_counts_frequent_itemset_owners_without_exploding_per_owner(spark):
    baskets_df = spark.range(70_000, numPartitions=1).select(
        (col("id") % 40_000).alias("owner"),
        F.slice(lit(list("abc")), 1, when(col("id") < 500, 3).otherwise(2)).alias(
            "items"
        ),
    )
    itemsets_df = find_frequent_itemsets(
        baskets_df.groupBy("items").count(), [], F.sum("count") >= 500
    )
    owner_counts_df = count_itemset_owners(itemsets_df, baskets_df, [], "owner")
    assert itemsets_df.count() == 7 + 3
    assert {
        "".join(items): owner_count for items, owner_count in owner_counts_df.collect()
    } == {
        **dict.fromkeys(["a", "b", "ab"], 40_000),
        **dict.fromkeys(["c", "ac", "bc", "abc"], 500),
    }


def test_hitting_probability_with_cycles_and_dead_ends(solve):
    transitions = [
        *[(None, "home", 95), ("home", "plans", 10), ("home", "blog", 20)],
        *[("plans", "plans", 1000), ("plans", "home", 5), ("plans", "goal", 4)],
        *[("blog", "blog", 3)],
    ]
    result_df, _ = solve(transitions)
    assert rows(result_df) == [
        ("blog", 23, 0.0),
        ("goal", 4, 1.0),
        ("home", 100, pytest.approx(0.04 / 0.95, abs=1e-9)),
        ("plans", 1010, pytest.approx(0.4 / 0.95, abs=1e-9)),
    ]


@pytest.mark.parametrize("query_block", [3, 100])
def test_exact_neighbours_match_brute_force_when_broadcast_or_tiled(
    spark, draw, query_block
):
    def make_vectors(count):
        vectors = {
            n: [float(draw.randint(-1, 1)) for _ in range(3)] for n in range(count)
        }
        return {**vectors, count: [0.0] * 3, count + 1: None}

    def normalize(vectors):
        return {
            n: np.array(v) / np.linalg.norm(v)
            for n, v in vectors.items()
            if v and any(v)
        }

    queries = make_vectors(10)
    items = make_vectors(60)
    neighbours_df = nearest_exact(
        make_df(spark, "query int, vector array<float>", queries.items()),
        make_df(spark, "item int, vector array<float>", items.items()).repartition(5),
        "query",
        ["item"],
        limit=4,
        query_block=query_block,
        item_block=2,
    )
    expected = []
    for query, query_vec in normalize(queries).items():
        ranked = sorted(
            (-round(query_vec @ item_vec, 9), item)
            for item, item_vec in normalize(items).items()
        )
        expected += [
            (query, rank, item, pytest.approx(-negated_score))
            for rank, (negated_score, item) in enumerate(ranked[:4], 1)
        ]
    assert rows(neighbours_df, "query", "rank", "item", "score") == expected


@pytest.mark.parametrize("query_block", [1, 100])
def test_exact_neighbours_keep_only_best_item_per_first_key(spark, query_block):
    items = [
        ("a", 1, "x", [1.0, 0.0]),
        ("a", 2, "y", [1.0, 0.1]),
        ("b", 1, "z", [1.0, 1.0]),
    ]
    neighbours_df = nearest_exact(
        make_df(
            spark, "query int, vector array<float>", [(0, [1.0, 0.0]), (1, [0.0, 1.0])]
        ),
        make_df(
            spark, "owner string, n int, text string, vector array<float>", items
        ).coalesce(1),
        "query",
        ["owner", "n"],
        limit=2,
        one_per_first_key=True,
        query_block=query_block,
    )
    assert [row[2] for row in rows(neighbours_df, "query", "rank", "text")] == [
        "x",
        "z",
        "z",
        "y",
    ]


def test_approximate_neighbours_handle_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 16))
    matrix[:500] = matrix[0]
    vectors_df = make_df(
        spark, "id long, vector array<float>", enumerate(matrix.tolist())
    )

    actual = rows(
        find_approximate_neighbours(vectors_df, 16, limit=5, bucket_size=32),
        "id",
        "rank",
        "score",
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_scores = np.sort(unit_vectors[500:] @ unit_vectors.T)[:, -6:-1]
    assert [row[:2] for row in actual] == [
        (n, rank) for n in range(1500) for rank in range(1, 6)
    ]
    assert all(score == 1 for n, _, score in actual if n < 500)
    assert (
        np.mean([score for n, _, score in actual if n >= 500])
        >= 0.85 * exact_scores.mean()
    )


@pytest.mark.parametrize("count", [1, 3])
def test_approximate_neighbours_return_all_other_vectors_when_below_limit(spark, count):
    vectors_df = make_df(
        spark, "id long, vector array<float>", [(n, [1.0, n]) for n in range(count)]
    )
    pairs = rows(
        find_approximate_neighbours(vectors_df, 2, limit=5), "id", "neighbour_id"
    )
    assert pairs == [(a, b) for a in range(count) for b in range(count) if a != b]
