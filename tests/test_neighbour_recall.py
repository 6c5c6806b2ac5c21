"""Test the reported and actual recall of neighbour search against an all-pairs baseline."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.operators.neighbour_recall import find_neighbours_at_recall
from tallyhouse.operators.neighbours import _find_top_pairs, find_approximate_neighbours
from tests.support import executed_plan, make_df, rows


def make_vectors_df(spark, vectors):
    return make_df(spark, "id long, vector array<double>", enumerate(vectors))


def exact_recall(matrix, neighbours_df):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    fifth_best_scores = np.sort(
        unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    )[:, -5]
    pairs = rows(neighbours_df, "id", "neighbour_id")
    assert len(set(pairs)) == len(pairs) == 5 * len(unit_vectors)
    return np.mean(
        [
            a != b and unit_vectors[a] @ unit_vectors[b] >= fifth_best_scores[a] - 1e-8
            for a, b in pairs
        ]
    )


def test_random_vectors_need_more_hash_tables_than_clustered_vectors_with_duplicates(
    spark,
):
    rng = np.random.default_rng(0)
    unclustered = rng.normal(size=(1_500, 32))
    clustered = np.repeat(rng.normal(size=(150, 32)), 10, axis=0) + 0.1 * unclustered
    clustered[:500] = clustered[0]

    table_counts = []
    for matrix in (clustered, unclustered):
        result = find_neighbours_at_recall(
            make_vectors_df(spark, matrix.tolist()), 32, 5, bucket_size=48
        )
        actual_recall = exact_recall(matrix, result.lists)
        assert actual_recall >= 0.9 and result.recall == pytest.approx(
            actual_recall, abs=0.02
        )
        table_counts.append(result.tables)
    assert table_counts[0] < table_counts[1]


def test_warns_when_target_recall_is_not_reached(spark):
    matrix = np.random.default_rng(1).normal(size=(400, 32))
    vectors_df = make_vectors_df(spark, matrix.tolist())

    with pytest.warns(UserWarning, match="2 tables assure a recall of only"):
        result = find_neighbours_at_recall(
            vectors_df, 32, 5, bucket_size=16, max_tables=2
        )

    assert result.recall == pytest.approx(exact_recall(matrix, result.lists))


def test_single_valid_vector_has_no_neighbours_and_full_recall(spark):
    vectors = [[1.0, 2.0], None, [0.0, 0.0], [1.0], [1.0, None], [1.0, float("nan")]]
    result = find_neighbours_at_recall(make_vectors_df(spark, vectors), 2, 5)
    assert (rows(result.lists), result.recall) == ([], 1)


def test_rejects_target_recall_of_one(spark):
    with pytest.raises(ValueError, match="nearest_exact"):
        find_neighbours_at_recall(make_vectors_df(spark, []), 2, 5, recall=1)


def test_low_recall_increases_bucket_size_to_limit_hash_table_count(spark):
    matrix = np.random.default_rng(2).normal(size=(2_000, 64))
    result = find_neighbours_at_recall(
        make_vectors_df(spark, matrix.tolist()), 64, 5, bucket_size=8
    )
    assert result.tables <= 56 and exact_recall(matrix, result.lists) >= 0.9


def test_plan_has_no_join_when_no_bucket_is_oversized(spark, as_if_large):
    vectors_df = make_vectors_df(
        spark, np.random.default_rng(3).normal(size=(100, 8)).tolist()
    )
    neighbours_df = find_approximate_neighbours(vectors_df, 8, 5)
    assert "Join" not in neighbours_df._jdf.queryExecution().optimizedPlan().toString()
    assert executed_plan(neighbours_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("count", [1, 2, 6, 700])
def test_top_pairs_include_exact_neighbours_with_duplicates_and_near_ties(count):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(count, 16))
    matrix[::3] = matrix[0]
    matrix[1::3] = matrix[0] + 1e-4 * matrix[1::3]
    norms = np.linalg.norm(matrix, axis=1)
    quantized_scores = np.rint(
        matrix @ matrix.T / np.outer(norms, norms) * 1e9
    ) - 3e9 * np.eye(count)
    top_indices = np.argsort(-quantized_scores, axis=1, kind="stable")[
        :, : min(5, count - 1)
    ]

    pairs = set(zip(*_find_top_pairs(matrix, 5)[:2]))

    assert pairs >= {
        (i, j) for i, neighbours in enumerate(top_indices) for j in neighbours
    }
    assert len(pairs) <= 6 * count and all(i != j for i, j in pairs)
