"""Tests that impact-ordered index search exactly matches brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import queries
from tallyhouse.llm.impact_search import (
    IndexBlock,
    build_index,
    quantize_embeddings,
    search,
)
from tests.llm import corpus
from tests.support import make_df, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query_id, k):
    scores = [(-int(vector @ vectors[query_id]), n) for n, vector in enumerate(vectors)]
    return [(n, -score) for score, n in sorted(scores) if n != query_id][:k]


@pytest.mark.parametrize("levels", [1, 4, 32])
@pytest.mark.parametrize("spread", [0, 1, 200, 10**8])
def test_block_top_k_is_exact_with_ties_and_coarse_impacts(levels, spread):
    vectors = np.random.default_rng(1).normal(0, spread, (300, 12)).astype(np.int64)
    vectors[200:] = vectors[3]
    block = IndexBlock.of(np.arange(300), vectors, levels)
    query_ids = np.arange(0, 300, 3)
    for query_id, hits in zip(
        query_ids, block.top(query_ids, vectors[query_ids], 5), strict=True
    ):
        assert list(zip(*hits)) == brute_force(vectors, query_id, 5)


def test_prunes_most_candidates_before_exact_scoring():
    vectors = np.random.default_rng(1).normal(0, 128, (4_000, 64)).astype(np.int64)
    block = IndexBlock.of(np.arange(4_000), vectors, levels=32)
    assert (
        max(map(len, block.possible_members(np.arange(300), vectors[:300], 10))) <= 500
    )


def test_segments_are_sorted_by_descending_absolute_impact():
    vectors = np.array([[1, -3], [2, 0], [1, 3]])
    block = IndexBlock.of(np.arange(3), vectors, levels=32)
    segments = list(zip(block.dimensions, block.impacts, block.sizes))
    assert segments == [(1, 3, 1), (1, -3, 1), (0, 2, 1), (0, 1, 2)]
    assert list(block.postings) == [2, 0, 1, 0, 2]


@pytest.mark.parametrize("width", [0, 1, 40])
def test_top_k_is_exact_when_queries_terminate_in_different_rounds(width):
    rng = np.random.default_rng(3)
    sparse = rng.integers(-50, 50, (2_000, width)) * (rng.random((2_000, width)) < 0.3)
    vectors = sparse * rng.integers(1, 30, (2_000, 1))
    query_ids = np.arange(0, 2_000, 7)
    block = IndexBlock.of(np.arange(2_000), vectors, levels=8)
    for query_id, hits in zip(
        query_ids, block.top(query_ids, vectors[query_ids], 10), strict=True
    ):
        assert list(zip(*hits)) == brute_force(vectors, query_id, 10)


def test_search_across_blocks_and_query_groups_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (120, 6))
    vectors_df = make_df(
        spark, "vec_id long, vector array<long>", enumerate(vectors.tolist())
    )
    hits_df = search(
        build_index(vectors_df, block_cells=60), vectors_df, k=3, group_cells=400
    )
    assert rows(hits_df) == [
        (query_id, rank, *hit)
        for query_id in range(120)
        for rank, hit in enumerate(brute_force(vectors, query_id, 3), start=1)
    ]


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    invalid = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0], [3e38, math.nan]]
    valid = [
        (0, [1.0, 1.0]),
        (1, [-0.25]),
        (2, []),
        (3, [1.0, 2.0, 9.0]),
        (3, [1.0, 2.0, 9.0]),
    ]
    input_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid, (None, [9.0, 9.0]), *enumerate(invalid, start=4)],
    )
    vectors_df = quantize_embeddings(corpus.with_clashing_columns(input_df), scale=2)

    hits_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id IN (0, 3, 4)"), k=10
    )

    assert rows(hits_df) == [
        *[(0, 1, 3, 12), (0, 2, 3, 12), (0, 3, 2, 0), (0, 4, 1, -2)],
        *[(3, 1, 0, 12), (3, 2, 2, 0), (3, 3, 1, -2)],
    ]


def test_large_norm_vectors_raise_only_if_a_top_k_score_overflows(spark):
    def search_top_k(k, *embeddings):
        vectors_df = quantize_embeddings(
            make_df(spark, EMBEDDINGS_SCHEMA, enumerate(embeddings)), scale=1024
        )
        hits_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 0"), k)
        return [(hit.vec_id, hit.score) for hit in sorted(hits_df.collect())]

    assert search_top_k(2, [1, 0], [0.5, 0], [3e6, 0]) == [
        (2, 3_145_728_000_000),
        (1, 524_288),
    ]
    cancelling = [2.0**40, 2.0**40], [2.0**40, -(2.0**40)], [-(2.0**40), 0], [1, 0]
    assert search_top_k(2, *cancelling) == [(3, 2**60), (1, 0)]
    for overflowing in (cancelling, ([1.0], [3e38])):
        with pytest.raises(PySparkException, match="does not fit 64 bits"):
            search_top_k(3, *overflowing)


def test_empty_input_returns_no_rows(spark):
    vectors_df = quantize_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, []), scale=2)
    assert rows(search(build_index(vectors_df), vectors_df, k=10)) == []


def test_job_matches_reference_sql(spark, sample):
    result_df = queries.top_inner_products(spark, sample)
    corpus.assert_matches_sql(result_df, sample, queries.TOP_INNER_PRODUCTS_SQL)
