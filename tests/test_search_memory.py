"""Tests that exact nearest-neighbour search bounds memory use by scoring in batches."""

from __future__ import annotations

import tracemalloc

import numpy as np

from tallyhouse.operators.neighbours import QUERY_BLOCK, _find_top_matches
from tallyhouse.operators.postings import POSTING_SCHEMA, _project_vectors
from tests.support import make_df, rows


def test_full_query_block_does_not_materialize_entire_score_matrix():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(QUERY_BLOCK, 8))
    items = rng.normal(size=(5_000, 8))

    tracemalloc.start()
    _, match_indices, _ = _find_top_matches(queries, items, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    scores = queries @ items.T / np.linalg.norm(items, axis=1)
    assert (
        match_indices.tolist() == scores.argmax(axis=1).tolist()
        and peak_bytes < scores.nbytes / 2
    )


def test_batched_projection_preserves_vector_components(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    postings_df = make_df(
        spark, f"id long, {POSTING_SCHEMA}", [(n, n, 3.0, 25.0) for n in range(800)]
    )
    expected = [(n, [0] * n + [3] + [0] * (799 - n) + [4]) for n in range(800)]
    assert rows(_project_vectors(postings_df, ["id"], list(range(800)))) == expected
