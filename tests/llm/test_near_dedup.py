"""Tests for BagMinHash estimates and near-duplicate classes against exact references."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_dedup, queries
from tallyhouse.llm.bag_minhash import ShingleBags, band_keys, compute_signatures
from tallyhouse.llm.near_dedup import classify_near_duplicates, drop_near_duplicates
from tallyhouse.operators import key_filter
from tests.llm import corpus
from tests.support import rows, count_shuffled_rows


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def brute_force(docs):
    """Find near-duplicate classes by comparing every pair of documents that share a shingle."""
    bags = {doc_id: count_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in bags}
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {
        pair for doc_ids in posting_lists for pair in combinations(doc_ids, 2)
    }:
        intersection = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b]
        )
        if intersection / (bags[a].total() + bags[b].total() - intersection) >= 0.8:
            merged = classes[a] | classes[b]
            classes.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in classes.items()
    )


def apply_random_edits(draw, text, num_edits):
    words = text.split()
    for position in draw.sample(range(len(words)), num_edits):
        words[position] = f"edit{draw.getrandbits(40)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [2]),
        ([3], [4]),
        ([1000, 1], [700, 300]),
        ([1, 2, 3, 5, 9] * 400, [2, 2, 1, 7, 8] * 400),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    shingles = np.tile(np.arange(len(first), dtype=np.uint64), 2)
    bags = ShingleBags(
        2, np.repeat([0, 1], len(first)), shingles, np.array(first + second)
    )
    first_signature, second_signature = compute_signatures(bags, 20_000)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.mean(first_signature == second_signature) == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch(draw):
    texts = [
        "",
        "one",
        "a b " * 500,
        corpus.random_text(draw, 30),
        corpus.random_text(draw, 5_000),
    ]
    batch_keys = band_keys(pa.array(texts), 5, 25, 5).to_pylist()
    assert batch_keys == [
        band_keys(pa.array([text]), 5, 25, 5)[0].as_py() for text in texts
    ]


@pytest.mark.parametrize("band_size", [1, 5])
def test_classes_match_brute_force(spark, draw, monkeypatch, band_size):
    """With a band size of 1, unrelated texts share a bucket, so its pivot resolves few of them."""
    monkeypatch.setattr(near_dedup, "_TILE_TEXTS", 8)
    texts = [corpus.random_text(draw, 100)]
    passage = corpus.random_text(draw, 200)
    for _ in range(15):
        texts.append(apply_random_edits(draw, texts[-1], 2))
    missing_original = corpus.random_text(draw, 100)
    texts += [apply_random_edits(draw, missing_original, 1 + n % 3) for n in range(40)]
    for _ in range(20):
        extended_passage = f"{passage} {corpus.random_text(draw, 27)}"
        texts += [
            extended_passage,
            apply_random_edits(draw, extended_passage, draw.randint(1, 7)),
        ]
    texts += ["word " * count for count in (84, 104, 200)]
    docs = list(enumerate(draw.sample(texts, len(texts))))
    config = near_dedup.SimilarityConfig(bands=8 * band_size, band_size=band_size)

    classes_df = classify_near_duplicates(corpus.make_documents_df(spark, docs), config)

    assert rows(classes_df, "doc_id", "class_id", "class_size") == brute_force(docs)


def test_classifies_edge_case_rows_and_keeps_one_per_class(spark, draw):
    long_text = corpus.random_text(draw, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Twin"),
        (4, "Twin"),
        (None, "twin"),
        (None, "x"),
    ]
    docs += [
        (4, "same id"),
        (6, long_text),
        (5, apply_random_edits(draw, long_text, 100)),
    ]
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))

    classes = classify_near_duplicates(input_df).toArrow()
    deduped = drop_near_duplicates(input_df).toArrow()

    assert corpus.to_sorted_tuples(classes, "doc_id", "class_id", "class_size") == [
        *[
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (4, 4, 1),
            (4, 4, 3),
            (4, 4, 3),
            (5, 5, 2),
            (6, 5, 2),
        ],
        *[(None, 4, 3), (None, None, 1)],
    ]
    assert corpus.to_sorted_tuples(deduped, "doc_id") == [
        (1,),
        (4,),
        (4,),
        (5,),
        (None,),
    ]
    assert deduped.column_names == input_df.columns
    corpus.assert_columns_pass_through(classes)
    corpus.assert_columns_pass_through(deduped)


@pytest.mark.parametrize(("filter_words", "most_shuffled"), [(1 << 21, 80), (1, 700)])
def test_shuffles_only_candidates_and_tolerates_saturated_bloom_filter(
    spark, draw, monkeypatch, filter_words, most_shuffled
):
    monkeypatch.setattr(key_filter, "_BLOOM_WORDS", filter_words)
    texts = [corpus.random_text(draw, 100) for _ in range(600)]
    duplicates = [
        *texts[:5],
        *(apply_random_edits(draw, text, 1) for text in texts[5:10]),
    ]

    deduped_df = drop_near_duplicates(
        corpus.make_documents_df(spark, list(enumerate(texts + duplicates)))
    )

    assert rows(deduped_df, "doc_id", "text") == list(enumerate(texts))
    assert count_shuffled_rows(deduped_df) <= most_shuffled


def test_empty_input_returns_no_rows(spark):
    assert rows(classify_near_duplicates(corpus.make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, sample):
    expected = brute_force(corpus.read_sample_documents(sample))
    assert rows(queries.near_duplicates(spark, sample)) == [
        (doc_id, class_id, size, doc_id != class_id)
        for doc_id, class_id, size in expected
    ]
