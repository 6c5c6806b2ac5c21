"""Tests for recompression anchors and substring deduplication against a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.batches import mix64
from tallyhouse.llm.recompression import choose_anchors, find_interior_symbols
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpus
from tests.support import sort_rows, rows


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(docs, size):
    def windows(words):
        return [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]

    counts = Counter(
        window for _, text in docs for window in windows(split_words(text))
    )
    for doc_id, text in docs:
        words = split_words(text)
        repeated_starts = [
            n for n, window in enumerate(windows(words)) if counts[window] > 1
        ]
        removed = {n + offset for n in repeated_starts for offset in range(size)}
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def find_anchors(tokens, window):
    symbols = find_interior_symbols(
        mix64(np.array(tokens, np.uint64) + np.uint64(1)), window
    )
    indices = choose_anchors(symbols, len(tokens), window)[: len(tokens) - window + 1]
    return symbols.name[indices], symbols.start[indices], symbols.end[indices]


@pytest.mark.parametrize("window", [1, 2, 7, 35, 64])
@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_equal_windows_share_anchor_and_offset(draw, window, alphabet):
    phrases = [
        draw.choices(range(alphabet), k=size) for size in (1, 1, 2, 3, 36, 50, 90)
    ]
    tokens = [
        t for _ in range(200) for t in draw.choice(phrases) * draw.choice([1, 1, 2, 20])
    ]
    seen = {}
    for pos, (name, start, end) in enumerate(zip(*find_anchors(tokens, window))):
        assert pos <= start < end <= pos + window
        anchor = name, start - pos
        assert seen.setdefault(tuple(tokens[pos : pos + window]), anchor) == anchor


def test_anchors_are_long_and_sparse(draw):
    names, starts, ends = find_anchors(draw.choices(range(1000), k=50_000), 35)
    assert np.mean(ends - starts) > 8 and len(set(names)) < 50_000 / 7


@pytest.mark.parametrize(("window", "alphabet"), [(1, 400), (9, 2), (35, 2)])
def test_deduplication_matches_brute_force(spark, draw, window, alphabet):
    vocabulary = [f"é{n}" for n in range(alphabet)]
    phrases = [
        " ".join(draw.choices(vocabulary, k=draw.randint(1, 45))) for _ in range(30)
    ]
    docs = [
        (n, draw.choice(" \n\t").join(draw.choices(phrases, k=n % 4)))
        for n in range(30)
    ]
    docs += [
        *enumerate(corpus.EDGE_CASE_TEXTS, start=30),
        *[(40, corpus.random_text(draw, 40))] * 2,
    ]
    docs += [
        (None, corpus.random_text(draw, 40)),
        (None, phrases[0]),
        (41, "a " * 35),
        (41, "b " * 36),
    ]
    docs.append(
        (
            42,
            f"{corpus.random_text(draw, 200_000 if window == 35 else 9)} {' '.join(phrases)}",
        )
    )
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))

    cleaned = remove_repeated_passages(input_df, window).toArrow()

    actual = corpus.to_sorted_tuples(cleaned, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], split_words(row[3])) for row in actual) == sort_rows(
        brute_force(docs, window)
    )
    corpus.assert_columns_pass_through(cleaned)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, " one\n\na b\tc two  a b c\n"), (2, "a b c"), (3, "a  b\n"), (4, None)]
    assert rows(
        remove_repeated_passages(corpus.make_documents_df(spark, docs), window=3)
    ) == [
        (1, " one\n\ntwo  ", 8, 6, [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (2, "", 3, 3, [{"start": 0, "end": 3}]),
        (3, "a  b\n", 2, 0, []),
        (4, "", 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_passages(corpus.make_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample):
    result = queries.repeated_passages(spark, sample)
    corpus.assert_matches_sql(result, sample, queries.REPEATED_PASSAGES_SQL)
