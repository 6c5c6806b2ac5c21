"""Tests for sequence packing: the placement heuristic, padding, and exact token coverage."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    SequencePacker,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE
from tests.llm import corpus
from tests.support import executed_plan, rows


def make_pieces(sizes):
    return [
        DocumentChunk(doc_id, size, 0, np.arange(size))
        for doc_id, size in enumerate(sizes)
    ]


def test_best_level_minimises_sum_of_squares(draw):
    packer = SequencePacker(capacity=12, min_gap=1, max_open=99)

    def sum_of_squares_after(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return np.square(counts[1:-1]).sum()

    for _ in range(500):
        packer.counts[1:-1] = draw.choices(range(4), k=11)
        size = draw.randint(1, 12)
        levels = [
            level for level in range(13 - size) if not level or packer.counts[level]
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda n: (sum_of_squares_after(n, size), -n)
        )


def test_documents_that_fill_a_window_are_not_split():
    windows = SequencePacker(capacity=10, min_gap=1, max_open=99).pack(
        make_pieces([7, 3, 26, 4])
    )
    assert [[len(chunk.ids) for chunk in window] for window in windows] == [
        [7, 3],
        [10],
        [10],
        [6, 4],
    ]


@pytest.mark.parametrize("max_open", [20, 10_000])
def test_padding_stays_low_when_no_two_documents_fit_together(max_open):
    packer = SequencePacker(capacity=100, min_gap=4, max_open=max_open)
    packed = []
    for window in packer.pack(make_pieces([60] * 1000)):
        assert packer.counts.sum() < max_open
        packed.append(
            [(chunk.doc_id, token) for chunk in window for token in chunk.ids]
        )
    assert len(packed) == 600 and max(map(len, packed)) == 100
    assert len({token for window in packed for token in window}) == 60_000


def test_reaching_max_open_closes_only_the_fullest_window():
    packer = SequencePacker(capacity=100, min_gap=50, max_open=4)
    windows = packer.pack(make_pieces([60, 90, 70, 80, 30]))
    assert [chunk.doc_id for chunk in next(windows)] == [1]
    assert np.flatnonzero(packer.counts).tolist() == [60, 70, 80]
    assert [chunk.doc_id for chunk in next(windows)] == [2, 4]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, draw, tokenizer_path):
    docs = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        (8, "twin"),
        (8, "twin"),
    ]
    docs.append((9, corpus.random_text(draw, 20_000)))
    input_df = corpus.with_clashing_columns(corpus.make_documents_df(spark, docs))
    chunks_df = pack_documents(input_df, tokenizer_path, end_id=1, capacity=64)

    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN_ID_DTYPE)
        for sequence_id, _, ids in rows(
            assemble_sequences(chunks_df, pad_id=70_000, capacity=64)
        )
    }

    actual = Counter()
    for chunk in chunks_df.collect():
        chunk_tokens = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.update(
            (chunk.doc_id, pos, token)
            for pos, token in enumerate(chunk_tokens, chunk.start)
        )
    encoded = corpus.reference_token_ids(text for _, text in docs)
    assert actual == Counter(
        (doc_id, pos, token)
        for (doc_id, _), ids in zip(docs, encoded)
        for pos, token in enumerate([*ids, 1])
    )
    assert {len(ids) for ids in sequences.values()} == {64}
    assert sum((ids != 70_000).sum() for ids in sequences.values()) == actual.total()


def test_packing_is_independent_of_row_order_within_partition(
    spark, draw, tokenizer_path
):
    docs = [(n // 2, corpus.random_text(draw, 5)) for n in range(40)]
    forward, backward = (
        rows(
            pack_documents(
                corpus.make_documents_df(spark, ordered_docs).coalesce(1),
                tokenizer_path,
                1,
                32,
            )
        )
        for ordered_docs in (docs, docs[::-1])
    )
    assert forward == backward


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert (
        rows(
            pack_documents(
                corpus.make_documents_df(spark, []), tokenizer_path, end_id=1
            )
        )
        == []
    )


def test_job_packs_sample_densely_without_shuffle(spark, sample):
    docs = dict(corpus.read_sample_documents(sample))
    result_df = queries.packed_pieces(spark, sample)
    encoded = dict(zip(docs, corpus.reference_token_ids(docs.values())))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    chunks = result_df.collect()

    for chunk in sorted(chunks):
        ids = np.array([*encoded[chunk.doc_id], 1], TOKEN_ID_DTYPE)
        assert (chunk.start, chunk.doc_tokens) == (doc_lengths[chunk.doc_id], len(ids))
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.start : chunk.start + chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length

    assert doc_lengths == {doc_id: len(ids) + 1 for doc_id, ids in encoded.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
    assert "Exchange" not in executed_plan(result_df)
