"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., JACM 2006).

A histogram counts the partially filled sequences at each fill level. Each document is placed where
it minimizes the sum of the squared counts. This keeps gaps of all sizes available, so later
documents tend to fill a sequence exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import release_memory, slice_batches
from tallyhouse.llm.frames import KEY, select_keyed_texts
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE, load_encoder

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)
_CHUNKS_PER_BATCH = 1_000
# Tokenization uses over 10x the text size in memory, on top of the task's open sequences.
_TEXT_BYTES_PER_SLICE = 8 << 20
# The low bits of a sequence id are a per-partition counter; the high bits are the partition id.
_SEQUENCE_BITS = 32


class DocumentChunk(NamedTuple):
    """Contiguous token ids beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first `size` tokens and the remainder."""
        head, tail = self.ids[:size], self.ids[size:]
        return self._replace(ids=head), self._replace(ids=tail, start=self.start + size)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    min_gap: int = 32,
    max_open: int = 8192,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack into sequences of at most `capacity` tokens.

    Returns one row per document chunk: `doc_id`, the chunk's `start` and `length` within the
    document's `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, and `token_ids`
    as little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Each input partition is packed independently in `doc_id` order, so there is no shuffle and task
    retries are deterministic. See `SequencePacker` for how documents are split. A null or empty
    text produces only `end_id`. All rows are packed, including those with null or duplicate ids.
    Other columns are ignored. Empty input produces empty output.
    """
    encoder = load_encoder(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for batch in slice_batches(batches, _TEXT_BYTES_PER_SLICE):
            encoded = encoder.encode(batch["text"], end_id)
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield DocumentChunk(doc_id, len(token_ids), 0, token_ids)
            release_memory()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = SequencePacker(capacity, min_gap, max_open).pack(tokenize(batches))
        rows = _iter_chunk_rows(
            sequences, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        while batch_rows := list(islice(rows, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_CHUNK_SCHEMA)
        release_memory()

    return (
        select_keyed_texts(docs)
        .sortWithinPartitions(KEY)
        .mapInArrow(pack_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with padded `token_ids` and chunk `lengths`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            col("parts.length").alias("lengths"),
            rpad(token_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "token_ids"
            ),
        )
    )


class SequencePacker:
    """Packs a stream of documents, keeping at most `max_open` sequences open at a time.

    A document longer than `capacity` is split into full sequences, and its remainder is placed like
    any other document, by the sum-of-squares rule. To stay within `max_open`, and at the end of the
    stream, sequences are closed one at a time, fullest first. If a closing sequence has room for at
    least `min_gap` tokens, it is filled with tokens split from the emptiest open sequence. The
    fill-level histogram tracks all other open sequences throughout.
    """

    def __init__(self, capacity: int, min_gap: int, max_open: int):
        self._capacity = capacity
        self._min_gap = max(min_gap, 1)
        self._max_open = max_open
        # Only partially filled sequences are counted, so the first and last entries stay zero.
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[DocumentChunk]]] = defaultdict(list)

    def pack(self, documents: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        """Yield each sequence as soon as it is complete."""
        for chunk in documents:
            while len(chunk.ids) > self._capacity:
                head, chunk = chunk.cut(self._capacity)
                yield [head]
            # Copy, since a view would keep the whole document in memory while its sequence is open.
            yield from self._place(chunk._replace(ids=chunk.ids.copy()))
            if self.counts.sum() >= self._max_open:
                yield self._close_fullest()
        while self.counts.any():
            yield self._close_fullest()

    def best_level(self, size: int) -> int:
        """Return the fill level to add `size` tokens to (0 for a new sequence). Ties go to the fullest."""
        source_counts = self.counts[: self._capacity - size + 1]
        target_counts = self.counts[size:]
        cost_delta = (2.0 * target_counts + 1) - (2.0 * source_counts - 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.inf
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _place(self, chunk: DocumentChunk) -> Iterator[list[DocumentChunk]]:
        level = self.best_level(len(chunk.ids))
        sequence = self._take(level) if level else []
        sequence.append(chunk)
        level += len(chunk.ids)
        if level == self._capacity:
            yield sequence
        else:
            self._keep(sequence, level)

    def _close_fullest(self) -> list[DocumentChunk]:
        level = np.flatnonzero(self.counts)[-1]
        sequence = self._take(level)
        gap = self._capacity - level
        while gap >= self._min_gap and self.counts.any():
            level = np.flatnonzero(self.counts)[0]
            donor = self._take(level)
            head, tail = donor.pop().cut(gap)
            sequence.append(head)
            gap -= len(head.ids)
            if len(tail.ids):
                donor.append(tail)
            if donor:
                self._keep(donor, level - len(head.ids))
        return sequence

    def _take(self, level: int) -> list[DocumentChunk]:
        self.counts[level] -= 1
        return self._open[level].pop()

    def _keep(self, sequence: list[DocumentChunk], level: int) -> None:
        self.counts[level] += 1
        self._open[level].append(sequence)


def _iter_chunk_rows(
    sequences: Iterable[list[DocumentChunk]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, token_ids in sequence:
            yield doc_id, start, len(
                token_ids
            ), doc_tokens, sequence_id, offset, token_ids.tobytes()
            offset += len(token_ids)
