"""Remove duplicate passages, detected through shared recompression symbols.

Identical word windows have the same anchor symbol, and consecutive windows usually share one. The
corpus is therefore shuffled as segments (runs of windows with one anchor) rather than as windows:

1. A segment whose anchor occurs once has no duplicate window. This rules out most of the corpus.
2. A segment whose full word sequence recurs is a duplicate as a whole. This handles long repeats.
3. The remaining segments, mostly the ends of repeats, are compared window by window with one sample
   of every other segment that has the same anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct

from tallyhouse.llm.batches import (
    to_list_array,
    group_sums,
    hash_strings,
    join_to_bytes,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    slice_batches,
    split_words,
    make_text_udf,
)
from tallyhouse.llm.frames import (
    KEY,
    Materializer,
    join_results,
    select_keyed_texts,
    work_tables,
)
from tallyhouse.llm.recompression import choose_anchors, find_interior_symbols
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize

_POSITION_SCHEMA = "doc_id long, text_key long, first long"
_SEGMENT_SCHEMA = (
    f"{_POSITION_SCHEMA}, windows long, anchor long, occurrences long, digest long"
)
_WINDOW_SCHEMA = f"{_POSITION_SCHEMA}, copies long, digest binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and all are detected on the
    original input. Words are delimited by ASCII whitespace and removed with their trailing
    whitespace. Adds `n_words`, `n_removed` and `removed`, the 0-based, half-open word index ranges.

    Texts shorter than `window` words are unchanged, and null texts become empty. Each row counts as
    a separate occurrence, so duplicate rows lose everything they share. Passages are compared by
    anchor and 64-bit digest, individual windows by 128-bit digest. Texts of any length are read in
    full, other columns pass through unless an output column overwrites them, and empty input
    produces empty output.
    """
    with work_tables(docs.sparkSession) as materialize_temp:
        repeats = _find_repeated_windows(
            select_keyed_texts(docs), window, materialize_temp
        )
        end = col("first") + col("windows") + (window - 1)
        spans = collect_list(struct(col("first").alias("start"), end.alias("end")))
        spans_df = materialize(
            repeats.distinct().groupBy(KEY).agg(spans.alias("spans")), "repeats"
        )
    remove_spans_udf = make_text_udf(_remove_spans, _RESULT_SCHEMA)
    return join_results(
        docs, spans_df, lambda result: remove_spans_udf("text", result["spans"])
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, materialize_temp: Materializer
) -> DataFrame:
    """Return runs of duplicate windows as document key, start (`first`) and length (`windows`)."""
    position_cols = [*KEY, "first", "windows"]
    candidates = _find_segments_with_shared_anchors(texts, window, materialize_temp)
    variants = candidates.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), F.min(struct(*position_cols)).alias("sample")
    )
    variants = materialize_temp(variants, "variants")
    is_unique = col("copies") == 1
    full_matches = candidates.join(
        variants.filter(~is_unique), ["anchor", "digest"], "left_semi"
    )

    unresolved_anchors = variants.filter(is_unique).select("anchor").distinct()
    samples = (
        join_null_safe(variants, unresolved_anchors, ["anchor"], "left_semi")
        .select("sample.*", "copies")
        .groupBy(KEY)
        .agg(collect_list(struct("first", "windows", "copies")).alias("stretches"))
    )
    sampled_texts = join_null_safe(texts, samples.hint("shuffle_hash"), KEY)
    windows = materialize_temp(
        sampled_texts.mapInArrow(partial(_digest_windows, window), _WINDOW_SCHEMA),
        "windows",
    )
    duplicate_digests = materialize_temp(
        _find_duplicate_keys(windows, "digest", "copies"), "digests"
    )
    partial_matches = windows.filter(is_unique).join(
        duplicate_digests, "digest", "left_semi"
    )
    return full_matches.select(position_cols).union(
        partial_matches.withColumn("windows", lit(1)).select(position_cols)
    )


def _find_segments_with_shared_anchors(
    texts: DataFrame, window: int, materialize_temp: Materializer
) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    The full segment table is the largest intermediate, so it is freed as soon as it is filtered.
    """
    with work_tables(texts.sparkSession) as materialize_inner:
        segments = materialize_inner(
            texts.mapInArrow(partial(_find_segments, window), _SEGMENT_SCHEMA), "all"
        )
        shared_anchors = materialize_inner(
            _find_duplicate_keys(segments, "anchor", "occurrences"), "anchors"
        )
        return materialize_temp(
            segments.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi"),
            "suspects",
        )


def _find_duplicate_keys(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return (
        df.groupBy(key_col)
        .agg(F.sum(count_col).alias(count_col))
        .filter(col(count_col) > 1)
        .select(key_col)
    )


def _find_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, offsets = split_words(batch["text"])
        windows_per_text = np.maximum(np.diff(offsets) - window + 1, 0)
        if not windows_per_text.any():
            continue
        window_starts = concat_ranges(offsets[:-1], windows_per_text)
        rows = group_indices(windows_per_text)
        symbols = find_interior_symbols(hash_strings(words), window)
        anchor_indices = choose_anchors(symbols, len(words), window)[window_starts]
        anchors = symbols.name[anchor_indices].view(np.int64)

        run_starts = np.flatnonzero(_mark_run_starts(anchors) | _mark_run_starts(rows))
        run_offsets = np.append(run_starts, len(window_starts))
        segment_starts = window_starts[run_starts]
        window_counts = np.diff(run_offsets)
        rows = rows[run_starts]
        digests = _digest_word_ranges(
            words, segment_starts, window_counts + window - 1, xxhash.xxh3_64_intdigest
        )
        yield _build_keyed_batch(
            batch.select(KEY).take(rows),
            first=segment_starts - offsets[rows],
            windows=window_counts,
            anchor=anchors[run_starts],
            occurrences=group_sums(_mark_run_starts(anchor_indices), run_offsets),
            digest=np.array(digests, np.uint64).view(np.int64),
        )


def _digest_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, offsets = split_words(batch["text"])
        rows, (starts, window_counts, copies) = _unnest(batch["stretches"])
        rows = rows.repeat(window_counts)
        starts = concat_ranges(starts, window_counts)
        digests = _digest_word_ranges(
            words, offsets[rows] + starts, window, xxhash.xxh3_128_digest
        )
        yield _build_keyed_batch(
            batch.select(KEY).take(rows),
            first=starts,
            copies=copies.repeat(window_counts),
            digest=pa.array(digests, pa.binary()),
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    buffer, text_starts = join_to_bytes(texts, b" ")
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_starts = np.append(
        np.flatnonzero(~is_space & _mark_run_starts(is_space)), text_starts[-1]
    )
    offsets = np.searchsorted(word_starts, text_starts)

    rows, (start, end) = _unnest(spans)
    # Adding the row index leaves a gap between texts, so spans from different texts never merge.
    rows, start, end = _merge_spans(rows, start, end, offsets[rows] + rows)
    remove_starts = word_starts[offsets[rows] + start]
    remove_ends = np.minimum(
        word_starts[offsets[rows] + end], text_starts[rows + 1] - 1
    )
    keep_starts = np.sort(np.append(text_starts[:-1], remove_ends)).tolist()
    keep_ends = np.sort(np.append(text_starts[1:] - 1, remove_starts)).tolist()
    fragments = pa.array(
        [buffer[lo:hi] for lo, hi in zip(keep_starts, keep_ends)], pa.string()
    )

    span_offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    fields = {
        "text": pc.binary_join(
            to_list_array(fragments, span_offsets + np.arange(len(span_offsets))), ""
        ),
        "n_words": np.diff(offsets),
        "n_removed": group_sums(end - start, span_offsets),
        "removed": to_list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), span_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_spans(
    rows: np.ndarray, start: np.ndarray, end: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, using `offset` to convert them to global positions."""
    order = np.argsort(start + offset)
    rows = rows[order]
    start = start[order]
    offset = offset[order]
    max_end = np.maximum.accumulate(end[order] + offset)
    is_new_span = start + offset > np.append(-1, max_end)[:-1]
    return (
        rows[is_new_span],
        start[is_new_span],
        (max_end - offset)[np.roll(is_new_span, -1)],
    )


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def _digest_word_ranges(
    words: pa.Array, starts: np.ndarray, length: np.ndarray | int, hash_fn: Callable
) -> list:
    buffer, byte_offsets = join_to_bytes(words, b" ")
    byte_ends = byte_offsets[starts + length] - 1
    return [
        hash_fn(buffer[lo:hi])
        for lo, hi in zip(byte_offsets[starts].tolist(), byte_ends.tolist())
    ]


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten nullable lists of structs into parent row indices and one array per field."""
    rows = group_indices(lists.value_lengths().fill_null(0).to_numpy())
    return rows, [field.to_numpy() for field in lists.flatten().flatten()]


def _build_keyed_batch(
    keys: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch([*keys.columns, *columns.values()], [*KEY, *columns])
