"""Binary token records: their layout, their order, and what damage does."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import queries, records
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE
from tests.llm import corpus
from tests.support import column, sort_rows, rows


def expected_records(docs):
    encoded = [
        np.array([*ids, 1], TOKEN_ID_DTYPE)
        for ids in corpus.reference_token_ids(text for _, text in docs)
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(docs, starts, encoded)
    ]


def test_frame_contains_length_and_masked_checksums():
    def masked_crc32(data):
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", -5, 1, 2, 7, 65_535)
    expected = length + masked_crc32(length) + payload + masked_crc32(payload)
    assert records.serialize_record(-5, np.array([7, 65_535])) == expected


def test_wide_token_ids_round_trip_and_corruption_is_detected():
    frame = records.serialize_record(None, np.array([1, 65_536]))
    doc_id, ids = records.read_record(pa.BufferReader(frame))
    assert (doc_id, ids.tolist()) == (None, [1, 65_536])

    # Deliberately corrupt the frame with a bit flip or truncation at each byte offset.
    flipped = [
        frame[:n] + bytes([frame[n] ^ 1]) + frame[n + 1 :] for n in range(len(frame))
    ]
    for corrupted in [*flipped, *(frame[:n] for n in range(len(frame)))]:
        with pytest.raises(OSError, match="damaged"):
            records.read_record(pa.BufferReader(corrupted))


def test_edge_case_rows_round_trip_with_ordered_and_shuffled_reads(
    spark, draw, tokenizer_path, tmp_path
):
    docs = [
        (None, "no id"),
        (-3, "twin"),
        (-3, "twin"),
        *enumerate(corpus.EDGE_CASE_TEXTS),
    ]
    docs += [(doc_id, corpus.random_text(draw, 20)) for doc_id in range(10, 50)]
    docs.append((2**62, corpus.random_text(draw, 1_000) * 200))
    input_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, draw.sample(docs, len(docs)))
    )
    output_dir = str(tmp_path / "token records")

    records.write_records(
        input_df, output_dir, tokenizer_path, end_id=1, file_bytes=1_000
    )

    expected = sort_rows(expected_records(docs))
    assert rows(records.read_records(spark, output_dir)) == expected
    assert (
        len(list(tmp_path.glob("*/*.records")))
        == len(list(tmp_path.glob("*/*.index")))
        > 3
    )
    shuffled, same_seed, other_seed = (
        records.read_shuffled(spark, output_dir, seed).toArrow() for seed in (1, 1, 2)
    )
    assert corpus.to_sorted_tuples(shuffled, *shuffled.column_names) == expected
    assert (
        shuffled["start"].to_pylist()
        == same_seed["start"].to_pylist()
        != other_seed["start"].to_pylist()
    )
    with pytest.raises(PySparkException, match="already exists"):
        records.write_records(input_df, output_dir, tokenizer_path, end_id=1)


def test_duplicate_rows_are_spread_across_write_tasks(
    spark, settings, tokenizer_path, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [(1, "first"), *[(2, "the same again")] * 800, (3, "last")]
    input_df = corpus.make_documents_df(spark, docs).repartition(8)

    records.write_records(input_df, str(tmp_path), tokenizer_path, end_id=1)

    assert rows(records.read_records(spark, str(tmp_path))) == expected_records(docs)
    assert max(column(spark.read.parquet(f"{tmp_path}/manifest"), "records")) < 400


def test_empty_input_writes_no_records(spark, tokenizer_path, tmp_path):
    records.write_records(
        corpus.make_documents_df(spark, []), str(tmp_path), tokenizer_path, end_id=1
    )
    assert rows(records.read_records(spark, str(tmp_path))) == []


def test_job_assigns_global_token_offsets_across_partitions(spark, sample):
    expected = expected_records(corpus.read_sample_documents(sample))
    assert rows(queries.token_records(spark, sample)) == [
        (*record, zlib.crc32(ids)) for *record, ids in expected
    ]
