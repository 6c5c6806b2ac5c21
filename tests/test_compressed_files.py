"""Tests that compressed landing files are smaller and round-trip without data loss."""

from __future__ import annotations

import gzip
import json
from functools import partial

import pytest

from tallyhouse.sources import files
from tallyhouse.warehouse import loads
from tests.support import make_df, rows

TEXTS = ['a "b", c', "back\\slash\\", " padded ", "two\nlines", "Привіт 😀", None]


def read_compressed_files(folder):
    """Decompress the part files under `folder`, asserting a compression ratio above 3:1."""
    compressed = [file.read_bytes() for file in folder.rglob("part-*")]
    contents = list(map(gzip.decompress, compressed))
    assert 3 * sum(map(len, compressed)) < sum(map(len, contents))
    return contents


@pytest.mark.parametrize(
    ("write", "load"),
    [
        (files.write_csv, loads.load_csv),
        (files.write_json, loads.load_json),
        (partial(files.write_json_arrays, rows_per_file=500), loads.load_json),
    ],
    ids=["csv", "lines", "arrays"],
)
def test_text_round_trips_through_compressed_files(
    spark, warehouse, tmp_path, write, load
):
    records = list(enumerate(TEXTS * 400))
    path = tmp_path / "landed"
    write(
        make_df(spark, "n long, text string", records).coalesce(2),
        str(path),
        **files.COMPRESSION_OPTIONS,
    )

    assert load(warehouse, "t", str(path)) == len(records)
    assert rows(warehouse.read("t")) == records and len(read_compressed_files(path)) > 1


def test_json_array_files_span_arrow_batches(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    path = tmp_path / "arrays"
    files.write_json_arrays(
        spark.range(0, 1_200, 1, 1), str(path), 500, **files.COMPRESSION_OPTIONS
    )
    assert sorted(
        len(json.loads(content)) for content in read_compressed_files(path)
    ) == [200, 500, 500]
