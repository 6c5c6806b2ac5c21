"""Tests that large CSV files are read in parallel with the same result as a single-task read."""

from __future__ import annotations

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import filesystem
from tallyhouse.sources.files import read_csv
from tallyhouse.warehouse.loads import load_csv
from tests.support import data_files, rows

SINGLE_LINE_VALUES = [
    "plain",
    'a "b"; c, d',
    '"',
    '""',
    "back\\slash\\",
    " padded ",
    "Привіт 😀",
    None,
]
MULTILINE_VALUES = [
    "two\nlines",
    "\n\n",
    '"\n"',
    'a\n1,"looks like a record"\nb',
    "x\n" * 5_000,
]


@pytest.fixture(autouse=True)
def small_splits(settings):
    settings({"spark.sql.files.maxPartitionBytes": "4096"})


def write(path, texts, **dialect):
    rng = random.Random(3)
    records = list(enumerate([*texts, *rng.choices(texts[:-1], k=1_200), texts[-1]]))
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows([("n", "the; text"), *records])
    return records


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


def test_single_line_records_are_read_in_place(spark, tmp_path):
    records = write(path := tmp_path / "in.csv", SINGLE_LINE_VALUES)
    result = read_csv(spark, str(path))
    assert (
        result.inputFiles() == [path.as_uri()] and count_nonempty_partitions(result) > 3
    )
    assert rows(result) == records


@pytest.mark.parametrize(("separator", "ending"), [(",", "\n"), (";", "\r\n")])
def test_preserves_multiline_values_across_splits(
    warehouse, tmp_path, separator, ending
):
    texts = SINGLE_LINE_VALUES + MULTILINE_VALUES
    records = write(
        path := tmp_path / "in.csv", texts, delimiter=separator, lineterminator=ending
    )

    assert load_csv(warehouse, "t", str(path), sep=separator) == len(records)

    assert warehouse.read("t").dtypes == [("n", "int"), ("the; text", "string")]
    assert rows(warehouse.read("t")) == records and len(data_files(warehouse.root)) > 3


def test_unescaped_quotes_fall_back_to_single_partition(spark, tmp_path):
    lines = [f'{n},5" disk,"two\nlines",7" disk\n' for n in range(500)]
    (path := tmp_path / "in.csv").write_text("n,a,b,c\n" + "".join(lines))
    result = read_csv(spark, str(path))
    assert count_nonempty_partitions(result) == 1
    assert rows(result) == [(n, '5" disk', "two\nlines", '7" disk') for n in range(500)]


def test_reads_directory_with_large_small_and_compressed_files(spark, tmp_path):
    records = write(
        tmp_path / "large.csv",
        SINGLE_LINE_VALUES + MULTILINE_VALUES,
        lineterminator="\n",
    )
    (tmp_path / "small.csv").write_text('n,the; text\n-1,"a\nb"')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"n,the; text\n-2,c\n"))
    assert rows(read_csv(spark, str(tmp_path))) == [(-2, "c"), (-1, "a\nb"), *records]


def test_split_files_total_less_than_half_the_source_size(spark, tmp_path):
    records = write(path := tmp_path / "in.csv", SINGLE_LINE_VALUES + MULTILINE_VALUES)
    result = read_csv(spark, str(path))
    split_bytes = sum(
        filesystem.size(spark, split_file) for split_file in result.inputFiles()
    )
    assert rows(result) == records and split_bytes < path.stat().st_size / 2
