"""Tests for storing, merging, loading and exporting warehouse tables."""

from __future__ import annotations

import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse import filesystem, scratch
from tallyhouse.warehouse import loads, merges
from tallyhouse.warehouse.exports import FORMATS, export, read_export
from tallyhouse.warehouse.layouts import Versioning, by_day
from tallyhouse.warehouse.store import MissingTableError, Warehouse
from tests.support import (
    SimulatedCrash,
    column,
    data_files,
    make_df,
    rows,
    stop_before_write,
    utc,
)

SPECIAL_CHARACTER_STRINGS = [
    'a "b", c',
    "back\\slash\\",
    " padded ",
    "line\r\nbreak\n",
    "#Привіт 😀",
    None,
]


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "n long", zip(values))


def test_table_persists_across_warehouse_instances(spark, warehouse, numbers):
    assert warehouse.replace("t", numbers(1, 2)) == 2
    reopened = Warehouse(spark, warehouse.root)
    assert rows(reopened.sizes()) == [("t", 2, 1)]
    assert rows(reopened.describe("t")) == [("t", 1, "n", "bigint")]
    assert column(
        reopened.sql("SELECT n FROM T WHERE n > :least", {"least": 1}), "n"
    ) == [2]


@pytest.mark.parametrize("partition_by", ["'all'", "n % 2"])
def test_replace_accepts_query_on_same_table(warehouse, numbers, partition_by):
    warehouse.create("t", numbers().schema, partition_by)
    warehouse.append("t", numbers(1, 2))
    warehouse.replace("t", warehouse.sql("SELECT string(n * 10) AS text FROM t"))
    assert rows(warehouse.read("t")) == [("10",), ("20",)]


def test_sql_is_isolated_between_warehouses(spark, warehouse, numbers):
    warehouse.replace("t", numbers(1))
    assert column(warehouse.sql("SELECT n FROM t"), "n") == [1]
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        Warehouse.temporary(spark).sql("SELECT n FROM t")


def test_failed_write_leaves_table_unchanged(spark, warehouse, numbers):
    warehouse.replace("t", numbers(1))
    value = when(col("id") == 7, raise_error("broken row")).otherwise(col("id"))
    failing_df = spark.range(8, numPartitions=8).select(value.alias("n"))
    rewrite_methods = warehouse.replace_partitions, warehouse.rewrite
    for write in (warehouse.replace, warehouse.append, *rewrite_methods):
        with pytest.raises(PySparkException, match="broken row"):
            write("t", failing_df)
        assert column(warehouse.read("t"), "n") == [1]
    warehouse.append("t", numbers(2))
    assert column(warehouse.read("t"), "n") == [1, 2]


def test_append_does_not_commit_orphaned_task_output(warehouse, numbers):
    warehouse.replace("t", numbers(1))
    orphaned_task_dir = Path(
        warehouse.location("t"), "_temporary/0/task_1_0001_m_000000"
    )
    numbers(2).write.parquet(f"{orphaned_task_dir}/table_part=all")
    warehouse.append("t", numbers(2))
    assert column(warehouse.read("t"), "n") == [1, 2]


def test_rows_are_sorted_within_data_files(warehouse, numbers):
    warehouse.create("t", numbers().schema, "n % 2", sort_by=["n"])
    warehouse.append("t", numbers(5, 2, 3, 4, 1, 0))
    values_per_file = [
        pd.read_parquet(file)["n"].tolist() for file in data_files(warehouse.root)
    ]
    assert sorted(values_per_file) == [[0, 2, 4], [1, 3, 5]]


def test_empty_replace_truncates_table_unless_keep_if_empty(warehouse, numbers):
    warehouse.replace("t", numbers(1))
    assert warehouse.replace("t", numbers(), keep_if_empty=True) == 0
    assert column(warehouse.read("t"), "n") == [1]
    warehouse.replace("t", numbers())
    assert column(warehouse.read("t"), "n") == []


def test_tables_are_confined_to_their_own_directories(warehouse, numbers):
    with pytest.raises(ValueError):
        warehouse.replace("../escape", numbers(1))
    with pytest.raises(MissingTableError):
        warehouse.read("absent")
    unrelated_file = Path(warehouse.root, "notes", "keep.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    warehouse.replace("notes", numbers(1))
    assert list(unrelated_file.parent.iterdir()) == [unrelated_file]


def test_rebuild_retains_old_data_files(warehouse, numbers):
    warehouse.replace("t", numbers(1))
    old_files = data_files(warehouse.location("t"))
    with warehouse.rebuilding(["t"]) as staging:
        staging.create("t", numbers().schema)
        assert column(warehouse.read("t"), "n") == [1]
    assert rows(warehouse.read("t")) == [] and data_files(warehouse.root) == old_files


def test_rejects_legacy_table_without_versioning_metadata(warehouse, numbers):
    warehouse.create("t", numbers().schema)
    metadata_path = Path(warehouse.root, "_tables", "t.json")
    metadata_path.write_text(
        metadata_path.read_text().replace(', "versioning": null', "")
    )
    with pytest.raises(ValueError, match="predates"):
        warehouse.append("t", numbers(1))


def test_reads_selected_partitions_without_directory_listing(
    spark, warehouse, monkeypatch
):
    df = make_df(spark, "key string, n int", [("a/b:c", 1), (None, 2), ("other", 3)])
    warehouse.create("t", df.schema, "key")
    warehouse.append("t", df)
    partitions = warehouse.partitions_for("t", df.filter("n < 3"))
    monkeypatch.delattr(filesystem, "list_names")
    assert rows(warehouse.read("t", [*partitions, "absent"])) == [
        ("a/b:c", 1),
        (None, 2),
    ]


def test_both_rename_strategies_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    other_path = str(tmp_path / "other")
    for text in ("first", "second"):
        filesystem.write_text(spark, path, text)
    assert filesystem.read_text(spark, path) == "second"
    filesystem.write_text(spark, other_path, "third")
    fs, source = filesystem._resolve(spark, other_path)
    filesystem._rename_with_overwrite(
        spark, fs, source, filesystem._resolve(spark, path)[1]
    )
    assert [file.read_text() for file in tmp_path.iterdir()] == ["third"]


class TestMerges:
    @pytest.fixture
    def events(self, spark, warehouse):
        def make_events(*times):
            return make_df(
                spark, "at timestamp", [(utc(f"2025-01-{time}"),) for time in times]
            )

        warehouse.create("log", make_events().schema, by_day("at"))
        return make_events

    @pytest.fixture
    def versions(self, spark):
        return lambda *values: make_df(
            spark, "key string, version int, text string", values
        )

    def test_appends_only_rows_after_cursor(self, warehouse, events):
        assert (
            merges.append_newer(warehouse, "log", events("01T09:00", "02T10:00"), "at")
            == 2
        )
        batch_df = events(
            "02T09:59", "02T10:00", "02T10:00:00.000001", "02T10:00:00.000001"
        )
        assert merges.append_newer(warehouse, "log", batch_df, "at") == 2
        assert merges.append_newer(warehouse, "log", batch_df, "at") == 0

    @pytest.mark.parametrize("loaded_before", [[], ["01T00:00"]])
    def test_retry_completes_partial_commit(self, warehouse, events, loaded_before):
        merges.append_newer(warehouse, "log", events(*loaded_before), "at")
        source_df = events("01T00:00", "02T00:00", "03T00:00", "03T00:00")
        with stop_before_write(warehouse, "log"), pytest.raises(SimulatedCrash):
            merges.append_newer(warehouse, "log", source_df, "at")
        warehouse.append("log", events("03T00:00"))
        with pytest.raises(ValueError, match="incomplete"):
            merges.compact(warehouse, "log")

        merges.append_newer(warehouse, "log", source_df, "at")

        assert rows(warehouse.read("log")) == rows(source_df)

    def test_lookback_loads_late_arriving_rows_including_duplicates(
        self, warehouse, events
    ):
        merges.append_newer(warehouse, "log", events("05T10:00"), "at")
        source_df = events("01T00:00", "04T10:00", "05T10:00", "05T10:00", "06T00:00")
        assert (
            merges.append_newer(warehouse, "log", source_df, "at", timedelta(days=1))
            == 3
        )
        assert rows(warehouse.read("log")) == rows(source_df)[1:]

    def test_reads_latest_version_and_preserves_existing_files(
        self, warehouse, versions
    ):
        warehouse.create(
            "t", versions().schema, versioning=Versioning(["key"], ["version"])
        )
        initial_df = versions(
            ("a", 1, "old"), ("b", 5, "kept"), ("c", 1, "far"), (None, 1, "old")
        )
        warehouse.append("t", initial_df)
        files_before = data_files(warehouse.root)
        updates_df = versions(
            ("a", 2, None), ("b", 5, "kept"), ("b", 4, "stale"), (None, 2, "new")
        )

        assert warehouse.append("t", updates_df) == 3
        assert column(warehouse.read("t"), "text") == ["far", "kept", "new", None]
        assert merges.compact(warehouse, "t") == 4
        assert column(warehouse.read("t"), "text") == ["far", "kept", "new", None]
        assert len(pd.read_parquet(warehouse.location("t"))) == 4
        assert files_before < data_files(warehouse.root)

    def test_newer_version_replaces_entire_group_without_duplicates(
        self, warehouse, versions
    ):
        old_df = versions(("a", 1, "x"), ("a", 1, "y"), ("a", 1, "z"))
        new_df = versions(("a", 2, "x"), ("a", 2, "w"))
        warehouse.create(
            "t", old_df.schema, versioning=Versioning(["key"], ["version"], ["text"])
        )
        for batch_df in (old_df, new_df, new_df, old_df):
            warehouse.append("t", batch_df)
        assert rows(warehouse.read("t")) == rows(new_df)


class TestLoads:
    def test_load_csv_infers_schema_and_forwards_options(self, warehouse, tmp_path):
        (tmp_path / "in.csv").write_text('n;day;text\n1;2025-01-02;"a;""b""\nc"\n')
        assert loads.load_csv(warehouse, "t", str(tmp_path / "in.csv"), sep=";") == 1
        assert rows(warehouse.read("t")) == [(1, date(2025, 1, 2), 'a;"b"\nc')]

    @pytest.mark.parametrize(
        "text", ['{"n": [1]}\n{"n": [2]}', '\n [{"n": [1]},\n{"n": [2]}\n]']
    )
    def test_detects_json_lines_and_json_arrays(self, warehouse, tmp_path, text):
        (tmp_path / "in.json").write_text(text)
        assert loads.load_json(warehouse, "t", str(tmp_path / "in.json")) == 2
        assert column(warehouse.read("t"), "n") == [[1], [2]]

    def test_accepts_any_column_name_except_reserved(
        self, warehouse, numbers, tmp_path
    ):
        (tmp_path / "in.csv").write_text("page.path,price ($)\n/,2\n")
        loads.load_csv(warehouse, "t", str(tmp_path / "in.csv"))
        assert warehouse.read("t").first().asDict() == {
            "page.path": "/",
            "price ($)": 2,
        }
        with pytest.raises(ValueError, match="reserved"):
            loads.load_frame(warehouse, "t", numbers(1).toDF("table_part"))

    def test_raises_if_table_exists_and_replace_is_false(self, warehouse, numbers):
        assert (
            loads.load_frame(warehouse, "t", pd.DataFrame({"n": [1]}), replace=False)
            == 1
        )
        with pytest.raises(loads.TableExistsError):
            loads.load_frame(warehouse, "t", numbers(2), replace=False)
        assert column(warehouse.read("t"), "n") == [1]


class TestExports:
    @pytest.fixture
    def table(self, spark, warehouse):
        values = [
            (text, utc("2025-01-01T00:00:00.000123"))
            for text in SPECIAL_CHARACTER_STRINGS
        ]
        warehouse.replace(
            "t", make_df(spark, "text string, at timestamp", values).coalesce(1)
        )
        return warehouse.read("t")

    @pytest.mark.parametrize("file_format", FORMATS)
    def test_text_and_timestamps_round_trip(
        self, spark, warehouse, table, tmp_path, file_format
    ):
        path = str(tmp_path / "out")
        assert export(warehouse, "t", path, file_format)
        assert rows(read_export(spark, path, file_format, table.schema)) == rows(table)
        with pytest.raises(ValueError, match="already exists"):
            export(warehouse, "t", path, file_format)

    def test_exports_are_readable_by_standard_parsers(self, warehouse, table, tmp_path):
        for file_format in ("csv", "json"):
            export(
                warehouse, "SELECT * FROM t", str(tmp_path / file_format), file_format
            )
        with next(tmp_path.glob("csv/*.csv")).open(
            newline="", encoding="utf-8"
        ) as file:
            assert [
                row["text"] or None for row in csv.DictReader(file)
            ] == SPECIAL_CHARACTER_STRINGS
        with next(tmp_path.glob("json/*.json")).open(encoding="utf-8") as file:
            assert [
                json.loads(line)["text"] for line in file
            ] == SPECIAL_CHARACTER_STRINGS

    @pytest.mark.parametrize("file_format", ["csv", "json"])
    def test_empty_result_writes_nothing(self, warehouse, table, tmp_path, file_format):
        assert not export(
            warehouse, "FROM t |> WHERE false", str(tmp_path / "out"), file_format
        )
        assert not (tmp_path / "out").exists()


class TestScratch:
    def test_materializes_to_checkpoint_dir(self, spark, numbers):
        df, count = scratch.materialize_and_count(numbers(1, 2), "test")
        checkpoint_files = data_files(spark.conf.get("spark.checkpoint.dir"))
        assert count == 2
        assert {
            Path(file.removeprefix("file://")) for file in df.inputFiles()
        } <= checkpoint_files

    def test_context_manager_cleans_up_only_its_own_files(self, spark, numbers):
        retained_df = scratch.materialize(numbers(1), "test")
        with scratch.materialized(numbers(2), "test") as temp_df:
            files = [
                Path(file.removeprefix("file://")) for file in temp_df.inputFiles()
            ]
            assert column(temp_df, "n") == [2]
        assert not any(map(Path.exists, files)) and column(retained_df, "n") == [1]

    def test_cluster_requires_shared_checkpoint_dir(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="all executors can reach"):
            scratch.create_scratch_folder(spark, "test")
