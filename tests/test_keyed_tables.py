"""Test that keyed table cost scales with changed rows: bucketing, compaction and tombstones."""

from __future__ import annotations

import json
import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyhouse.operators.key_filter import KeyFilter, split_by_bloom_filter
from tallyhouse.sync import tasks
from tallyhouse.sync.web_reports import sync_search
from tallyhouse.warehouse import merges, table_files
from tallyhouse.warehouse.compaction import CompactionPolicy, compact_partitions, upsert
from tallyhouse.warehouse.layouts import Versioning, by_month
from tallyhouse.warehouse.store import Warehouse
from tests.support import (
    SimulatedCrash,
    column,
    data_files,
    executed_plan,
    make_df,
    make_raw_df,
    rows,
    count_shuffled_rows,
    shuffles_of_writes,
    stop_before_write,
    stop_during_commit,
)

LATEST_VERSIONING = Versioning(["key"], ["version"])


@pytest.fixture
def versions(spark):
    return lambda *values: make_df(spark, "key long, version int, text string", values)


@pytest.mark.parametrize(
    ("bounds", "mechanism"),
    [
        ((9, 9), r"PushedFilters: \[In\(key"),
        ((0, 9), "BroadcastHashJoin"),
        ((0, 0), "MergeJoin"),
    ],
)
def test_key_filter_strategies_return_same_rows(
    spark, as_if_large, tmp_path, bounds, mechanism
):
    records = [("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", None), ("f", 9)]
    make_df(spark, "text string, key long", records).write.parquet(
        path := str(tmp_path / "t")
    )
    key_filter = KeyFilter(make_df(spark, "key long", zip([1, 3, 3, None, 4])), *bounds)
    filtered_df = key_filter.apply(spark.read.parquet(path))
    assert re.search(mechanism, executed_plan(filtered_df))
    assert rows(filtered_df) == [("a", 1), ("c", 3), ("d", 3)]


def test_key_filter_avoids_full_table_shuffle_above_broadcast_limit(spark, as_if_large):
    key_filter = KeyFilter(
        spark.range(0, 200_000, 200).toDF("key"), max_listed=0, max_broadcast=0
    )
    filtered_df = key_filter.apply(spark.range(200_000).toDF("key"))
    assert count_shuffled_rows(filtered_df) <= 4_000 and filtered_df.count() == 1_000


@pytest.mark.parametrize("keys", [range(0), range(0, 20_000, 100)])
def test_bloom_filter_split_keeps_each_row_once_without_shuffling_input(
    spark, as_if_large, keys
):
    splits = split_by_bloom_filter(
        spark.range(20_000).toDF("key"), make_df(spark, "key long", zip(keys))
    )
    candidate_keys, unmatched_keys = (column(df, "key") for df in splits)
    assert set(keys) <= set(candidate_keys) and len(candidate_keys) <= 2 * len(keys)
    assert sorted(candidate_keys + unmatched_keys) == list(range(20_000))
    assert all(count_shuffled_rows(df) <= len(keys) for df in splits)


class TestBucketedBase:
    @pytest.fixture
    def table(self, warehouse, versions):
        warehouse.create(
            "t", versions().schema, versioning=LATEST_VERSIONING, bucketed=True
        )
        upsert(warehouse, "t", versions(*((key, 5, "first") for key in range(2_000))))
        return "t"

    @pytest.fixture
    def fetches(self, spark):
        def build(first_id, count, version):
            records = [
                {
                    "fetch_id": first_id + n,
                    "id": f"task{n}",
                    "comments": [{"id": f"note{n}"}],
                }
                for n in range(count)
            ]
            return make_raw_df(spark, "task_payloads", records).withColumn(
                "date_updated", lit(version)
            )

        return build

    def test_out_of_order_fetch_is_merged(self, warehouse, fetches):
        landed_df = fetches(0, 3, "1")
        tasks.sync_tasks(
            warehouse, landed_df.filter("fetch_id != 1"), with_children=False
        )
        counts = tasks.sync_tasks(warehouse, landed_df, with_children=False)
        assert counts == {"new": 1, "updated": 0, "unchanged": 2}

    @pytest.mark.parametrize("still_landed", [0, 3_000])
    def test_incremental_sync_and_read_shuffle_only_the_delta(
        self, warehouse, fetches, as_if_large, still_landed
    ):
        tasks.sync_tasks(warehouse, fetches(0, 3_000, "1"))
        files_before = data_files(warehouse.root)
        landed_df = fetches(0, still_landed, "1").union(fetches(5_000, 10, "2"))
        with shuffles_of_writes() as shuffles:
            counts = tasks.sync_tasks(warehouse, landed_df)

        assert counts == {"new": 0, "updated": 10, "unchanged": still_landed}
        assert (
            0 < sum(shuffles) <= 150
            and len(data_files(warehouse.root) - files_before) == 2
        )
        for table in (tasks.TASKS, tasks.COMMENTS):
            current_df = warehouse.read(table)
            assert 0 < count_shuffled_rows(current_df) <= 20
            assert column(current_df, "fetch_id") == [
                *range(10, 3_000),
                *range(5_000, 5_010),
            ]

    def test_lookup_scans_one_bucket(
        self, spark, warehouse, versions, table, as_if_large
    ):
        warehouse.append(table, versions((7, 6, "newer"), (8, 6, "other")))
        result_df = warehouse.lookup(table, make_df(spark, "key long", [(7,)]))
        assert "SelectedBucketsCount: 1 out of 4" in executed_plan(result_df)
        assert rows(result_df) == [(7, 6, "newer")]
        with pytest.raises(ValueError, match="no key"):
            warehouse.lookup(table, make_df(spark, "text string", [("first",)]))

    def test_upsert_keeps_highest_version_regardless_of_order(
        self, warehouse, versions, table
    ):
        rng = random.Random(1)
        expected = dict.fromkeys(range(2_000), 5)
        locations = set()
        for size in (3, 3, 3, 3, 1_500, 3):
            batch = [
                (rng.randrange(1_990, 2_000 + size), rng.randint(3, 9))
                for _ in range(size)
            ]
            batch_df = versions(*((key, version, "first") for key, version in batch))
            upsert(
                warehouse,
                table,
                batch_df,
                CompactionPolicy(max_writes=2, max_delta_share=0.3),
            )
            for key, version in batch:
                expected[key] = max(version, expected.get(key, 0))
            assert rows(warehouse.read(table), "key", "version") == sorted(
                expected.items()
            )
            assert warehouse.files(table).writes_in("all") <= 2
            locations.add(warehouse.location(table))
        assert len(locations) == 2

    def test_crash_during_base_compaction_preserves_rows(
        self, warehouse, versions, table
    ):
        updates_df = versions(*((key, 6, "second") for key in range(2_000)))
        with stop_before_write(warehouse, table, after=1), pytest.raises(
            SimulatedCrash
        ):
            upsert(warehouse, table, updates_df)
        assert rows(warehouse.read(table)) == rows(updates_df)
        upsert(warehouse, table, updates_df)
        assert rows(warehouse.read(table)) == rows(updates_df)
        assert count_shuffled_rows(warehouse.read(table)) == 0

    def test_bucket_count_grows_with_base_size(self, warehouse, table, monkeypatch):
        monkeypatch.setattr(table_files, "_BUCKET_BYTES", 1_000)
        assert merges.compact(warehouse, table) == 2_000
        assert len(warehouse.read(table).inputFiles()) > 8

    def test_handles_special_characters_in_path_and_leaves_catalog_empty(
        self, spark, tmp_path, versions
    ):
        warehouse = Warehouse(spark, str(tmp_path / "Ann's 100% house"), buckets=2)
        warehouse.create(
            "t", versions().schema, versioning=LATEST_VERSIONING, bucketed=True
        )
        upsert(warehouse, "t", versions((1, 1, None)))
        assert rows(warehouse.sql("FROM t")) == [(1, 1, None)]
        assert not spark.catalog.listTables()
        with pytest.raises(PySparkException, match="needs every key"):
            upsert(warehouse, "t", versions((None, 1, "lost")))


class TestPartitionCompaction:
    @pytest.fixture
    def figures(self, spark, warehouse):
        def build(version, *months):
            values = [(month and date(2025, month, 1), version) for month in months]
            return make_df(spark, "day date, version int", values)

        versioning = Versioning(["day"], ["version"])
        warehouse.create("t", build(0).schema, by_month("day"), versioning=versioning)
        upsert(warehouse, "t", build(0, 1, 2, 3, None))
        return build

    def test_repeated_upserts_limit_file_count_and_leave_other_partitions_intact(
        self, warehouse, figures
    ):
        other_files = sorted(
            warehouse.read("t", ["2025-01-01", "2025-02-01"]).inputFiles()
        )
        for version in range(1, 101):
            upsert(warehouse, "t", figures(version, 3))
        assert (
            len(warehouse.read("t", ["2025-03-01"]).inputFiles())
            <= CompactionPolicy.max_writes
        )
        assert (
            sorted(warehouse.read("t", ["2025-01-01", "2025-02-01"]).inputFiles())
            == other_files
        )
        assert column(warehouse.read("t"), "version") == [0, 0, 0, 100]

        active_files = {
            Path(file.removeprefix("file://"))
            for file in warehouse.read("t").inputFiles()
        }
        unused_files = set().union(*map(data_files, warehouse.unused_folders("t")))
        assert data_files(warehouse.root) - unused_files == active_files

    def test_inactive_partition_is_read_without_shuffle(self, warehouse, figures):
        upsert(warehouse, "t", figures(1, 3, None))
        assert 2 <= count_shuffled_rows(warehouse.read("t")) <= 4
        upsert(warehouse, "t", figures(2, 4))
        assert count_shuffled_rows(warehouse.read("t")) == 0
        assert column(warehouse.read("t"), "version") == [0, 0, 1, 1, 2]

    def test_crash_during_compaction_preserves_rows(self, warehouse, figures):
        upsert(warehouse, "t", figures(1, 1, 2, 3))
        snapshot_df = warehouse.read("t")
        with stop_during_commit(warehouse, "t"), pytest.raises(SimulatedCrash):
            compact_partitions(warehouse, "t", warehouse.partitions("t"))
        assert column(warehouse.read("t"), "version") == [0, 1, 1, 1]
        assert compact_partitions(warehouse, "t", warehouse.partitions("t")) == 4
        assert rows(warehouse.read("t")) == rows(snapshot_df)

    def test_report_sync_auto_compacts_restated_date_range(self, spark, warehouse):
        def sync(payload_id, month, *queries):
            body = json.dumps({"rows": [{"keys": [query]} for query in queries]})
            date_range = {
                "start_date": date(2025, month, 1),
                "end_date": date(2025, month, 9),
            }
            payload = {
                "payload_id": payload_id,
                "report": "search_query",
                "body": body,
                **date_range,
            }
            sync_search(
                warehouse,
                make_raw_df(spark, "report_payloads", [payload]),
                ["search_query"],
            )

        sync(1, 1, "old", "older")
        sync(2, 1, "restated")
        sync(3, 2, "later")

        stored_df = spark.read.parquet(*warehouse.read("search_query").inputFiles())
        assert column(stored_df, "query") == ["later", "restated"]


def test_keyed_table_supports_legacy_metadata(warehouse, versions):
    warehouse.create("t", versions().schema, versioning=LATEST_VERSIONING)
    metadata_path = Path(warehouse.root, "_tables", "t.json")
    legacy_keys = ("folder", "schema", "partition_by", "sort_by", "versioning")
    metadata_path.write_text(
        json.dumps(
            {key: json.loads(metadata_path.read_text())[key] for key in legacy_keys}
        )
    )
    for version in (1, 2):
        upsert(warehouse, "t", versions((7, version, "text")))
    assert rows(warehouse.read("t")) == [(7, 2, "text")]
    assert (
        merges.compact(warehouse, "t")
        == compact_partitions(warehouse, "t", ["all"])
        == 1
    )


class TestTombstones:
    @pytest.fixture
    def swap(self, spark, warehouse, versions):
        def replace(keys, *texts):
            replacement_df = versions(*((keys[0], 0, text) for text in texts))
            return warehouse.replace_groups(
                "t", make_df(spark, "key long", zip(keys)), replacement_df
            )

        warehouse.create(
            "t", versions().schema, warehouse.by_hash("key"), group_key="key"
        )
        warehouse.append("t", versions((1, 0, "a"), (1, 0, "b"), (2, 0, "other")))
        return replace

    def test_group_can_be_replaced_deleted_and_reinserted(self, warehouse, swap):
        files_before = data_files(warehouse.root)
        for texts in (["c"], [], ["d", "d"]):
            assert swap([1, 3], *texts) == len(texts)
            assert column(warehouse.sql("FROM t"), "text") == [*texts, "other"]
        assert files_before < data_files(warehouse.location("t"))

    @pytest.mark.parametrize("writes_done", [0, 1, 2])
    def test_crash_at_any_step_leaves_only_old_rows_visible(
        self, warehouse, swap, writes_done
    ):
        for _ in range(2):
            with stop_before_write(warehouse, "t", writes_done), pytest.raises(
                SimulatedCrash
            ):
                swap([1], "draft")
            assert column(warehouse.read("t"), "text") == ["a", "b", "other"]
        swap([1], "c")
        assert column(warehouse.read("t"), "text") == ["c", "other"]

    def test_read_shuffles_only_tombstones_until_compacted(
        self, warehouse, swap, as_if_large
    ):
        swap([1], "c")
        assert 0 < count_shuffled_rows(warehouse.read("t")) <= 2
        assert merges.compact(warehouse, "t") == 2
        assert "Join" not in executed_plan(warehouse.read("t"))
        swap([1], "d")
        assert column(warehouse.read("t"), "text") == ["d", "other"]

    def test_exceeding_tombstone_limit_triggers_compaction(
        self, warehouse, swap, monkeypatch
    ):
        monkeypatch.setattr(table_files, "MAX_TOMBSTONE_BYTES", 0)
        swap([1], "c")
        assert column(warehouse.files("t").appended(), "text") == ["c", "other"]

    def test_first_group_replacement_adds_missing_revisions(
        self, warehouse, versions, swap
    ):
        warehouse.replace("t", versions((1, 0, "a"), (2, 0, "other")))
        swap([1], "c")
        assert column(warehouse.read("t"), "text") == ["c", "other"]
