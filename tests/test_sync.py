"""Tests for sync idempotency, full reloads, empty inputs and failure recovery."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.plans import discover_plans
from tallyhouse.plans.inputs import read_recent_logs
from tallyhouse.sources import ux, web_reports
from tallyhouse.sources.landing import Landing
from tallyhouse.sync import daily, logs, tasks, web_exports
from tallyhouse.sync.backlog import split_into_runs
from tallyhouse.sync.documents import DuplicateIdError, sync_documents
from tallyhouse.sync.history import HISTORY, backfill_by_day
from tallyhouse.sync.web_reports import sync_search
from tallyhouse.warehouse.store import Warehouse
from tests.support import (
    SimulatedCrash,
    column,
    data_files,
    executed_plan,
    make_df,
    land,
    make_raw_df,
    rows,
    sample_dir,
    stop_before_write,
    stop_during_commit,
    utc,
)


def snapshot_tables(warehouse):
    return {
        name: rows(warehouse.read(name).drop("synced_at")) for name in warehouse.names()
    }


@pytest.fixture(scope="module")
def landing(spark):
    return Landing(spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def synced(spark, landing):
    warehouse = Warehouse.temporary(spark)
    daily.sync_sources(warehouse, landing)
    return warehouse


class TestDailySync:
    def test_stops_at_failed_source_and_completes_on_restart(
        self, warehouse, landing, synced
    ):
        with stop_before_write(warehouse, tasks.TASKS), pytest.raises(
            daily.SyncError
        ) as exc_info:
            daily.sync_sources(warehouse, landing)
        assert exc_info.value.source == "tasks"
        assert set(column(daily.inventory(warehouse), "source")) == {
            "logs",
            "documents",
            "tasks",
        }

        daily.sync_sources(warehouse, landing)
        assert snapshot_tables(warehouse) == snapshot_tables(synced)

    def test_rerun_skips_parsing_and_writing(self, landing, synced, monkeypatch):
        snapshot = snapshot_tables(synced)
        files = data_files(synced.root)
        for parser in (ux, web_reports):
            monkeypatch.delattr(parser, "parse_as")
        counts = daily.sync_sources(
            synced, landing, ["logs", "tasks", "search", "traffic", "ux"]
        )
        assert counts["tasks"].pop("unchanged") == landing.read("task_payloads").count()
        assert not any(count for source in counts.values() for count in source.values())
        assert snapshot_tables(synced) == snapshot and data_files(synced.root) == files

    def test_date_filter_prunes_partitions(self, spark, synced):
        plan_df = read_recent_logs(spark, synced.root, date(2025, 6, 16), days=7)
        sql_df = synced.sql(
            "SELECT email FROM activity_logs WHERE date >= DATE '2025-06-16' - 7"
        )
        for df in (plan_df, sql_df):
            assert re.search(
                r"PartitionFilters: \[[^]]*>= 2025-06-09", executed_plan(df)
            )

    @pytest.mark.parametrize(
        ("source", "table"), [("logs", "modal_opens"), ("tasks", tasks.TASKS)]
    )
    def test_failed_full_reload_preserves_existing_rows(
        self, landing, synced, source, table
    ):
        rows_before = rows(synced.read(table))
        with stop_during_commit(synced, table), pytest.raises(daily.SyncError):
            daily.sync_sources(synced, landing, [source], full=True)
        assert rows_before and rows(synced.read(table)) == rows_before

    @pytest.mark.parametrize(
        ("source", "table"),
        [("tasks", tasks.COMMENTS), ("tasks", tasks.TASKS), ("search", "search_page")],
    )
    def test_rerun_completes_interrupted_commit(
        self, warehouse, landing, synced, source, table
    ):
        with stop_during_commit(warehouse, table), pytest.raises(daily.SyncError):
            daily.sync_sources(warehouse, landing, [source])
        assert 0 < warehouse.read(table).count() < synced.read(table).count()
        daily.sync_sources(warehouse, landing, [source])
        for name in daily.SOURCES[source].tables:
            assert rows(warehouse.read(name)) == rows(synced.read(name))

    @pytest.mark.parametrize(
        "name", ["plan_segments", "unified_orders", "ux_top_lists"]
    )
    def test_plan_results_match_on_warehouse_and_landing_zone(
        self, spark, landing, synced, name
    ):
        plan = discover_plans()[name]
        assert rows(plan(spark, synced.root)) == rows(plan(spark, landing.root))


class TestLogs:
    NAME = "not_found_domains"

    def land(self, root, file, *timestamps):
        path = (
            root / f"{self.NAME}.jsonl" / f"event_month={timestamps[0][:7]}-01" / file
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(json.dumps({"created_at": ts}) for ts in timestamps))
        return path

    def test_late_arriving_rows_require_full_reload(self, spark, warehouse, tmp_path):
        landing = Landing(spark, str(tmp_path))
        self.land(tmp_path, "first", "2025-02-01 10:00:00")
        logs.sync_logs(warehouse, landing, [self.NAME])
        self.land(tmp_path, "second", "2025-02-01 09:59:00", "2025-02-01 10:01:00")

        assert logs.sync_logs(warehouse, landing, [self.NAME]) == {self.NAME: 1}
        assert logs.sync_logs(warehouse, landing, [self.NAME], full=True) == {
            self.NAME: 3
        }
        assert rows(warehouse.sizes()) == [(self.NAME, 3, 3)]

    def test_prunes_month_partitions_before_cursor(self, spark, warehouse, tmp_path):
        landing = Landing(spark, str(tmp_path))
        january_file = self.land(tmp_path, "first", "2025-01-31 23:59:59")
        self.land(tmp_path, "first", "2025-02-01 00:00:00")
        logs.sync_logs(warehouse, landing, [self.NAME])
        january_file.write_text("deliberately corrupted for the test")
        self.land(tmp_path, "second", "2025-02-02 00:00:00")

        assert logs.sync_logs(warehouse, landing, [self.NAME]) == {self.NAME: 1}


def test_backfill_resumes_from_last_loaded_day(spark, warehouse):
    timestamps = [
        utc(f"2025-01-0{day}T{hour}:00")
        for day in (1, 2, 4, 5)
        for hour in ("00", "12", "12")
    ]
    source_df = make_raw_df(spark, HISTORY, [{"observed_at": ts} for ts in timestamps])
    backfill_by_day(
        warehouse, source_df.filter(col("observed_at") < utc("2025-01-02T06:00"))
    )
    first_day_files = warehouse.read(HISTORY, ["2025-01-01"]).inputFiles()

    with stop_before_write(warehouse, HISTORY, after=2), pytest.raises(SimulatedCrash):
        backfill_by_day(warehouse, source_df, days_per_commit=1)
    resumed_df = backfill_by_day(warehouse, source_df)

    assert rows(resumed_df) == [
        (date(2025, 1, 4), 3, 0, 3),
        (date(2025, 1, 5), 3, 3, 3),
    ]
    assert rows(warehouse.read(HISTORY)) == rows(source_df)
    assert warehouse.read(HISTORY, ["2025-01-01"]).inputFiles() == first_day_files


def test_empty_extract_or_duplicate_ids_do_not_overwrite_collection(spark, warehouse):
    def sync(*ids):
        docs = [
            {"doc_id": doc_id, "collection": "users", "doc": "{}"} for doc_id in ids
        ]
        return sync_documents(
            warehouse, make_raw_df(spark, "app_documents", docs), ["users"]
        )

    sync("gone")
    assert sync("a", "b") == {"users": 2}
    assert sync() == {"users": 0}
    with pytest.raises(DuplicateIdError, match="'c'"):
        sync("c", "c")
    assert column(warehouse.read("users"), "id") == ["a", "b"]


class TestTasks:
    @pytest.fixture
    def fetches(self, spark):
        def make_fetches(**versions):
            records = [
                {
                    "fetch_id": ord(name),
                    "id": "task",
                    "name": name,
                    "date_updated": version,
                    "comments": [{"id": name}],
                }
                for name, version in versions.items()
            ]
            return make_raw_df(spark, "task_payloads", records)

        return make_fetches

    def test_rerun_does_not_apply_previously_skipped_fetch(self, warehouse, fetches):
        tasks.sync_tasks(warehouse, fetches(a="7"))
        batch_df = fetches(b="5", c=None, d="3", e="3")

        assert tasks.sync_tasks(warehouse, batch_df) == {
            "new": 0,
            "updated": 2,
            "unchanged": 2,
        }
        assert tasks.sync_tasks(warehouse, batch_df) == {
            "new": 0,
            "updated": 0,
            "unchanged": 4,
        }
        assert column(warehouse.read(tasks.TASKS), "name") == ["d"]
        assert column(warehouse.read(tasks.COMMENTS), "comment_id") == ["a", "c", "d"]

    def test_incremental_sync_does_not_rewrite_existing_files(self, warehouse, fetches):
        tasks.sync_tasks(warehouse, fetches(a="7"))
        files_before = data_files(warehouse.root)
        tasks.sync_tasks(warehouse, fetches(b="8"))
        assert files_before < data_files(warehouse.root)
        assert column(warehouse.read(tasks.TASKS), "name") == ["b"]

    def test_full_sync_rebuilds_tables(self, warehouse, fetches):
        tasks.sync_tasks(warehouse, fetches(a="7"))
        assert tasks.sync_tasks(warehouse, fetches(b="5"), full=True)["new"] == 1
        assert column(warehouse.read(tasks.COMMENTS), "comment_id") == ["b"]


def test_search_sync_handles_out_of_order_payloads(spark, warehouse):
    payloads_df = Landing(spark, sample_dir("sf0.01")).read("report_payloads")
    reports = ["search_date", "search_query"]
    baseline_warehouse = Warehouse.temporary(spark)
    sync_search(baseline_warehouse, payloads_df, reports)
    for batch_df in reversed(split_into_runs(payloads_df, "payload_id", 4)):
        sync_search(warehouse, batch_df, reports)
    assert snapshot_tables(warehouse) == snapshot_tables(baseline_warehouse)


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3, 4], [-(2**63), 0, 2**63 - 1]])
def test_split_into_runs_returns_each_row_once_in_order(spark, ids):
    batches = split_into_runs(make_df(spark, "n long", zip(ids)), "n")
    assert [n for batch_df in batches for n in column(batch_df, "n")] == ids


def test_web_daily_reads_only_recent_shards_and_handles_empty_window(
    spark, warehouse, tmp_path
):
    shards = tmp_path / "shards"
    for day in ("20250101", "20250610"):
        make_raw_df(spark, "web_events", [{"event_date": day}]).write.parquet(
            f"{shards}/events_{day}"
        )

    def refresh(lookback_days):
        return web_exports.refresh_web_daily(
            warehouse, str(shards), date(2025, 6, 16), lookback_days
        )

    assert refresh(None) == 2
    for file in data_files(shards / "events_20250101"):
        file.write_text("deliberately corrupted for the test")
    assert [refresh(6), refresh(5)] == [1, 0]
    assert column(warehouse.read(web_exports.WEB_DAILY), "date") == [date(2025, 6, 10)]


def test_search_exports_are_saved_when_web_export_fails(spark, warehouse, tmp_path):
    records = [{"data_date": date(2025, month, 1), "clicks": month} for month in (1, 6)]
    land(tmp_path, "search_impressions", records)
    land(tmp_path, "site_impressions", records[:1])

    def refresh(lookback_days, *sources):
        landing = Landing(spark, str(tmp_path))
        today = date(2025, 6, 16)
        return web_exports.refresh_exports(
            warehouse, landing, today, lookback_days, sources
        )

    row_counts, failures = refresh(None, "search", "web")
    assert row_counts == {"url_impressions": 2, "site_impressions": 1} and list(
        failures
    ) == ["web"]
    assert refresh(30, "search") == ({"url_impressions": 1, "site_impressions": 0}, {})
    assert rows(web_exports.get_daily_export_stats(warehouse)) == [
        ("search", "site_impressions", date(2025, 1, 1), 1, 1, 0, None),
        ("search", "url_impressions", date(2025, 6, 1), 1, 6, 0, None),
    ]
