"""Streaming tests for late data, duplicates, restarts and replays. Emails and keys are synthetic."""

from __future__ import annotations

import base64
import hmac
import json
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import filesystem
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import (
    active_visitors,
    cap_alerts,
    current_visitors,
    log_ingest,
    meeting_notices,
)
from tallyhouse.streaming.ux_snapshots import start_ux_snapshots
from tests.support import (
    column,
    data_files,
    land,
    rows,
    shuffles_of_writes,
    corrupt_files,
    stop_before_write,
    utc,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that lands a new file and runs a stream over all available input.

    If `stop_at` is set, the query fails just before writing that table and is then restarted.
    """

    def run_stream(start_query, input_name, records, stop_at=None, **options):
        land(
            tmp_path,
            input_name,
            records,
            file=f"part{len(list(tmp_path.glob('*/part*')))}",
        )
        stream_df = Landing(spark, str(tmp_path)).stream(input_name)
        if stop_at:
            with stop_before_write(warehouse, stop_at), pytest.raises(
                StreamingQueryException
            ):
                start_query(warehouse, stream_df, **options).awaitTermination()
        query = start_query(warehouse, stream_df, **options)
        query.awaitTermination()
        return query

    return run_stream


def make_unlock_event(request_id, month_day_time, arrival_delay=timedelta()):
    event_time = utc(f"2025-{month_day_time}")
    return {
        "id": request_id,
        "email": "a@x.test",
        "subscription_type": "free",
        "url": "/api/user-unlocks/unlock",
        "timestamp": event_time,
        "date": event_time.date(),
        "landed_at": event_time + arrival_delay,
    }


def make_event(visitor_id, event_minute):
    return {"user_pseudo_id": visitor_id, "event_timestamp": event_minute * 60_000_000}


def timestamp_at_minute(minute):
    return utc("1970-01-01") + timedelta(minutes=minute)


def make_landed_event(visitor_id, event_minute, arrival_minute, country=None):
    return {
        **make_event(visitor_id, event_minute),
        "landed_at": timestamp_at_minute(arrival_minute),
        "country": country,
    }


def test_late_row_does_not_shuffle_existing_partition(feed, warehouse, as_if_large):
    start_query = log_ingest.start_log_ingest
    feed(
        start_query,
        "activity_logs",
        [make_unlock_event(2 * n, f"06-01T{n % 24:02}:00") for n in range(20_000)],
    )
    late_duplicate = make_unlock_event(0, "06-01T00:00")
    late_row = make_unlock_event(1, "06-01T00:00")
    batch = [
        late_duplicate,
        late_row,
        *(make_unlock_event(n, "06-01T23:30") for n in range(50_000, 50_498)),
    ]

    with shuffles_of_writes() as shuffles:
        feed(start_query, "activity_logs", batch)

    assert len(batch) <= sum(shuffles) < 3 * len(batch)
    assert warehouse.read(log_ingest.LOG_TABLE).count() == 20_499


def test_log_ingest_deduplicates_and_counts_rows_beyond_allowed_lateness(
    feed, warehouse
):
    start_query = log_ingest.start_log_ingest
    one_day = timedelta(days=1)
    feed(start_query, "activity_logs", [make_unlock_event(1, "06-01T00:00")] * 2)
    second_batch = [
        make_unlock_event(1, "06-01T00:00"),
        make_unlock_event(2, "01-01T00:00", one_day),
    ]
    feed(start_query, "activity_logs", second_batch, stop_at=log_ingest.BATCH_TABLE)
    feed(
        start_query,
        "activity_logs",
        [make_unlock_event(3, "01-01T00:00", one_day + timedelta(microseconds=1))],
    )

    assert column(warehouse.read(log_ingest.LOG_TABLE), "id") == [1, 2]
    assert rows(warehouse.read(log_ingest.BATCH_TABLE)) == [
        (0, 2, 0),
        (1, 2, 0),
        (2, 1, 1),
    ]


def test_micro_batch_reads_only_affected_partition(feed, warehouse, monkeypatch):
    start_query = log_ingest.start_log_ingest
    table = log_ingest.LOG_TABLE
    feed(start_query, "activity_logs", [make_unlock_event(1, "06-01T00:00")])
    for days_ago in range(1, 3_000):
        # These conflicting partition directories make Spark fail if it lists the whole table.
        partition_dir = Path(
            warehouse.location(table),
            f"date={date(2025, 6, 1) - timedelta(days_ago)}",
            "x=1",
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.parquet").write_text(
            "deliberately corrupted for the test"
        )
    monkeypatch.delattr(filesystem, "list_names")

    feed(start_query, "activity_logs", [make_unlock_event(2, "06-01T00:00")])

    assert column(warehouse.read(table, ["2025-06-01"]), "id") == [1, 2]
    batch_table_files = data_files(warehouse.location(log_ingest.BATCH_TABLE))
    assert len({file.parent for file in batch_table_files}) == 1


def test_late_unlock_event_updates_cap_alert(feed, warehouse):
    start_query = cap_alerts.start_cap_alerts
    table = cap_alerts.CAP_ALERTS
    feed(
        start_query,
        "activity_logs",
        [make_unlock_event(n, f"06-01T1{n}:00") for n in (1, 1, 2)],
    )
    assert rows(warehouse.read(table)) == []
    feed(start_query, "activity_logs", [make_unlock_event(3, "06-01T13:00")])
    assert rows(warehouse.read(table), "request_id", "unlocks") == [(3, 3)]
    feed(
        start_query,
        "activity_logs",
        [make_unlock_event(4, "06-01T01:00")],
        stop_at=table,
    )
    assert rows(warehouse.read(table)) == [
        ("a@x.test", date(2025, 6, 1), 2, utc("2025-06-01T12:00"), 4)
    ]


def test_late_event_updates_active_visitor_windows(feed, warehouse):
    start_query = active_visitors.start_active_visitors
    table = active_visitors.ACTIVE_VISITORS
    feed(
        start_query,
        "web_events",
        [make_event("a", 60), make_event("a", 100_000), make_event(None, 60)],
    )
    feed(
        start_query,
        "web_events",
        [make_event("a", 61), make_event("b", 70)],
        stop_at=table,
    )
    counts_by_minute = {
        row[0].timestamp() / 60: row[3] for row in rows(warehouse.read(table))
    }
    assert counts_by_minute == {
        40: 1,
        50: 2,
        60: 2,
        70: 1,
        99_980: 1,
        99_990: 1,
        100_000: 1,
    }


def test_live_counts_drop_only_events_older_than_watermark(spark, tmp_path):
    batches = [
        [make_event("a", 0)],
        [make_event("a", 1), make_event("b", 2), make_event("c", 600)],
        [make_event("d", 3)],
    ]
    latest_counts = {}

    def collect_updates(batch_df, _):
        latest_counts.update(
            {row[0].timestamp() / 60: row[3] for row in rows(batch_df)}
        )

    for batch_index, batch in enumerate(batches):
        land(tmp_path, "web_events", batch, file=f"part{batch_index}")
        events_df = Landing(spark, str(tmp_path)).stream("web_events")
        counts_df = active_visitors.stream_active_visitors(
            events_df, "1 hour", slide="30 minutes"
        )
        writer = (
            counts_df.writeStream.outputMode("update")
            .foreachBatch(collect_updates)
            .trigger(availableNow=True)
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert latest_counts == {0: 2, 600: 1}


def test_live_windows_close_by_arrival_time_and_evict_state(feed, warehouse):
    start_query = active_visitors.start_live_visitors
    input_name = "web_event_feed"
    feed(
        start_query,
        input_name,
        [make_landed_event("a", 100, 100), make_landed_event("ahead", 9_000, 100)],
    )
    second_batch = [
        make_landed_event("a", 101, 101),
        make_landed_event("b", 100, 170),
        make_landed_event("c", 100, 190),
    ]
    feed(start_query, input_name, second_batch, stop_at=active_visitors.LIVE_VISITORS)
    query = feed(start_query, input_name, [make_landed_event("a", 1_000, 1_000)])

    counts = rows(warehouse.read(active_visitors.LIVE_VISITORS))
    counts_by_minute = {row[0].timestamp() / 60: row[3] for row in counts}
    assert counts_by_minute == {80: 1, 90: 2, 100: 2, 980: 1, 990: 1, 1_000: 1}
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [3, 3]


def test_read_latest_window_scans_single_daily_partition(spark, feed, warehouse):
    start_query = active_visitors.start_live_visitors
    input_name = "web_event_feed"
    table = active_visitors.LIVE_VISITORS
    feed(
        start_query,
        input_name,
        [make_landed_event("a", minute, minute) for minute in range(20, 10_050, 10)],
    )
    feed(start_query, input_name, [make_landed_event("b", 10_040, 10_041)])
    query = feed(
        start_query,
        input_name,
        [make_landed_event(visitor_id, 10_400, 10_400, "PT") for visitor_id in "abc"],
    )

    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    table_df = warehouse.read(table)
    parquet_df = spark.read.option("recursiveFileLookup", True).parquet(
        *table_df.inputFiles()
    )
    assert parquet_df.count() == table_df.count() == 1_008
    corrupt_files(
        file for file in data_files(warehouse.root) if "1970-01-08" not in str(file)
    )
    assert rows(active_visitors.read_latest_window(warehouse)) == [
        (timestamp_at_minute(10_400), timestamp_at_minute(10_430), "PT", 3)
    ]


@pytest.mark.parametrize("stop_at", [current_visitors.ANSWERS, current_visitors.RECENT])
def test_current_visitor_count_spans_midnight_and_evicts_expired_visitors(
    feed, warehouse, stop_at
):
    start_query = current_visitors.start_current_visitors
    input_name = "web_event_feed"
    first_batch = [
        make_landed_event("old", 1_405, 1_405),
        make_landed_event("a", 1_430, 1_431, "PT"),
    ]
    feed(
        start_query,
        input_name,
        [*first_batch, make_landed_event("ahead", 1_433, 1_432)],
    )
    second_batch = [
        make_landed_event("b", 1_420, 1_435),
        make_landed_event("a", 1_445, 1_445, "ES"),
        make_landed_event(None, 0, 1_450),
    ]
    feed(start_query, input_name, second_batch, stop_at=stop_at)

    expected_yesterday = [(False, "PT", 1), (False, None, 1), (True, None, 2)]
    expected_today = [(False, "ES", 1), (False, "PT", 1), (True, None, 1)]
    assert rows(current_visitors.read_daily_snapshots(warehouse)) == [
        *((timestamp_at_minute(1_435), *row) for row in expected_yesterday),
        *((timestamp_at_minute(1_450), *row) for row in expected_today),
    ]

    feed(start_query, input_name, [make_landed_event("late", 1_000, 1_600)])
    corrupt_files(
        file for file in data_files(warehouse.root) if "1970-01-01" in str(file)
    )
    assert rows(current_visitors.read_current_visitors(warehouse)) == [
        (timestamp_at_minute(1_600), True, None, 0)
    ]
    assert column(warehouse.read(current_visitors.RECENT, ["0"]), "user_pseudo_id") == [
        None
    ]


def test_payload_replay_is_idempotent(feed, warehouse):
    groups = [
        {"metricName": name, "information": [{}, {}]}
        for name in ("Traffic", "OS", "Device")
    ]
    payload = {"payload_id": 1, "report": "ux", "fetched_at": utc("2025-01-01")}
    feed(
        start_ux_snapshots,
        "report_payloads",
        [{**payload, "body": json.dumps(groups)}],
        "ux_os",
    )
    non_empty_tables_df = warehouse.sizes().filter("row_count > 0")
    assert rows(non_empty_tables_df, "table_name", "row_count") == [
        ("ux_devices", 2),
        ("ux_os", 2),
        ("ux_snapshots", 1),
    ]


def test_forged_delivery_is_ignored_and_does_not_block_valid_retry(feed, warehouse):
    def make_delivery(
        delivery_id, webhook_id, title, signing_key=b"key", recording_id=9
    ):
        payload = json.dumps({"recording_id": recording_id, "title": title}).encode()
        digest = hmac.digest(
            signing_key, f"{webhook_id}.1.".encode() + payload, "sha256"
        )
        return {
            "delivery_id": delivery_id,
            "received_at": utc(f"2025-01-0{delivery_id}"),
            "webhook_id": webhook_id,
            "webhook_timestamp": "1",
            "signature": f"v1,{base64.b64encode(digest).decode()}",
            "payload": payload,
        }

    start_query = meeting_notices.start_meeting_notices
    table = meeting_notices.NOTIFIED_MEETINGS
    secret = base64.b64encode(b"key").decode()
    first_batch = [
        make_delivery(1, "m1", "forged", b"other"),
        make_delivery(4, "m2", "renamed"),
    ]
    second_batch = [
        make_delivery(2, "m1", "original"),
        make_delivery(3, "m1", "original"),
    ]
    feed(start_query, "webhook_deliveries", first_batch, secret=secret)
    feed(start_query, "webhook_deliveries", second_batch, stop_at=table, secret=secret)
    assert rows(warehouse.read(table)) == [
        (9, "renamed", None, None, utc("2025-01-02"), 2, 3)
    ]

    files_before = data_files(warehouse.location(table))
    feed(
        start_query,
        "webhook_deliveries",
        [make_delivery(5, "m3", "next", recording_id=10)],
        secret=secret,
    )
    (added_file,) = data_files(warehouse.location(table)) - files_before
    assert pq.read_table(added_file)["recording_id"].to_pylist() == [10]
