"""End-to-end CLI tests on the smallest sample dataset."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import format_string, size, split

from tallyhouse.cli import main
from tallyhouse.transcripts.answers import EXCERPT_SEPARATOR
from tests.support import SAMPLE_WEBHOOK_SECRET, land, sample_dir, utc
from tests.test_transcripts import listing


def load_letter_model():
    """Return a stub embedding model based on vowel counts."""
    return lambda texts: [
        [1 + text.count(letter) for letter in "aeiou"] for text in texts
    ]


def count_excerpts(_question, context):
    """Stub the answer model by reporting the number of excerpts in the context."""
    return format_string("%d excerpts", size(split(context, EXCERPT_SEPARATOR)))


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0) -> str:
        assert main(list(map(str, args))) == exit_code
        return capsys.readouterr().out

    return run_command


def test_sync_query_export_and_load(run, tmp_path):
    landing = sample_dir("sf0.001")
    warehouse_dir = tmp_path / "house"
    assert "modal_opens" in run("sync", landing, warehouse_dir, "--source", "logs")
    assert "false" not in run("status", landing, warehouse_dir)
    assert "'modal_opens': 0" in run(
        "sync-log", landing, warehouse_dir, "modal_opens", "--lookback-days", 7
    )
    assert "response_time_ms" in run("describe", warehouse_dir, "activity_logs")
    run(
        "export",
        warehouse_dir,
        "SELECT DISTINCT type FROM modal_opens",
        tmp_path / "out",
        "--format",
        "json",
    )
    run("load", warehouse_dir, "types", tmp_path / "out", "--format", "json")
    assert "no longer used" in run("compact", warehouse_dir, "types")
    assert "guest_post" in run("query", warehouse_dir, "SELECT * FROM types")
    assert "catalogue" in run(
        "report", "feature_adoption", warehouse_dir, "--as-of", "2025-04-01"
    )


def test_transcripts_and_streams(run, tmp_path):
    landing = sample_dir("sf0.001")
    warehouse_dir = tmp_path / "house"
    secret = tmp_path / "secret"
    assert "1536" in run("transcripts", landing, warehouse_dir)
    assert "don't answer" in run("ask", warehouse_dir, "Xylophones?")
    secret.write_text(SAMPLE_WEBHOOK_SECRET + "\n")
    deliveries_dir = tmp_path / "landing" / "webhook_deliveries.parquet"
    deliveries_dir.mkdir(parents=True)
    (deliveries_dir / "part.parquet").symlink_to(
        f"{landing}/webhook_deliveries.parquet"
    )
    run("stream", "webhooks", deliveries_dir.parent, warehouse_dir, exit_code=1)
    run(
        "stream",
        "webhooks",
        deliveries_dir.parent,
        warehouse_dir,
        "--secret-file",
        secret,
    )
    assert "notified_meetings" in run("tables", warehouse_dir)


def test_transcript_search_uses_custom_models(run, tmp_path):
    landing = sample_dir("sf0.001")
    warehouse_dir = tmp_path / "house"
    embedder = "--embedder", f"{__name__}:load_letter_model"
    run("transcripts", landing, warehouse_dir, *embedder)
    assert "|5          |" in run("transcript-status", warehouse_dir)
    assert "true" in run("list-transcripts", warehouse_dir)
    assert (
        run("search", warehouse_dir, "pricing", "--hits", 2, *embedder).count("\n|1  ")
        == 2
    )
    model = "--model", f"{__name__}:count_excerpts"
    assert (
        run("ask", warehouse_dir, "pricing", "--hits", 3, *embedder, *model)
        == "3 excerpts\n"
    )
    run("search", warehouse_dir, "pricing", exit_code=1)
    run("index-speakers", landing, warehouse_dir, *embedder)
    assert (
        run("who", warehouse_dir, "pricing", "--hits", 1, *embedder).count("\n|1  ")
        == 1
    )


def test_exports_only_selected_collection_and_format(run, tmp_path):
    options = "--collection", "users", "--only-format", "json"
    run("export-documents", sample_dir("sf0.001"), tmp_path, *options)
    assert list(tmp_path.glob("*/*")) == [tmp_path / "json" / "users"]


def test_refreshes_exports_and_snapshots(run, tmp_path):
    for name in ("search_impressions", "site_impressions"):
        land(tmp_path, name, [{"data_date": date(2025, 6, 1)}])
    output = run(
        "refresh-exports",
        tmp_path,
        tmp_path / "house",
        "2025-06-16",
        "--only",
        "search",
    )
    assert "'url_impressions': 1, 'site_impressions': 1" in output
    assert int(run("refresh-snapshots", sample_dir("sf0.001"), tmp_path / "house")) > 0


def test_report_accepts_period_dimensions_and_urls(run):
    settings = "days=30", "reports=usage", "usage_by=method,url", "urls=/api/projects"
    options = ["--as-of=2025-04-01", *(f"--set={setting}" for setting in settings)]
    output = run("report", "period_comparison", sample_dir("sf0.001"), *options)
    assert "|GET  |/api/projects|requests" in output and "traffic" not in output


def test_webhook_verification_requires_secret(run, tmp_path):
    report_args = "report", "webhook_verification", sample_dir("sf0.001")
    run(*report_args, exit_code=1)
    (tmp_path / "secret").write_text(SAMPLE_WEBHOOK_SECRET)
    assert "true" in run(*report_args, "--secret-file", tmp_path / "secret")


def test_plan_parameters_can_be_set(run):
    landing = sample_dir("sf0.001")
    assert "frontpage" in run("report", "history_lookup", landing)
    assert "frontpage" not in run(
        "report", "history_lookup", landing, "--set", "domain=no.example"
    )


def test_failures_return_nonzero_exit_code(run, tmp_path):
    run("sync", tmp_path / "nothing", tmp_path / "house", exit_code=1)
    run("describe", tmp_path / "house", "absent", exit_code=1)
    run(
        "report",
        "top_urls",
        sample_dir("sf0.001"),
        "--as-of",
        "2025-01-01",
        exit_code=1,
    )
    run("report", "plan_segments", sample_dir("sf0.001"), exit_code=1)


def test_runs_ad_hoc_web_reports(run, tmp_path):
    records = [
        {"data_date": date(2025, 6, day), "query": "Buy", "clicks": day}
        for day in (1, 9)
    ]
    land(tmp_path, "search_impressions", [*records, {**records[1], "query": "other"}])
    land(tmp_path, "web_events", [{"event_date": "20250610", "device": "tablet"}])
    options = "--by=query", "--metric=clicks", "--filter", "query", "contains", "buy"
    assert "|1   |Buy  |9 " in run("search-report", tmp_path, "2025-06-10", *options)
    assert "|Buy  |10 " in run(
        "search-report", tmp_path, "2025-06-10", *options, "--start=9daysAgo"
    )
    assert "tablet" in run("traffic-report", tmp_path, "2025-06-10", "--by=device")
    run("traffic-report", tmp_path, "2025-06-10", "--end=someday", exit_code=1)
    (requests_file := tmp_path / "requests.json").write_text(
        '{"all": {"kind": "search"}}'
    )
    assert "|18.0 " in run("web-requests", tmp_path, "2025-06-10", requests_file)


def test_list_meetings_and_queue_actions_apply_filters(run, tmp_path):
    meeting = {
        "fetch_id": 1,
        "created_at": "2025-03-01T10:00:00Z",
        "action_items": ["Call back"],
    }
    teams = enumerate(["Sales", "Design"])
    land(
        tmp_path,
        "meetings",
        [{**meeting, "recording_id": n, "team": team} for n, team in teams],
    )
    output = run("list-meetings", tmp_path, "--team=Sales", "--after=2025-03-01T09:59")
    assert "Sales" in output and "Design" not in output and "Call back" not in output
    assert "Call back" in run("list-meetings", tmp_path, "--with-action-items")
    queue_args = "queue-actions", tmp_path, tmp_path / "house"
    assert [run(*queue_args, "--team=Design"), run(*queue_args), run(*queue_args)] == [
        f"Queued {count}.\n" for count in (1, 1, 0)
    ]


def test_shows_current_visitors(run, tmp_path):
    event = {
        "event_timestamp": 0,
        "landed_at": utc("1970-01-01T00:40"),
        "user_pseudo_id": "a",
    }
    land(tmp_path, "web_event_feed", [{**event, "country": "Peru"}], file="part")
    run(
        "stream",
        "current-visitors",
        tmp_path,
        warehouse_dir := tmp_path / "house",
        "--minutes=45",
    )
    run("stream", "live-visitors", tmp_path, warehouse_dir)
    assert "Peru" in run("visitors-now", warehouse_dir) and "Peru" in run(
        "live-window", warehouse_dir
    )


def test_builds_and_audits_derived_tables(run, tmp_path):
    land(tmp_path, "task_payloads", [{"fetch_id": 1, "id": "task"}])
    land(
        tmp_path,
        "activity_logs",
        [{"id": 1, "url": "/api/domains/search", "request_body": "{"}],
    )
    assert run("task-history", tmp_path, warehouse_dir := tmp_path / "house") == "1\n"
    assert f"{warehouse_dir}/task_status_history\n" in run("unused", warehouse_dir)
    run("sync-log", tmp_path, warehouse_dir, "activity_logs")
    assert "'entries': 0, 'unreadable': 1" in run("unpack-searches", warehouse_dir)
    assert run("audit", warehouse_dir).count("|reference") == 25


def test_resyncs_single_recording(run, tmp_path):
    land(
        tmp_path,
        "meetings",
        [listing(1, 7, "draft"), listing(2, 7, "final"), listing(3, 8, "x")],
    )
    assert (
        run("resync", tmp_path, warehouse_dir := tmp_path / "house", 7)
        == "Indexed 1 recordings.\n"
    )
    assert "final" in run("query", warehouse_dir, "SELECT text FROM transcript_index")
    assert "Kept 0 rows" in run(
        "compact", warehouse_dir, "transcript_ledger", "--partition=all"
    )
    run("compact", warehouse_dir, "transcripts", "--partition=0", exit_code=1)
