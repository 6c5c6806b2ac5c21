"""The command line: sync, inspect, query, load, export, report and stream."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans import discover_plans
from tallyhouse.plans.inputs import table
from tallyhouse.reports import web_requests
from tallyhouse.session import build_session
from tallyhouse.sources import document_fields
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming.active_visitors import (
    read_latest_window,
    start_active_visitors,
    start_live_visitors,
)
from tallyhouse.streaming.cap_alerts import start_cap_alerts
from tallyhouse.streaming.current_visitors import (
    ACTIVE_WINDOW_MINUTES,
    start_current_visitors,
    read_current_visitors,
)
from tallyhouse.streaming.log_ingest import start_log_ingest
from tallyhouse.streaming.meeting_notices import start_meeting_notices
from tallyhouse.streaming.ux_snapshots import start_ux_snapshots
from tallyhouse.sync import (
    action_items,
    daily,
    integrity,
    logs,
    search_entries,
    web_exports,
)
from tallyhouse.sync.history import HISTORY, backfill_by_day, refresh_monthly_snapshots
from tallyhouse.sync.task_history import extend_status_history
from tallyhouse.transcripts.answers import generate_answers, generate_extractive_answers
from tallyhouse.transcripts.embedding import DEFAULT_EMBEDDER, resolve_embedder
from tallyhouse.transcripts.index import SpeakerIndex
from tallyhouse.transcripts.meetings import MeetingFilter, select_meetings
from tallyhouse.transcripts.rendering import select_usable_listings
from tallyhouse.transcripts.store import TranscriptStore
from tallyhouse.warehouse import exports, loads, merges
from tallyhouse.warehouse.compaction import compact_partitions
from tallyhouse.warehouse.store import MissingTableError, Warehouse

log = logging.getLogger(__name__)

_LOADERS = {
    "parquet": loads.load_parquet,
    "csv": loads.load_csv,
    "json": loads.load_json,
}
# Each stream with the raw input that it reads.
_STREAMS = {
    "logs": (start_log_ingest, "activity_logs"),
    "cap-alerts": (start_cap_alerts, "activity_logs"),
    "visitors": (start_active_visitors, "web_events"),
    "live-visitors": (start_live_visitors, "web_event_feed"),
    "current-visitors": (start_current_visitors, "web_event_feed"),
    "ux": (start_ux_snapshots, "report_payloads"),
    "webhooks": (start_meeting_notices, "webhook_deliveries"),
}


class _Call(argparse.Namespace):
    """A command's arguments, and the things that they name."""

    spark: SparkSession
    embedder: str = DEFAULT_EMBEDDER

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse_dir)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.landing_dir)

    @property
    def transcripts(self) -> TranscriptStore:
        return TranscriptStore(self.warehouse, resolve_embedder(self.embedder))

    @property
    def speaker_index(self) -> SpeakerIndex:
        return SpeakerIndex(self.warehouse, resolve_embedder(self.embedder))

    @property
    def asked(self) -> DataFrame:
        return create_literal_df(
            self.spark, [(1, self.question)], "question_id long, question string"
        )

    @property
    def secret(self) -> str | None:
        return self.secret_file and self.secret_file.read_text()

    @property
    def criteria(self) -> MeetingFilter:
        people = self.recorded_by, self.team, self.invitee_domain
        return MeetingFilter(self.after, self.before, *people, self.attendance)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    call = _build_parser().parse_args(argv, _Call())
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    call.spark = build_session(call.master)
    call.spark.sparkContext.setLogLevel(call.spark_log_level)
    try:
        result = call.run(call)
    except (daily.SyncError, MissingTableError, ValueError) as failure:
        log.error("%s", failure)
        return 1
    if isinstance(result, DataFrame):
        result.show(call.rows, truncate=False)
    elif result is not None:
        print(result)
    return 0


def _sync(call: _Call) -> DataFrame:
    """Sync all sources in order, or the named ones."""
    daily.sync_sources(
        call.warehouse, call.landing, call.source or daily.SOURCES, call.full
    )
    return _tables(call)


def _sync_log(call: _Call) -> dict[str, int]:
    """Sync one log."""
    lookback = timedelta(days=call.lookback_days) if call.lookback_days else None
    return logs.sync_logs(call.warehouse, call.landing, [call.log], call.full, lookback)


def _status(call: _Call) -> DataFrame:
    """Show how far each stored log lags behind."""
    return logs.sync_status(call.warehouse, call.landing)


def _backfill(call: _Call) -> DataFrame:
    """Backfill the domain history by day."""
    return backfill_by_day(call.warehouse, call.landing.read(HISTORY)).orderBy("day")


def _refresh_exports(call: _Call) -> web_exports.Refreshed:
    """Replace the site and URL search exports, the experience tables and the daily web totals."""
    sources = call.only or web_exports.SOURCES
    return web_exports.refresh_exports(
        call.warehouse, call.landing, call.as_of, call.days, sources
    )


def _refresh_snapshots(call: _Call) -> int:
    """Condense the domain history into monthly snapshots."""
    return refresh_monthly_snapshots(call.warehouse, call.landing.read(HISTORY))


def _refresh_search(call: _Call) -> int:
    """Replace the stored search export."""
    export = call.landing.read(web_exports.SEARCH_EXPORT)
    return web_exports.refresh_search_export(
        call.warehouse, export, call.as_of, call.days
    )


def _refresh_web(call: _Call) -> int:
    """Replace the daily web totals from a folder of event shards."""
    return web_exports.refresh_web_daily(
        call.warehouse, call.shard_dir, call.as_of, call.days
    )


def _tables(call: _Call) -> DataFrame:
    """List the tables that hold rows."""
    return daily.inventory(call.warehouse).orderBy("table_name")


def _describe(call: _Call) -> DataFrame:
    """Show a table's columns."""
    return call.warehouse.describe(call.table)


def _compact(call: _Call) -> str:
    """Rewrite a table, or some partitions of a keyed one, into few files without old versions."""
    if call.partition:
        return f"Kept {compact_partitions(call.warehouse, call.table, call.partition)} rows."
    old = call.warehouse.location(call.table)
    return f"Kept {merges.compact(call.warehouse, call.table)} rows; {old} is no longer used."


def _unused(call: _Call) -> str:
    """List the folders that compactions and rebuilds have left behind, for you to remove."""
    warehouse = call.warehouse
    return "\n".join(
        path for name in warehouse.names() for path in warehouse.unused_folders(name)
    )


def _audit(call: _Call) -> DataFrame:
    """Look for orphans and repeated business keys, and store the offending rows."""
    return integrity.run_integrity_checks(call.warehouse).orderBy(
        "kind", "table_name", "column_name"
    )


def _task_history(call: _Call) -> int:
    """Extend the history of each task's spells in the statuses of the workflow."""
    return extend_status_history(call.warehouse, call.landing.read("task_payloads"))


def _unpack_searches(call: _Call) -> dict[str, int]:
    """Store every domain that the synced price searches asked for as a row of its own."""
    return search_entries.sync_search_entries(
        call.warehouse, call.warehouse.read("activity_logs")
    )


def _query(call: _Call) -> DataFrame:
    """Run Spark SQL over the tables."""
    return call.warehouse.sql(call.sql)


def _load(call: _Call) -> str:
    """Load files into a table."""
    rows = _LOADERS[call.format](
        call.warehouse, call.table, call.path, not call.no_replace
    )
    return f"Loaded {rows} rows into {call.table}."


def _export(call: _Call) -> str:
    """Export a table or the result of a query."""
    written = exports.export(call.warehouse, call.table_or_sql, call.path, call.format)
    return f"Exported to {call.path}." if written else "No rows; nothing was written."


def _export_documents(call: _Call) -> str:
    """Export the landed collections, or some of them, as CSV, JSON or both."""
    layout = document_fields.export_collections(
        call.landing.read("app_documents"),
        call.path,
        call.limit,
        call.collection,
        [call.only_format] if call.only_format else document_fields.FORMATS,
    )
    return f"Exported {len(layout)} collections to {call.path}."


def _report(call: _Call) -> DataFrame | None:
    """Run a plan on a landing folder or a warehouse."""
    plan = discover_plans()[call.plan]
    given = dict(setting.split("=", 1) for setting in call.set)
    if call.as_of:
        given["as_of"] = call.as_of.isoformat()
    if call.secret:
        given["secret"] = call.secret
    result = plan(call.spark, call.data_dir, **_parse_plan_arguments(plan, given))
    if call.output:
        return result.write.parquet(call.output)
    return result.orderBy(result.columns[:3])


def _parse_plan_arguments(
    plan: Callable, given: Mapping[str, str]
) -> dict[str, object]:
    parameters = list(inspect.signature(plan).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if unknown := given.keys() - defaults.keys():
        raise ValueError(
            f"{plan.__name__} takes {sorted(defaults)}, not {sorted(unknown)}."
        )
    if "as_of" in defaults.keys() - given.keys():
        raise ValueError(f"{plan.__name__} needs --as-of, the day to take for today.")
    return {
        name: _parse_as_default_type(defaults[name], text)
        for name, text in given.items()
    }


def _parse_as_default_type(default: object, text: str) -> object:
    if default is None:
        return text
    if isinstance(default, tuple):
        return tuple(filter(None, text.split(",")))
    if isinstance(default, datetime):
        return _moment(text)
    return getattr(type(default), "fromisoformat", type(default))(text)


def _moment(text: str) -> datetime:
    """Read an ISO time. Without a zone it is UTC, like every other time here."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _traffic_report(call: _Call) -> DataFrame:
    """Report web traffic by any dimensions, over an explicit or relative range."""
    return _run_ad_hoc_report(call, web_requests.TrafficRequest, metrics=["sessions"])


def _search_report(call: _Call) -> DataFrame:
    """Report search performance by any dimensions and filters, or overall."""
    return _run_ad_hoc_report(call, web_requests.SearchRequest, filters=call.filter)


def _run_ad_hoc_report(
    call: _Call, kind: type[web_requests.Request], **fields
) -> DataFrame:
    given = {
        "metrics": call.metric,
        "start": call.start,
        "end": call.end,
        "limit": call.limit,
    }
    fields |= {name: value for name, value in given.items() if value is not None}
    source = table(call.spark, call.data_dir, kind.reads)
    return web_requests.answer(kind(call.by, **fields), source, call.as_of).orderBy(
        "rank"
    )


def _web_requests(call: _Call) -> DataFrame | None:
    """Answer a JSON file of named traffic and search requests."""
    requests = web_requests.parse_requests(Path(call.path).read_text(encoding="utf-8"))
    result = discover_plans()["web_report_requests"](
        call.spark, call.data_dir, call.as_of, requests
    )
    return (
        result.write.parquet(call.output)
        if call.output
        else result.orderBy(result.columns[:3])
    )


def _list_meetings(call: _Call) -> DataFrame:
    """List the meetings that meet all the given criteria, newest first."""
    extras = call.with_transcript, call.with_action_items
    chosen = select_meetings(
        call.landing.read("meetings"), {"asked": call.criteria}, *extras
    )
    return chosen.drop("selection").orderBy(
        "created_at", "recording_id", ascending=False
    )


def _queue_actions(call: _Call) -> str:
    """Queue the new action items of the meetings that meet all the given criteria."""
    listings = call.landing.read("meetings")
    return f"Queued {action_items.queue_action_items(call.warehouse, listings, call.criteria)}."


def _visitors_now(call: _Call) -> DataFrame:
    """Show who is on the site, as the current-visitors stream last saw it."""
    return read_current_visitors(call.warehouse).orderBy(
        "is_total", "active_users", ascending=False
    )


def _live_window(call: _Call) -> DataFrame:
    """Show the latest window of the live-visitors stream."""
    return read_latest_window(call.warehouse).orderBy("active_users", ascending=False)


def _plans(_: _Call) -> str:
    """List the plans."""
    return "\n".join(
        f"{name:30}{plan.__doc__}" for name, plan in discover_plans().items()
    )


def _transcripts(call: _Call) -> DataFrame:
    """Sync and index the meeting transcripts."""
    store = call.transcripts
    log.info(
        "Synced transcripts: %s", store.sync(call.landing.read("meetings"), call.force)
    )
    log.info("Indexed %d recordings", store.embed(call.force))
    return store.status()


def _resync(call: _Call) -> str:
    """Store and index some recordings again, from their latest listings."""
    store = call.transcripts
    listings = call.landing.read("meetings")
    store.sync(
        listings.filter(listings.recording_id.isin(call.recording_ids)), force=True
    )
    return f"Indexed {store.embed()} recordings."


def _transcript_status(call: _Call) -> DataFrame:
    """Show the last transcript sync, the recordings in each state and the size of the index."""
    return call.transcripts.status()


def _list_transcripts(call: _Call) -> DataFrame:
    """List the synced recordings, newest first."""
    return call.transcripts.listing().orderBy("date", "recording_id", ascending=False)


def _search(call: _Call) -> DataFrame:
    """Find the transcript chunks closest to a question."""
    return call.transcripts.index.search(call.asked, call.hits).orderBy("rank")


def _ask(call: _Call) -> str:
    """Answer a question from the indexed transcripts, in quotes or through a model."""
    hits = call.transcripts.index.search(call.asked, call.hits)
    if call.model:
        return (
            generate_answers(call.asked, hits, pkgutil.resolve_name(call.model))
            .first()
            .answer
        )
    return generate_extractive_answers(call.asked, hits).first().answer


def _index_speakers(call: _Call) -> None:
    """Build the index of what each speaker said."""
    call.speaker_index.rebuild(select_usable_listings(call.landing.read("meetings")))


def _who(call: _Call) -> DataFrame:
    """Find who spoke about a question, and in which passage."""
    return call.speaker_index.search(call.asked, call.hits, call.speaker).orderBy(
        "rank"
    )


def _stream(call: _Call) -> None:
    """Run a stream until it has caught up, or for good at an interval."""
    start, raw_input = _STREAMS[call.job]
    options = {"interval": call.interval}
    if start is start_meeting_notices:
        options["secret"] = call.secret
    if start is start_current_visitors:
        options["minutes"] = call.minutes
    stream = call.landing.stream(raw_input, call.files_per_batch)
    start(call.warehouse, stream, **options).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of a result to print"
    )
    parser.add_argument("--spark-log-level", default="ERROR")
    commands = parser.add_subparsers(required=True, metavar="command")

    flag = {"action": "store_true"}
    day = {"type": date.fromisoformat}
    repeatable = {"action": "append", "default": []}
    settings = {
        "log": {"choices": logs.LOG_TIME_COLUMNS},
        "job": {"choices": _STREAMS},
        "plan": {"choices": discover_plans(), "metavar": "plan"},
        "as_of": day,
        "recording_ids": {"type": int, "nargs": "+"},
        "--partition": {**repeatable, "help": "such as 2025-05-01 for that month"},
        "--as-of": {**day, "help": "the day to take for today"},
        "--set": {
            **repeatable,
            "help": "a plan parameter, as name=value or name=one,two",
        },
        "--source": {"choices": daily.SOURCES, "action": "append"},
        "--only": {"choices": web_exports.SOURCES, "action": "append"},
        "--collection": {**repeatable, "help": "export only this collection"},
        "--only-format": {"choices": document_fields.FORMATS},
        "--speaker": {**repeatable, "help": "search only what this speaker said"},
        "--hits": {"type": int, "default": 5, "help": "excerpts to retrieve"},
        "--embedder": {
            "default": DEFAULT_EMBEDDER,
            "help": "hashing-SIZE, or module:load_model",
        },
        "--model": {
            "help": "module:function that answers from question and context columns"
        },
        "--format": {"choices": exports.FORMATS, "default": "parquet"},
        "--full": {**flag, "help": "reload from scratch"},
        "--force": {**flag, "help": "redo what is already done"},
        "--no-replace": {**flag, "help": "fail if the table exists"},
        "--days": {"type": int, "help": "keep only the last days"},
        "--lookback-days": {"type": int, "help": "also pick up rows up to this late"},
        "--limit": {
            "type": int,
            "help": "rows per report, or documents per collection",
        },
        "--by": {**repeatable, "help": "a dimension"},
        "--metric": {
            "action": "append",
            "help": "a metric; the first one ranks the rows",
        },
        "--filter": {
            **repeatable,
            "nargs": 3,
            "metavar": ("DIMENSION", "OPERATOR", "TEXT"),
        },
        "--start": {
            "help": "the first day: a date, today, yesterday or such as 7daysAgo"
        },
        "--end": {"help": "the last day, in the same forms"},
        "--after": {
            "type": _moment,
            "help": "an exclusive bound on the meeting's time",
        },
        "--before": {
            "type": _moment,
            "help": "an exclusive bound on the meeting's time",
        },
        "--recorded-by": repeatable,
        "--team": repeatable,
        "--invitee-domain": repeatable,
        "--attendance": {"choices": ("any", "internal", "external"), "default": "any"},
        "--with-transcript": flag,
        "--with-action-items": flag,
        "--minutes": {
            "type": int,
            "default": ACTIVE_WINDOW_MINUTES,
            "help": "how long a visitor counts as here",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--interval": {"help": 'such as "1 minute"'},
        "--files-per-batch": {"type": int},
        "--secret-file": {"type": Path, "help": "a file that holds the webhook secret"},
    }

    def command(run: Callable[[_Call], object], arguments: str) -> None:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for argument in arguments.split():
            sub.add_argument(argument, **settings.get(argument, {}))

    command(_sync, "landing_dir warehouse_dir --source --full")
    command(_sync_log, "landing_dir warehouse_dir log --full --lookback-days")
    command(_status, "landing_dir warehouse_dir")
    command(_backfill, "landing_dir warehouse_dir")
    command(_refresh_snapshots, "landing_dir warehouse_dir")
    command(_refresh_exports, "landing_dir warehouse_dir as_of --days --only")
    command(_refresh_search, "landing_dir warehouse_dir as_of --days")
    command(_refresh_web, "shard_dir warehouse_dir as_of --days")
    command(_tables, "warehouse_dir")
    command(_describe, "warehouse_dir table")
    command(_compact, "warehouse_dir table --partition")
    command(_unused, "warehouse_dir")
    command(_audit, "warehouse_dir")
    command(_task_history, "landing_dir warehouse_dir")
    command(_unpack_searches, "warehouse_dir")
    command(_query, "warehouse_dir sql")
    command(_load, "warehouse_dir table path --format --no-replace")
    command(_export, "warehouse_dir table_or_sql path --format")
    command(_export_documents, "landing_dir path --limit --collection --only-format")
    command(_plans, "")
    command(_report, "plan data_dir --as-of --set --secret-file --output")
    command(_traffic_report, "data_dir as_of --by --metric --start --end --limit")
    command(
        _search_report, "data_dir as_of --by --metric --start --end --limit --filter"
    )
    command(_web_requests, "data_dir as_of path --output")
    criteria = "--after --before --recorded-by --team --invitee-domain --attendance"
    command(
        _list_meetings, f"landing_dir {criteria} --with-transcript --with-action-items"
    )
    command(_queue_actions, f"landing_dir warehouse_dir {criteria}")
    command(_transcripts, "landing_dir warehouse_dir --force --embedder")
    command(_resync, "landing_dir warehouse_dir recording_ids --embedder")
    command(_transcript_status, "warehouse_dir")
    command(_list_transcripts, "warehouse_dir")
    command(_search, "warehouse_dir question --hits --embedder")
    command(_ask, "warehouse_dir question --hits --embedder --model")
    command(_index_speakers, "landing_dir warehouse_dir --embedder")
    command(_who, "warehouse_dir question --hits --speaker --embedder")
    pace = "--interval --files-per-batch"
    command(_stream, f"job landing_dir warehouse_dir {pace} --secret-file --minutes")
    command(_visitors_now, "warehouse_dir")
    command(_live_window, "warehouse_dir")
    return parser
