"""Query plans for recorded meetings: transcripts, search, question answering and topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.neighbour_recall import find_neighbours_at_recall
from tallyhouse.plans.inputs import table
from tallyhouse.sources.webhooks import verify_deliveries
from tallyhouse.sync.action_items import QUEUE_TABLE, queue_action_items
from tallyhouse.sync.backlog import split_into_runs
from tallyhouse.transcripts import answers, rendering
from tallyhouse.transcripts.chunking import chunk
from tallyhouse.transcripts.embedding import DEFAULT_EMBEDDER, resolve_embedder
from tallyhouse.transcripts.index import INDEX, SPEAKER_INDEX, ChunkIndex, SpeakerIndex
from tallyhouse.transcripts.meetings import MeetingFilter, select_meetings
from tallyhouse.transcripts.store import TRANSCRIPTS, TranscriptStore
from tallyhouse.transcripts.summaries import summarize
from tallyhouse.transcripts.topics import cluster_topics
from tallyhouse.warehouse.store import Warehouse

_SPRING_DATE_RANGE = {
    "after": datetime(2025, 2, 1, tzinfo=timezone.utc),
    "before": datetime(2025, 6, 1, tzinfo=timezone.utc),
}
DEFAULT_MEETING_FILTERS = {
    "customer_calls": MeetingFilter(
        **_SPRING_DATE_RANGE,
        teams=["Sales", "Product"],
        invitee_domains=["agency.example", "bulkbuyer.example"],
        attendance="external",
    ),
    "internal": MeetingFilter(**_SPRING_DATE_RANGE, attendance="internal"),
    "by_recorder": MeetingFilter(
        **_SPRING_DATE_RANGE, recorded_by=["staff0@shop.example", "staff1@shop.example"]
    ),
}

FIRST_INDEX_BUILD_TIME = datetime(2025, 5, 1, tzinfo=timezone.utc)


def meeting_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer calls, internal meetings and meetings recorded by specific users."""
    listings = table(spark, data_dir, "meetings")
    return select_meetings(listings, DEFAULT_MEETING_FILTERS, include_action_items=True)


def meeting_action_tasks(
    spark: SparkSession,
    data_dir: str,
    after: datetime | None = datetime(2025, 1, 10, tzinfo=timezone.utc),
    before: datetime | None = None,
    recorded_by: Sequence[str] = (),
    teams: Sequence[str] = ("Sales", "Product", "Support"),
    invitee_domains: Sequence[str] = (),
    attendance: str = "external",
) -> DataFrame:
    """Queue the action items of matching meetings and return the task board queue."""
    criteria = MeetingFilter(
        after, before, recorded_by, teams, invitee_domains, attendance
    )
    warehouse = Warehouse.temporary(spark)
    for batch in split_into_runs(table(spark, data_dir, "meetings"), "fetch_id"):
        queue_action_items(warehouse, batch, criteria)
    return warehouse.read(QUEUE_TABLE)


def webhook_verification(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Verify the signature of each landed webhook delivery. Requires the signing secret."""
    deliveries = verify_deliveries(table(spark, data_dir, "webhook_deliveries"), secret)
    return deliveries.select("delivery_id", "webhook_id", "is_valid")


def transcript_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync and return the transcript of every recording ever listed with a usable transcript."""
    store = TranscriptStore(Warehouse.temporary(spark))
    for batch in split_into_runs(table(spark, data_dir, "meetings"), "fetch_id"):
        store.sync(batch)
    transcripts = store.warehouse.read(TRANSCRIPTS)
    return transcripts.select(
        "recording_id", "title", "file_name", "content", "synced_at"
    )


def transcript_sync_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, skipped, empty and malformed listings per sync run."""
    return rendering.compute_run_counts(table(spark, data_dir, "meetings"))


def transcript_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transcript into labelled chunks of up to 15 speaker-turn lines."""
    return chunk(_render_transcripts(spark, data_dir)).drop("source_file")


def transcript_index(
    spark: SparkSession, data_dir: str, first_build: datetime = FIRST_INDEX_BUILD_TIME
) -> DataFrame:
    """Return each recording's state after an index build, an incremental update and a rerun."""
    listings = table(spark, data_dir, "meetings")
    initial_listings = listings.filter(col("fetched_at") < lit(first_build))
    cutoff_id = initial_listings.agg(F.max("fetch_id")).first()[0]
    store = TranscriptStore(Warehouse.temporary(spark))
    for batch in (
        listings.filter(col("fetch_id") <= lit(cutoff_id)),
        listings,
        listings,
    ):
        store.sync(batch)
        store.embed()
    return store.listing()


def transcript_forced_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's state after a forced resync has indexed its later edits."""
    return _build_resynced_store(spark, data_dir).listing()


def transcript_search_after_resync(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the nearest chunks for each question after reindexing edited recordings."""
    questions = table(spark, data_dir, "transcript_questions")
    return _build_resynced_store(spark, data_dir).index.search(questions, limit)


def transcript_index_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last sync, the number of recordings per state and the index size."""
    store = TranscriptStore(Warehouse.temporary(spark))
    store.sync(table(spark, data_dir, "meetings"))
    store.embed()
    return store.status()


def transcript_search(
    spark: SparkSession, data_dir: str, limit: int = 5, embedder: str = DEFAULT_EMBEDDER
) -> DataFrame:
    """Return the nearest chunks for each question.

    Uses the index in `data_dir` if it exists, and otherwise builds a temporary one.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(INDEX):
        index = ChunkIndex(warehouse, resolve_embedder(embedder))
    else:
        index = ChunkIndex(Warehouse.temporary(spark), resolve_embedder(embedder))
        index.put(_render_transcripts(spark, data_dir))
    return index.search(table(spark, data_dir, "transcript_questions"), limit)


def transcript_speaker_search(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    embedder: str = "hashing-1024",
    speakers: Sequence[str] = (),
) -> DataFrame:
    """Return the passages most relevant to each question, with their speakers."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(SPEAKER_INDEX):
        index = SpeakerIndex(warehouse, resolve_embedder(embedder))
    else:
        index = SpeakerIndex(Warehouse.temporary(spark), resolve_embedder(embedder))
        index.put(rendering.select_usable_listings(table(spark, data_dir, "meetings")))
    return index.search(table(spark, data_dir, "transcript_questions"), limit, speakers)


def transcript_context(
    spark: SparkSession, data_dir: str, limit: int = 5, embedder: str = DEFAULT_EMBEDDER
) -> DataFrame:
    """Build each question's context of retrieved excerpts for a question-answering model."""
    questions = table(spark, data_dir, "transcript_questions")
    return answers.build_contexts(
        questions, transcript_search(spark, data_dir, limit, embedder)
    )


def transcript_answers(
    spark: SparkSession, data_dir: str, limit: int = 5, embedder: str = DEFAULT_EMBEDDER
) -> DataFrame:
    """Answer each question with transcript quotes, citing the meeting and date."""
    questions = table(spark, data_dir, "transcript_questions")
    return answers.generate_extractive_answers(
        questions, transcript_search(spark, data_dir, limit, embedder)
    )


def meeting_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key terms, summary and action items for each recorded meeting."""
    return summarize(table(spark, data_dir, "meetings"))


def meeting_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meetings into eight topics."""
    return cluster_topics(table(spark, data_dir, "meetings"))


def approx_vector_neighbours(
    spark: SparkSession, data_dir: str, size: int = 64, recall: float = 0.9
) -> DataFrame:
    """Find five approximate nearest neighbours per vector, avoiding an all-pairs comparison.

    Recall is measured against the `recall` target.
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    neighbours = find_neighbours_at_recall(
        vectors.toDF("id", "vector"), size, 5, recall
    ).lists
    return neighbours.select(col("id").alias("vec_id"), "rank", "neighbour_id", "score")


def _build_resynced_store(spark: SparkSession, data_dir: str) -> TranscriptStore:
    store = TranscriptStore(Warehouse.temporary(spark))
    for force in (False, True):
        store.sync(table(spark, data_dir, "meetings"), force)
        store.embed()
    return store


def _render_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.render_transcripts(
        rendering.select_usable_listings(table(spark, data_dir, "meetings"))
    )
