"""Transcript storage, with a ledger that tracks which transcripts are indexed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.scratch import materialized
from tallyhouse.transcripts import rendering
from tallyhouse.transcripts.embedding import Embedder
from tallyhouse.transcripts.index import ChunkIndex
from tallyhouse.warehouse.compaction import upsert
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.store import Warehouse

TRANSCRIPTS = "transcripts"
LEDGER = "transcript_ledger"
KEY = "recording_id"

_ENTRY_SCHEMA = "recording_id bigint, title string, date string, file_name string, synced_at timestamp"
_TEXT_SCHEMA = f"{_ENTRY_SCHEMA}, content string"
_LEDGER_SCHEMA = f"{_ENTRY_SCHEMA}, embedded boolean, revision int"


class TranscriptStore:
    """Syncs transcripts into a warehouse and keeps their `index` up to date.

    The ledger is always written last. After an interrupted run it may lag behind the transcripts
    or the index, but it never marks incomplete work as done, and the next run catches up.
    """

    def __init__(self, warehouse: Warehouse, embedder: Embedder | None = None):
        self.warehouse = warehouse
        self.index = ChunkIndex(warehouse, embedder)
        text_schema = StructType.fromDDL(_TEXT_SCHEMA)
        warehouse.create(
            TRANSCRIPTS, text_schema, warehouse.by_hash(KEY), group_key=KEY
        )
        ledger_schema = StructType.fromDDL(_LEDGER_SCHEMA)
        versioning = Versioning([KEY], ["revision"])
        warehouse.create(LEDGER, ledger_schema, versioning=versioning, bucketed=True)

    @property
    def texts(self) -> DataFrame:
        """All stored transcripts with their file names."""
        return self.warehouse.read(TRANSCRIPTS)

    @property
    def ledger(self) -> DataFrame:
        """All synced recordings with their `embedded` flag."""
        return self.warehouse.read(LEDGER)

    def sync(self, listings: DataFrame, force: bool = False) -> dict[str, int]:
        """Store transcripts for recordings not yet in the ledger and return the outcome counts.

        With `force`, every listed recording is rewritten from its latest usable listing and reset
        to pending. This does not modify existing files or write rows for other recordings.
        """
        existing_entries = self.warehouse.lookup(LEDGER, listings.select(KEY))
        counts = rendering.count_outcomes(
            listings, ledger=None if force else existing_entries
        ).first()
        if counts[rendering.NEW]:
            store_fn = self._store_again if force else self._store_new
            store_fn(
                rendering.select_usable_listings(listings, latest=force),
                existing_entries,
            )
        return {**counts.asDict(), "ledger_total": self.ledger.count()}

    def embed(self, force: bool = False) -> int:
        """Index the pending recordings and return their count; `force` rebuilds the index.

        A recording whose text is missing stays pending. The old index stays in use during a
        rebuild and after a failed one.
        """
        if force:
            ledger = self.ledger
            texts = self.texts.join(ledger, KEY, "left_semi")
            self._record(
                ledger.join(self.texts, KEY, "left_anti"), ledger, embedded=False
            )
            self.index.rebuild(texts)
            return self._record(texts, ledger, embedded=True)
        pending = self.ledger.filter(~col("embedded"))
        min_synced_micros = pending.agg(unix_micros(F.min("synced_at"))).first()[0]
        if min_synced_micros is None:
            return 0
        # Each sync writes separate files, so this predicate enables data skipping for earlier runs.
        recent_texts = self.texts.filter(
            col("synced_at") >= timestamp_micros(lit(min_synced_micros))
        )
        texts = recent_texts.join(pending, KEY, "left_semi")
        self.index.put(texts)
        return self._record(texts, pending, embedded=True)

    def export_texts(self, path: str) -> None:
        """Write the transcripts as plain text to a new directory, partitioned by `file_name`."""
        self.texts.select("file_name", "content").write.partitionBy("file_name").text(
            path
        )

    def listing(self) -> DataFrame:
        """List the recordings in the ledger with their indexing status."""
        entries = self.ledger.select(KEY, "title", "date", "embedded")
        return entries.join(self.index.sizes(KEY), KEY, "left").fillna(0, "chunks")

    def status(self) -> DataFrame:
        """Return one row with the last sync time, recording counts by state and index size."""
        index_size = self.index.sizes().select(struct("*")).scalar()
        ledger_stats = self.ledger.agg(
            F.max("synced_at").alias("last_sync"),
            count("*").alias("synced"),
            count_if("embedded").alias("embedded"),
            count_if(~col("embedded")).alias("pending"),
        )
        return ledger_stats.withColumn("index", index_size).select(
            *ledger_stats.columns, "index.*"
        )

    def _store_new(self, listings: DataFrame, existing_entries: DataFrame) -> None:
        warehouse = self.warehouse
        new_listings = listings.join(existing_entries, KEY, "left_anti")
        with materialized(new_listings.select(KEY), "recordings") as new_ids:
            # A run interrupted before the ledger write may have stored some of these already.
            missing = new_listings.join(
                warehouse.lookup(TRANSCRIPTS, new_ids), KEY, "left_anti"
            )
            warehouse.append(TRANSCRIPTS, rendering.render_transcripts(missing))
            self._record(
                warehouse.lookup(TRANSCRIPTS, new_ids), existing_entries, embedded=False
            )

    def _store_again(self, listings: DataFrame, existing_entries: DataFrame) -> None:
        with materialized(
            rendering.render_transcripts(listings), "transcripts"
        ) as rendered:
            texts = self.warehouse.regroup(TRANSCRIPTS, rendered)
            self.warehouse.replace_groups(TRANSCRIPTS, rendered.select(KEY), texts)
            self._record(rendered, existing_entries, embedded=False)

    def _record(
        self, recordings: DataFrame, existing_entries: DataFrame, embedded: bool
    ) -> int:
        """Upsert the next ledger revisions; `existing_entries` must include any current ones."""
        entries = recordings.drop("revision").join(
            existing_entries.select(KEY, "revision"), KEY, "left"
        )
        updates = {"embedded": lit(embedded), "revision": zeroifnull("revision") + 1}
        return upsert(
            self.warehouse, LEDGER, entries.drop("content").withColumns(updates)
        )
