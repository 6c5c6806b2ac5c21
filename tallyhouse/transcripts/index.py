"""Persistent vector indexes of transcript excerpts.

Sparse vectors are also stored as postings, partitioned and sorted by component. A search then reads
only the postings for its query terms and the text of its hits, without reading any vectors. Dense
vectors are searched with a full scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.frames import with_column_evaluated_once, create_literal_df
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.neighbours import nearest_exact
from tallyhouse.operators.postings import (
    POSTING_SCHEMA,
    find_neighbours_by_postings,
    build_postings,
)
from tallyhouse.scratch import materialized
from tallyhouse.transcripts.chunking import chunk, speaker_passages
from tallyhouse.transcripts.embedding import Embedder, hashing_embedder
from tallyhouse.warehouse.store import Warehouse

INDEX = "transcript_index"
SPEAKER_INDEX = "speaker_index"

_EXCERPT_COLUMNS = ["meeting", "date", "text"]
_RECORDING_ID = "recording_id"


class _ExcerptIndex:
    """Base class that stores excerpt embeddings and searches them with the same embedder."""

    table: ClassVar[str]
    columns: ClassVar[str]
    key: ClassVar[list[str]]
    cut: ClassVar[Callable[[DataFrame], DataFrame]]

    def __init__(self, warehouse: Warehouse, embedder: Embedder | None = None):
        self.warehouse = warehouse
        self.embedder = embedder or hashing_embedder()
        self.postings = f"{self.table}_postings"
        if not warehouse.exists(self.table):
            schema = StructType.fromDDL(
                f"{self.columns}, embedder string, vector array<float>"
            )
            postings_schema = StructType(
                [
                    *(schema[key] for key in self.key),
                    *StructType.fromDDL(POSTING_SCHEMA),
                ]
            )
            postings_layout = warehouse.by_hash("component"), ["component", *self.key]
            warehouse.create(
                self.postings,
                postings_schema,
                *postings_layout,
                group_key=_RECORDING_ID,
            )
            partitioning = warehouse.by_hash(_RECORDING_ID)
            warehouse.create(self.table, schema, partitioning, group_key=_RECORDING_ID)
        # A legacy index without a postings table falls back to a full scan until it is rebuilt.
        self._is_inverted = self.embedder.is_sparse and warehouse.exists(self.postings)

    def put(self, recordings: DataFrame) -> None:
        """Index recordings, replacing their existing excerpts without modifying stored files.

        After an interrupted run, a recording's postings and text may be inconsistent until it is
        indexed again.
        """
        self._require_own_vectors()
        warehouse = self.warehouse
        recording_ids = recordings.select(_RECORDING_ID)
        with materialized(self.cut(recordings), "excerpts") as excerpts:
            # Repartition before embedding, since the vectors are much larger than the text.
            rows_by_table = {
                self.table: self._with_vectors(
                    warehouse.regroup(self.table, excerpts), "text"
                )
            }
            if self._is_inverted:
                postings = build_postings(
                    excerpts, self.key, self.embedder.embed(col("text"))
                )
                rows_by_table[self.postings] = warehouse.regroup(
                    self.postings, postings
                )

            def write_table(table: str) -> int:
                return warehouse.replace_groups(
                    table, recording_ids, rows_by_table[table]
                )

            run_concurrently(warehouse.spark, rows_by_table, write_table)

    def rebuild(self, recordings: DataFrame) -> None:
        """Build a new index from only these recordings, and swap it in once it is complete."""
        with self.warehouse.rebuilding([self.postings, self.table]) as staging:
            type(self)(staging, self.embedder).put(recordings)

    def _require_own_vectors(self) -> None:
        stored = self.warehouse.read(self.table).select("embedder").first()
        if stored and stored.embedder != self.embedder.name:
            raise ValueError(
                f"The index holds {stored.embedder} vectors; use that or rebuild it."
            )

    def _closest(
        self,
        questions: DataFrame,
        limit: int,
        predicate: Column,
        per_speaker: bool = False,
    ) -> DataFrame:
        self._require_own_vectors()
        queries = self._with_vectors(questions, "question")
        ranking_args = "question_id", self.key, limit, per_speaker

        def read_postings(components: Sequence[int]) -> DataFrame:
            components_df = create_literal_df(
                self.warehouse.spark, zip(components), "component int"
            )
            partitions = self.warehouse.partitions_for(self.postings, components_df)
            postings = self.warehouse.read(self.postings, partitions)
            return postings.filter(col("component").isin(components) & predicate)

        if self._is_inverted:
            neighbours = find_neighbours_by_postings(
                queries, read_postings, *ranking_args, not per_speaker
            )
            excerpts = self.warehouse.lookup(
                self.table, neighbours.select(_RECORDING_ID)
            )
            hits = join_null_safe(neighbours, excerpts, self.key)
        else:
            candidates = self.warehouse.read(self.table).select(
                *self.key, *_EXCERPT_COLUMNS, "vector"
            )
            hits = nearest_exact(queries, candidates.filter(predicate), *ranking_args)
        return hits.select("question_id", "rank", *self.key, *_EXCERPT_COLUMNS, "score")

    def _with_vectors(self, df: DataFrame, text_col: str) -> DataFrame:
        df = df.withColumn("embedder", lit(self.embedder.name))
        return with_column_evaluated_once(
            df, "vector", self.embedder.embed(col(text_col))
        )


class ChunkIndex(_ExcerptIndex):
    """Index of chunks from rendered transcripts."""

    table = INDEX
    columns = """
        recording_id bigint, chunk_no int, text string, meeting string, date string,
        source_file string
    """
    key = ["recording_id", "chunk_no"]
    cut = staticmethod(chunk)

    def search(self, questions: DataFrame, limit: int = 5) -> DataFrame:
        """Return the exact nearest-neighbour chunks to the `question` of each `question_id`."""
        return self._closest(questions, limit, lit(True))

    def sizes(self, *keys: str) -> DataFrame:
        """Return the number of `chunks` and their `vector_size`, overall or grouped by `keys`."""
        return (
            self.warehouse.read(INDEX)
            .groupBy(*keys)
            .agg(
                count("*").alias("chunks"),
                F.max(array_size("vector")).alias("vector_size"),
            )
        )


class SpeakerIndex(_ExcerptIndex):
    """Index of per-speaker passages, built from one usable listing per recording."""

    table = SPEAKER_INDEX
    columns = """
        speaker string, recording_id bigint, passage_no int, text string, meeting string,
        date string
    """
    key = ["speaker", "recording_id", "passage_no"]
    cut = staticmethod(speaker_passages)

    def search(
        self, questions: DataFrame, limit: int = 5, speakers: Sequence[str] = ()
    ) -> DataFrame:
        """Return each matching speaker's best passage per question, optionally among `speakers`."""
        speaker_filter = col("speaker").isin(*speakers) if speakers else lit(True)
        hits = self._closest(questions, limit, speaker_filter, per_speaker=True)
        return hits.filter(col("score") > 0)
