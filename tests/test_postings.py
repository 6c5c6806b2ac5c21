"""Compare inverted index search with a full vector scan. All meetings are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.transcripts.embedding import hashing_embedder
from tallyhouse.transcripts.index import INDEX, ChunkIndex
from tallyhouse.transcripts.store import TRANSCRIPTS, TranscriptStore
from tests.support import (
    column,
    data_files,
    make_df,
    make_raw_df,
    rows,
    shuffles_of_writes,
    corrupt_files,
)
from tests.test_transcripts import listing

WORDS = "price refund invoice trial hosting launch design budget support export".split()


def transcripts(spark, contents):
    records = [
        (recording_id, "file", content) for recording_id, content in enumerate(contents)
    ]
    return make_df(
        spark, "recording_id long, file_name string, content string", records
    )


def hits(index, *questions, limit=5):
    questions_df = make_df(
        index.warehouse.spark, "question_id long, question string", enumerate(questions)
    )
    return rows(
        index.search(questions_df, limit).withColumn("score", F.round("score", 12))
    )


@pytest.mark.parametrize("limit", [5, 200])
def test_postings_search_matches_full_scan_including_zero_scores(
    spark, warehouse, limit
):
    rng = random.Random(2)
    utterances = [
        "[1] " + " ".join(rng.choices(WORDS, k=rng.randint(1, 4))) for _ in range(80)
    ]
    contents = [
        "[1] 42",
        "[1] xylophone\n\n[2] 7",
        *map("\n\n".join, zip(utterances[::2], utterances[1::2])),
    ]
    index = ChunkIndex(warehouse)
    index.put(transcripts(spark, [*contents, "[1] xylophone price"]))
    full_scan_index = ChunkIndex(
        warehouse, replace(hashing_embedder(), is_sparse=False)
    )
    questions = (
        "price",
        "Refund the invoice, invoice!",
        "xylophone",
        "unheard",
        "",
        None,
        "42",
    )

    results = hits(index, *questions, limit=limit)

    assert results == hits(full_scan_index, *questions, limit=limit)
    assert [row[-1] > 0 for row in results if row[0] == 2][:5] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_search_returns_no_hits_for_empty_index_or_questions_without_tokens(
    spark, warehouse
):
    index = ChunkIndex(warehouse)
    assert hits(index, "price") == []
    index.put(transcripts(spark, ["[1] price"]))
    assert hits(index, "?") == hits(index) == []


def test_search_prunes_postings_partitions_and_skips_vector_column(spark, warehouse):
    index = ChunkIndex(warehouse)
    index.put(transcripts(spark, [f"[1] {word}" for word in WORDS * 2]))
    expected = hits(index, "price", limit=2)
    matching_df = warehouse.read(index.postings).filter(
        "recording_id = 0 AND component >= 0"
    )
    (partition,) = warehouse.partitions_for(index.postings, matching_df)
    postings_files = data_files(warehouse.location(index.postings))
    corrupt_files(
        file for file in postings_files if file.parent.name != f"table_part={partition}"
    )
    warehouse.replace(INDEX, warehouse.read(INDEX).drop("vector"))

    assert hits(index, "price", limit=2) == expected and [
        row[2] for row in expected
    ] == [0, 10]


def test_forced_sync_is_append_only_and_search_returns_new_chunks(spark, warehouse):
    store = TranscriptStore(warehouse)
    initial_meetings = [listing(1, 7, *["refund"] * 16), listing(2, 8, "hosting")]
    store.sync(make_raw_df(spark, "meetings", initial_meetings))
    store.embed()
    tables = TRANSCRIPTS, INDEX, store.index.postings
    files_before = {table: set(warehouse.read(table).inputFiles()) for table in tables}

    store.sync(make_raw_df(spark, "meetings", [listing(3, 7, "budget")]), force=True)
    store.embed()

    for table in tables:
        files_after = set(warehouse.read(table).inputFiles())
        added_df = spark.read.option("recursiveFileLookup", True).parquet(
            *files_after - files_before[table]
        )
        assert files_before[table] < files_after and set(
            column(added_df, "recording_id")
        ) == {7}
    assert [
        (row[0], row[-2], row[-1] > 0) for row in hits(store.index, "refund", "budget")
    ] == [
        (0, "[00:01] Ann: budget", False),
        (0, "[00:01] Ann: hosting", False),
        (1, "[00:01] Ann: budget", True),
        (1, "[00:01] Ann: hosting", False),
    ]


def test_incremental_sync_does_not_shuffle_unchanged_recordings(
    spark, warehouse, as_if_large
):
    store = TranscriptStore(warehouse)
    store.sync(
        make_raw_df(
            spark,
            "meetings",
            [listing(1, recording_id, "price") for recording_id in range(1_000)],
        )
    )
    store.embed()

    with shuffles_of_writes() as shuffles:
        store.sync(make_raw_df(spark, "meetings", [listing(2, 1_000, "new")]))
        store.sync(
            make_raw_df(spark, "meetings", [listing(3, 7, "edited")]), force=True
        )
        assert store.embed() == 2

    assert 0 < sum(shuffles) < 200
