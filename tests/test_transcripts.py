"""Tests for transcript rendering, chunking, indexing and Q&A. All meeting data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import substring_index

from tallyhouse.transcripts import answers
from tallyhouse.transcripts.chunking import chunk
from tallyhouse.transcripts.embedding import model_embedder
from tallyhouse.transcripts.index import INDEX, SpeakerIndex
from tallyhouse.transcripts.meetings import MeetingFilter, select_meetings
from tallyhouse.transcripts.rendering import render_transcripts
from tallyhouse.transcripts.store import LEDGER, TRANSCRIPTS, TranscriptStore
from tallyhouse.transcripts.summaries import summarize
from tallyhouse.transcripts.topics import cluster_topics
from tests.support import (
    SimulatedCrash,
    column,
    data_files,
    make_df,
    make_raw_df,
    rows,
    stop_before_write,
    utc,
)


def listing(fetch_id, recording_id, *texts, title="Call"):
    return {
        "fetch_id": fetch_id,
        "fetched_at": utc(f"2025-01-0{fetch_id}"),
        "recording_id": recording_id,
        "title": title,
        "created_at": "2025-01-01T10:00:00Z",
        "transcript": [
            {"speaker": {"display_name": "Ann"}, "text": text, "timestamp": "00:01"}
            for text in texts
        ],
    }


@pytest.fixture
def listings(spark):
    return lambda *records: make_raw_df(spark, "meetings", records)


@pytest.fixture
def questions(spark):
    return lambda *texts: make_df(
        spark, "question_id long, question string", enumerate(texts)
    )


@pytest.fixture
def store(warehouse):
    return TranscriptStore(warehouse)


def test_renders_transcript_headers_and_turns(listings):
    record = listing(1, 7, "Hi", title=" Q&A: кава ")
    record["calendar_invitees"] = [{"email": "a@x.test"}, None]
    assert rows(render_transcripts(listings(record)), "file_name", "content") == [
        (
            "2025-01-01_7_Q_A_ кава.txt",
            "MEETING:  Q&A: кава \nDATE: 2025-01-01T10:00:00Z\nRECORDING_ID: 7\nURL: \n"
            f"INVITEES: a@x.test, \n{'=' * 80}\n\n[00:01] Ann: Hi",
        )
    ]


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["MEETING: A", *["[t]"] * 7], [(3, "A"), (3, "A"), (1, "A")]),
        (["[t]", "continued", "[t]", " \t", "", "[t]"], [(2, None), (1, None)]),
        (["MEETING: A", "[t]", "MEETING: B"], [(1, "B")]),
        (["MEETING: A", "[t]", "", "MEETING: B"], [(1, "A")]),
        (["MEETING: A", *["[t]"] * 3, "MEETING: B"], [(3, "A")]),
        (["no turns"], []),
    ],
)
def test_chunk_metadata_uses_latest_headers_at_chunk_end(spark, lines, expected):
    ddl = "recording_id long, file_name string, content string"
    chunks_df = chunk(make_df(spark, ddl, [(1, "f", "\n".join(lines))]), max_lines=3)
    assert rows(chunks_df, "chunk_no", "line_count", "meeting") == [
        (chunk_no, *values) for chunk_no, values in enumerate(expected, start=1)
    ]


def test_meeting_filters_and_large_columns_are_optional(listings):
    meetings_df = listings(listing(1, 7), listing(2, 7, "Hi"))
    filters = {"all": MeetingFilter()}
    assert not {"transcript", "action_items"} & set(
        select_meetings(meetings_df, filters).columns
    )
    with_transcript_df = select_meetings(meetings_df, filters, include_transcript=True)
    assert rows(with_transcript_df, "recording_id", "transcript.text") == [(7, ["Hi"])]


class TestStore:
    def test_retries_empty_and_malformed_transcripts(self, store, listings):
        first = store.sync(
            listings(listing(1, 7), listing(2, 8, None), listing(3, 9, "kept"))
        )
        second = store.sync(listings(*[listing(n - 3, n, "later") for n in (7, 8, 9)]))
        metrics = (
            "new_recordings",
            "skipped",
            "no_transcript",
            "errors",
            "ledger_total",
        )
        assert [first[metric] for metric in metrics] == [1, 0, 1, 1, 1]
        assert [second[metric] for metric in metrics] == [2, 1, 0, 0, 3]

    def test_exports_texts_partitioned_by_file_name(self, store, listings, tmp_path):
        store.sync(listings(listing(1, 7, "Hi")))
        store.export_texts(str(tmp_path / "texts"))
        (file,) = tmp_path.glob("texts/file_name=2025-01-01_7_Call.txt/part-*")
        assert file.read_text() == store.texts.first().content + "\n"

    def test_repeated_sync_and_embed_write_nothing(self, store, warehouse, listings):
        meetings_df = listings(listing(1, 7, *["word"] * 16))
        store.sync(meetings_df)
        assert rows(store.status()) == [(utc("2025-01-01"), 1, 0, 1, 0, None)]
        assert store.embed() == 1
        files_before = data_files(warehouse.root)
        store.sync(meetings_df)
        assert store.embed() == 0 and data_files(warehouse.root) == files_before
        assert rows(store.status()) == [(utc("2025-01-01"), 1, 1, 0, 2, 1536)]

    def test_forced_sync_replaces_recording_and_chunks(
        self, store, warehouse, listings
    ):
        store.sync(listings(listing(1, 7, *["old"] * 16), listing(2, 8, "other")))
        store.embed()
        store.sync(listings(listing(3, 7, "draft"), listing(4, 7, "new")), force=True)
        assert store.embed() == 1
        assert column(warehouse.read(INDEX), "text") == [
            "[00:01] Ann: new",
            "[00:01] Ann: other",
        ]

    def test_retry_after_failed_ledger_write_adds_no_duplicates(
        self, store, warehouse, listings
    ):
        meetings_df = listings(listing(1, 7, "word"))
        for step in (lambda: store.sync(meetings_df), store.embed):
            with stop_before_write(warehouse, LEDGER), pytest.raises(SimulatedCrash):
                step()
            step()
        # The chunk has a posting for each of its two terms, plus one in the list of all chunks.
        expected_counts = {TRANSCRIPTS: 1, LEDGER: 1, INDEX: 1, store.index.postings: 3}
        assert (
            dict(rows(warehouse.sizes(), "table_name", "row_count")) == expected_counts
        )
        assert rows(store.listing(), "embedded", "chunks") == [(True, 1)]

    def test_recording_with_missing_transcript_stays_pending(
        self, store, warehouse, listings
    ):
        store.sync(listings(listing(1, 7, "lost"), listing(2, 8, "kept")))
        warehouse.replace(
            TRANSCRIPTS, warehouse.read(TRANSCRIPTS).filter("recording_id = 8")
        )
        assert store.embed() == 1
        assert rows(store.listing(), "recording_id", "embedded", "chunks") == [
            (7, False, 0),
            (8, True, 1),
        ]

    def test_failed_rebuild_preserves_existing_index(self, store, warehouse, listings):
        store.sync(listings(listing(1, 7, "word")))
        store.embed()
        with stop_before_write(warehouse, INDEX), pytest.raises(SimulatedCrash):
            store.embed(force=True)
        assert rows(store.listing(), "embedded", "chunks") == [(True, 1)]

    def test_changing_embedder_requires_index_rebuild(
        self, store, warehouse, listings, questions
    ):
        store.sync(listings(listing(1, 7, "cost"), listing(2, 8, "hiring")))
        store.embed()

        def fake_encode(texts):
            return [
                [1, 0] if "cost" in text or "price" in text else [0, 1]
                for text in texts
            ]

        semantic_store = TranscriptStore(
            warehouse, model_embedder("money", lambda: fake_encode)
        )
        with pytest.raises(ValueError, match="hashing-1536"):
            semantic_store.index.search(questions("price"))
        assert semantic_store.embed(force=True) == 2
        hits_df = semantic_store.index.search(questions("price", "", None))
        assert rows(hits_df, "question_id", "recording_id", "score") == [
            (0, 7, 1.0),
            (0, 8, 0.0),
        ]


def test_search_returns_top_passage_per_speaker(warehouse, listings, questions):
    meeting = listing(1, 7, *["tax and more"] * 15, "tax", "tax refund", "weather")
    for turn, name in zip(meeting["transcript"][-2:], ("Bo", "Cy")):
        turn["speaker"]["display_name"] = name
    index = SpeakerIndex(warehouse)
    index.put(listings(meeting))

    def search(**options):
        hits_df = index.search(questions("TAX?"), **options)
        return rows(hits_df, "rank", "speaker", "passage_no", "text")

    assert search() == [(1, "Ann", 2, "tax"), (2, "Bo", 1, "tax refund")]
    assert search(speakers=["Bo", "Cy"]) == [(1, "Bo", 1, "tax refund")]


class TestAnswers:
    @pytest.fixture
    def ask(self, store, listings, questions):
        store.sync(
            listings(
                listing(
                    1, 7, "What was that?", "The discount ends in May.", title="Pricing"
                ),
                listing(2, 8, "Ціна зросте.", title="Зустріч"),
                listing(3, 9, "We need to try the trial next week."),
            )
        )
        store.embed()
        return lambda *texts: (questions(*texts), store.index.search(questions(*texts)))

    def test_answers_cite_source_meeting_in_question_language(self, ask):
        qa_inputs = ask(
            "What was said of the discount?", "Яка ціна?", "What was the weather?", None
        )
        suffix = "2025-01-01T10:00:00Z)"
        assert [
            row[1:]
            for row in rows(
                answers.generate_extractive_answers(*qa_inputs), "question_id", "answer"
            )
        ] == [
            (
                f"From the transcripts:\n[00:01] Ann: The discount ends in May. (Pricing, {suffix}",
            ),
            (f"Зі стенограм:\n[00:01] Ann: Ціна зросте. (Зустріч, {suffix}",),
            (answers.NO_ANSWER_MESSAGES["en"],),
            (answers.NO_ANSWER_MESSAGES["en"],),
        ]

    def test_detects_ukrainian_without_language_specific_letters(self, ask):
        qa_inputs = ask(
            "Хто буде робити дизайн?",
            "Що це за проблема?",
            "Кто делает дизайн?",
            "Цена?",
        )
        actual = rows(
            answers.generate_extractive_answers(*qa_inputs), "question_id", "language"
        )
        assert [language for _, language in actual] == ["uk", "uk", "ru", "ru"]

    def test_quotes_only_turns_whose_text_covers_query_terms(self, ask):
        expected = {
            "What did Ann say about the weather?": [],
            "What did Ann say about the discount?": [7],
            "Is there a discount on hosting?": [],
            "Who decided or announced that the discount ends?": [7],
            "What do we need to try next week?": [9],
        }
        actual = rows(
            answers.generate_extractive_answers(*ask(*expected)),
            "question",
            "recording_ids",
        )
        assert dict(actual) == expected

    def test_uses_model_only_when_context_is_retrieved(self, ask):
        def echo_first_line(_question, context):
            return substring_index(context, "\n", 1)

        answers_df = answers.generate_answers(*ask("discount", "42?"), echo_first_line)
        assert rows(answers_df, "question_id", "answer") == [
            (0, "[Pricing - 2025-01-01T10:00:00Z]"),
            (1, answers.NO_ANSWER_MESSAGES["en"]),
        ]


def test_summary_extracts_key_sentences_and_action_items(listings):
    turns = [
        "Okay, hello. The invoice refund is late.",
        None,
        "Do you think we should wait? I'll send the refund tomorrow.",
        "Invoice refund agreed.",
    ]
    meetings_df = listings(
        listing(1, 7, "stale"), listing(2, 7, *turns), listing(3, 8, "Hello", "42")
    )
    summaries_df = summarize(meetings_df, terms=2, sentences=2)
    assert rows(
        summaries_df, "recording_id", "key_terms", "summary", "action_items"
    ) == [
        (
            7,
            ["refund", "invoice"],
            "Ann: The invoice refund is late.\nAnn: Invoice refund agreed.",
            ["Ann: I'll send the refund tomorrow."],
        ),
        (8, ["hello"], "Ann: Hello\nAnn: 42", []),
    ]


@pytest.mark.parametrize(
    ("talks", "terms"),
    [
        (["the"], ["the"]),
        (["Tax, tax!", "tax TAX", "hiring", "42"], ["tax", "tax", "hiring"]),
    ],
)
def test_clustering_handles_fewer_distinct_meetings_than_topics(listings, talks, terms):
    topics_df = cluster_topics(
        listings(*[listing(n, n, text) for n, text in enumerate(talks, 1)])
    )
    expected = [
        (recording_id, [term]) for recording_id, term in enumerate(terms, start=1)
    ]
    assert rows(topics_df, "recording_id", "top_terms") == expected
