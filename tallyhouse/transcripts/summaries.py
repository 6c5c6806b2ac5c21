"""Extractive meeting summaries: key terms, top-scoring sentences and action items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    length,
    log1p,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from tallyhouse.functions.text import strip, words
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import (
    collect_in_rank_order,
    descending_order,
    top_n_per_group,
)
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.transcripts.meetings import latest_transcripts
from tallyhouse.transcripts.rendering import display_title
from tallyhouse.transcripts.stop_words import is_content_word

# Matches phrases that express a commitment, in English, Russian and Ukrainian.
COMMITMENT_PATTERN = (
    r"(?iuU)\b((i|we|you|they)('ll|\s+(will|should|must|need|have to))|let's|action item"
    r"|нужно|надо|давайте|сделаю|сделаем|треба|потрібно|зроблю|зробимо)\b"
)
_SENTENCE_BREAK = r"(?<=[.!?])\s+|\s*\n\s*"


def summarize(listings: DataFrame, terms: int = 8, sentences: int = 3) -> DataFrame:
    """Summarise each recording's latest transcript.

    `key_terms` are the words with the highest TF-IDF weight. `summary` quotes the sentences with
    the best length-normalised key term coverage, in transcript order. `action_items` are all
    statements that express a commitment; `noted_items` are the action items listed by the recorder.
    """
    meetings, meeting_count = materialize_and_count(
        latest_transcripts(listings).select(
            "recording_id",
            display_title().alias("title"),
            col("created_at").alias("date"),
            array_size("transcript").alias("turns"),
            _split_sentences().alias("sentences"),
            coalesce(array_compact("action_items"), array()).alias("noted_items"),
        ),
        "meetings",
    )
    meetings = meetings.join(
        _extract_key_terms(meetings, meeting_count, terms), "recording_id", "left"
    )
    meetings = with_column_evaluated_once(
        meetings, "key_terms", coalesce("key_terms", array())
    )

    def score_sentence(sentence: Column, position: Column) -> Column:
        match_count = array_size(array_intersect("key_terms", words(sentence["text"])))
        score = match_count / sqrt(length(sentence["text"]))
        return struct(
            -score,
            struct(position, _format_with_speaker(sentence).alias("text")).alias("at"),
        )

    top_sentences = F.slice(
        sort_array(transform("sentences", score_sentence)), 1, sentences
    )
    commitments = F.filter(
        "sentences",
        lambda sentence: sentence["text"].rlike(COMMITMENT_PATTERN)
        & ~sentence["text"].endswith("?"),
    )
    return meetings.select(
        "recording_id",
        "title",
        "date",
        "turns",
        array_distinct(array_compact("sentences.speaker")).alias("speakers"),
        "key_terms",
        array_join(sort_array(top_sentences["at"])["text"], "\n").alias("summary"),
        array_distinct(transform(commitments, _format_with_speaker)).alias(
            "action_items"
        ),
        "noted_items",
    )


def _split_sentences() -> Column:
    def split_turn(turn: Column) -> Column:
        speaker = turn["speaker"]["display_name"].alias("speaker")
        texts = array_remove(split(strip(turn["text"]), _SENTENCE_BREAK), "")
        return transform(texts, lambda text: struct(speaker, text.alias("text")))

    return flatten(array_compact(transform("transcript", split_turn)))


def _format_with_speaker(sentence: Column) -> Column:
    return concat_ws(": ", sentence["speaker"], sentence["text"])


def _extract_key_terms(
    meetings: DataFrame, meeting_count: int, limit: int
) -> DataFrame:
    tokens = explode(words(concat_ws(" ", "sentences.text"))).alias("word")
    term_counts = meetings.select("recording_id", tokens).filter(
        is_content_word(col("word"))
    )
    term_counts = materialize(
        term_counts.groupBy("recording_id", "word").count(), "word-counts"
    )
    doc_freqs = term_counts.groupBy("word").agg(count("*").alias("meetings"))
    tf_idf = join_null_safe(term_counts, doc_freqs, ["word"]).withColumn(
        "weight", col("count") * log1p(meeting_count / col("meetings"))
    )
    return (
        top_n_per_group(
            tf_idf, ["recording_id"], descending_order("weight", "word"), limit
        )
        .groupBy("recording_id")
        .agg(collect_in_rank_order("word").alias("key_terms"))
    )
