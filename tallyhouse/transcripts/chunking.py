"""Split transcripts into excerpts for indexing: chunks of turns and per-speaker passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
)

from tallyhouse.functions.text import strip
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.transcripts.rendering import DATE_LABEL, MEETING_LABEL, display_title

CHUNK_LINES = 15

_HEADERS = {"meeting": MEETING_LABEL, "date": DATE_LABEL}


def chunk(transcripts: DataFrame, max_lines: int = CHUNK_LINES) -> DataFrame:
    """Return one row per chunk: up to `max_lines` turn lines from one paragraph of a transcript.

    Turn lines start with `[`, and blank lines separate paragraphs. Each chunk is labelled with the
    last meeting and date headers before its end. A full chunk ends at its last line, a partial one
    at the end of its paragraph. Uses array functions to avoid a shuffle.
    """
    numbered_lines = transform(
        split(strip(col("content")), "\n"),
        lambda text, number: struct(number.alias("number"), text.alias("text")),
    )
    lines_df = with_column_evaluated_once(transcripts, "lines", numbered_lines)
    blank_line_numbers = F.filter("lines", lambda line: strip(line["text"]) == "")[
        "number"
    ]
    lines_df = with_column_evaluated_once(
        lines_df, "ends", array_append(blank_line_numbers, array_size("lines"))
    )

    def build_paragraph(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), lit(0))
        turns = _filter_by_prefix(F.slice("lines", start + 1, end - start), "[")
        return struct(turns.alias("turns"), end.alias("end"))

    def split_paragraph(paragraph: Column) -> Column:
        starts = sequence(lit(1), array_size(paragraph["turns"]), lit(max_lines))
        return transform(
            starts,
            lambda start: paragraph.withField(
                "turns", F.slice(paragraph["turns"], start, max_lines)
            ),
        )

    paragraphs = F.filter(
        transform("ends", build_paragraph), lambda p: array_size(p["turns"]) > 0
    )
    headers = {
        name: _filter_by_prefix(col("lines"), label) for name, label in _HEADERS.items()
    }
    chunks = lines_df.withColumns(headers).select(
        "*",
        posexplode(flatten(transform(paragraphs, split_paragraph))).alias(
            "index", "piece"
        ),
    )

    turns = col("piece.turns")
    chunk_end = coalesce(get(turns, max_lines - 1)["number"], "piece.end")

    def get_header_value(name: str) -> Column:
        preceding = F.filter(name, lambda line: line["number"] < chunk_end)
        return strip(
            replace(try_element_at(preceding, lit(-1))["text"], lit(_HEADERS[name]))
        )

    return chunks.select(
        "recording_id",
        (col("index") + 1).alias("chunk_no"),
        array_join(turns["text"], "\n").alias("text"),
        array_size(turns).alias("line_count"),
        *[get_header_value(name).alias(name) for name in _HEADERS],
        col("file_name").alias("source_file"),
    )


def speaker_passages(listings: DataFrame, max_turns: int = CHUNK_LINES) -> DataFrame:
    """Return one row per passage: the text of up to `max_turns` of a speaker's turns, in order."""
    turns = listings.select(
        "recording_id",
        display_title().alias("meeting"),
        col("created_at").alias("date"),
        posexplode("transcript").alias("place", "turn"),
    ).withColumn("speaker", col("turn.speaker.display_name"))
    speaker_turn_no = row_number().over(
        Window.partitionBy("recording_id", "speaker").orderBy("place")
    )
    sorted_turns = sort_array(collect_list(struct("place", "turn.text")))
    return (
        turns.withColumn("passage_no", ceil(speaker_turn_no / max_turns).cast("int"))
        .groupBy("recording_id", "speaker", "passage_no", "meeting", "date")
        .agg(array_join(sorted_turns["text"], "\n").alias("text"))
    )


def _filter_by_prefix(lines: Column, prefix: str) -> Column:
    return F.filter(lines, lambda line: line["text"].startswith(prefix))
