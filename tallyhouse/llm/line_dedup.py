"""Deduplicate runs of lines using winnowing (Schleimer et al., SIGMOD 2003).

The minimum hash in each window of lines is its fingerprint. Identical windows select the same line,
so no duplicate run is missed, while adjacent windows usually share a fingerprint and are shuffled
as one row. Duplicates shorter than a window, such as footers, are detected by single-line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.bindings import bind
from tallyhouse.llm.frames import (
    KEY,
    join_results,
    select_keyed_texts,
    window_starts,
    work_tables,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize

MIN_RUN, MIN_LONE_CHARS = 3, 12

_WHITESPACE_CHARS = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_lone_chars: int = MIN_LONE_CHARS
) -> DataFrame:
    """Remove duplicate runs of at least `min_run` lines from `text`, keeping the first occurrence.

    Single duplicate lines of at least `min_lone_chars` characters are also removed, while short
    ones such as `}` or "Yes." are kept. Occurrences are ordered by `doc_id` (nulls first), then by
    position in the text, and all runs are detected on the original input. Lines are trimmed and
    compared by 64-bit hash. Blank lines are ignored when matching and are removed only inside a
    duplicate run. Adds `n_lines` and `n_removed_lines`.

    Null text stays null; null and empty texts have zero lines. Rows that share an id are ordered
    deterministically by their texts, and rows with the same id and text are treated as one document
    and get the same result. Texts are never truncated. Other columns pass through unless an output
    column overwrites them. Empty input produces empty output.
    """
    with work_tables(docs.sparkSession) as store:
        line_hashes = store(
            select_keyed_texts(docs).select(*KEY, _hash_lines().alias("lines")),
            "hashes",
        )
        fingerprint_columns = inline(_winnow(col("lines"), min_run))
        fingerprints = store(
            line_hashes.select(*KEY, fingerprint_columns), "fingerprints"
        )
        duplicate_fingerprints = (
            fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
        )
        matches = join_null_safe(
            fingerprints, duplicate_fingerprints, ["fingerprint"], "left_semi"
        )
        runs = store(_extend_matches(matches, min_run), "runs").union(
            _single_line_runs(line_hashes, min_lone_chars)
        )
        duplicate_hashes = runs.groupBy("content").count().filter(col("count") > 1)
        runs = store(
            join_null_safe(runs, duplicate_hashes, ["content"], "left_semi"), "repeats"
        )

        position = struct(*KEY, "first_line")
        first_occurrences = runs.groupBy("content").agg(
            F.min(position).alias("earliest")
        )
        duplicates = join_null_safe(runs, first_occurrences, ["content"]).filter(
            position > col("earliest")
        )
        lines = duplicates.select(
            *KEY, explode(sequence("first_line", "last_line")).alias("line")
        )
        lines_to_remove = lines.groupBy(KEY).agg(collect_set("line").alias("lines"))
        results = materialize(lines_to_remove, "lines")
    return join_results(docs, results, lambda result: _remove_lines(result["lines"]))


def _hash_lines() -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = trim(line, lit(_WHITESPACE_CHARS))
        fields = xxhash64(trimmed).alias("hash"), length(trimmed).alias("chars")
        return struct(line_number.alias("number"), *fields)

    lines = transform(split("text", "\n"), hash_line)
    return F.filter(lines, lambda line: line["chars"] > 0)


def _single_line_runs(line_hashes: DataFrame, min_chars: int) -> DataFrame:
    """Return a single-line run for each line with at least `min_chars` characters."""
    lines = line_hashes.select(*KEY, inline("lines")).filter(col("chars") >= min_chars)
    return lines.select(*KEY, "hash", "number", "number")


def _winnow(lines: Column, window_size: int) -> Column:
    """Select each window's minimum-hash line, with all lines that share a window with it as context."""

    def with_context(position: Column) -> Column:
        lines_before = least(position, lit(window_size - 1))
        return struct(
            lines[position]["hash"].alias("fingerprint"),
            lines_before.alias("before"),
            F.slice(
                lines, position - lines_before + 1, lines_before + window_size
            ).alias("context"),
        )

    min_positions = transform(
        window_starts(lines, window_size),
        lambda start: start
        + _min_hash_position(F.slice(lines, start + 1, window_size)),
    )
    return transform(array_distinct(min_positions), with_context)


def _min_hash_position(window: Column) -> Column:
    return (array_position(window["hash"], array_min(window["hash"])) - 1).cast("int")


def _extend_matches(matches: DataFrame, window_size: int) -> DataFrame:
    """Extend each matched fingerprint in both directions to every window that selected it.

    Occurrences are grouped by window content rather than compared pairwise, so even a very common
    line costs only one row per occurrence. Overlapping windows cover runs of any length.
    """
    window = F.slice("context", col("start") + 1, window_size)
    return (
        matches.withColumn("start", explode(window_starts(col("context"), window_size)))
        .filter(col("start") + _min_hash_position(window) == col("before"))
        .select(
            *KEY,
            xxhash64(window["hash"]).alias("content"),
            window[0]["number"].alias("first_line"),
            window[window_size - 1]["number"].alias("last_line"),
        )
    )


def _remove_lines(line_numbers: Column) -> Column:
    def build_result(lines: Column) -> Column:
        remaining_lines = transform(
            array_except(window_starts(lines, 1), line_numbers), lambda i: lines[i]
        )
        text = when(line_numbers.isNull(), col("text")).otherwise(
            array_join(remaining_lines, "\n")
        )
        return struct(
            text.alias("text"),
            when(col("text") != "", size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            coalesce(array_size(line_numbers), lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        )

    return bind(split("text", "\n"), build_result)
