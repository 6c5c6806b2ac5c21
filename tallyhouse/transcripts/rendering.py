"""Render meeting listings as plain-text transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    isnull,
    lit,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
)

from tallyhouse.functions.rules import any_of
from tallyhouse.functions.text import empty_to_null, null_to_empty
from tallyhouse.operators.frames import global_window
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import first_per_group

NEW = "new_recordings"
SKIPPED = "skipped"
NO_TRANSCRIPT = "no_transcript"
ERRORS = "errors"
OUTCOMES = (NEW, SKIPPED, NO_TRANSCRIPT, ERRORS)

MEETING_LABEL, DATE_LABEL = "MEETING:", "DATE:"
SEPARATOR_LINE = "=" * 80
MAX_TITLE_IN_FILE_NAME = 50


def select_usable_listings(listings: DataFrame, latest: bool = False) -> DataFrame:
    """Return each recording's first (or `latest`) listing that has a complete transcript."""
    order = desc("fetch_id") if latest else asc("fetch_id")
    return first_per_group(
        listings.filter(_rejection_reason().isNull()), ["recording_id"], [order]
    )


def display_title() -> Column:
    """Return a listing's calendar title, falling back to the recorder's title, then "Untitled"."""
    return coalesce(empty_to_null(col("meeting_title")), "title", lit("Untitled"))


def render_transcripts(listings: DataFrame) -> DataFrame:
    """Build the `title`, `file_name` and `content` (headers, then turns) of usable listings."""
    title = display_title()
    headers = {
        MEETING_LABEL: title,
        DATE_LABEL: col("created_at"),
        "RECORDING_ID:": col("recording_id").cast("string"),
        "URL:": col("url"),
        "INVITEES:": array_join("calendar_invitees.email", ", ", null_replacement=""),
    }
    content = concat_ws(
        "\n",
        *[
            concat(lit(f"{label} "), null_to_empty(value))
            for label, value in headers.items()
        ],
        lit([SEPARATOR_LINE, ""]),
        transform("transcript", _format_turn),
    )
    safe_title = regexp_replace(
        title.substr(1, MAX_TITLE_IN_FILE_NAME), r"[^\p{L}\p{N} -]", "_"
    )
    stem = concat_ws(
        "_", substring_index("created_at", "T", 1), "recording_id", trim(safe_title)
    )
    return listings.select(
        "recording_id",
        title.alias("title"),
        col("created_at").alias("date"),
        concat(stem, lit(".txt")).alias("file_name"),
        content.alias("content"),
        col("fetched_at").alias("synced_at"),
    )


def count_outcomes(
    listings: DataFrame, *keys: str, ledger: DataFrame | None = None
) -> DataFrame:
    """Count listings by the outcome of syncing them in fetch order.

    Listings are skipped if their recording is in `ledger` or has an earlier usable listing. Empty
    and malformed listings are not recorded in the ledger, so their recordings are retried.
    """
    validated = listings.select(
        *keys, "recording_id", "fetch_id", _rejection_reason().alias("defect")
    )
    usable_by_recording = validated.filter(col("defect").isNull()).groupBy(
        "recording_id"
    )
    validated = join_null_safe(
        validated,
        usable_by_recording.agg(F.min("fetch_id").alias("first")),
        ["recording_id"],
        "left",
    )
    is_skipped = col("fetch_id") > col("first")
    if ledger is not None:
        synced_ids = ledger.select("recording_id", lit(True).alias("is_known"))
        validated = validated.join(synced_ids, "recording_id", "left")
        is_skipped |= col("is_known")
    outcome = when(is_skipped, SKIPPED).otherwise(coalesce("defect", lit(NEW)))
    return validated.groupBy(*keys).agg(
        count("*").alias("listed"),
        *[count_if(outcome == name).alias(name) for name in OUTCOMES],
    )


def compute_run_counts(listings: DataFrame) -> DataFrame:
    """Compute each sync run's outcome counts and ledger total from the full listing history."""
    running_total = F.sum(NEW).over(global_window().orderBy("fetched_at"))
    return count_outcomes(listings, "fetched_at").withColumn(
        "ledger_total", running_total
    )


def _turn_parts(turn: Column) -> tuple[Column, Column, Column]:
    return turn["timestamp"], turn["speaker"]["display_name"], turn["text"]


def _format_turn(turn: Column) -> Column:
    timestamp, speaker, text = _turn_parts(turn)
    return concat(lit("["), timestamp, lit("] "), speaker, lit(": "), text)


def _rejection_reason() -> Column:
    """Return the reason a listing is unusable, or null if it is usable."""
    is_malformed = exists(
        "transcript", lambda turn: any_of(map(isnull, _turn_parts(turn)))
    )
    is_empty = coalesce(array_size("transcript"), lit(0)) == 0
    return when(is_empty, NO_TRANSCRIPT).when(is_malformed, ERRORS)
