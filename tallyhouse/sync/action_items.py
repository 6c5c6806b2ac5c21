"""Queue action items from selected meetings as tasks for the team's board, exactly once each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, trim

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.transcripts.meetings import MeetingFilter
from tallyhouse.transcripts.rendering import display_title
from tallyhouse.warehouse.store import Warehouse

QUEUE_TABLE = "meeting_action_tasks"

_RECORDING_ID = "recording_id"
_DEDUP_KEY = [_RECORDING_ID, "name"]


def queue_action_items(
    warehouse: Warehouse,
    listings_df: DataFrame,
    meeting_filter: MeetingFilter = MeetingFilter(),
) -> int:
    """Append action items not yet queued for their recording and return the number added.

    The filter applies to each listing independently. An item takes its values from the earliest
    matching listing that contains it and is never updated. Items are deduplicated against the
    queue table, so an interrupted run is safe to retry.
    """
    selected_df = listings_df.filter(meeting_filter.condition())
    items_df = selected_df.withColumn("item", explode("action_items")).select(
        _RECORDING_ID,
        trim("item").alias("name"),
        display_title().alias("meeting"),
        col("created_at").alias("meeting_date"),
        "url",
        "recorded_by",
        col("fetched_at").alias("queued_at"),
        "fetch_id",
    )
    deduped_df = first_per_group(
        items_df.filter(col("name") != ""), _DEDUP_KEY, ["fetch_id"]
    )
    warehouse.create(
        QUEUE_TABLE, deduped_df.drop("fetch_id").schema, sort_by=[_RECORDING_ID]
    )
    queued_df = warehouse.lookup(QUEUE_TABLE, selected_df.select(_RECORDING_ID)).select(
        _DEDUP_KEY
    )
    return warehouse.append(
        QUEUE_TABLE, join_null_safe(deduped_df, queued_df, _DEDUP_KEY, "left_anti")
    )
