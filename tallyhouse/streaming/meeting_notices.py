"""Verify and deduplicate "meeting ready" webhooks, maintaining one row per recording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import cached
from tallyhouse.sources.webhooks import (
    NOTIFICATION_TEXT_FIELDS,
    parse_meeting_notifications,
)
from tallyhouse.streaming import runner
from tallyhouse.warehouse.compaction import STREAMING_POLICY, upsert
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.merges import append_distinct
from tallyhouse.warehouse.store import Warehouse

NOTIFIED_MEETINGS = "notified_meetings"
NOTICES = "meeting_notices"
KEY = "recording_id"


def start_meeting_notices(
    warehouse: Warehouse,
    deliveries: DataFrame,
    secret: str | None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts webhook deliveries into `notified_meetings`.

    A rejected delivery never blocks a valid retry. Each batch re-aggregates only the recordings it
    contains. Notifications are sorted by recording id on write, so reads can skip data outside the
    batch's id range.
    """
    notifications_df = parse_meeting_notifications(deliveries, secret)
    warehouse.create(
        NOTICES, notifications_df.schema, warehouse.by_hash(KEY), sort_by=[KEY]
    )
    meetings_schema = notified_meetings(warehouse.read(NOTICES, partitions=[])).schema
    warehouse.create(
        NOTIFIED_MEETINGS, meetings_schema, versioning=Versioning([KEY], ["deliveries"])
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            partitions_expr = collect_set(warehouse.partition_of(NOTICES))
            partitions, *id_bounds = batch_df.agg(
                partitions_expr, F.min(KEY), F.max(KEY)
            ).first()

            def read_matching_notifications() -> DataFrame:
                candidates_df = warehouse.read(NOTICES, partitions).filter(
                    col(KEY).between(*id_bounds)
                )
                return join_null_safe(
                    candidates_df, batch_df.select(KEY).distinct(), [KEY], "left_semi"
                )

            if partitions:
                append_distinct(
                    warehouse,
                    NOTICES,
                    batch_df,
                    ["delivery_id"],
                    read_matching_notifications(),
                )
                updates_df = notified_meetings(read_matching_notifications())
                upsert(warehouse, NOTIFIED_MEETINGS, updates_df, STREAMING_POLICY)

    return runner.start(
        warehouse, NOTIFIED_MEETINGS, notifications_df, process_batch, interval
    )


def notified_meetings(notifications_df: DataFrame) -> DataFrame:
    """Return each recording's latest fields, first receipt time, and message and delivery counts."""
    latest = max_by(struct(*NOTIFICATION_TEXT_FIELDS), "delivery_id")
    return notifications_df.groupBy(KEY).agg(
        *[latest[name].alias(name) for name in NOTIFICATION_TEXT_FIELDS],
        F.min("received_at").alias("first_received_at"),
        count_distinct("webhook_id").alias("messages"),
        count("*").alias("deliveries"),
    )
