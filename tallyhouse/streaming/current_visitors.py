"""Count the visitors currently on the site, by country and in total.

The current time is the latest arrival time seen so far. State between micro-batches holds only
recently active visitors, one row per visitor and country. It is double-buffered: each batch reads
one of two partitions and writes the other, so a replayed batch starts from the same state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    timestamp_micros,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_all, union_with_label
from tallyhouse.sources.web_events import VISITOR_ID
from tallyhouse.streaming import runner
from tallyhouse.warehouse.compaction import STREAMING_POLICY, upsert
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.store import Warehouse

ANSWERS = "current_visitors"
RECENT = "recent_visitors"
ACTIVE_WINDOW_MINUTES = 30

_SNAPSHOT_COLUMNS = ["as_of", "is_total", "country", "active_users"]
_SNAPSHOT_SCHEMA = """
    as_of timestamp, is_total boolean, country string, active_users bigint, day date,
    batch_id bigint
"""
_DAILY_SNAPSHOT_VERSIONING = Versioning(
    ["day"], ["as_of", "batch_id"], member=["is_total", "country"]
)
_ACTIVITY_COLUMNS = [VISITOR_ID, "country", "event_time", "landed_at"]


def start_current_visitors(
    warehouse: Warehouse,
    feed: DataFrame,
    minutes: int = ACTIVE_WINDOW_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain visitor counts from a feed ordered by `landed_at`, keeping each day's last snapshot.

    An event counts from its arrival until `minutes` after its event time. Events with no visitor
    ID, or timestamped after their arrival (clock skew), only advance the current time.
    """
    if minutes <= 0:
        raise ValueError(f"Visitors must count for some minutes, not {minutes}.")
    active_window = timedelta(minutes=minutes)
    events = feed.withColumn("event_time", timestamp_micros("event_timestamp")).select(
        _ACTIVITY_COLUMNS
    )
    warehouse.create(RECENT, events.withColumn("slot", lit(0)).schema, "slot")
    warehouse.create(
        ANSWERS,
        StructType.fromDDL(_SNAPSHOT_SCHEMA),
        "day",
        (),
        _DAILY_SNAPSHOT_VERSIONING,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = to_date("landed_at").alias("day")
        last_arrivals = (
            batch_df.groupBy(day).agg(F.max("landed_at").alias("as_of")).toArrow()
        )
        snapshot_times = batch_df.sparkSession.createDataFrame(
            last_arrivals, "day date, as_of timestamp"
        )
        is_valid = col(VISITOR_ID).isNotNull() & (col("event_time") <= col("landed_at"))
        previous_state = warehouse.read(RECENT, [str((batch_id - 1) % 2)]).select(
            _ACTIVITY_COLUMNS
        )
        activity = batch_df.union(previous_state).filter(is_valid)

        snapshots = _compute_snapshots(
            activity, snapshot_times, active_window
        ).withColumn("batch_id", lit(batch_id))
        upsert(warehouse, ANSWERS, snapshots, STREAMING_POLICY)
        if now := max(last_arrivals["as_of"].to_pylist(), default=None):
            activity = activity.filter(col("event_time") > now - active_window)
        latest_activity = activity.groupBy(VISITOR_ID, "country").agg(
            *map(F.max, _ACTIVITY_COLUMNS[2:])
        )
        # Add an all-null row so that the partition is overwritten even if no visitors remain.
        next_state = union_all(
            [
                latest_activity.toDF(*_ACTIVITY_COLUMNS),
                batch_df.sparkSession.range(1).select(),
            ]
        )
        warehouse.replace_partitions(
            RECENT, next_state.withColumn("slot", lit(batch_id % 2))
        )

    return runner.start(warehouse, ANSWERS, events, process_batch, interval)


def read_current_visitors(warehouse: Warehouse) -> DataFrame:
    """Return the latest snapshot, scanning only the last partition."""
    return warehouse.read(ANSWERS, warehouse.partitions(ANSWERS)[-1:]).select(
        _SNAPSHOT_COLUMNS
    )


def read_daily_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return each day's snapshot as of its last arrival time."""
    return warehouse.read(ANSWERS).select(_SNAPSHOT_COLUMNS)


def _compute_snapshots(
    activity: DataFrame, snapshot_times: DataFrame, active_window: timedelta
) -> DataFrame:
    """Count active visitors at each time in `snapshot_times`, which has one row per day."""
    first_day = to_date("landed_at")
    last_day = to_date(col("landed_at") + active_window)
    as_of = col("as_of")
    active_visitors = (
        activity.withColumn("day", explode(sequence(first_day, last_day)))
        .join(broadcast(snapshot_times), "day")
        .filter(
            (col("landed_at") <= as_of) & (col("event_time") > as_of - active_window)
        )
        .select(*snapshot_times.columns, "country", VISITOR_ID)
        .distinct()
    )
    visitor_count = count_distinct(VISITOR_ID).alias("active_users")
    country_counts = active_visitors.groupBy(*snapshot_times.columns, "country").agg(
        visitor_count
    )
    totals = (
        union_all([active_visitors, snapshot_times])
        .groupBy(snapshot_times.columns)
        .agg(visitor_count)
    )
    return union_with_label({False: country_counts, True: totals}, "is_total")
