"""Count active visitors by country in sliding windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.web_events import VISITOR_ID
from tallyhouse.streaming import runner
from tallyhouse.warehouse.compaction import STREAMING_POLICY, upsert
from tallyhouse.warehouse.layouts import Versioning, by_day, by_hour
from tallyhouse.warehouse.store import Warehouse

ACTIVE_VISITORS = "active_visitors"
LIVE_VISITORS = "live_visitors"
WINDOW, SLIDE = "30 minutes", "10 minutes"

_GROUP_KEYS = ("window_start", "window_end", "country")


def start_active_visitors(
    warehouse: Warehouse,
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    partitioning: Callable[[str], str] = by_hour,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact counts in `active_visitors`. Late events always update their windows."""
    visitor_windows = (
        _with_event_time(events)
        .withColumn("window", F.window("event_time", window, slide))
        .select("window.start", "window.end", "country", VISITOR_ID)
        .toDF(*_GROUP_KEYS, VISITOR_ID)
    )
    table = runner.MaterializedTable(
        ACTIVE_VISITORS,
        facts="visitor_sightings",
        fact_keys=visitor_windows.columns,
        partition_by=partitioning("window_start"),
        derive=lambda facts_df: facts_df.groupBy(*_GROUP_KEYS).agg(
            count("*").alias("active_users")
        ),
    )
    return table.start(warehouse, visitor_windows, interval)


def start_live_visitors(
    warehouse: Warehouse,
    feed: DataFrame,
    lateness: str = "1 hour",
    window: str = WINDOW,
    slide: str = SLIDE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `live_visitors` from a feed ordered by `landed_at`, with bounded state.

    A window accepts events that arrive before it closes, `lateness` after its end. The table is
    partitioned by day; once updates move past a day, its partition holds only the final counts.
    """
    counts = stream_active_visitors(feed, lateness, window, slide, arrival="landed_at")
    # A window's count increases monotonically, so it doubles as the version column.
    versioning = Versioning(_GROUP_KEYS, ["active_users"])
    warehouse.create(
        LIVE_VISITORS, counts.schema, by_day("window_start"), versioning=versioning
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(warehouse, LIVE_VISITORS, batch_df, STREAMING_POLICY)

    return runner.start(
        warehouse, LIVE_VISITORS, counts, upsert_batch, interval, output_mode="update"
    )


def read_latest_window(warehouse: Warehouse) -> DataFrame:
    """Return the latest window's counts from `live_visitors`, scanning only the last partition."""
    latest_day_df = warehouse.read(
        LIVE_VISITORS, warehouse.partitions(LIVE_VISITORS)[-1:]
    )
    return latest_day_df.filter(
        col("window_start") == latest_day_df.agg(F.max("window_start")).scalar()
    )


def stream_active_visitors(
    events: DataFrame,
    lateness: str,
    window: str = WINDOW,
    slide: str = SLIDE,
    arrival: str | None = None,
) -> DataFrame:
    """Return the counts as a streaming DataFrame for any update-mode sink, such as a dashboard.

    This variant uses Spark's state store for lower latency, but requires a watermark: once a window
    is more than `lateness` behind, its state is evicted and it accepts no more events.

    Which late events are dropped then depends on micro-batch boundaries, unless `arrival` names an
    arrival time column. In that case lateness is based on arrival time, and events timestamped
    after their arrival (clock skew) are ignored. The watermark then never passes the arrival time,
    so only closed windows are evicted.
    """
    events = _with_event_time(events)
    is_on_time = lit(True)
    if arrival:
        events = events.filter(col("event_time") <= col(arrival))
        is_on_time = col("window.end") > col(arrival) - lit(lateness).cast("interval")
    return (
        events.withWatermark("event_time", lateness)
        .withColumn("window", F.window("event_time", window, slide))
        .filter(is_on_time)
        .select("window", "country", VISITOR_ID)
        .dropDuplicates()
        .groupBy("window", "country")
        .count()
        .select("window.start", "window.end", "country", "count")
        .toDF(*_GROUP_KEYS, "active_users")
    )


def _with_event_time(events: DataFrame) -> DataFrame:
    identified_events = events.filter(col(VISITOR_ID).isNotNull())
    return identified_events.withColumn(
        "event_time", timestamp_micros("event_timestamp")
    )
