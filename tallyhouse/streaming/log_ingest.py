"""Stream the activity log into the warehouse, deduplicating by id and dropping late rows."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_literal_df
from tallyhouse.sources.landing import EVENT_MONTH
from tallyhouse.streaming import runner
from tallyhouse.sync.logs import DATE_COLUMN
from tallyhouse.warehouse.layouts import Versioning
from tallyhouse.warehouse.merges import append_distinct
from tallyhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

LOG_TABLE = "activity_logs"
BATCH_TABLE = "activity_log_batches"
_BATCH_SCHEMA = "batch_id bigint, received bigint, too_late bigint"
# Each partition holds one day of batch metrics at a one-minute trigger interval.
_BATCH_PARTITION = "batch_id div 1440"


def start_log_ingest(
    warehouse: Warehouse,
    requests: DataFrame,
    max_delay: timedelta = timedelta(hours=24),
    partition_by: str = DATE_COLUMN,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends requests that landed within `max_delay` of their event time.

    Lateness is evaluated per row and does not depend on arrival order. Duplicates share a
    timestamp, so deduplication scans only the batch's partitions and time range. The scan is also
    filtered by the batch's ids, so the only stored rows shuffled are the duplicates. Received and
    late row counts for each batch are recorded in `activity_log_batches`.
    """
    warehouse.create(LOG_TABLE, requests.drop(EVENT_MONTH).schema, partition_by)
    metrics_schema = StructType.fromDDL(_BATCH_SCHEMA)
    versioning = Versioning(["batch_id"], ["received"])
    warehouse.create(
        BATCH_TABLE, metrics_schema, _BATCH_PARTITION, versioning=versioning
    )
    event_time = col("timestamp")
    is_on_time = col("landed_at") <= event_time + lit(max_delay)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_count, late_count, partitions, *time_bounds = batch_df.agg(
            count("*"),
            count("*") - count_if(is_on_time),
            collect_set(when(is_on_time, warehouse.partition_of(LOG_TABLE))),
            *[
                unix_micros(agg_fn(when(is_on_time, event_time)))
                for agg_fn in (F.min, F.max)
            ],
        ).first()
        in_time_range = event_time.between(
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in time_bounds)
        )
        on_time_df = batch_df.filter(is_on_time)
        existing_df = warehouse.lookup(
            LOG_TABLE, on_time_df.select("id"), partitions
        ).filter(in_time_range)
        added_count = append_distinct(
            warehouse, LOG_TABLE, on_time_df, ["id"], existing_df
        )
        metrics_df = create_literal_df(
            warehouse.spark, [(batch_id, received_count, late_count)], _BATCH_SCHEMA
        )
        warehouse.append(BATCH_TABLE, metrics_df, regroup=False)
        log.info(
            "Batch %d: %d received, %d too late, %d new",
            batch_id,
            received_count,
            late_count,
            added_count,
        )

    return runner.start(warehouse, LOG_TABLE, requests, process_batch, interval)
