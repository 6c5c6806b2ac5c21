"""Run streaming queries that process each micro-batch with `foreachBatch`."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.scratch import cached
from tallyhouse.session import configure_session
from tallyhouse.warehouse.merges import append_distinct
from tallyhouse.warehouse.store import Warehouse

# Use RocksDB to keep state off the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the named stream, checkpointing under the warehouse root.

    With an `interval` such as "1 minute", the query runs indefinitely on a processing-time trigger.
    Otherwise it processes the available data and stops.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure_session(batch_df.sparkSession)
        process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _temporary_state_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=f"{warehouse.root}/_checkpoints/{name}")


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset state store configs, which a query copies at startup."""
    with _STREAM_START_LOCK:
        missing_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class MaterializedTable:
    """An incrementally maintained result of applying `derive` to a deduplicated fact table.

    The fact and result tables share the same partitioning, and `derive` must not combine facts
    across partitions. This lets each batch recompute only the affected partitions.
    """

    name: str
    facts: str
    fact_keys: Sequence[str]
    partition_by: str
    derive: Callable[[DataFrame], DataFrame]

    def start(
        self, warehouse: Warehouse, facts: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that keeps the table up to date from a stream of facts."""
        warehouse.create(self.facts, facts.schema, self.partition_by)
        empty_facts_df = warehouse.read(self.facts, partitions=[])
        warehouse.create(
            self.name,
            self.derive(empty_facts_df).schema,
            warehouse.partitioning(self.facts),
        )
        return start(
            warehouse,
            self.name,
            facts,
            lambda batch_df, _: self.apply(warehouse, batch_df),
            interval,
        )

    def apply(self, warehouse: Warehouse, batch_df: DataFrame) -> None:
        """Append the batch's new facts, then recompute every partition present in the batch."""
        with cached(batch_df):
            partitions = warehouse.partitions_for(self.facts, batch_df)
            if not partitions:
                return
            existing_df = warehouse.read(self.facts, partitions)
            append_distinct(
                warehouse, self.facts, batch_df, self.fact_keys, existing_df
            )
        warehouse.replace_partitions(
            self.name, self.derive(warehouse.read(self.facts, partitions))
        )
