"""The landing zone, where extractors write raw inputs as `<name>.parquet` or `<name>.jsonl`.

JSON has no statistics for data skipping. Extractors should therefore partition logs into
directories like `event_month=2025-05-01`, so that an incremental sync can prune old months.
`write_landing_log` writes compressed files in that layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from tallyhouse import filesystem
from tallyhouse.session import configure_session
from tallyhouse.sources.files import COMPRESSION_OPTIONS, JSON_DIALECT
from tallyhouse.sources.schemas import RAW_SCHEMAS

EVENT_MONTH = "event_month"


def write_landing_log(df: DataFrame, root: str, name: str, time_column: str) -> None:
    """Append log rows to the landing zone as compressed JSON Lines, partitioned by month."""
    dated_df = df.withColumn(EVENT_MONTH, trunc(time_column, "month"))
    writer = dated_df.write.options(**JSON_DIALECT, **COMPRESSION_OPTIONS).partitionBy(
        EVENT_MONTH
    )
    writer.json(f"{root}/{name}.jsonl", mode="append")


def prune_months_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Prune partitions before the month of `cutoff`, if the input is partitioned by month."""
    if EVENT_MONTH not in df.columns:
        return df
    return df.filter(col(EVENT_MONTH) >= lit(cutoff.date().replace(day=1)))


class Landing:
    """Reads raw inputs with their declared schemas. Each input may be a file or a directory.

    `root_overrides` maps an input name to its landing directory, for inputs not under `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        root_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._elsewhere = dict(root_overrides or {})

    def read(self, name: str) -> DataFrame:
        """Read all landed data for an input."""
        return self._load(self.spark.read, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input's directory as a streaming file source."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, name)

    def _load(self, reader, name: str) -> DataFrame:
        reader = reader.schema(RAW_SCHEMAS[name])
        root = self._elsewhere.get(name, self.root)
        jsonl_path = f"{root}/{name}.jsonl"
        if filesystem.exists(self.spark, jsonl_path):
            # By default, a malformed record would be loaded as a row of nulls.
            return reader.option("mode", "FAILFAST").json(jsonl_path)
        return reader.parquet(f"{root}/{name}.parquet")
