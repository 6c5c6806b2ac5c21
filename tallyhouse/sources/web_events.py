"""Raw web events, which the exporter shards into one directory per day."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.functions.casts import compact_date
from tallyhouse.operators.frames import create_empty_df
from tallyhouse.sources.schemas import RAW_SCHEMAS

SHARD_PREFIX = "events_"
VISITOR_ID = "user_pseudo_id"


def is_page_view() -> Column:
    """Return a predicate that matches page view events."""
    return col("event_name") == "page_view"


def get_event_param(key: str) -> Column:
    """Return the string value of the first event parameter with the given key."""
    first_param = get(F.filter("event_params", lambda param: param["key"] == key), 0)
    return first_param["value"]["string_value"]


def filter_by_date_range(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter events to an inclusive date range and add a `date` column, dropping invalid dates."""
    # Compare the bounds as strings to allow predicate pushdown.
    if start:
        events = events.filter(col("event_date") >= f"{start:%Y%m%d}")
    if end:
        events = events.filter(col("event_date") <= f"{end:%Y%m%d}")
    return events.withColumn("date", compact_date(col("event_date"))).dropna(
        subset="date"
    )


def read_shards(spark: SparkSession, root: str, since: date | None = None) -> DataFrame:
    """Read the `events_YYYYMMDD` shards on or after `since`, without scanning earlier ones."""
    min_shard_name = SHARD_PREFIX + (f"{since:%Y%m%d}" if since else "")
    shard_paths = [
        f"{root}/{name}"
        for name in filesystem.list_names(spark, root)
        if re.fullmatch(SHARD_PREFIX + r"\d{8}", name) and name >= min_shard_name
    ]
    schema = StructType.fromDDL(RAW_SCHEMAS["web_events"])
    return (
        spark.read.schema(schema).parquet(*shard_paths)
        if shard_paths
        else create_empty_df(spark, schema)
    )
