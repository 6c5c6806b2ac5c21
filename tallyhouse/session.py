"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for all day, week and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parse malformed JSON as null instead of returning the fields before the error.
    "spark.sql.json.enablePartialResults": "false",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Apply top-k-per-group limits before the shuffle for every k in use, not only up to 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_DEFAULT_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sync run reuses a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid a sort in tasks that write to only a few partitions, such as log appends.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, which may have been created externally."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**_DEFAULT_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if is_local(spark):
        _apply_local_defaults(spark)
    return configure_session(spark)


def _apply_local_defaults(spark: SparkSession) -> None:
    cores = str(spark.sparkContext.defaultParallelism)
    spark_conf = spark.sparkContext.getConf()
    defaults = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
