"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.filesystem import TemporaryFolder
from tallyhouse.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty folder under the shared checkpoint folder, for use as a context manager."""
    return TemporaryFolder(spark, _get_checkpoint_folder(spark), label)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that lasts until the application exits, for results read later."""
    return create_temp_folder(spark, label).path


def _get_checkpoint_folder(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local(spark):
        return f"file:{Path(tempfile.gettempdir()).as_posix()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage and gives the optimizer the actual size of the result for later joins.
    """
    return _through_table(frame, create_scratch_folder(frame.sparkSession, label))


@contextmanager
def materialized(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block."""
    with create_temp_folder(frame.sparkSession, label) as folder:
        yield _through_table(frame, folder)


@contextmanager
def succession(label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result, then deletes the previous one."""
    with ExitStack() as stack:

        def checkpoint(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(frame, label))

        yield checkpoint


def _through_table(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def materialize_and_count(frame: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same job."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, count("*").alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
