"""Shared fixtures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.session import build_session
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.warehouse import Warehouse
from tests.awkward_inputs import generate_edge_case_inputs
from tests.support import land, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local Spark session with its own checkpoint directory."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)


@pytest.fixture
def settings(spark) -> Iterator:
    """Override the Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Simulate cluster-scale plans: disable auto-broadcast and use more shuffle partitions."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture(scope="session")
def on_every_input(spark, tmp_path_factory) -> Callable:
    """Run a check on sample, edge-case and empty landing directories, concurrently for speed."""
    landing_dirs = [sample_dir("sf0.01")]
    # Some sample datasets include a variant with extra nulls and duplicates.
    if Path(sample_dir("odd")).exists():
        landing_dirs.append(sample_dir("odd"))
    for label, inputs in {"awkward": generate_edge_case_inputs(), "empty": {}}.items():
        landing_dir = tmp_path_factory.mktemp(label)
        for name in RAW_SCHEMAS:
            land(landing_dir, name, inputs.get(name, []))
        landing_dirs.append(str(landing_dir))

    def run(check: Callable[[str], None]) -> None:
        def check_with_error_context(landing_dir: str) -> None:
            try:
                check(landing_dir)
            except Exception as exc:
                raise AssertionError(f"Failed on {landing_dir}") from exc

        run_concurrently(spark, landing_dirs, check_with_error_context)

    return run
