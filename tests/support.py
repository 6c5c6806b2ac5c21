"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import base64
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.warehouse import Warehouse

# Dummy secret used to sign the sample webhook deliveries.
SAMPLE_WEBHOOK_SECRET = "whsec_" + base64.b64encode(b"example-test-key").decode()


def sample_dir(name: str) -> str:
    """Return the path to a sample data directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema and tuples."""
    schema = StructType.fromDDL(ddl)
    return _from_records(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def make_raw_df(
    spark: SparkSession, name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a raw input DataFrame from dicts, filling missing columns with null."""
    return _from_records(spark, raw_schema(name), records)


def land(
    folder: Path, name: str, records: Iterable[Mapping], file: str | None = None
) -> None:
    """Write a raw input to a landing directory as one Parquet file, or as a part named `file`."""
    path = folder / f"{name}.parquet"
    if file:
        path = path / f"{file}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(raw_schema(name))), path
    )


def raw_schema(name: str) -> StructType:
    """Return the declared schema of a raw input."""
    schema = RAW_SCHEMAS[name]
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or selected columns, as sorted tuples with UTC timestamps."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def column(df: DataFrame, name: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in rows(df, name)]


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, in the same order as `rows`."""
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with the raw inputs in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            if Path(path := f"{data_dir}/{name}.parquet").exists():
                connection.read_parquet(path).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that columns and rows match the SQL result, within floating-point tolerance."""
    expected = run_sql(data_dir, statement)
    assert sorted(df.columns) == sorted(expected.column_names)
    actual_rows = rows(df)
    expected_rows = _sorted_tuples(expected.select(df.columns))
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        children = node.children()
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return node_rows + sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """Record `count_shuffled_rows` for each table or scratch Parquet write in the context."""
    counts = []
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer, *args, **options):
        counts.append(count_shuffled_rows(writer._df))
        return original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", instrumented_write):
        yield counts


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files so that any job reading them fails."""
    chars_written = [
        file.write_text("deliberately corrupted for the test") for file in files
    ]
    assert chars_written


def data_files(folder: str | Path) -> set[Path]:
    """List the Parquet files under a directory. Spark never reuses file names."""
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_write(
    warehouse: Warehouse, table: str, after: int = 0
) -> Iterator[None]:
    """Allow the first `after` writes to `table`, then simulate a crash before each later one."""
    original_write = warehouse._write
    attempts = itertools.count()

    def failing_write(name, *args, **options):
        if name == table and next(attempts) >= after:
            raise SimulatedCrash(table)
        return original_write(name, *args, **options)

    with mock.patch.object(warehouse, "_write", failing_write):
        yield


@contextmanager
def stop_during_commit(warehouse: Warehouse, table: str) -> Iterator[None]:
    """Simulate a partial commit by writing about half the rows to `table` and then crashing."""
    original_write = warehouse._write

    def partial_write(name, definition, df, *args):
        if name != table:
            return original_write(name, definition, df, *args)
        original_write(name, definition, df.filter("hash(*) % 2 = 0"), *args)
        raise SimulatedCrash(table)

    with mock.patch.object(warehouse, "_write", partial_write):
        yield


def _from_records(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*[map(_normalize_value, values.to_pylist()) for values in table.columns])
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc) if value.tzinfo else utc(value.isoformat())
        )
    return None if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, float):
        value = round(value, 6)
    return value is None, repr(value) if isinstance(value, (list, dict)) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
