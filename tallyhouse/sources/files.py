"""CSV and JSON readers and writers, configured to round-trip strings and timestamps losslessly."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import filesystem
from tallyhouse.sources.csv_splitting import prepare_splittable_csv

# RFC 4180 quoting. Spark's default escapes with backslashes, which other tools misread.
_CSV_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Reader options that affect record boundaries, or which files and lines are read.
_LAYOUT_OPTIONS = set("""
    charset comment encoding escape header linesep multiline quote modifiedafter modifiedbefore
    pathglobfilter recursivefilelookup
""".split())
_NEEDS_QUOTES = r'[",\r\n]|^\s*$'
# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1
# Spark's default format only has millisecond precision.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_DIALECT = {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT}
# Writer options for large text datasets. Gzip is not splittable, so files are kept small.
COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 1 << 16}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read CSV with a header, inferring the schema unless one is given.

    Multiline values are supported, and large files are still read in parallel. This requires an
    extra scan, which `multiLine=False` skips if you know that no value spans lines. With options
    that change quoting or line handling, each file is read by a single task.
    """
    defaults = {**_CSV_DIALECT, "multiLine": True, "inferSchema": schema is None}
    normalized_options = {name.lower(): value for name, value in options.items()}
    separator = normalized_options.get("sep", normalized_options.get("delimiter", ","))
    if len(separator) == 1 and not _LAYOUT_OPTIONS & normalized_options.keys():
        prepared_path, defaults["multiLine"] = prepare_splittable_csv(
            spark, path, separator
        )
        path, defaults["recursiveFileLookup"] = prepared_path, prepared_path != path
    return spark.read.options(**defaults).options(**options).csv(path, schema=schema)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines or one JSON array per file, inferring the schema unless one is given.

    An array file is read by a single task, so use JSON Lines, which is splittable, for large data.
    """
    before_first_object = spark.read.option("lineSep", "{").text(path).first()
    is_json_array = before_first_object is not None and "[" in before_first_object.value
    return spark.read.json(
        path, schema=schema, multiLine=is_json_array, mode="FAILFAST"
    )


def write_csv(frame: DataFrame, path: str, **options: Any) -> None:
    """Write UTF-8 CSV files with a header to a new directory, passing `options` to the writer."""
    frame.write.options(**_CSV_DIALECT).options(**options).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=_TIMESTAMP_FORMAT,
    )


def write_csv_arrays(frame: DataFrame, header: Sequence[str], path: str) -> None:
    """Write CSV from one `array<string>` column, so plan size is independent of the field count."""

    def quote_value(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(_NEEDS_QUOTES), quoted).otherwise(value)

    def quote_header(name: str) -> str:
        return (
            '"' + name.replace('"', '""') + '"'
            if re.search(_NEEDS_QUOTES, name)
            else name
        )

    line = array_join(transform("cells", quote_value), ",", null_replacement="")
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    lines = concat_ws(
        "\n", when(is_first_row, ",".join(map(quote_header, header))), line
    )
    frame.toDF("cells").select(lines).write.option("maxRecordsPerFile", 0).text(path)
    for name in filesystem.list_names(spark := frame.sparkSession, path):
        if name.endswith(".txt"):
            filesystem.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.csv"
            )


def read_csv_arrays(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read CSV files with a header into a single `array<string>` column."""
    schema = StructType(
        [StructField(f"c{n}", StringType()) for n in range(num_columns)]
    )
    return read_csv(spark, path, schema, maxColumns=num_columns + 1).select(array("*"))


def write_json(frame: DataFrame, path: str, **options: Any) -> None:
    """Write UTF-8 JSON Lines files to a new directory, preserving null fields."""
    frame.write.options(**JSON_DIALECT).options(**options).json(path)


def write_json_arrays(
    frame: DataFrame, path: str, rows_per_file: int, **options: Any
) -> None:
    """Write one JSON array per file to a new directory, without a shuffle."""

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch["record"].to_pylist() for batch in batches)
        while chunk := list(islice(records, rows_per_file)):
            yield pa.record_batch({"array": [b"[\n" + b",\n".join(chunk) + b"\n]"]})

    record = to_json(struct("*"), JSON_DIALECT).cast("binary").alias("record")
    arrays_df = frame.select(record).mapInArrow(to_json_arrays, "array binary")
    writer = arrays_df.select(col("array").cast("string")).write.options(**options)
    writer.option("maxRecordsPerFile", 1).text(path)
