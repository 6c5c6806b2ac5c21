"""Enable parallel reads of large CSV files whose quoted values may span multiple lines.

A line break ends a record only after an even number of quotes. Quotes are counted in parallel per
file split, and the parity is then accumulated across splits. This module only finds record
boundaries; parsing the values is left to Spark's CSV reader.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    concat_ws,
    first,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import count_occurrences
from tallyhouse.scratch import materialize, materialized, create_scratch_folder

log = logging.getLogger(__name__)

_SPLIT_KEY = ["file", "start"]
# Run the extra pass only if it increases the task count by more than this factor.
_MIN_SPEEDUP = 1.5


def prepare_splittable_csv(
    spark: SparkSession, path: str, separator: str
) -> tuple[str, bool]:
    """Return a path for reading the same records in parallel, and whether it needs multiline mode.

    Small or compressed files are left unchanged. Other files are either verified to have one record
    per line or rewritten as chunks that each repeat the header. If the quoting violates RFC 4180,
    quote parity is unreliable, so each file is read by a single task.
    """
    raw_lines = spark.read.option("lineSep", "\n").text(path)
    # This only plans the scans, to check whether splitting would increase parallelism.
    whole_files = spark.read.text(path, wholetext=True)
    if (
        raw_lines.rdd.getNumPartitions()
        <= _MIN_SPEEDUP * whole_files.rdd.getNumPartitions()
    ):
        return path, True
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("number"),
        "value",
    )
    if lines.filter(~_is_single_line_record(col("value"), separator)).isEmpty():
        return path, False
    # Any extra columns are partition columns, which the rewritten chunks would lose.
    if raw_lines.columns == ["value"]:
        chunks_path = f"{create_scratch_folder(spark, 'csv')}/pieces"
        with materialized(lines, "lines") as materialized_lines:
            if _write_split_files(materialized_lines, separator, chunks_path):
                return chunks_path, True
    log.warning(
        "%s cannot be split safely; each of its files is read by one task.", path
    )
    return path, True


def _write_split_files(lines: DataFrame, separator: str, path: str) -> bool:
    """Write the records that start in each split to one file, and return whether all were valid."""
    value, line_id = col("value"), col("number")
    lines = lines.withColumn("flips", _quote_parity(value))
    is_continuation = col("opens_inside") & (
        col("closing").isNull() | (line_id <= col("closing"))
    )
    chunk_start = when(is_continuation, col("earlier_piece")).otherwise(col("start"))
    chunked = lines.join(materialize(_describe_splits(lines), "splits"), _SPLIT_KEY)
    chunked = chunked.withColumn("piece", concat_ws("-", md5("file"), chunk_start))

    chunk_window = Window.partitionBy("piece").orderBy("start", "number")
    starts_in_quotes = (F.sum("flips").over(chunk_window) - col("flips")) % 2 == 1
    requoted_line = when(starts_in_quotes, concat(lit('"'), value)).otherwise(value)
    needs_header = (row_number().over(chunk_window) == 1) & (col("start") > 0)
    is_valid = _has_valid_quoting(requoted_line, separator) & col("has_plain_header")
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    validated = chunked.repartition(num_partitions, "piece").select(
        "piece",
        "start",
        "number",
        concat_ws("\n", when(needs_header, col("header")), value).alias("value"),
        is_valid.alias("is_sound"),
    )
    observation = Observation()
    ordered = validated.observe(observation, bool_and("is_sound").alias("is_sound"))
    ordered = ordered.sortWithinPartitions("piece", "start", "number").select(
        "piece", "value"
    )
    # Each chunk is read by a single task anyway, so gzip does not reduce parallelism.
    ordered.write.option("maxRecordsPerFile", 0).partitionBy("piece").text(
        path, compression="gzip"
    )
    return observation.get["is_sound"]


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return whether each split starts inside a quoted value, and the line that closes it."""
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.sum("flips").alias("own_flips"),
        F.min(when(col("flips") == 1, col("number"))).alias("closing"),
        F.max("number").alias("last"),
        min_by("value", "number").alias("first_line"),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumns(
        {
            "opens_inside": zeroifnull(F.sum("own_flips").over(preceding_window)) % 2
            == 1,
            "header": first("first_line").over(file_window),
        }
    )
    has_record_start = ~col("opens_inside") | (col("closing") < col("last"))
    has_valid_header = col("header").rlike(r"\S") & (_quote_parity(col("header")) == 0)
    return splits.select(
        *_SPLIT_KEY,
        "opens_inside",
        "closing",
        "header",
        F.max(when(has_record_start, col("start")))
        .over(preceding_window)
        .alias("earlier_piece"),
        has_valid_header.alias("has_plain_header"),
    )


def _quote_parity(line: Column) -> Column:
    return count_occurrences(line, '"') % 2


def _has_valid_quoting(line: Column, separator: str) -> Column:
    """Check that quotes only enclose whole fields. The last field may be unterminated."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    open_field_pattern = r'"[^"]*+(?:""[^"]*+)*+'
    field_pattern = rf'(?:{open_field_pattern}"|[^"{escaped_sep}]*+)'
    return line.rlike(
        rf"\A(?:{field_pattern}{escaped_sep})*+(?:{field_pattern}\r?|{open_field_pattern})\z"
    )


def _is_single_line_record(line: Column, separator: str) -> Column:
    """Check that a line is one record that parses the same with or without multiline mode."""
    has_embedded_cr = line.rlike(r"\r(?!\z)")
    is_blank = line.rlike(r"\A[^\S\r]\s*\z")
    return (
        (_quote_parity(line) == 0)
        & _has_valid_quoting(line, separator)
        & ~has_embedded_cr
        & ~is_blank
    )
