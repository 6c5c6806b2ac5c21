"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of column names. Empty input produces empty output.

Stages that run Python code lower the session's Arrow batch size, and `run` restores it.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.functions.text import strip
from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.line_dedup import MIN_LONE_CHARS, remove_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality import score_quality
from tallyhouse.scratch import materialize, succession

# The JVM and its Python worker hold several off-heap copies of each batch of texts.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose quality score is at or above the threshold.

    Null and blank texts are always dropped. Long texts are scored without truncation, and
    duplicate rows get the same score.
    """
    _limit_batches(spark)
    scored = score_quality(
        _with_positional_names(docs), queries.quality_model(docs, sf_dir)
    )
    return _restore_column_names(
        docs, scored.filter(col("score") >= queries.MIN_QUALITY)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that are too short as a result.

    The occurrence with the smallest id is kept, and `n_chars` is recomputed. Null and empty texts
    are kept, long texts are not truncated, and duplicate rows are cleaned identically.
    """
    remaining_chars = length(strip(col("text")))
    has_content = (col("n_removed_lines") == 0) | (remaining_chars >= MIN_LONE_CHARS)
    cleaned = _restore_column_names(
        docs, remove_repeated_lines(_with_positional_names(docs)).filter(has_content)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Texts are compared as this stage receives them, without truncation. Null and empty texts form
    one group, and null ids sort last.
    """
    _limit_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts never match.

    Long texts are searched without truncation, and duplicate rows are all kept or all dropped.
    """
    flagged = flag_contaminated(
        _with_positional_names(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(docs, flagged.filter(~col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return their segments with token ids.

    A null or empty text yields only the end token. A long text spans several sequences, and
    duplicate rows are each packed.
    """
    _limit_batches(spark)
    return queries.pack(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    *filter_stages, (final_name, final_stage) = STAGES
    with succession("documents") as checkpoint, ExitStack() as cleanup:
        cleanup.callback(spark.conf.set, _BATCH_SETTING, spark.conf.get(_BATCH_SETTING))
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename pass-through columns by position so that operator outputs cannot overwrite them."""
    indexed_names = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column{i}"
            for i, name in indexed_names
        )
    )


def _restore_column_names(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(_with_positional_names(docs).columns).toDF(*docs.columns)
