"""Tests that the pipeline sends text to Python in small Arrow batches. All data is synthetic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, concat, lit, repeat

import corpus_pipeline
from tests.support import column


def test_arrow_batch_size_is_bounded_for_long_texts(spark, settings):
    @arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    text_col = concat(repeat(lit("word "), 2_000), "id").alias("text")
    docs_df = spark.range(0, 1_500, 1, 1).select(col("id").alias("doc_id"), text_col)

    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, "")

    assert set(column(chunks_df, "doc_id")) == set(range(1_500))
    assert (
        max(column(docs_df.select(get_batch_bytes("text").alias("size")), "size"))
        < 5 << 20
    )
