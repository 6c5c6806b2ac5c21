"""Tests that embedding processes each batch in bounded chunks. All texts are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lit, repeat

from tallyhouse.operators.postings import build_postings
from tallyhouse.transcripts.embedding import VECTOR_SIZE, hashing_embedder
from tests.support import rows


def test_large_batch_is_embedded_in_bounded_chunks(spark):
    @arrow_udf("long")
    def get_batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.repeat(vectors.nbytes, len(vectors)) for vectors in batches)

    size_col = get_batch_bytes(
        hashing_embedder().embed(repeat(lit("price "), col("id") % 3))
    )
    sizes = rows(spark.range(0, 5_000, 1, 1).select(size_col))
    assert len(sizes) == 5_000 and max(sizes) < (2 << 20,)


def test_postings_stay_aligned_with_rows_across_chunks(spark):
    vector = hashing_embedder().embed(repeat(lit("price "), col("id") % 7))
    postings = build_postings(spark.range(0, 1_000, 1, 1), ["id"], vector).filter(
        "component >= 0"
    )
    component = int(hashlib.md5(b"price").hexdigest()[:8], 16) % VECTOR_SIZE
    assert rows(postings) == [
        (n, component, n % 7, (n % 7) ** 2) for n in range(1_000) if n % 7
    ]
