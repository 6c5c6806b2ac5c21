"""Ready-to-run corpus jobs that apply each operator with its standard parameters.

The data directory contains the Parquet tables `documents`, `labels`, `benchmark` and `embeddings`.
Where an operator returns full texts or token ids, its job returns digests instead.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
)

from tallyhouse.llm import impact_search
from tallyhouse.llm.chain_crf import ChainCrfModel
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.near_dedup import classify_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.records import read_records, write_records
from tallyhouse.llm.resampling import Resampling, rank_by_importance
from tallyhouse.llm.sharding import assign_shards, shard_for_key
from tallyhouse.llm.simhash import SimHash, find_simhash_components
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.tokens import count_tokens, resolve_tokenizer_path
from tallyhouse.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    whiten,
)
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.scratch import materialize, create_scratch_folder
from tallyhouse.session import configure_session

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_LENGTH = 2048
MIN_QUALITY = 0.7
NUM_SHARDS = 40
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16

# DuckDB reference queries, used to verify the output of some jobs independently.
_SQL_FOLDER = Path(__file__).parent / "sql"
REPEATED_PASSAGES_SQL = (_SQL_FOLDER / "repeated_passages.sql").read_text()
REPEATED_LINES_SQL = (_SQL_FOLDER / "repeated_lines.sql").read_text()
TOP_INNER_PRODUCTS_SQL = (_SQL_FOLDER / "top_inner_products.sql").read_text()


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(docs: DataFrame, data_dir: str) -> ChainCrfModel:
    """Fit the quality model on the labels in `data_dir`, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents with the standard tokenizer and add a checksum to each piece."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, CONTEXT_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over the context length."""
    return count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack(read_table(spark, data_dir)).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages, and hash the remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_passages(read_table(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th vector."""
    vectors_df = impact_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale=1024
    )
    queries_df = vectors_df.filter(col("vec_id") % 100 == 0)
    return impact_search.search(impact_search.build_index(vectors_df), queries_df, k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the shard count grew by one."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (_text_bytes() + ROW_OVERHEAD_BYTES).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag those in the held-out set."""
    docs = read_table(spark, data_dir)
    return score_quality(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen three-line spans and long lines removed."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but the first in each cluster as duplicates."""
    clusters_df = classify_near_duplicates(read_table(spark, data_dir))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clusters_df.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token records, and describe what the files then hold."""
    output_dir = create_scratch_folder(spark, "records")
    write_records(
        read_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the sampled 10%."""
    settings = Resampling(
        percent=10, min_words=20, longest_run=1, buckets=10_000, seed=2024
    )
    target = read_table(spark, data_dir, "benchmark")
    return rank_by_importance(read_table(spark, data_dir), target, settings)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its component (Hamming radius 2)."""
    settings = SimHash(radius=2, shingle_words=3, seed=42)
    components_df = find_simhash_components(read_table(spark, data_dir), settings)
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each embedding to fixed point and project it onto eight whitened components.

    `deviation` is the squared distance from the mean, multiplied by n squared. It is exact, or null
    on 64-bit overflow, which starts at about three million rows for unit-length vectors. Entries
    large enough to overflow their sums raise an error.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    fixed_point = transform(
        "embedding", lambda x: floor(1024 * x.cast("double")) + 100_000
    )
    vectors_df = with_column_evaluated_once(
        embeddings_df.select("vec_id", "embedding"), "x", fixed_point
    )
    whitening = fit_whitening(vectors_df, components=8, column="x")

    n = lit(whitening.moments.count).cast("long")
    sums = lit(whitening.moments.sums)
    scaled_diffs = transform(
        "x", lambda x, i: try_subtract(try_multiply(n, x), sums[i])
    )
    deviation = aggregate(
        scaled_diffs, n * 0, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    projected_df = whiten(vectors_df, whitening, "x").withColumn("deviation", deviation)
    whitened_df = materialize(
        projected_df.select("vec_id", "deviation", "whitened"), "whitened"
    )
    return whitened_df.select(
        "*", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("value").alias("whitened"),
        lit(whitening.explained)[col("place")].alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )


def _text_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")
