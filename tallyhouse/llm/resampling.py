"""Select documents that resemble a target by importance resampling (Xie et al., NeurIPS 2023).

Word n-grams are hashed into buckets. Each bucket gets the log ratio of its relative frequency in
the target to that in the corpus, and a document's weight is the mean log ratio of its features.
Taking the top weights after adding Gumbel noise samples without replacement, in proportion to
importance.

The texts are scanned twice and never shuffled: once to count features per bucket, and once to look
up each feature's log ratio. Only ids and scores go through the radix sort that ranks them.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
    zeroifnull,
)

from tallyhouse.llm.batches import (
    group_sums,
    join_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
    make_text_udf,
)
from tallyhouse.llm.frames import KEY, select_keyed_texts, deduplicate_by_key
from tallyhouse.llm.radix_sort import with_sorted_position
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize

# Log ratios, weights and noise are fixed-point integers (thousandths), so their sums are exact.
FIXED_POINT_SCALE = 1000

_RESULT_COLUMNS = ["n_features", "weight", "score", "rank"]
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_PUNCTUATION),
)


@dataclass(frozen=True)
class Resampling:
    """Feature extraction and sampling parameters.

    Features are word n-grams of length 1 to `longest_run`. Of the documents with at least
    `min_words` words, `percent` percent are sampled, rounded down. `seed` determines the sample.
    """

    percent: int = 10
    min_words: int = 20
    longest_run: int = 1
    buckets: int = 10_000
    seed: int = 2024


def rank_by_importance(
    docs: DataFrame, target: DataFrame, settings: Resampling = Resampling()
) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score` and `rank` (null if not sampled).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Long
    texts are not truncated. Null and empty texts have no features and weight 0, and a target with
    no features is treated as a uniform distribution. Ties in score go to the smaller id. A null id
    sorts last among ties and gets the same noise as an empty id. Duplicate rows are counted
    separately and get consecutive ranks. Other columns are never read, and empty input returns an
    empty DataFrame.
    """
    return _rank_documents(docs, target, settings).select("doc_id", *_RESULT_COLUMNS)


def resample(
    docs: DataFrame, target: DataFrame, settings: Resampling = Resampling()
) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, with its result columns added.

    Result columns overwrite input columns of the same name. Rows with the same id and text are
    deduplicated to one representative, which is returned once for each rank they received.
    """
    sampled_df = _rank_documents(docs, target, settings).filter(col("rank").isNotNull())
    row = col("row")
    for name in _RESULT_COLUMNS:
        row = row.withField(name, col(name))
    return (
        join_null_safe(sampled_df, deduplicate_by_key(docs), KEY)
        .select(row.alias("row"))
        .select("row.*")
    )


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, settings: Resampling
) -> np.ndarray:
    """Return each bucket's target-to-corpus log ratio, using add-one smoothing to avoid zero counts."""
    corpus_counts, target_counts = (
        _count_buckets(df, settings) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def _rank_documents(
    docs: DataFrame, target: DataFrame, settings: Resampling
) -> DataFrame:
    weighted_df = _compute_importance_weights(
        docs, compute_bucket_log_ratios(docs, target, settings), settings
    )
    score = col("weight") + _gumbel_noise(settings.seed)
    scored_df = materialize(weighted_df.withColumn("score", score), "scores")

    is_eligible = col("n_words") >= settings.min_words
    sort_keys = {
        "shortfall": -col("score"),
        "lacks_id": col("doc_id").isNull().cast("int"),
        "id": zeroifnull("doc_id"),
    }
    eligible_df = with_sorted_position(
        scored_df.filter(is_eligible).withColumns(sort_keys), list(sort_keys)
    )
    is_sampled = col("position") < eligible_df.count() * settings.percent // 100
    ranked_df = eligible_df.select(
        *scored_df.columns, when(is_sampled, col("position") + 1).alias("rank")
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def _count_buckets(docs: DataFrame, settings: Resampling) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for batch in slice_batches(batches):
            for buckets, _ in _hash_ngram_features(*_words(batch["text"]), settings):
                counts += np.bincount(buckets, minlength=settings.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    texts_df = docs.select(coalesce("text", lit("")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "bucket long, features long"
    )
    buckets, feature_counts = (
        partial_counts_df.groupBy("bucket").sum("features").toArrow().columns
    )
    counts = np.zeros(settings.buckets, np.int64)
    counts[buckets.to_numpy()] = feature_counts.to_numpy()
    return counts


def _compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, settings: Resampling
) -> DataFrame:
    def compute_weights(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        feature_counts, log_ratio_sums = np.zeros((2, len(texts)), np.int64)
        for buckets, counts in _hash_ngram_features(words, offsets, settings):
            feature_counts += counts
            log_ratio_sums += group_sums(log_ratios[buckets], sizes_to_offsets(counts))
        fields = (
            np.diff(offsets),
            feature_counts,
            log_ratio_sums // np.maximum(feature_counts, 1),
        )
        return pa.StructArray.from_arrays(fields, ["n_words", "n_features", "weight"])

    weights_udf = make_text_udf(
        compute_weights, "struct<n_words long, n_features long, weight long>"
    )
    return (
        select_keyed_texts(docs)
        .withColumn("found", weights_udf("text"))
        .select(*KEY, "found.*")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    text_bytes, offsets = join_to_bytes(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        text_bytes.translate(_NORMALIZATION_TABLE)
    )
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


def _hash_ngram_features(
    words: pa.Array, offsets: np.ndarray, settings: Resampling
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the buckets of all n-grams in order and the count per text."""
    for ngram_size in range(1, settings.longest_run + 1):
        counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
        ngram_starts = concat_ranges(offsets[:-1], counts)
        ngrams = pc.binary_join_element_wise(
            *(words.take(ngram_starts + i) for i in range(ngram_size)), " "
        )
        encoded = ngrams.cast(pa.binary()).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(zlib.crc32, distinct_ngrams), np.int64, len(distinct_ngrams)
        )
        yield (hashes % settings.buckets)[encoded.indices.to_numpy()], counts


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id`, so that task retries produce the same values."""
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    hash_value = conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return floor(-FIXED_POINT_SCALE * log(-log((hash_value + 0.5) / 2**32)))
