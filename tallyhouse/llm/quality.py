"""Score documents by the fraction of their text that a line-labelling model classifies as good."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, size, xxhash64

from tallyhouse.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
)
from tallyhouse.llm.chain_crf import ChainCrfModel, document_scores, fit_chain_crf
from tallyhouse.llm.frames import KEY, select_keyed_texts, with_struct_fields
from tallyhouse.llm.line_features import FEATURES, LineFeatures, extract_line_features


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 200
) -> ChainCrfModel:
    """Fit a line-level quality model from document-level `labels` (`doc_id`, `quality` 0 or 1).

    Training uses at most `max_documents` documents, sampled by a hash of the id, and excludes those
    with no lines or more than `max_lines`. Only their line features are collected to the driver.
    Labels with nulls or no matching document are ignored, and multiple labels for an id are
    averaged. Duplicate rows count once. If no labels remain, the model classifies all lines as good.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels_df = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .orderBy(sample_key)
        .limit(max_documents)
    )
    features_udf = make_text_udf(
        _extract_training_features, "length array<int>, features array<float>"
    )
    training_table = (
        select_keyed_texts(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .dropDuplicates(KEY)
        .withColumn("lines", features_udf.asNondeterministic()("text"))
        .filter(size("lines.length").between(1, max_lines))
        .orderBy(sample_key, "text_key")
        .limit(max_documents)
        .select("quality", "lines.*")
        .toArrow()
    )
    line_lengths, features = (
        training_table[name].combine_chunks() for name in ("length", "features")
    )
    line_counts = line_lengths.value_lengths().to_numpy()
    features = features.flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
    lines = LineFeatures(
        line_counts,
        concat_ranges(0, line_counts),
        line_lengths.flatten().to_numpy(),
        features,
    )
    return fit_chain_crf(lines, training_table["quality"].to_numpy())


def score_quality(docs: DataFrame, model: ChainCrfModel) -> DataFrame:
    """Add `score` (0 to 1) and `bad_lines`, the zero-based indices of the lines labelled bad.

    The score is the length-weighted mean of each line's probability of being good. It depends only
    on the text, so identical texts get the same score. Null and whitespace-only texts score 0, and
    long texts are not truncated. Other columns pass through unless an output column overwrites
    them. Empty input returns an empty DataFrame. No shuffle is required.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model), "score double, bad_lines array<long>"
    )
    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it again.
    return with_struct_fields(docs, score_udf.asNondeterministic()("text"))


def _extract_training_features(texts: pa.Array) -> pa.StructArray:
    lines = extract_line_features(texts)
    offsets = sizes_to_offsets(lines.per_text)
    features = to_list_array(
        lines.features.astype(np.float32).ravel(), offsets * len(FEATURES)
    )
    line_lengths = to_list_array(lines.length, offsets)
    return pa.StructArray.from_arrays([line_lengths, features], ["length", "features"])


def _score_texts(model: ChainCrfModel, texts: pa.Array) -> pa.StructArray:
    lines = extract_line_features(texts)
    marginals = model.marginals(lines)
    is_bad = marginals < 0.5
    bad_lines = to_list_array(
        lines.number[is_bad], sizes_to_offsets(is_bad)[sizes_to_offsets(lines.per_text)]
    )
    scores = document_scores(marginals, lines)
    return pa.StructArray.from_arrays([scores, bad_lines], ["score", "bad_lines"])
