"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, STOC 2002).

Texts are read once and never shuffled. Identical fingerprints are collapsed into one node before
the pair search, so a group of exact duplicates costs one row regardless of its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    group_sums,
    join_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    make_text_udf,
)
from tallyhouse.llm.frames import (
    KEY,
    select_keyed_texts,
    deduplicate_by_key,
    work_tables,
)
from tallyhouse.llm.pivot_tables import FINGERPRINT_BITS, CELL_SIZE, find_hamming_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting parameters and the maximum Hamming distance (`radius`) for a match.

    `cell_size` limits how many fingerprints are compared at once. It never affects the result.
    """

    radius: int = 2
    shingle_words: int = 3
    seed: int = 42
    cell_size: int = CELL_SIZE


def find_simhash_components(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Texts of any length are read in full, ASCII-lowercased and split on ASCII whitespace. A bit is
    set if it is set in more than half of the shingle hashes, so a tie leaves it unset. A text
    shorter than a shingle counts as one shingle. Texts without words, including null, get
    fingerprint 0 and are matched like any other. Duplicate rows are all returned, and a component
    whose ids are all null has a null `component_id`. Other columns are never read, and empty input
    produces empty output.
    """
    fingerprints_df, representatives = _fingerprint_and_cluster(docs, settings)
    components = representatives.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    return join_null_safe(
        fingerprints_df.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )


def drop_simhash_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep one row with the minimum id (nulls last) per `find_simhash_components` component.

    The output has the same columns as the input.
    """
    _, representatives = _fingerprint_and_cluster(docs, settings)
    keys_to_keep = representatives.select("first.doc_id", "first.text_key").distinct()
    return join_null_safe(
        deduplicate_by_key(docs), keys_to_keep, KEY, "left_semi"
    ).select("row.*")


def fingerprints(texts: pa.Array, settings: SimHash = SimHash()) -> pa.Array:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, offsets = split_words(pc.ascii_lower(texts))
    buffer, byte_offsets = join_to_bytes(words, b" ")
    word_counts = np.diff(offsets)
    shingle_sizes = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(
            byte_offsets[shingle_starts + shingle_sizes.repeat(shingle_counts)] - 1
        ),
    )
    seed = settings.seed
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], seed) for start, end in spans), np.uint64
    )

    shingle_offsets = sizes_to_offsets(shingle_counts)
    result = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = group_sums((hashes.view(np.int64) >> bit) & 1, shingle_offsets)
        result |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(result)


def _fingerprint_and_cluster(
    docs: DataFrame, settings: SimHash
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each fingerprint's component representative (`first`)."""
    fingerprint = make_text_udf(partial(fingerprints, settings=settings), "long")(
        "text"
    )
    with work_tables(docs.sparkSession) as materialize_temp:
        hashed_df = select_keyed_texts(docs).select(
            *KEY, fingerprint.alias("fingerprint")
        )
        fingerprints_df = materialize(hashed_df, "fingerprints")
        sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *KEY)
        nodes = materialize_temp(
            fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("own")),
            "nodes",
        )

        edges = find_hamming_edges(
            nodes, settings.radius, materialize_temp, settings.cell_size
        )
        labels = connected_components(edges).toDF("fingerprint", "component")
        members = nodes.join(labels, "fingerprint")
        min_keys = members.groupBy("component").agg(F.min("own").alias("least"))
        connected_nodes = join_null_safe(labels, min_keys, ["component"])
        representatives = nodes.join(connected_nodes, "fingerprint", "left").select(
            "fingerprint", coalesce("least", "own").alias("first")
        )
        return fingerprints_df, materialize(representatives, "components")
