"""Exact and approximate nearest-neighbour search by cosine similarity.

Spark groups vectors into blocks, each block is scored with a matrix multiplication, and each task
emits only its top matches. The full set of pairs is never materialized as rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_size,
    arrow_udf,
    col,
    desc,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.slices import row_slices
from tallyhouse.operators.joins import replicate_for_block_join, join_null_safe
from tallyhouse.operators.ranking import first_per_group, top_n_per_group
from tallyhouse.scratch import materialize_and_count

# Scores are compared to nine decimal places so that floating-point error never breaks a tie.
SCORE_SCALE = 10**9
# Block sizes for one matrix multiplication. At 1,536 dimensions a query block takes 6 MB.
QUERY_BLOCK, ITEM_BLOCK = 1_024, 8_192

BUCKET_SIZE = 256
# A bucket is split once it reaches this multiple of the target bucket size.
_BUCKET_OVERFLOW_FACTOR = 4
# Extra hash bits, one per random hyperplane, used to split oversized buckets.
_FINE_BITS = 20
# Vectors are also bucketed by id, in groups large enough to give each one enough candidates.
_EXTRA_CANDIDATES = 64
# Rows screened per batch within a bucket, and the number of stripes whose maxima set the threshold.
_SCREENED_ROWS, _STRIPES = 48, 256


def nearest_exact(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    item_keys: Sequence[str],
    limit: int,
    one_per_first_key: bool = False,
    query_block: int = QUERY_BLOCK,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """Return the `limit` nearest items per query, with the item columns, `score` and `rank`.

    Both inputs need a `vector` column. Null and zero vectors are ignored; `item_keys` break ties.
    With `one_per_first_key`, only the best-scoring item per value of the first item key is kept.

    If the queries fit in one block, they are broadcast and the items are scanned without a shuffle.
    Otherwise the queries are block-joined with the item keys and vectors.
    """
    queries = queries.select(query_key, "vector").filter(col("vector").isNotNull())
    items = items.filter(col("vector").isNotNull())

    def build_scored_schema(items_df: DataFrame) -> StructType:
        schema = StructType(
            [queries.schema[query_key], *items_df.drop("vector").schema]
        )
        return schema.toNullable().add("score", "double").add("_steps", "long")

    def score_block(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        item_table = item_table.sort_by([(key, "ascending") for key in item_keys])
        group_keys = item_table[item_keys[0]].to_numpy() if one_per_first_key else None
        rows, columns, scores = _find_top_matches(
            _to_matrix(query_table), _to_matrix(item_table), limit, rivals=group_keys
        )
        return (
            item_table.drop_columns("vector")
            .take(columns)
            .add_column(0, query_key, query_table[query_key].take(rows))
            .append_column("score", pa.array(scores))
            .append_column("_steps", pa.array(_quantize_scores(scores)))
        )

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        order = [desc("_steps"), *item_keys]
        if one_per_first_key:
            candidates = first_per_group(candidates, [query_key, item_keys[0]], order)
        return top_n_per_group(candidates, [query_key], order, limit).drop("_steps")

    first_block = queries.limit(query_block + 1).toArrow()
    if first_block.num_rows <= query_block:
        broadcast_queries = items.sparkSession.sparkContext.broadcast(first_block)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from score_block(
                    broadcast_queries.value, pa.table(batch)
                ).to_batches()

        return rank_candidates(
            items.mapInArrow(score_batches, build_scored_schema(items))
        )

    query_side = ("_query_block", math.ceil(queries.count() / query_block))
    item_side = ("_item_block", max(1, math.ceil(items.count() / item_block)))
    block_keys = (query_side[0], item_side[0])
    replicated_items = replicate_for_block_join(
        items.select(*item_keys, "vector"), item_keys, item_side, query_side
    )
    candidates = (
        replicate_for_block_join(queries, [query_key], query_side, item_side)
        .groupBy(*block_keys)
        .cogroup(replicated_items.groupBy(*block_keys))
        .applyInArrow(score_block, build_scored_schema(replicated_items))
    )
    return join_null_safe(
        rank_candidates(candidates.drop(*block_keys)), items.drop("vector"), item_keys
    )


def find_approximate_neighbours(
    vectors: DataFrame,
    dimensions: int,
    limit: int,
    bucket_size: int = BUCKET_SIZE,
    seed: int = 0,
    tables: int | None = None,
) -> DataFrame:
    """Return each `id`'s approximate nearest neighbours as `neighbour_id`, `score` and `rank`.

    A `vector` must have `dimensions` finite components, not all zero, and never matches its own
    row. Scores are exact cosine similarities, but candidates come from cross-polytope LSH (Andoni
    et al., NeurIPS 2015). Hash length grows with the row count, so bucket sizes stay stable and
    the cost is roughly O(n log n). More hash `tables` improve recall.
    """
    valid_vectors = filter_valid_vectors(vectors, dimensions)
    num_vectors = valid_vectors.count()
    num_bits = compute_hash_bits(num_vectors, bucket_size)

    num_groups = max(1, num_vectors // (_EXTRA_CANDIDATES + limit))
    id_hash = shiftleft(pmod(xxhash64("id"), lit(num_groups)), _FINE_BITS)
    hashes = array_prepend(
        _cross_polytope_hashes(dimensions, num_bits, tables or 3 + num_bits // 2, seed),
        id_hash,
    )
    bucketed = valid_vectors.select("*", posexplode(hashes).alias("table", "hash"))
    bucketed = bucketed.withColumn("bucket", shiftright("hash", _FINE_BITS))

    # Split oversized buckets into contiguous hash ranges. Only identical hashes are salted by id.
    bucket_window = Window.partitionBy("table", "bucket")
    hash_count = col("count")
    oversized = (
        bucketed.groupBy("table", "bucket", "hash")
        .count()
        .withColumn(
            "before", F.sum(hash_count).over(bucket_window.orderBy("hash")) - hash_count
        )
        .withColumn("size", F.sum(hash_count).over(bucket_window))
        .filter(col("size") >= _BUCKET_OVERFLOW_FACTOR * bucket_size)
        .drop("bucket")
    )
    # Materialize so the size is known up front; otherwise the join shuffles all vectors again.
    oversized, oversized_count = materialize_and_count(oversized, "overfull")
    shard = lit(0)
    if oversized_count:
        bucketed = join_null_safe(bucketed, oversized, ["table", "hash"], "left")
        position = col("before") + pmod(xxhash64("id", "table"), hash_count)
        shard = floor(position / col("size") * floor(col("size") / bucket_size))

    def score_bucket(bucket_rows: pa.Table) -> pa.Table:
        bucket_rows = bucket_rows.sort_by("id")
        rows, columns, scores = _find_top_pairs(_to_matrix(bucket_rows), limit)
        ids = bucket_rows["id"]
        pairs = {"id": ids.take(rows), "neighbour_id": ids.take(columns)}
        return pa.table({**pairs, "score": _quantize_scores(scores) / SCORE_SCALE})

    id_type = valid_vectors.schema["id"].dataType.simpleString()
    candidates = (
        bucketed.select("id", "vector", "table", "bucket", shard.alias("shard"))
        .groupBy("table", "bucket", "shard")
        .applyInArrow(
            score_bucket, f"id {id_type}, neighbour_id {id_type}, score double"
        )
    )
    return rank_top_neighbours(candidates, limit)


def compute_hash_bits(num_vectors: int, bucket_size: int) -> int:
    """Return the hash length needed to split the vectors into buckets of at most `bucket_size`."""
    return math.ceil(math.log2(max(2, num_vectors // bucket_size)))


def filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return `id` and `vector` for non-zero vectors with `dimensions` finite components."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_valid = (array_size("vector") == dimensions) & (log(squared_norm) < math.inf)
    return vectors.select("id", "vector").filter(is_valid)


def rank_top_neighbours(candidates: DataFrame, limit: int) -> DataFrame:
    """Deduplicate candidate pairs and keep the top `limit` per `id` by `score`, in one shuffle."""
    pairs = candidates.repartition("id").groupBy("id", "neighbour_id")
    deduplicated = pairs.agg(F.max("score").alias("score"))
    return top_n_per_group(deduplicated, ["id"], [desc("score"), "neighbour_id"], limit)


def _cross_polytope_hashes(
    dimensions: int, num_bits: int, tables: int, seed: int
) -> Column:
    """Hash `vector` once per table, to `num_bits` bucket bits followed by the fine bits.

    Each hash digit is the index of the nearest signed axis in a random orthonormal basis.
    """
    num_digits = math.ceil(num_bits / min(7, dimensions.bit_length()))
    bit_widths = [len(part) for part in np.array_split(range(num_bits), num_digits)] + [
        1
    ] * _FINE_BITS
    rng = np.random.default_rng(seed)
    bases_by_table = [
        [
            np.linalg.qr(rng.normal(size=(dimensions, 2 ** (width - 1))))[0]
            for width in bit_widths
        ]
        for _ in range(tables)
    ]

    @arrow_udf("array<bigint>")
    def polytope_hashes(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(pa.table({"vector": vectors}))
        hashes = np.zeros((len(vectors), tables), np.int64)
        for table_idx, bases in enumerate(bases_by_table):
            for basis in bases:
                projections = matrix @ basis
                digit = np.hstack([projections, -projections]).argmax(axis=1)
                hashes[:, table_idx] = hashes[:, table_idx] * 2 * basis.shape[1] + digit
        return pa.FixedSizeListArray.from_arrays(hashes.ravel(), tables).cast(
            pa.list_(pa.int64())
        )

    return polytope_hashes("vector")


def _to_matrix(block: pa.Table) -> np.ndarray:
    values = block["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(
        block.num_rows, -1 if block.num_rows else 0
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.rint(scores * SCORE_SCALE).astype(np.int64)


def _find_top_pairs(matrix: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
    """Return (row, neighbour row, cosine) arrays that include each non-zero vector's top matches.

    A float32 pass prunes clearly distant pairs, and the remaining pairs are scored exactly.
    Memory scales with the number of vectors, not the number of pairs.
    """
    rows_by_vector = defaultdict(list)
    for row, vector in enumerate(matrix):
        rows_by_vector[vector.tobytes()].append(row)
    # Earlier rows win ties, so later duplicates of a vector can never be a top match.
    candidate_idx = np.sort(
        [row for rows in rows_by_vector.values() for row in rows[: limit + 1]]
    )
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )
    candidate_matrix = np.ascontiguousarray(unit_vectors[candidate_idx].T)
    tolerance = 4 * (matrix.shape[1] + 2) * np.finfo(np.float32).eps
    num_stripes = min(len(candidate_idx), max(_STRIPES, limit + 1))
    striped_width = len(candidate_idx) // num_stripes * num_stripes
    kth = -min(limit + 1, num_stripes)
    matches = []
    for start in range(0, len(matrix), _SCREENED_ROWS):
        batch = slice(start, start + _SCREENED_ROWS)
        approx_scores = unit_vectors[batch] @ candidate_matrix
        maxima = (
            approx_scores[:, :striped_width]
            .reshape(len(approx_scores), -1, num_stripes)
            .max(axis=1)
        )
        threshold = np.partition(maxima, kth, axis=1)[:, [kth]] - tolerance
        shortlist_idx = candidate_idx[(approx_scores >= threshold).any(axis=0)]
        rows, columns, scores = _find_top_matches(
            matrix[batch], matrix[shortlist_idx], limit + 1
        )
        rows, columns = rows + start, shortlist_idx[columns]
        matches.append([part[rows != columns] for part in (rows, columns, scores)])
    return tuple(map(np.concatenate, zip(*matches)))


def _find_top_matches(
    queries: np.ndarray, items: np.ndarray, limit: int, rivals: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query row, item row, cosine) for each query's top items; earlier items win ties.

    `rivals` holds a group key per item. Only the best of consecutive items sharing a key is kept.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    item_norms = np.linalg.norm(items, axis=1)
    query_idx = np.flatnonzero(query_norms > 0)
    item_idx = np.flatnonzero(item_norms > 0)
    k = min(limit, len(item_idx))
    if k <= 0 or not len(query_idx):
        return query_idx[:0], item_idx[:0], np.empty(0)
    items = items[item_idx]
    item_norms = item_norms[item_idx]
    if rivals is not None:
        group_starts = np.append(
            0, np.flatnonzero(rivals[item_idx][1:] != rivals[item_idx][:-1]) + 1
        )
        k = min(k, len(group_starts))
    top_idx = np.empty((len(query_idx), k), np.int64)
    top_scores = np.empty((len(query_idx), k))
    for rows in row_slices(np.full(len(query_idx), len(item_idx))):
        scores = (
            queries[query_idx[rows]]
            @ items.T
            / np.outer(query_norms[query_idx[rows]], item_norms)
        )
        # Encode each pair as one integer that sorts by score descending, then by item position.
        sort_keys = np.arange(len(item_idx)) - _quantize_scores(scores) * len(item_idx)
        if rivals is not None:
            sort_keys = np.minimum.reduceat(sort_keys, group_starts, axis=1)
        top_idx[rows] = np.partition(sort_keys, k - 1, axis=1)[:, :k] % len(item_idx)
        top_scores[rows] = np.take_along_axis(scores, top_idx[rows], axis=1)
    return np.repeat(query_idx, k), item_idx[top_idx].ravel(), top_scores.ravel()
