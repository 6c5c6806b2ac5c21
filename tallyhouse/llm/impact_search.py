"""Exact top-k inner product search over an impact-ordered index (Anh and Moffat, SIGIR 2006).

A segment lists the vectors whose component in a given dimension quantizes to the same impact.
Segments are stored by descending absolute impact and scanned in tiers, for many queries at once.
A vector's residual (its unscanned part plus quantization error) can add at most its norm times the
query norm to the score. A query terminates early once this bound prunes most vectors, and the
remaining candidates are rescored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.bindings import bind
from tallyhouse.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
)
from tallyhouse.llm.frames import spread
from tallyhouse.operators.frames import with_column_evaluated_once
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.scratch import materialize, materialize_and_count

# Number of equal-sized tiers of postings per block. Early termination is checked after each tier.
_NUM_TIERS = 4
# A query stops scanning once at most this fraction of a block remains to be rescored exactly.
_RESCORE_FRACTION = 1 / 8
# Maximum number of partial scores (one per query-vector pair) held in memory at a time.
_MAX_ACCUMULATORS = 1 << 19
# Number of blocks that share one copy of a query group, once there are enough for every task.
_BLOCKS_PER_GROUP = 8
_INT64_INFO = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` to floor(scale * x), returning `vec_id` and `vector`.

    Rows are dropped if the id, the embedding or a component is null, or a component is not finite.
    A component that overflows 64 bits raises an error. Other columns are ignored.
    """

    def floor_to_long(x: Column) -> Column:
        overflow_error = raise_error(
            "A scaled component of an embedding does not fit 64 bits."
        )
        return when(F.abs(x) < float(_INT64_INFO.max), floor(x)).otherwise(
            overflow_error
        )

    def quantize_if_finite(scaled: Column) -> Column:
        return when(
            forall(scaled, lambda x: F.abs(x) < math.inf),
            transform(scaled, floor_to_long),
        )

    vector = bind(
        transform("embedding", lambda x: x.cast("double") * scale), quantize_if_finite
    )
    df = embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return (
        with_column_evaluated_once(df, "vector", vector)
        .select("vec_id", "vector")
        .dropna()
    )


def build_index(
    vectors: DataFrame, levels: int = 32, block_cells: int = 1 << 19
) -> DataFrame:
    """Index integer vectors without a shuffle, returning one row per block, storable as a table.

    Each block holds about `block_cells` components, quantized to `levels` impacts per sign.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_dims = batch["vector"].value_lengths().to_numpy().max(initial=1)
            rows_per_block = max(1, block_cells // int(max_dims))
            for start in range(0, len(batch), rows_per_block):
                chunk = batch.slice(start, rows_per_block)
                yield IndexBlock.of(
                    chunk["vec_id"].to_numpy(), _to_matrix(chunk["vector"]), levels
                ).as_row()

    schema = ", ".join(f"{name} array<long>" for name in IndexBlock._fields)
    return vectors.select("vec_id", "vector").mapInArrow(index_batches, schema)


def search(
    index: DataFrame, queries: DataFrame, k: int, group_cells: int = 1 << 21
) -> DataFrame:
    """Return the top `k` matches for each query as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Duplicate
    indexed rows are separate candidates; queries are deduplicated by id, keeping the greatest
    vector. Shorter vectors are zero-padded. The result is empty if there are no queries or no
    vectors. A returned score that overflows 64 bits raises an error.

    Query groups of about `group_cells` components are cogrouped with shards of a few blocks, so
    neither side is broadcast and each cogroup emits at most `k` rows per query and block.
    """
    queries = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries"
    )
    total_cells = queries.agg(F.sum(size("vector") + 3 * k)).first()[0] or 1
    num_groups = math.ceil(total_cells / group_cells)
    with_block_ids = index.withColumn("block", monotonically_increasing_id())
    index, num_blocks = materialize_and_count(with_block_ids, "impact-index")
    num_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        math.ceil(num_blocks / _BLOCKS_PER_GROUP),
        _BLOCKS_PER_GROUP * num_tasks // num_groups,
        1,
    )

    def group_for_cogroup(df: DataFrame) -> GroupedData:
        return spread(df, "shelf", "group").groupBy("shelf", "group")

    index = index.withColumn("shelf", pmod(xxhash64("block"), lit(num_shards)))
    index = index.withColumn("group", explode(sequence(lit(0), lit(num_groups - 1))))
    # Re-alias the keys because the two sides of a cogroup cannot share a column reference.
    cogroup_keys = index.select(
        *(col(name).alias(name) for name in ("shelf", "group"))
    ).distinct()
    queries = queries.withColumn("group", pmod(F.hash("vec_id"), lit(num_groups)))
    queries = cogroup_keys.join(queries.hint("shuffle_hash"), "group")
    block_top_k = (
        group_for_cogroup(index)
        .cogroup(group_for_cogroup(queries))
        .applyInArrow(
            partial(_search_blocks, k),
            "query_id long, vec_id long, score long, excess long",
        )
    )
    top_k = top_n_per_group(
        block_top_k, ["query_id"], [desc("score"), desc("excess"), "vec_id"], k
    )
    overflow_error = raise_error("One of the highest scores does not fit 64 bits.")
    score = when(col("excess") == 0, col("score")).otherwise(overflow_error)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


class ImpactTier(NamedTuple):
    """One tier's impacts as a dimension-by-vector matrix, and the residual norms after that tier."""

    impacts: np.ndarray
    unread: np.ndarray


class IndexBlock(NamedTuple):
    """A block of vectors and its segments, each with a dimension, an impact and a posting list."""

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> IndexBlock:
        """Build a block from the rows of a matrix. Components that round to zero get no posting."""
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // levels))
        max_level = _INT64_INFO.max // step
        quantized = (
            np.floor(vectors / step + 0.5).astype(np.int64).clip(-max_level, max_level)
        )
        rows, dimensions = np.nonzero(quantized)
        level = quantized[rows, dimensions]
        num_dims = vectors.shape[1]
        segment_keys = (
            2 * (levels - np.abs(level)) + (level < 0)
        ) * num_dims + dimensions
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(np.diff(segment_keys[order], prepend=-1))
        heads = order[starts]
        sizes = np.diff(starts, append=len(order))
        return cls(
            ids,
            vectors.ravel(),
            dimensions[heads],
            level[heads] * step,
            sizes,
            rows[order],
        )

    @property
    def vectors(self) -> np.ndarray:
        """The exact vectors as a matrix with one row per vector."""
        return self.components.reshape(len(self.ids), -1)

    def as_row(self) -> pa.RecordBatch:
        """Serialize the block as a single row of array columns."""
        return pa.record_batch(
            [to_list_array(values, [0, len(values)]) for values in self], self._fields
        )

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact scores of the block's top `k` vectors for each query."""
        num_dims = self.vectors.shape[1]
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(0, num_dims - queries.shape[1]))]
        )
        max_norms = (
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (queries, self.vectors)
        )
        if math.prod(max_norms) > _INT64_INFO.max / 2:
            # Python integers are slow, but stay exact where an int64 product or sum could overflow.
            queries = queries.astype(object)
        for query, candidates in zip(
            queries, self.possible_members(query_ids, queries, k)
        ):
            scores = self.vectors[candidates] @ query
            top_k = np.lexsort((self.ids[candidates], -scores))[:k]
            yield self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate row indices, guaranteed to include its top `k` and ties."""
        tiers = list(self._waves())
        batch_size = max(1, _MAX_ACCUMULATORS // len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            is_eligible = self.ids != query_ids[batch, None]
            yield from map(
                np.flatnonzero, self._narrow(queries[batch], is_eligible, tiers, k)
            )

    def _waves(self) -> Iterator[ImpactTier]:
        residuals = self.vectors.T.astype(float)
        offsets = sizes_to_offsets(self.sizes)
        # Safety margin for floating-point summation error.
        margin = 1e-9 * np.linalg.norm(residuals, axis=0)
        tier_boundaries = np.linspace(0, len(self.postings), _NUM_TIERS + 1)
        for start, end in pairwise(np.searchsorted(offsets, tier_boundaries)):
            segments = start + group_indices(self.sizes[start:end])
            rows = self.postings[offsets[start] : offsets[end]]
            impacts = np.zeros(residuals.shape)
            impacts[self.dimensions[segments], rows] = self.impacts[segments]
            residuals -= impacts
            yield ImpactTier(impacts, np.linalg.norm(residuals, axis=0) + margin)

    def _narrow(
        self,
        queries: np.ndarray,
        is_eligible: np.ndarray,
        tiers: list[ImpactTier],
        k: int,
    ) -> np.ndarray:
        """Prune vectors whose upper bound is below the lowest exact score of the current top `k`."""
        is_candidate = is_eligible.copy()
        partial_scores = np.where(is_eligible, 0.0, -np.inf)
        active = np.arange(len(queries))
        rescore_limit = max(k, _RESCORE_FRACTION * len(self.ids))
        for tier in tiers:
            is_active = np.count_nonzero(is_candidate[active], axis=1) > rescore_limit
            if not is_active.any():
                break
            active, queries, partial_scores = (
                active[is_active],
                queries[is_active],
                partial_scores[is_active],
            )
            partial_scores += queries.astype(float) @ tier.impacts
            top_k = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
            thresholds = np.min(
                [(self.vectors[rows] * queries).sum(axis=1) for rows in top_k.T], 0
            )
            upper_bounds = partial_scores + np.outer(
                np.linalg.norm(queries, axis=1), tier.unread
            )
            is_candidate[active] &= upper_bounds >= thresholds.astype(float)[:, None]
        return is_candidate


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[group_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_blocks(k: int, blocks: pa.Table, queries: pa.Table) -> pa.Table:
    """Return the top `k` per query and block, clipping scores to int64 (overflow sign in `excess`)."""
    results = [np.empty((4, 0), np.int64)]
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_matrix(queries["vector"].combine_chunks())
    for row in range(len(blocks)):
        block = IndexBlock(
            *(blocks[name][row].values.to_numpy() for name in IndexBlock._fields)
        )
        for query_id, (ids, scores) in zip(query_ids, block.top(query_ids, vectors, k)):
            clipped = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
            columns = (
                np.full(len(ids), query_id),
                ids,
                clipped,
                np.sign(scores - clipped),
            )
            results.append(np.array(columns, np.int64))
    return pa.table(
        list(np.hstack(results)), names=["query_id", "vec_id", "score", "excess"]
    )
