"""Inverted index for exact cosine similarity search over sparse vectors.

A posting is one non-zero entry of an item's vector. A search reads only the postings for the
components present in its queries, and reads each once regardless of how many queries share it.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.slices import row_slices
from tallyhouse.operators.neighbours import nearest_exact
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.scratch import cached, materialize, materialize_and_count

POSTING_SCHEMA = "component int, weight float, squared_norm double"
# Sentinel component that indexes every item with a non-zero vector. No query vector contains it.
ALL_ITEMS_COMPONENT = -1


def build_postings(items: DataFrame, keys: Sequence[str], vector: Column) -> DataFrame:
    """Explode each vector into rows of `keys` and `POSTING_SCHEMA`; null vectors yield no rows."""

    def extract_postings(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        end_offsets = np.cumsum(lengths)
        values = vectors.flatten().to_numpy()
        nonzero_idx = np.flatnonzero(values)
        row_idx = np.searchsorted(end_offsets, nonzero_idx, side="right")
        weights = values[nonzero_idx]
        squared_norms = np.bincount(
            row_idx, weights.astype(np.float64) ** 2, len(vectors)
        )
        components = (nonzero_idx - (end_offsets - lengths)[row_idx]).astype(np.int32)
        fields = {
            "component": components,
            "weight": weights,
            "squared_norm": squared_norms[row_idx],
        }
        offsets = pa.array(
            np.searchsorted(row_idx, np.arange(len(vectors) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    @arrow_udf(f"array<struct<{POSTING_SCHEMA}>>")
    def extract_postings_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for rows in row_slices(vectors.value_lengths().fill_null(0).to_numpy()):
                yield extract_postings(vectors[rows])

    entries = col("_entries")
    sentinel_entry = entries[0].withField("component", lit(ALL_ITEMS_COMPONENT))
    all_entries = when(size(entries) > 0, array_append(entries, sentinel_entry))
    with_entries = items.select(*keys, extract_postings_udf(vector).alias("_entries"))
    return with_entries.select(*keys, inline(all_entries))


def find_neighbours_by_postings(
    queries: DataFrame,
    read_postings: Callable[[Sequence[int]], DataFrame],
    query_key: str,
    item_keys: Sequence[str],
    limit: int,
    one_per_first_key: bool = False,
    include_unrelated: bool = True,
) -> DataFrame:
    """Return the item keys, `score` and `rank` that `nearest_exact` would for each query.

    All vectors must be non-negative. `read_postings` returns the postings for the given components.
    With `include_unrelated`, a query with too few matches is padded with the first remaining items
    in key order, at score 0. The full item list is read only when padding is needed.
    """
    query_postings = build_postings(queries, [query_key], col("vector"))
    with cached(query_postings):
        # Safe to collect: the row count is bounded by the vector dimension.
        queries_per_component = dict(
            query_postings.groupBy("component").count().collect()
        )
        num_queries = queries_per_component.pop(ALL_ITEMS_COMPONENT, 0)
        components = sorted(queries_per_component)
        is_vector_entry = col("component") != ALL_ITEMS_COMPONENT
        neighbours = nearest_exact(
            _project_vectors(
                query_postings.filter(is_vector_entry), [query_key], components
            ),
            _project_vectors(read_postings(components), item_keys, components),
            query_key,
            item_keys,
            limit,
            one_per_first_key,
        )
        # Drop zero-score items, which were read only because they match a different query.
        hits, num_hits = materialize_and_count(
            neighbours.filter(col("score") > 0), "hits"
        )
    if not include_unrelated or num_hits == num_queries * limit:
        return hits

    first_items = (
        read_postings([ALL_ITEMS_COMPONENT])
        .select(item_keys)
        .orderBy(item_keys)
        .limit(limit)
    )
    padding_items = first_items.agg(collect_list(struct("*"))).scalar()
    padding_rows = query_postings.filter(~is_vector_entry).select(
        query_key, inline(padding_items)
    )
    candidates = (
        hits.unionByName(padding_rows, allowMissingColumns=True)
        .groupBy(query_key, *item_keys)
        .agg(
            zeroifnull(F.max("score")).alias("score"), F.min("rank").alias("_found_as")
        )
    )
    order = [asc_nulls_last("_found_as"), *item_keys]
    padded_hits = top_n_per_group(candidates, [query_key], order, limit).drop(
        "_found_as"
    )
    return materialize(padded_hits, "hits")


def _project_vectors(
    postings: DataFrame, keys: Sequence[str], components: Sequence[int]
) -> DataFrame:
    """Build dense vectors over `components`, with one extra entry to preserve the original norm."""

    def densify(entries: pa.Array, squared_norms: pa.Array) -> pa.Array:
        flat_entries = entries.flatten()
        matrix = np.zeros((len(entries), len(components) + 1))
        col_idx = np.searchsorted(
            components, flat_entries.field("component").to_numpy()
        )
        row_idx = pc.list_parent_indices(entries).to_numpy()
        matrix[row_idx, col_idx] = flat_entries.field("weight").to_numpy()
        matrix[:, -1] = np.sqrt(
            np.maximum(squared_norms.to_numpy() - (matrix**2).sum(axis=1), 0)
        )
        vectors = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        return vectors.cast(pa.list_(pa.float64()))

    @arrow_udf("array<double>")
    def densify_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for entries, squared_norms in batches:
            for rows in row_slices(np.full(len(entries), len(components) + 1)):
                yield densify(entries[rows], squared_norms[rows])

    entries = collect_list(struct("component", "weight"))
    vector = densify_udf(entries, F.max("squared_norm"))
    return postings.groupBy(*keys).agg(vector.alias("vector"))
