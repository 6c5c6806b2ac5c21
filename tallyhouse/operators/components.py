"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash within two hops. This
collapses a hub and all its neighbours at once and shrinks any graph by a constant factor on
average, so even a long chain needs only a logarithmic number of iterations.

Before merging, each task contracts its local edges into star graphs, in blocks of bounded size.
Two hops then span any component within a block, which avoids a long tail of iterations over an
almost fully contracted graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.scratch import materialize, materialized

# Soft limit: a block is flushed after the Arrow batch that brings it to at least this many edges.
EDGES_PER_BLOCK = 1 << 19


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, identified by one member's ID.

    `edges` must have two non-null columns of the same type.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df, "contraction"))

        mappings: list[DataFrame] = []
        while True:
            seed, observation = len(mappings), Observation()
            edges = checkpoint(
                _contract_to_stars(_deduplicate_edges(edges), seed, edges_per_block)
            )
            mapping = _merge_into_neighbours(edges, seed)
            mapping = mapping.observe(observation, count_if("is_torn").alias("torn"))
            mappings.append(checkpoint(mapping.drop("is_torn")))
            if not observation.get["torn"]:
                break
            relabelled = edges.join(mappings[-1].toDF("a", "new_a"), "a")
            edges = relabelled.join(mappings[-1].toDF("b", "new_b"), "b").select(
                "new_a", "new_b"
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            resolved = join_null_safe(
                mapping, labels.toDF("into", "component"), ["into"], "left"
            )
            labels = resolved.select("node", coalesce("component", "into"))
        return materialize(labels.toDF("node", "component"), "components")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    ordered = edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _hash_node(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops.

    `is_torn` flags nodes whose neighbours propose different merge targets. If no node is flagged,
    no edges remain after the merge.
    """

    def rank_key(node_col: str) -> Column:
        return struct(
            _hash_node(node_col, seed).alias("rank"), col(node_col).alias("node")
        )

    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    one_hop_min = adjacency.groupBy("neighbour").agg(
        F.min(least(rank_key("node"), rank_key("neighbour"))).alias("best")
    )
    return (
        join_null_safe(adjacency, one_hop_min, ["neighbour"])
        .groupBy("node")
        .agg(
            F.min("best")["node"].alias("into"),
            (F.min("best") != F.max("best")).alias("is_torn"),
        )
    )


def _contract_to_stars(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Rewrite each block as star graphs, preserving connectivity without increasing edge count."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, num_edges = [], 0
        for batch in batches:
            block.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_block:
                yield _contract_block_to_stars(pa.Table.from_batches(block))
                block, num_edges = [], 0
        if num_edges:
            yield _contract_block_to_stars(pa.Table.from_batches(block))

    ranked = edges.withColumns(
        {"rank_a": _hash_node("a", seed), "rank_b": _hash_node("b", seed)}
    )
    return ranked.mapInArrow(contract_partition, edges.schema.toNullable())


def _contract_block_to_stars(block: pa.Table) -> pa.RecordBatch:
    """Link each node directly to the node with the smallest rank in its block-local component."""
    endpoints = pa.concat_arrays(
        [*block["a"].chunks, *block["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [block["rank_a"].to_numpy(), block["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    pairs = np.argsort(rank_order)[codes].reshape(2, -1)

    roots = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes.take(roots[leaves]), "b": nodes.take(leaves)})
