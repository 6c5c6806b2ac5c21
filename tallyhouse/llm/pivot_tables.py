"""Find 64-bit fingerprints within a Hamming radius of each other, using a pivot table.

The pivot table stores each fingerprint's Hamming distance to 64 fixed pivots. By the triangle
inequality, the difference between two rows in any coordinate is a lower bound on the distance
between their fingerprints (Micó, Oncina and Vidal, 1994). Pairs whose largest difference exceeds
the radius are pruned, and the exact distance is computed only for the remaining candidates.

The table also provides blocking keys, which avoids an all-pairs comparison. Half of the pivots are
*probes*, each with a distinct pair of bits set. Relative to the origin, flipping a bit changes the
distance to exactly one probe. If the probes are split into `radius + 1` groups, two fingerprints
within the radius therefore agree on at least one whole group and share the *cell* keyed by those
distances. Oversized cells are split recursively on their remaining probes, and finally into tiles
(pairs of blocks). No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.frames import Materializer, spread
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_null_safe

FINGERPRINT_BITS = 64
CELL_SIZE = 2048

_ORIGIN = 0
_PROBE_PIVOTS = [0b11 << bit for bit in range(0, FINGERPRINT_BITS, 2)]
# Walsh patterns: any two differ in half of their bits, so they prune complementary sets of pairs.
_FAR_PIVOTS = [
    sum(((row & bit).bit_count() % 2) << bit for bit in range(FINGERPRINT_BITS))
    for row in range(1, 32)
]
PIVOTS = np.array([_ORIGIN, *_FAR_PIVOTS, *_PROBE_PIVOTS], np.uint64)
# Compare coordinates in small chunks, since the first few prune nearly every pair.
_COORDINATES_PER_STEP = 8


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    materializer: Materializer,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct values of `fingerprint`.

    The edges form the same connected components as the set of all pairs within `radius`. Each task
    emits its components as star graphs, so a dense cluster produces only one row per member.
    """
    if not 0 <= radius < len(_PROBE_PIVOTS):
        raise ValueError(
            f"The radius must be from 0 to {len(_PROBE_PIVOTS) - 1}, not {radius}."
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, values in _iter_complete_cells(batches):
            candidate_pairs = iter_candidate_pairs(
                cells, compute_pivot_distances(values), radius
            )
            roots = np.arange(len(values))
            for left, right in candidate_pairs:
                within_radius = np.bitwise_count(values[left] ^ values[right]) <= radius
                roots = _union_components(
                    roots, left[within_radius], right[within_radius]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            signed_values = values.view(np.int64)
            yield pa.record_batch(
                {"a": signed_values[non_roots], "b": signed_values[roots[non_roots]]}
            )

    assignments_df = union_all(
        _partition_into_cells(fingerprints, radius + 1, cell_size, materializer)
    )
    sorted_df = spread(assignments_df, "cell").sortWithinPartitions(
        "cell", _hamming_distance(lit(_ORIGIN))
    )
    return sorted_df.mapInArrow(find_partition_edges, "a long, b long")


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix of Hamming distances from each unsigned fingerprint to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)


def iter_candidate_pairs(
    cells: np.ndarray, pivot_distances: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same cell that differ by at most `radius` in every coordinate.

    Rows must be sorted by cell and first coordinate, so that the forward scan from each row can
    stop once the cell changes or the first coordinate differs by more than `radius`.
    """
    active = np.arange(len(cells))
    for offset in range(1, len(cells)):
        active = active[active + offset < len(cells)]
        within_radius = (
            pivot_distances[active + offset, 0] - pivot_distances[active, 0] <= radius
        )
        left = active = active[
            within_radius & (cells[active + offset] == cells[active])
        ]
        if not len(active):
            return
        for chunk_start in range(1, len(PIVOTS), _COORDINATES_PER_STEP):
            chunk = pivot_distances[
                :, chunk_start : chunk_start + _COORDINATES_PER_STEP
            ]
            left = left[
                np.abs(chunk[left] - chunk[left + offset]).max(axis=1) <= radius
            ]
        yield left, left + offset


def _partition_into_cells(
    fingerprints: DataFrame, num_groups: int, cell_size: int, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield the (`cell`, `fingerprint`) assignments finalized in each round of splitting."""
    probes = lit(np.array(_PROBE_PIVOTS, np.uint64).view(np.int64))
    pending_df = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), probes.alias("probes")
    )
    # Splitting again replicates a row once per group, while tiling replicates it once per block.
    should_split = (col("blocks") > num_groups) & (col("spare_probes") >= num_groups)
    while True:
        assigned_df = pending_df.select("fingerprint", inline(_cell_ids(num_groups)))
        assigned_df = materializer(
            assigned_df.withColumn("spare_probes", size("probes")), "cells"
        )
        cell_sizes_df = assigned_df.groupBy("cell").agg(
            ceil(count("*") / cell_size).alias("blocks"),
            F.min("spare_probes").alias("spare_probes"),
        )
        oversized_df = materializer(cell_sizes_df.filter(col("blocks") > 1), "crowded")
        joined_df = join_null_safe(
            assigned_df.drop("spare_probes"), oversized_df, ["cell"], "left"
        )
        joined_df = joined_df.fillna({"blocks": 1})
        yield joined_df.filter(~should_split).select(
            explode(_tile_ids()).alias("cell"), "fingerprint"
        )
        if oversized_df.filter(should_split).isEmpty():
            return
        pending_df = joined_df.filter(should_split)


def _hamming_distance(pivot: Column) -> Column:
    return bit_count(col("fingerprint").bitwiseXOR(pivot))


def _cell_ids(num_groups: int) -> Column:
    def build_cell(group: int) -> Column:
        group_probes = F.filter("probes", lambda _, i: i % num_groups == group)
        remaining_probes = F.filter("probes", lambda _, i: i % num_groups != group)
        coordinates = transform(
            group_probes,
            lambda probe: _hamming_distance(probe) - _hamming_distance(lit(_ORIGIN)),
        )
        cell_id = xxhash64("cell", lit(group), coordinates)
        return struct(cell_id.alias("cell"), remaining_probes.alias("probes"))

    return array(*map(build_cell, range(num_groups)))


def _tile_ids() -> Column:
    """Return the tile ids that pair a row's block with every block in its cell, including itself."""
    row_block = pmod(xxhash64("fingerprint"), col("blocks"))
    return transform(
        sequence(lit(0), col("blocks") - 1),
        lambda block: xxhash64(
            "cell", least(row_block, block), greatest(row_block, block)
        ),
    )


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted input so that no cell spans a batch boundary."""
    cells = np.empty(0, np.int64)
    values = np.empty(0, np.uint64)
    for batch in batches:
        cells = np.append(cells, batch["cell"].to_numpy())
        values = np.append(values, batch["fingerprint"].to_numpy().view(np.uint64))
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield cells[:last_cell_start], values[:last_cell_start]
        cells = cells[last_cell_start:]
        values = values[last_cell_start:]
    yield cells, values


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair. `roots` maps each row to its component's lowest index."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
