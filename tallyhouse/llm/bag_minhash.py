"""BagMinHash signatures of word shingles weighted by frequency (Ertl, KDD 2018).

Each unit of a shingle's weight drives a rate-one Poisson process whose points are assigned to
random signature components, and each component keeps its earliest point. The probability that two
bags agree in a component is then exactly their weighted Jaccard similarity.

Two optimizations make this fast. Units are grouped into levels (1 | 2 | 3-4 | 5-8 and so on), with
one Poisson process per level that samples a unit for each point, so the cost is logarithmic in the
weight. A process also stops once it passes the signature's latest point, usually on its first draw.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    hash_strings,
    mix64,
    sizes_to_offsets,
    group_indices,
    concat_ranges,
    split_words,
)

# Shingle hashes leave the high bits free for the row index, so one sort counts a whole slice.
_SHINGLE_BITS = np.uint64(48)
# A point's low bits select its component; the remaining bits determine its inter-arrival time.
_COMPONENT_BITS = 24
_POINTS_PER_STEP = 1 << 18


class ShingleBags(NamedTuple):
    """The distinct shingles of `count` texts, each with its row index and frequency in that row."""

    count: int
    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Count the lowercased word shingles of each text. A text that is too short is one shingle."""
    words, offsets = split_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    starts = sizes_to_offsets(np.maximum(lengths, shingle_words))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words)
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(window_hashes)]
        )

    shingle_counts = np.diff(starts) - shingle_words + 1
    mask = (np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)
    shingles = mix64(window_hashes[concat_ranges(starts[:-1], shingle_counts)]) & mask
    keys = group_indices(shingle_counts).astype(np.uint64) << _SHINGLE_BITS | shingles
    keys, weights = np.unique(keys, return_counts=True)
    return ShingleBags(
        len(texts), (keys >> _SHINGLE_BITS).view(np.int64), keys & mask, weights
    )


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Return a signature of `size` components per bag, each the hash of its earliest point."""
    level_counts = np.frexp(bags.weight - 1)[1] + 1
    element = group_indices(level_counts)
    level = concat_ranges(0, level_counts)
    level_start = (1 << level) >> 1
    rate, units, row = (
        (1 << level) - level_start,
        bags.weight[element] - level_start,
        bags.row[element],
    )
    state = mix64(bags.shingle[element] | level.view(np.uint64) << _SHINGLE_BITS)
    elapsed = np.zeros(len(state))

    min_times = np.full(bags.count * size, np.inf)
    signature = np.zeros(bags.count * size, np.uint64)
    n_drawn = 0
    while len(state):
        n_draws = max(1, min(n_drawn, _POINTS_PER_STEP // len(state)))
        point = mix64(
            state
            + np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        time = elapsed + np.cumsum(_exponential_variate(point), axis=0) / rate
        # Accept a point only if the unit it samples in this level is within the shingle's weight.
        is_accepted = (mix64(point).view(np.int64) & (rate - 1)) < units
        slots = (row * size + _component_index(point, size))[is_accepted]
        times = time[is_accepted]
        np.minimum.at(min_times, slots, times)
        is_min = times == min_times[slots]
        signature[slots[is_min]] = point[is_accepted][is_min]

        active = np.flatnonzero(time[-1] < min_times.reshape(-1, size).max(axis=1)[row])
        state, rate, units, row, elapsed = (
            array[active] for array in (state, rate, units, row, time[-1])
        )
        n_drawn += n_draws
    return signature.reshape(-1, size)


def band_keys(
    texts: pa.Array, shingle_words: int, bands: int, band_size: int
) -> pa.ListArray:
    """Return each text's LSH keys: one hash per signature band, seeded with the band index."""
    signature = compute_signatures(
        build_shingle_bags(texts, shingle_words), bands * band_size
    )
    keys = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
    for component in signature.reshape(-1, band_size).T:
        keys = mix64(keys + component)
    return to_list_array(keys.view(np.int64), np.arange(len(texts) + 1) * bands)


def bag_units(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Hash each shingle occurrence with its occurrence index, so bags can be compared as sets."""
    bags = build_shingle_bags(texts, shingle_words)
    units = (
        bags.shingle.repeat(bags.weight)
        + concat_ranges(0, bags.weight).view(np.uint64) * GOLDEN_RATIO_64
    )
    sizes = np.bincount(bags.row.repeat(bags.weight), minlength=bags.count)
    return to_list_array(units.view(np.int64), sizes_to_offsets(sizes))


def _exponential_variate(point: np.ndarray) -> np.ndarray:
    fraction = (point >> np.uint64(_COMPONENT_BITS)).view(np.int64) + 0.5
    return -np.log(fraction * 2.0 ** (_COMPONENT_BITS - 64))


def _component_index(point: np.ndarray, size: int) -> np.ndarray:
    return (
        point.view(np.int64) & ((1 << _COMPONENT_BITS) - 1)
    ) * size >> _COMPONENT_BITS
