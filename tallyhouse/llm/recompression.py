"""Select an anchor symbol for each sliding window of words by recompression (Jeż, JACM 2016).

Each round first compresses runs of the same symbol, then partitions the symbols into left and right
sets and compresses each left-right pair. A symbol's name is a hash of its content, and one bit of
that hash selects its side, so all tasks agree on both without sharing a dictionary.

Identical passages are parsed identically except near their boundaries. To bound that effect, each
symbol tracks its context: the range of words that guarantees the symbol is formed. A symbol is
interior to a window that contains its context, so the longest interior symbol (the anchor) depends
only on the words in the window.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import GOLDEN_RATIO_64, mix64

# Each round merges a quarter of all adjacent pairs, so symbols grow by this factor on average.
_GROWTH_PER_ROUND = 4 / 3
_INDEX_BITS = 32


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each with a hash `name`, span `start:end` and context `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_interior_symbols(word_hashes: np.ndarray, window: int) -> Symbols:
    """Return the symbols from all levels whose context fits in a window.

    `word_hashes` may be the concatenation of several texts. If a symbol depends on an adjacent
    text, its context crosses the boundary and so fits in no window of its own text.
    """
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    levels = [symbols]
    for round_number in range(math.ceil(math.log(window, _GROWTH_PER_ROUND))):
        symbols, run_indices = _compress_runs(symbols, word_hashes)
        levels.append(
            _select_fitting_symbols(symbols, run_indices, window, len(word_hashes))
        )
        symbols, pair_indices = _compress_pairs(symbols, round_number)
        levels.append(
            _select_fitting_symbols(symbols, pair_indices, window, len(word_hashes))
        )
    return Symbols(*map(np.concatenate, zip(*levels)))


def choose_anchors(symbols: Symbols, num_words: int, window: int) -> np.ndarray:
    """Return the index of the longest interior symbol for the window starting at each word.

    Ties go to the later level, then to the later position. Each symbol is interior to a contiguous
    range of windows. That range is written to a sparse table as two overlapping power-of-two
    blocks, and the maxima are then pushed down level by level.
    """
    priority = (symbols.end - symbols.start).astype(np.int64) << _INDEX_BITS
    priority |= np.arange(len(priority))
    # Index windows by their end position so that all positions are positive.
    range_start = symbols.high.astype(np.int64)
    range_end = symbols.low.astype(np.int64) + window + 1
    block_level = np.log2(np.arange(1, window + 1)).astype(np.int64)[
        range_end - range_start - 1
    ]
    sparse_table = np.zeros((window.bit_length(), num_words + window), np.int64)
    for position in (range_start, range_end - (1 << block_level)):
        np.maximum.at(
            sparse_table.ravel(),
            block_level * sparse_table.shape[1] + position,
            priority,
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        parents = sparse_table[level]
        children = sparse_table[level - 1]
        child_size = 1 << (level - 1)
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return sparse_table[0, window:] & ((1 << _INDEX_BITS) - 1)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. One extra word of context usually determines where a run ends."""
    name, start, end, low, high = symbols
    first_word = word_hashes[start]
    last_word = word_hashes[end - 1]
    new_low = np.where(
        last_word[:-1] != last_word[1:], np.minimum(low[1:], start[1:] - 1), low[:-1]
    )
    new_high = np.where(
        first_word[:-1] != first_word[1:], np.maximum(high[:-1], end[:-1] + 1), high[1:]
    )
    widened = symbols._replace(
        low=np.append(np.int32(-1), new_low),
        high=np.append(new_high, np.int32(len(word_hashes) + 1)),
    )
    return _merge(widened, name[:-1] == name[1:])


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. Left symbols depend on the next symbol, right ones on the previous."""
    name, _, _, low, high = symbols
    is_left = (name & np.uint64(1 << round_number)) != 0
    widened = symbols._replace(
        low=np.append(low[:1], np.where(is_left[1:], low[1:], low[:-1])),
        high=np.append(np.where(is_left[:-1], high[1:], high[:-1]), high[-1:]),
    )
    return _merge(widened, is_left[:-1] & ~is_left[1:])


def _merge(symbols: Symbols, merge_with_next: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge flagged adjacent symbols. Return the next level and the indices of its new symbols."""
    tails = np.flatnonzero(np.append(~merge_with_next, True))
    heads = np.append(0, tails[:-1] + 1)
    new_indices = np.flatnonzero(heads != tails)
    name, start, end, low, high = symbols
    merged = Symbols(name[heads], start[heads], end[tails], low[heads], high[tails])
    head = heads[new_indices]
    tail = tails[new_indices]
    merged.name[new_indices] = mix64(
        name[head] * GOLDEN_RATIO_64 + name[tail] + (tail - head).view(np.uint64)
    )
    return merged, new_indices


def _select_fitting_symbols(
    symbols: Symbols, indices: np.ndarray, window: int, num_words: int
) -> Symbols:
    low = symbols.low[indices]
    high = symbols.high[indices]
    indices = indices[(high - low <= window) & (low >= 0) & (high <= num_words)]
    return Symbols(*(field[indices] for field in symbols))
