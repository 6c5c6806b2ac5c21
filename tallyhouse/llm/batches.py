"""Arrow and NumPy helpers that the operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A kernel's arrays are many times the size of its texts, so it gets about this much at once.
SLICE_BYTES = 1 << 20
# What a row counts for besides its text. It limits such a slice to 2^14 rows.
_ROW_OVERHEAD_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches that have a `text` column into slices of about `size` bytes; rows stay whole."""
    for batch in batches:
        for rows in _row_ranges(batch["text"], size):
            yield batch[rows]


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of a kernel that maps texts, and further arrays, row by row.

    The kernel gets slices of about `size` bytes, with null texts as empty ones.
    """

    def in_slices(texts: pa.Array, *others: pa.Array) -> pa.Array:
        results = [
            kernel(texts[rows].fill_null(""), *(other[rows] for other in others))
            for rows in _row_ranges(texts, size)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(in_slices, return_type)


def release_memory() -> None:
    """Hand back the pages that Arrow and NumPy have freed; a reused worker would keep them."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _row_ranges(texts: pa.Array, size: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // size)) + 1
    return (
        slice(first, end) for first, end in pairwise([0, *cuts.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at ASCII white space. Returns all words in order, and each text's offset in them."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), sizes_to_offsets(is_word)[parts.offsets.to_numpy()]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Give every string a 64-bit hash that is the same in all tasks."""
    coded = strings.cast(pa.binary()).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def join_to_bytes(
    strings: pa.Array, separator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Join strings into UTF-8. Returns that, and where each string and one more would start."""
    strings = strings.cast(pa.binary())
    joined = pc.binary_join(to_list_array(strings, [0, len(strings)]), separator)[
        0
    ].as_py()
    return joined, sizes_to_offsets(
        pc.binary_length(strings).to_numpy() + len(separator)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Give the starts of consecutive groups, followed by the end of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Give every member of consecutive groups the number of its group."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Count up from each start, `size` numbers apiece, in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up integers or flags within consecutive groups, which may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Wrap consecutive groups as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
