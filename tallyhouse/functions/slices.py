"""Slice Arrow batches to limit memory use when rows expand greatly during processing."""

from collections.abc import Iterator

import numpy as np

# Approximate number of values per slice, such as words or vector components.
MAX_SLICE_VALUES = 1 << 18


def row_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Group rows into contiguous slices of bounded total size, without splitting any row."""
    offsets = np.cumsum(row_sizes, dtype=np.int64) - row_sizes
    boundaries = (np.flatnonzero(np.diff(offsets // MAX_SLICE_VALUES)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(row_sizes)])
