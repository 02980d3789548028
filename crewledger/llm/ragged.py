"""Helpers for ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(counts)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs in ascending order. Both values must be below 2**31."""
    pairs = np.sort(rows.astype(np.int64) << 32 | codes)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_values`` values. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values packed in a binary or string array, and its offsets in elements."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if len(array) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buf, data_buf = array.buffers()
    is_large = array.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offset_buf, np.int64 if is_large else np.int32, array.offset + len(array) + 1
    )[array.offset :]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def to_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array holding each row's values as raw bytes, in their in-memory layout."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data_buf = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buf]
    )
