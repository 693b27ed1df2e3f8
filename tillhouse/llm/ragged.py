"""Ragged arrays, stored as a flat values array plus ``bounds``: each row's start offset, then the final end offset."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, this is several times faster than the hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per row, without copying the values."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary(rows: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow string or binary array, which must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def concatenate_rows(rows: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the bytes of the rows between each pair of consecutive ``bounds``."""
    values, row_bounds = from_binary(rows)
    return to_binary(values, row_bounds[bounds])
