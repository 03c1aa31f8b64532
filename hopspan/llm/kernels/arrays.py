"""Helpers for viewing Arrow arrays as NumPy arrays and vice versa."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of total weight at most ``limit``, plus their last row."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the contiguous data buffer of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_byte_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and data; the zero-copy inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
