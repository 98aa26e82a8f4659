"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's zero-based offsets, including the final end offset, and its concatenated bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of `unpack_binary_array`. Offsets count elements of `data`, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_by_bytes(arrays: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split binary arrays into chunks that exceed `max_bytes` by at most the size of their last value."""
    for values in filter(len, arrays):
        offsets, _ = unpack_binary_array(values)
        for start, stop in pairwise(
            [*find_run_starts(offsets[:-1] // max_bytes), len(values)]
        ):
            yield values[start:stop]


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 1024
) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `window_size` values by repeatedly doubling the window."""
    hashes, current_size = values.astype(np.uint64), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = _mix64(hashes[:-step], current_size) + hashes[step:]
        current_size += step
    return _mix64(hashes, window_size)


def _mix64(values: np.ndarray, salt: int) -> np.ndarray:
    """Apply a salted, bijective mixing function to 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15 * (2 * salt + 1) % (1 << 64))
    values ^= values >> np.uint64(32)
    return values
