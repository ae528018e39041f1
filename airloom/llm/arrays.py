"""Ragged NumPy arrays stored as flat values and offsets: row i spans offsets[i]:offsets[i+1]."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_true_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def split_balanced_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into similarly sized ranges that exceed ``limit`` values by at most one row."""
    num_values = int(offsets[-1])
    num_rows = len(offsets) - 1
    split_points = np.linspace(0, num_values, num_values // limit + 1, endpoint=False)
    return pairwise(
        np.unique(np.append(np.searchsorted(offsets, split_points), num_rows)).tolist()
    )


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each row as one element."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints, returning the bytes and their offsets."""
    lengths = np.ones(len(numbers), np.int64)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        lengths += numbers >= 1 << bits
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions, remaining = offsets[:-1], numbers
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (remaining & 127).astype(np.uint8) | (
            has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the LEB128 varints produced by :func:`encode_varints`."""
    ends = np.flatnonzero(data < 128)
    numbers = data[ends].astype(np.int64)
    lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        numbers[pending] = (
            numbers[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return numbers
