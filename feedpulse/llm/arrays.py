"""NumPy and Arrow helpers for ragged arrays and sorted sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array."""
    return np.diff(lengths_to_offsets(values)[offsets])


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start:stop`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each numeric row into raw bytes, which Spark transfers much faster than an array column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def unpack(rows: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into values and offsets. The inverse of :func:`pack`."""
    rows = rows.cast(pa.binary())
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(rows) + 1, 4 * rows.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than ``numpy.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values that occur more than once."""
    sorted_values = np.sort(values)
    return distinct(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array for each key. Return a found mask and positions, valid where the mask is true."""
    positions = np.searchsorted(sorted_values, keys)
    if not len(sorted_values):
        return np.zeros(len(keys), bool), positions
    return sorted_values.take(positions, mode="clip") == keys, positions
