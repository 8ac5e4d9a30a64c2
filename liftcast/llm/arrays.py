"""Helpers for runs and ranges in NumPy arrays, and for reading Arrow arrays as NumPy."""

import numpy as np
import pyarrow as pa


def find_runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    starts = np.flatnonzero(is_start)
    return starts, np.append(starts[1:], len(is_start))[: len(starts)] - starts


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return find_runs(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]
