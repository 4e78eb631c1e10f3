"""NumPy helpers for ragged arrays, represented as a flat array of values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with `ufunc`, returning 0 for empty rows."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def pad_rows(
    values: np.ndarray, lengths: np.ndarray, fill: float = 0, width: int = 0
) -> np.ndarray:
    """Right-pad ragged rows with `fill` into a matrix of at least `width` columns."""
    width = max(width, lengths.max(initial=0))
    matrix = np.full((len(lengths), width), fill, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total weight, excluding the last row, is below `limit`."""
    return pairwise(
        [*run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist(), len(weights)]
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def from_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow list column, treating null lists as empty."""
    lengths = array.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return array.flatten().to_numpy(zero_copy_only=False), lengths


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert ragged rows to an Arrow list column. Unsigned 64-bit hashes are reinterpreted as signed for Spark."""
    flat = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), flat
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Wrap ragged rows as a zero-copy Arrow binary column."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of an Arrow binary or string column, which must not contain nulls."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(array) + 1, 4 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
