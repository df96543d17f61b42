"""NumPy and Arrow helpers for processing batches within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each, without splitting any text.

    Arrow's pool retains freed memory that NumPy cannot reuse, so it is released after each slice.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for chunk in iter_run_slices((np.cumsum(lengths) - lengths) // target_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal consecutive values."""
    starts = find_run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    binary_array = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary_array) + 1, 4 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of `values` as one element of an Arrow binary array."""
    if values.nbytes >= 2**31:
        raise ValueError("A batch of documents must stay below 2 GB.")
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flattened `dtype` values and the number of values per row."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), np.diff(offsets) // np.int64(dtype.itemsize)


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs in place, so `roots` holds each component's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
