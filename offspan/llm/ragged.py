"""Ragged array helpers that represent Arrow string and list arrays as flat NumPy values with per-row lengths."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels process batches in chunks of roughly this size to bound the memory used by intermediate arrays.
CHUNK_SIZE = 1 << 20


def lengths(array: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    row_offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=row_offsets[1:])
    return row_offsets


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_row(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each value within its row."""
    return np.arange(sizes.sum()) - np.repeat(offsets(sizes)[:-1], sizes)


def row_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(sizes), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, offsets(sizes)[:-1][sizes > 0], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    )


def flat_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    if not len(strings) or data_buffer is None:
        return np.empty(0, np.uint8)
    start, end = np.frombuffer(
        offsets_buffer, np.int32, strings.offset + len(strings) + 1
    )[[strings.offset, -1]]
    return np.frombuffer(data_buffer, np.uint8)[start:end]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words if non_empty.all() else words.filter(non_empty), row_sums(
        non_empty, lengths(parts)
    )


def slices_by_size(sizes: np.ndarray, limit: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    row_offsets = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(row_offsets, row_offsets[start] + limit, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of the values in ``column``."""
    gc.collect()
    _release_unused_memory()
    for batch in batches:
        for row_slice in slices_by_size(lengths(batch[column]), limit):
            yield batch[row_slice]
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and Arrow and NumPy use separate allocators that would each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
