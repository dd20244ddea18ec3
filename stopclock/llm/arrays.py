"""Vectorised conversions between Arrow and NumPy on executors, avoiding a Python object per value."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_TEXTS_PER_CHUNK = 1 << 15

_MAX_CHUNK_BYTES = 8 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split consecutive items into chunks whose total size, excluding the last item, is within ``limit``."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def chunk_texts(texts: pa.Array, max_bytes: int = _MAX_CHUNK_BYTES) -> list[slice]:
    """Split non-null texts into chunks small enough to process at once, regardless of batch size."""
    sizes = pc.binary_length(texts).to_numpy()
    return chunk_by_size(np.maximum(sizes, max_bytes // MAX_TEXTS_PER_CHUNK), max_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array without nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)
