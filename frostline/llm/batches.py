"""Executor-side helpers for slicing Arrow batches to a bounded size and viewing their buffers as NumPy arrays."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_LENGTH = 2 << 20


def iter_slice_bounds(
    values: pa.Array, slice_length: int = MAX_SLICE_LENGTH
) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges that each total about ``slice_length`` bytes or list items. Rows are never split."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // slice_length
    return itertools.pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size slices of the batches so that a task's working memory doesn't depend on the batch size."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column]):
            yield batch[start:stop]


def iter_python_values(values: pa.Array) -> Iterator:
    """Yield an array's strings or lists as Python objects, converting one slice at a time."""
    for start, stop in iter_slice_bounds(values):
        yield from values[start:stop].to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their offsets followed by the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(
    lists: pa.Array | pa.ChunkedArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric lists, and the list offsets followed by the total length."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).fill_null(null).to_numpy(), np.concatenate(
        [[0], np.cumsum(lengths, dtype=np.int64)]
    )
