"""Vectorised steps on the ragged arrays of a task: many texts, or id lists, in one flat buffer.

Row ``i`` of such an array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """True for the first element and wherever a key differs from the element before."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(changes(*keys)), len(keys[0]))


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of about ``budget`` in total size; an item is never divided."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    return map(slice, bounds, bounds[1:])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and its offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> np.ndarray:
    """The characters of a string array, one text after the other."""
    return np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The rows as a binary array of their values' bytes, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The rows as a list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of the integer that begins at every byte, as far as a whole one fits."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, np.ascontiguousarray(data), strides=1)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """True for the bytes of UTF-8 text that do not begin a character."""
    return data & 0xC0 == 0x80


def local_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For the nodes ``0 .. count - 1`` of a small graph, the lowest node each is connected to."""
    lowest = np.arange(count)
    while (apart := lowest[left] != lowest[right]).any():
        left = lowest[left[apart]]
        right = lowest[right[apart]]
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(onward := lowest[lowest], lowest):
            lowest = onward
    return lowest
