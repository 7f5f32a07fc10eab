"""Shared hashing and ragged-array utilities.

A ragged array is a flat array and its ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged-array offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; an oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    lengths = ends - starts
    word_counts = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, word_counts) << 3
    remaining_bytes = np.repeat(lengths, word_counts) - byte_offsets
    words = (
        sliding_uint64(data)[np.repeat(starts, word_counts) + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        mix64(mix64(words) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[sizes_to_offsets(word_counts)])


def unpack_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary column without nulls as a ragged array of ``dtype``."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )
