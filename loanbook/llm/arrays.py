"""NumPy and Arrow helpers for vectorised processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`; an oversized element gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the hashes of two parts that cover a sequence into one order-dependent hash."""
    return mix64(earlier) + later


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce sliding windows of `width` by doubling. `combine` must allow overlapping inputs."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of non-null string or binary values."""
    values = combine_chunks(values).cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at element `offsets`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints (seven bits per byte), split at `offsets`."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = sizes_to_offsets(sizes)
    packed = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        packed[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(packed, byte_offsets[offsets])


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_varints` into a flat integer array."""
    data, _ = to_byte_buffer(packed)
    last_byte_pos = np.flatnonzero(data < 128)
    values = data[last_byte_pos].astype(np.int64)
    sizes = np.diff(last_byte_pos, prepend=-1)
    for i in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > i)
        values[pending] = values[pending] << 7 | data[last_byte_pos[pending] - i] & 127
    return values


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
