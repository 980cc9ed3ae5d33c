"""NumPy helpers for ragged arrays, stored as flat values plus offsets (each row's start, then the last row's end)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def flatten(rows: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets([len(row) for row in rows])
    return np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets


def as_bytes(strings: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    strings = strings.cast(pa.large_binary())
    return strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings


def unpack_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    strings = as_bytes(strings)
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each row's values as one binary string, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Varint-encode each row of non-negative integers as one string (7 data bits and a continuation bit per byte)."""
    lengths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions, remaining = byte_offsets[:-1], values
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return pack_bytes(data, byte_offsets[offsets])


def unpack_varints(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``pack_varints`` into one flat integer array."""
    data, _ = unpack_bytes(strings)
    starts = np.concatenate([[0], np.flatnonzero(data < 128) + 1])[:-1]
    values = (data[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 127)
    byte_index = 1
    while len(pending):
        byte = data[starts[pending] + byte_index]
        values[pending] |= (byte & 127).astype(np.int64) << 7 * byte_index
        pending = pending[byte > 127]
        byte_index = byte_index + 1
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    mixed = values.astype(np.uint64) + _ODD_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each string, processed in 8-byte blocks. Strings must be non-empty."""
    if len(offsets) == 1:
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets((lengths + 7) // 8)
    row_indices = owners(block_offsets)
    block_starts = offsets[row_indices] + 8 * (
        np.arange(block_offsets[-1]) - block_offsets[row_indices]
    )
    remaining_bytes = offsets[row_indices + 1] - block_starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    blocks = uint64_view[block_starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return np.add.reduceat(
        mix(mix(blocks) + remaining_bytes.astype(np.uint64)), block_offsets[:-1]
    )


def combine_hashes(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last element."""
    return mix(prefix_hashes * _ODD_MULTIPLIER + element_hashes)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full sliding window of ``width`` elements."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix(combined)
