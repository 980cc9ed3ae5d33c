"""Cached tokenisation that avoids re-encoding repeated words.

Texts are split into chunks at boundaries that no token can cross, such as the start of a word. Each
chunk's token ids are stored in a cache that lasts for the lifetime of the Python worker.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm import arrays
from shelfcast.llm.words import SPACE

CACHE_BYTES = 8 << 20
CHUNKS_PER_CALL = 8_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

BoundaryFn = Callable[[np.ndarray], np.ndarray]
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class ChunkEncoder:
    """Encodes texts chunk by chunk. ``boundary_fn`` flags, for each byte after the first, if it can start a chunk."""

    def __init__(
        self,
        boundary_fn: BoundaryFn,
        encode_chunks: EncodeFn,
        memory_bytes: int = CACHE_BYTES,
    ):
        self._cuts = boundary_fn
        self._encode_chunks = encode_chunks
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.large_binary())
        self._ids, self._offsets = arrays.flatten([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        data, text_offsets = arrays.unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._look_up(arrays.pack_bytes(data, chunk_offsets))
        token_starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - token_starts
        token_ids = self._ids[arrays.ranges(token_starts, lengths)]
        self._forget_newest()
        return (
            token_ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(chunk_offsets, text_offsets)
            ],
        )

    def _look_up(self, chunks: pa.LargeBinaryArray) -> np.ndarray:
        """Return the cache index of each chunk, encoding and caching any misses."""
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_chunks = dict_encoded.dictionary[num_cached:].cast(pa.large_string())
        token_ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(new_chunks), CHUNKS_PER_CALL):
            values, offsets = self._encode_chunks(
                new_chunks[start : start + CHUNKS_PER_CALL]
            )
            token_ids.append(values)
            lengths.append(np.diff(offsets))
        self._known, self._ids = dict_encoded.dictionary, np.concatenate(token_ids)
        self._offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _forget_newest(self) -> None:
        """Evict the newest entries when the cache exceeds its limit, since frequent chunks tend to appear early."""
        _, byte_offsets = arrays.unpack_bytes(self._known)
        if byte_offsets[-1] > self._memory_bytes:
            num_retained = (
                np.searchsorted(byte_offsets, self._memory_bytes * 3 // 4, side="right")
                - 1
            )
            self._known, self._offsets = (
                self._known[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


def make_batch_encoder(encode: Callable[[str], Sequence[int]]) -> EncodeFn:
    """Wrap a single-string encode function as a batch encoder."""
    return lambda chunks: arrays.flatten(
        [encode(chunk) for chunk in chunks.to_pylist()]
    )


def byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Return the index of each adjacent byte pair in a flattened 256 x 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def byte_level_boundaries(special_tokens: Sequence[str] = ()) -> BoundaryFn:
    """Build a function that finds positions where the standard byte-level BPE regex splits regardless of context.

    These are the ends of ASCII words and any space that precedes a non-whitespace character.
    """
    visible_ascii = list(range(0x21, 0x7F))
    is_boundary_pair = np.zeros((256, 256), bool)
    is_boundary_pair[np.ix_(visible_ascii, list(b" \t\n\r"))] = True
    is_boundary_pair[
        np.ix_(
            list(string.ascii_letters.encode()),
            list((string.punctuation + string.digits).encode()),
        )
    ] = True
    allows_leading_space = np.zeros(256, bool)
    allows_leading_space[
        [
            *visible_ascii,
            *(
                lead
                for lead in range(0xC2, 0xF5)
                if lead not in _UNICODE_SPACE_LEAD_BYTES
            ),
        ]
    ] = True
    for token in map(str.encode, special_tokens):
        allows_leading_space[
            [
                token[0],
                *(next_byte for byte, next_byte in pairwise(token) if byte == SPACE),
            ]
        ] = False
        for pair in pairwise(token):
            is_boundary_pair[pair] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        is_boundary = is_boundary_pair.ravel()[byte_pair_indices(data)]
        is_boundary[:-1] |= (data[1:-1] == SPACE) & allows_leading_space[data[2:]]
        return is_boundary

    return find_boundaries
