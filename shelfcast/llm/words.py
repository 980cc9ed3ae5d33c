"""Vectorised word tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm import arrays

SPACE = 0x20


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a flat buffer.

    ``data`` holds each word followed by one space, ``starts`` holds the byte offsets of the words, and
    ``offsets`` holds the word offsets of the texts.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split non-null texts into words, lowercasing ASCII letters if ``lower`` is true."""
        data, bounds = arrays.unpack_bytes(texts)
        data = np.insert(data, bounds[1:], SPACE)
        if lower:
            data |= (data - ord("A") < 26).view(np.uint8) << 5
        space_mask = is_space(data)
        ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        data[ends], space_mask[ends] = SPACE, False
        data = data[~space_mask]
        starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(data, starts, np.searchsorted(ends, bounds + np.arange(len(bounds))))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_bytes(self.data, self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the batch-local vocabulary."""
        encoded = arrays.pack_bytes(self.data, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return arrays.ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def repeated_windows(
        self, width: int, within_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``windows`` that occur more than once, in their text if ``within_text``, else in the batch.

        Sorting by hash eliminates most windows. The candidates are then compared word by word, so the result is exact.
        """
        starts, text_ids = self.windows(width)
        if not len(starts):
            return starts, text_ids
        word_ids, _ = self.numbered()
        scopes = (text_ids if within_text else np.zeros_like(text_ids)).astype(
            word_ids.dtype
        )
        hashes = arrays.rolling_hashes(arrays.mix(word_ids), width)[
            starts
        ] ^ arrays.mix(scopes)
        candidates = np.flatnonzero(_is_duplicate(hashes))
        exact_keys = np.column_stack(
            [
                scopes[candidates],
                sliding_window_view(word_ids, width)[starts[candidates]],
            ]
        )
        duplicates = candidates[
            _is_duplicate(
                exact_keys.view(f"V{exact_keys.itemsize * (width + 1)}").ravel()
            )
        ]
        return starts[duplicates], text_ids[duplicates]


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    equals_next = sorted_values[1:] == sorted_values[:-1]
    mask = np.zeros(len(values), bool)
    mask[order[1:][equals_next]] = mask[order[:-1][equals_next]] = True
    return mask
