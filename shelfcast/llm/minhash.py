"""MinHash sketches of word shingles, with approximate and exact verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm import arrays
from shelfcast.llm.words import Words

# Maximum probability that LSH banding or signature verification misses a pair exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6
PARITY_BITS = 2048
SHINGLES_PER_STEP = 256

SKETCH_SCHEMA = "n_shingles long, bands array<long>, sketch binary"


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts are near-duplicates if their shingle sets have Jaccard similarity >= ``threshold``.

    A shingle is a sequence of ``shingle_words`` consecutive ASCII-lowercased words. A shorter text forms a
    single shingle, and a text without words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 200
    seed: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, sketches need a hash, and the threshold must be in (0, 1]"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that stays within ``FALSE_NEGATIVE_RATE``, which minimises false positives."""
        band_sizes = range(1, self.hashes + 1)
        return max(
            (
                r
                for r in band_sizes
                if (1 - self.threshold**r) ** (self.hashes // r) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @cached_property
    def fewest_agreements(self) -> int:
        """The number of matching MinHash values a pair needs, chosen to stay within ``FALSE_NEGATIVE_RATE``."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= FALSE_NEGATIVE_RATE for prob in cdf)

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        shingles, offsets = self._shingles(Words.of(texts, lower=True))
        for start, end in pairwise(offsets.tolist()):
            sorted_hashes = np.sort(shingles[start:end])
            yield sorted_hashes[arrays.run_offsets(sorted_hashes)[:-1]]

    def sketch(self, texts: pa.Array) -> Sequence:
        """Compute the ``SKETCH_SCHEMA`` columns. A sketch is one byte per MinHash value, followed by the parity bits.

        The hash functions come from the universal multiply-add-shift family. Parity bit ``i`` is set if an odd
        number of shingles hash to bin ``i``.
        """
        multipliers, addends = np.random.default_rng(self.seed).integers(
            1 << 64, size=(2, self.hashes), dtype=np.uint64
        )
        multipliers |= np.uint64(1)
        signatures = np.full((len(texts), self.hashes), np.iinfo(np.uint64).max)
        parities = np.zeros((len(texts), PARITY_BITS // 8), np.uint8)
        set_sizes = np.zeros(len(texts), np.int64)
        for row, shingles in enumerate(self.hashed_sets(texts)):
            set_sizes[row] = len(shingles)
            parities[row] = np.packbits(
                np.bincount(
                    (shingles % PARITY_BITS).view(np.int64), minlength=PARITY_BITS
                )
                & 1
            )
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                hashed = shingles[start : start + SHINGLES_PER_STEP, None] * multipliers
                hashed += addends
                np.minimum(signatures[row], hashed.min(axis=0), out=signatures[row])

        signatures = arrays.mix((signatures >> 16) + addends)
        n_bands = self.hashes // self.band_rows
        band_keys = (
            signatures[:, : n_bands * self.band_rows]
            .reshape(len(texts), n_bands, self.band_rows)
            .sum(axis=2)
        )
        sketches = np.hstack([signatures.astype(np.uint8), parities])
        row_offsets = np.arange(len(texts) + 1)
        band_lists = pa.LargeListArray.from_arrays(
            row_offsets * n_bands, band_keys.view(np.int64).ravel()
        )
        return (
            set_sizes,
            band_lists,
            arrays.pack_bytes(sketches.ravel(), row_offsets * sketches.shape[1]),
        )

    def unpack(self, sketches: pa.Array) -> np.ndarray:
        return arrays.unpack_bytes(sketches)[0].reshape(
            len(sketches), self.hashes + PARITY_BITS // 8
        )

    def verify(
        self, left: np.ndarray, right: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the number of matching MinHash values for each pair of sketches, or -1 if the pair is rejected.

        ``total_sizes`` is the sum of each pair's two set sizes. Each differing parity bit implies a shingle in the
        symmetric difference, which gives an upper bound on the similarity. This rejects most pairs that are too
        close below the threshold for the MinHash values alone to filter out.
        """
        diff = left ^ right
        agreements = self.hashes - np.count_nonzero(diff[:, : self.hashes], axis=1)
        parity_distance = np.bitwise_count(diff[:, self.hashes :]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = (
            parity_distance * (1 + self.threshold)
            <= total_sizes * (1 - self.threshold) + 1e-6
        )
        return np.where(
            within_bound & (agreements >= self.fewest_agreements), agreements, -1
        )

    def confirm(self, left: bytes, right: bytes) -> bool:
        """Return whether two UTF-8 texts are near-duplicates, using exact arithmetic on their full shingle sets."""
        left_set = self._spelled(left)
        right_set = self._spelled(right)
        n_shared = len(left_set & right_set)
        return n_shared > 0 and n_shared >= self.ratio * (
            len(left_set) + len(right_set) - n_shared
        )

    def _spelled(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[i:] for i in range(min(self.shingle_words, len(words)))),
                strict=False,
            )
        )

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and their offsets by text. Short, non-empty texts are padded to one shingle."""
        word_counts = words.counts()
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingle_counts = np.maximum(word_counts + padding - self.shingle_words + 1, 0)
        starts = arrays.ranges(
            arrays.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        return arrays.rolling_hashes(hashes, self.shingle_words)[
            starts
        ], arrays.lengths_to_offsets(shingle_counts)
