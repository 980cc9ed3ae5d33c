"""Group spelling variants under their most frequent form, using neighbourhood generation over a reduced alphabet.

A word has too many neighbours to enumerate in the full alphabet, but few once its letters are hashed to a handful of
symbols (Boytsov, "Indexing Methods for Approximate Dictionary Searching", 2011). Every insertion, deletion and
substitution of each reduced word is generated and joined to the reduced vocabulary, and the candidate pairs are
verified against the original words.

Many words collide on the same reduced form. A single edit leaves one half of a word unchanged, so the join key also
includes that half in its original letters. This splits the colliding groups without losing any matches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, split_by_size, map_batches
from shelfcast.llm.frames import (
    RollingCheckpoint,
    join_side,
    store,
    broadcast_text_if_small,
    sanitize_text,
)
from shelfcast.llm.sieve import BloomFilter, broadcast_bloom_filter
from shelfcast.operators.ordering import with_global_row_number

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 5
BATCH_LETTERS = 1 << 17

# Base of the polynomial hash (modulo 2^64), which allows a word's hash to be updated for an edit in constant time.
_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def extract_words(
    docs: DataFrame,
    letter_pattern: str = LATIN_LETTERS,
    shortest: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``shortest`` letters, lowercasing only A to Z.

    Null and empty texts produce no rows, long texts are read in full, and duplicate rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{letter_pattern}{{{shortest},}}+"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("word") == F.lower("word"), F.col("word")).otherwise(lowercased)
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", word
    )


def group_variants(
    occurrences: DataFrame,
    shortest: int = MIN_WORD_LENGTH,
    least_count: int = 3,
    dominance: int = 2,
    symbols: int = 8,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``shortest`` code points and ``least_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` the number of words at edit distance 1. The most frequent of these
    neighbours, with ties broken lexicographically, is its ``form``, provided that neighbour's frequency ``form_n`` is
    at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the canonical form reached by following
    ``form`` transitively, or the word itself if it has no form.

    Null words and all other columns are ignored. Words of any length are compared in full, and empty input gives
    empty output. The reduced alphabet size ``symbols`` affects performance only, never the result.
    """
    if dominance <= 1 or min(shortest, symbols) < 1:
        raise ValueError(
            "a form must be more frequent than its variant, and words and alphabets cannot be empty"
        )
    counts_df = (
        occurrences.filter(F.length("word") >= shortest)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocab_df = store(
        with_global_row_number(
            store(counts_df.filter(F.col("n") >= least_count)),
            [F.desc("n"), "word"],
            "id",
        )
    )
    neighbour_aggs = F.count_distinct("other_id").alias("n_near"), F.min(
        "other_id"
    ).alias("form_id")
    neighbours_df = (
        find_one_edit_pairs(vocab_df, symbols).groupBy("id").agg(*neighbour_aggs)
    )

    lookup_df = broadcast_text_if_small(vocab_df.select("id", "word", "n"))
    is_dominant = F.col("form_n") >= dominance * F.col("n")
    forms_df = store(
        vocab_df.join(
            store(
                neighbours_df.join(
                    lookup_df.toDF("form_id", "form", "form_n"), "form_id"
                )
            ),
            "id",
            "left",
        )
        .withColumns(
            {
                name: F.when(is_dominant, F.col(name))
                for name in ("form_id", "form", "form_n")
            }
        )
        .fillna(0, "n_near")
    )
    roots_df = _resolve_canonical_forms(forms_df.select("id", "form_id").dropna()).join(
        lookup_df.toDF("form_id", "root", "n"), "form_id"
    )
    resolved_df = forms_df.join(roots_df.select("id", "root"), "id", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(vocab_df: DataFrame, symbols: int) -> DataFrame:
    """Return ``id`` and ``other_id`` for words at edit distance 1 in a materialized vocabulary.

    Pairs appear in both directions, at most twice each.
    """
    words_df = vocab_df.select("id", "word")
    repartitioned_df = words_df.repartition(
        max(
            words_df.sparkSession.sparkContext.defaultParallelism,
            len(words_df.inputFiles()),
        )
    )
    keys_df = store(
        map_batches(
            repartitioned_df,
            "key long, other_id long, other string",
            partial(_compute_word_keys, symbols=symbols),
        )
    )
    generate_keys = partial(
        _generate_neighbour_keys, symbols=symbols, sieve=broadcast_bloom_filter(keys_df)
    )
    matches_df = (
        map_batches(repartitioned_df, "id long, key long", generate_keys)
        .join(keys_df, "key")
        .drop("key")
    )
    candidates_df = matches_df.filter(F.col("id") != F.col("other_id")).join(
        words_df, "id"
    )
    return map_batches(candidates_df, "id long, other_id long", _verify_pairs)


def _resolve_canonical_forms(edges_df: DataFrame) -> DataFrame:
    """Resolve each ``form_id`` to its root by pointer jumping. Each pass doubles the hops; chains have fewer than 64."""
    checkpoint = RollingCheckpoint(edges_df)
    while True:
        next_hop_df = join_side(
            checkpoint.rows.select(
                F.col("id").alias("form_id"), F.col("form_id").alias("next_id")
            )
        )
        joined_df = checkpoint.rows.select("id", "form_id").join(
            next_hop_df, "form_id", "left"
        )
        checkpoint.replace(
            joined_df.withColumn("form_id", F.coalesce("next_id", "form_id"))
        )
        if checkpoint.rows.dropna(subset="next_id").isEmpty():
            return checkpoint.rows.select("id", "form_id")


class _WordPrefixHashes:
    """Hashes of every prefix of a batch of words, in both the reduced and the original alphabet."""

    def __init__(self, words: pa.Array, symbols: int):
        code_points, offsets = _to_code_points(words)
        self._symbols = symbols
        self._lengths = np.diff(offsets)
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._owners = np.repeat(np.arange(len(words)), self._lengths + 1)
        self._places = np.arange(len(self._owners)) - self._firsts[self._owners]
        self._powers = _powers(_HASH_BASE, self._places)
        code_points = np.insert(code_points, offsets[1:], 0)
        self._reduced, self._spelled = self._running(
            code_points % symbols + 1
        ), self._running(arrays.mix(code_points))

    def keys(self) -> list[np.ndarray]:
        """Return the two join keys of each word: one for its first half and one for its second half."""
        return [
            arrays.mix(self._reduced[self._firsts + self._lengths] + half)
            for half in self._halves(self._lengths)
        ]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and the join keys of their reduced neighbours, one edit type and symbol at a time."""
        lengths = self._lengths[self._owners]
        word_hashes = self._reduced[self._firsts + self._lengths][self._owners]
        for removed, added in ((1, 0), (1, 1), (0, 1)):
            edit_idx = np.flatnonzero(self._places + removed <= lengths)
            word_idx = self._owners[edit_idx]
            edited_lengths = self._lengths + added - removed
            first_half, second_half = self._halves(edited_lengths)
            unchanged = np.where(
                self._places[edit_idx] >= edited_lengths[word_idx] // 2,
                first_half[word_idx],
                second_half[word_idx],
            )
            suffix = (
                word_hashes[edit_idx] - self._reduced[edit_idx + removed]
            ) * np.uint64(pow(_HASH_BASE, added - removed, 1 << 64))
            partial_hash = self._reduced[edit_idx] + suffix + unchanged
            power = self._powers[edit_idx]
            for symbol in range(1, self._symbols + 1) if added else [0]:
                yield word_idx, arrays.mix(partial_hash + power * symbol)

    def _running(self, values: np.ndarray) -> np.ndarray:
        terms = values * self._powers
        prefix_sums = np.cumsum(terms) - terms
        return prefix_sums - prefix_sums[self._firsts][self._owners]

    def _halves(self, edited_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash the prefix and suffix of each word that would form the halves of a word of ``edited_lengths``."""
        suffix_start = np.maximum(
            self._lengths - (edited_lengths - edited_lengths // 2), 0
        )
        prefix = self._spelled[self._firsts + edited_lengths // 2]
        suffix = (
            self._spelled[self._firsts + self._lengths]
            - self._spelled[self._firsts + suffix_start]
        )
        return arrays.mix(prefix), arrays.mix(
            ~(suffix * _powers(_HASH_BASE_INVERSE, suffix_start))
        )


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    factors = np.full(exponents.max() + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)[exponents]


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = arrays.unpack_bytes(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), arrays.lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _compute_word_keys(batches: Batches, symbols: int) -> Iterator[Sequence]:
    for batch in split_by_size(batches, "word", BATCH_LETTERS):
        for keys in _WordPrefixHashes(batch["word"], symbols).keys():
            yield keys.view(np.int64), batch["id"], batch["word"]


def _generate_neighbour_keys(
    batches: Batches, symbols: int, sieve: Broadcast[BloomFilter]
) -> Iterator[Sequence]:
    """Yield each word's distinct reduced neighbour keys, dropping those the vocabulary's Bloom filter rules out."""
    for batch in split_by_size(batches, "word", BATCH_LETTERS):
        candidates = []
        for word_idx, keys in _WordPrefixHashes(batch["word"], symbols).neighbours():
            mask = sieve.value.admits(keys)
            candidates.append((word_idx[mask], keys[mask].view(np.int64)))
        pairs = np.hstack(candidates)
        pairs = pairs[:, np.lexsort(pairs)]
        word_idx, keys = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
        yield batch["id"].take(word_idx.copy()), keys.copy()


def _verify_pairs(batches: Batches) -> Iterator[Sequence]:
    for batch in split_by_size(batches, "word", BATCH_LETTERS):
        yield batch.select(["id", "other_id"]).filter(
            _are_one_edit_apart(batch["word"], batch["other"])
        ).columns


def _are_one_edit_apart(words: pa.Array, other_words: pa.Array) -> np.ndarray:
    """Return a mask of the pairs of distinct words that are at edit distance 1.

    This holds when their lengths differ by at most one, and their common prefix and suffix together cover all but
    one character of the longer word.
    """
    (left, left_offsets), (right, right_offsets) = _to_code_points(
        words
    ), _to_code_points(other_words)
    min_lengths, max_lengths = np.sort(
        [np.diff(left_offsets), np.diff(right_offsets)], axis=0
    )
    offsets = arrays.lengths_to_offsets(min_lengths)
    pair_idx = arrays.owners(offsets)
    position = np.arange(len(pair_idx)) - offsets[pair_idx]
    prefix_mismatch = (
        left[left_offsets[pair_idx] + position]
        != right[right_offsets[pair_idx] + position]
    )
    suffix_mismatch = (
        left[left_offsets[pair_idx + 1] - 1 - position]
        != right[right_offsets[pair_idx + 1] - 1 - position]
    )
    mismatch_positions = (
        np.where(mask, position, min_lengths[pair_idx])
        for mask in (prefix_mismatch, suffix_mismatch)
    )
    common_length = sum(
        np.minimum.reduceat(positions, offsets[:-1]) for positions in mismatch_positions
    )
    return (max_lengths - min_lengths <= 1) & (common_length >= max_lengths - 1)
