"""Exact counts of all frequent phrases, computed with double-array tries of candidate phrases.

Nearly all phrases are rare, so a phrase is only shuffled as text once it is known to be a candidate:

1. Occurrences are counted in hash cells. A cell's count is an upper bound on the count of each phrase in it.
2. A phrase is a candidate if its cell reaches the minimum count and, by the Apriori rule, it is still a candidate
   with either its first or its last word removed. Neither check prunes a frequent phrase.
3. The candidates are compiled into tries of bounded size, which are broadcast one at a time. The trie is traversed
   from every word position, vectorised across positions and one word per step. Each task counts visits to
   accepting states, and the resulting count arrays are summed.

Most tasks see most candidates, so shuffle data is packed into one row per destination rather than one per phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, split_by_size, map_batches
from shelfcast.llm.double_array import DEAD, ROOT, DoubleArray
from shelfcast.llm.frames import store, sanitize_text
from shelfcast.llm.sieve import BloomFilter, broadcast_bloom_filter
from shelfcast.llm.words import SPACE, Words
from shelfcast.operators.sizes import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
# Phrases never span these punctuation marks and line breaks.
BREAKS = b".,;:!?\n\x0b\x0c\r"

# Bytes of text per hash cell. At this ratio, rare phrases contribute about four occurrences to each cell.
BYTES_PER_CELL = 12
MOST_TASK_CELLS = 1 << 25
# Approximate size limit for one trie's candidates, counting ENTRY_BYTES of overhead each on top of their text.
TRIE_BYTES = 48 << 20
ENTRY_BYTES = 16
# Each task buffers HELD_BYTES of candidates to deduplicate them before the shuffle, and packs counts into rows.
HELD_BYTES = 32 << 20
COUNTS_PER_ROW = 8_192

_ENTRY = "lang string, phrase string"
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))


def count_phrases(
    docs: DataFrame, least_count: int, max_words: int, max_trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for n-grams of up to ``max_words`` seen at least ``least_count`` times.

    ASCII letters are lowercased, texts are split at ``BREAKS``, and words are joined by a single space. Overlapping
    occurrences are all counted. The empty phrase matches before every word, so its count is the language's word count.
    """
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    candidates = _find_candidates(texts, least_count, max_words)
    (total_bytes,) = candidates.agg(
        F.sum(F.octet_length("lang") + F.octet_length("phrase") + ENTRY_BYTES)
    ).first()
    num_shards = max(math.ceil((total_bytes or 0) / max_trie_bytes), 1)
    shard = F.pmod(F.xxhash64("lang", "phrase"), F.lit(num_shards))
    shard_counts = (
        _count_candidates(texts, candidates.filter(shard == i), least_count)
        for i in range(num_shards)
    )
    return store(
        candidates.join(reduce(DataFrame.union, shard_counts), "id").drop("id")
    )


def _find_candidates(texts: DataFrame, least_count: int, max_words: int) -> DataFrame:
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_cells = (total_bytes or 0) // BYTES_PER_CELL + 1
    num_partitions = max(
        get_shuffle_partitions(texts), math.ceil(num_cells / MOST_TASK_CELLS)
    )
    cells = _HashCells(
        num_partitions, math.ceil(num_cells / num_partitions), least_count, max_words
    )
    cell_counts = map_batches(
        texts, "owner int, gaps binary, tallies binary", cells.tally
    )
    bloom_filter = broadcast_bloom_filter(
        store(
            map_batches(
                cell_counts.repartitionById(num_partitions, "owner"),
                "key long",
                cells.find_full,
            )
        )
    )
    packed_candidates = map_batches(
        texts,
        f"owner int, entries array<struct<{_ENTRY}>>",
        partial(cells.propose, sieve=bloom_filter),
    )
    deduplicated = map_batches(
        packed_candidates.repartitionById(num_partitions, "owner"),
        _ENTRY,
        _deduplicate_entries,
    )
    candidates = store(deduplicated.withColumn("id", F.monotonically_increasing_id()))
    bloom_filter.destroy()
    return candidates


def _count_candidates(
    texts: DataFrame, candidates: DataFrame, least_count: int
) -> DataFrame:
    trie = texts.sparkSession.sparkContext.broadcast(
        _PhraseTrie.of(candidates.toArrow())
    )
    partial_counts = map_batches(
        texts, "first long, counts binary", lambda batches: trie.value.count(batches)
    )
    total_counts = map_batches(
        partial_counts.repartition("first"),
        "id long, count long",
        lambda batches: trie.value.add(batches),
    )
    frequent_counts = store(total_counts.filter(F.col("count") >= least_count))
    trie.destroy()
    return frequent_counts


def _deduplicate_entries(batches: Batches) -> Iterator[Sequence]:
    deduplicated = []
    for batch in batches:
        entries = pa.concat_tables(
            [*deduplicated, pa.Table.from_struct_array(batch["entries"].flatten())]
        )
        deduplicated = [
            entries.group_by(entries.column_names, use_threads=False).aggregate([])
        ]
    return (batch.columns for table in deduplicated for batch in table.to_batches())


@dataclass(frozen=True)
class _TokenisedBatch:
    """A batch's ``words``, each with its index into ``languages`` and its distance to the next break (``room``)."""

    words: Words
    languages: pa.Array
    language_of: np.ndarray
    room: np.ndarray

    @classmethod
    def each_of(cls, batches: Batches) -> Iterator[_TokenisedBatch]:
        for batch in split_by_size(batches, "text"):
            data, text_offsets = arrays.unpack_bytes(batch["text"])
            breaks = np.flatnonzero(_IS_BREAK[data])
            data = data.copy()
            data[breaks] = SPACE
            segment_offsets = np.sort(np.concatenate([text_offsets, breaks]))
            words = Words.of(arrays.pack_bytes(data, segment_offsets), lower=True)
            encoded_langs = batch["lang"].dictionary_encode()
            words_per_text = np.diff(
                words.offsets[np.searchsorted(segment_offsets, text_offsets)]
            )
            words_to_break = np.repeat(words.offsets[1:], words.counts()) - np.arange(
                len(words)
            )
            if len(words):
                yield cls(
                    words,
                    encoded_langs.dictionary,
                    np.repeat(encoded_langs.indices.to_numpy(), words_per_text),
                    words_to_break,
                )

    def language_hashes(self) -> np.ndarray:
        """Return the hash of the empty phrase at each word, which depends only on the language."""
        prefixed_langs = pc.utf8_replace_slice(self.languages, 0, 0, " ")
        return arrays.hash_bytes(*arrays.unpack_bytes(prefixed_langs))[self.language_of]

    def entries(self, places: np.ndarray, width: int) -> pa.StructArray:
        """Return the language and the ``width``-word phrase starting at each word position in ``places``."""
        starts = self.words.starts[places]
        lengths = np.maximum(self.words.starts[places + width] - starts - 1, 0)
        phrases = arrays.pack_bytes(
            self.words.data[arrays.ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        columns = self.languages.take(self.language_of[places]), phrases.cast(
            pa.string()
        )
        return pa.StructArray.from_arrays(columns, ["lang", "phrase"])


@dataclass(frozen=True)
class _HashCells:
    """Hashed phrase counters, split into ``owners`` partitions of ``span`` cells each."""

    owners: int
    span: int
    least_count: int
    most_words: int

    def tally(self, batches: Batches) -> Iterator[Sequence]:
        """Yield each batch's cell counts, one row per target partition. Even a hot phrase emits a single count."""
        for text in _TokenisedBatch.each_of(batches):
            word_hashes = text.words.hashes()
            hashes = text.language_hashes()
            cell_hits = []
            for step in range(min(self.most_words, len(word_hashes))):
                hashes = arrays.combine_hashes(
                    hashes[: len(word_hashes) - step], word_hashes[step:]
                )
                cell_hits.append(
                    self._cells_of(hashes[text.room[: len(hashes)] > step])
                )
            cell_hits = np.sort(np.concatenate(cell_hits))
            run_offsets = arrays.run_offsets(cell_hits)
            cells = cell_hits[run_offsets[:-1]]
            counts = np.minimum(np.diff(run_offsets), self.least_count)
            row_offsets = arrays.run_offsets(cells // self.span)
            deltas = np.diff(cells, prepend=0)
            partition_ids, deltas[row_offsets[:-1]] = np.divmod(
                cells[row_offsets[:-1]], self.span
            )
            yield partition_ids, arrays.pack_varints(
                deltas, row_offsets
            ), arrays.pack_varints(counts, row_offsets)

    def find_full(self, batches: Batches) -> Iterator[Sequence]:
        """Yield the keys of one partition's cells whose total reaches ``least_count``."""
        totals = np.zeros(self.span, np.min_scalar_type(self.least_count))
        first_cell = 0
        for batch in batches:
            for row in range(batch.num_rows):
                partition_id, deltas, counts = batch.slice(row, 1).columns
                cells = np.cumsum(arrays.unpack_varints(deltas))
                first_cell = partition_id[0].as_py() * self.span
                totals[cells] = np.minimum(
                    totals[cells] + arrays.unpack_varints(counts), self.least_count
                )
        yield (
            arrays.mix(first_cell + np.flatnonzero(totals == self.least_count)).view(
                np.int64
            ),
        )

    def propose(
        self, batches: Batches, sieve: Broadcast[BloomFilter]
    ) -> Iterator[Sequence]:
        """Yield a partition's candidates, deduplicated by hash and packed into one row per target partition."""
        buffered_hashes, buffer = np.zeros(0, np.uint64), []
        for text in _TokenisedBatch.each_of(batches):
            seen_hashes = np.sort(buffered_hashes)
            for width, (positions, hashes) in enumerate(
                self._candidates_in(text, sieve.value)
            ):
                is_new = np.searchsorted(seen_hashes, hashes) == np.searchsorted(
                    seen_hashes, hashes, side="right"
                )
                buffered_hashes = np.concatenate([buffered_hashes, hashes[is_new]])
                buffer.append(text.entries(positions[is_new], width))
            if sum(entries.nbytes for entries in buffer) > HELD_BYTES:
                yield self._by_owner(buffered_hashes, buffer)
                buffered_hashes, buffer = buffered_hashes[:0], []
        if buffer:
            yield self._by_owner(buffered_hashes, buffer)

    def _candidates_in(
        self, text: _TokenisedBatch, sieve: BloomFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length from 0, yield one position and the hash of each distinct candidate, sorted by hash."""
        word_hashes = text.words.hashes()
        hashes = text.language_hashes()
        positions = np.arange(len(text.words))
        yield _deduplicate_by_hash(positions, hashes)
        for width in range(1, self.most_words + 1):
            hashes = arrays.combine_hashes(hashes, word_hashes[positions + width - 1])
            is_candidate = sieve.admits(arrays.mix(self._cells_of(hashes)))
            positions = positions[is_candidate]
            hashes = hashes[is_candidate]
            yield _deduplicate_by_hash(positions, hashes)
            can_extend = (np.diff(positions, append=-1) == 1) & (
                text.room[positions] > width
            )
            positions = positions[can_extend]
            hashes = hashes[can_extend]

    def _by_owner(
        self, hashes: np.ndarray, entries: Sequence[pa.StructArray]
    ) -> Sequence:
        partition_ids = hashes % self.owners
        order = np.argsort(partition_ids)
        row_offsets = arrays.run_offsets(partition_ids[order])
        return partition_ids[order[row_offsets[:-1]]], pa.LargeListArray.from_arrays(
            row_offsets, pa.concat_arrays(entries).take(order)
        )

    def _cells_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % (self.owners * self.span)).view(np.int64)


@dataclass(frozen=True)
class _PhraseTrie:
    """A trie of the candidates in ``ids``. Each key is an index into ``languages``, then indices into ``words``."""

    ids: np.ndarray
    languages: pa.Array
    words: pa.Array
    trie: DoubleArray

    @classmethod
    def of(cls, candidates: pa.Table) -> _PhraseTrie:
        phrases = Words.of(candidates["phrase"])
        encoded_langs = candidates["lang"].combine_chunks().dictionary_encode()
        word_ids, vocabulary = phrases.numbered()
        symbols = np.insert(
            word_ids, phrases.offsets[:-1], encoded_langs.indices.to_numpy()
        )
        offsets = phrases.offsets + np.arange(len(phrases.offsets))
        trie = DoubleArray.of(
            symbols, offsets, max(len(vocabulary), len(encoded_langs.dictionary)) + 1
        )
        return cls(
            candidates["id"].to_numpy(), encoded_langs.dictionary, vocabulary, trie
        )

    def count(self, batches: Batches) -> Iterator[Sequence]:
        """Yield one partition's counts for all candidates, in blocks keyed by their ``first`` candidate's index."""
        visits = np.zeros(len(self.trie), np.int64)
        for text in _TokenisedBatch.each_of(batches):
            word_ids, vocabulary = text.words.numbered()
            word_symbols = _symbols(vocabulary, self.words)[word_ids]
            lang_symbols = _symbols(text.languages, self.languages)
            states = self.trie.advance(np.full(len(lang_symbols), ROOT), lang_symbols)[
                text.language_of
            ]
            positions = np.arange(len(states))
            visited_states = []
            while len(positions):
                step = len(visited_states)
                visited_states.append(states)
                can_extend = (states != DEAD) & (text.room[positions] > step)
                positions = positions[can_extend]
                states = self.trie.advance(
                    states[can_extend], word_symbols[positions + step]
                )
            visits += np.bincount(np.concatenate(visited_states), minlength=len(visits))
        if visits.any():
            block_starts = np.arange(0, len(self.ids), COUNTS_PER_ROW)
            yield block_starts, arrays.pack_varints(
                visits[self.trie.accepting], np.append(block_starts, len(self.ids))
            )

    def add(self, batches: Batches) -> Iterator[Sequence]:
        """Sum the partial counts from all partitions and return each candidate's ``id`` and total count."""
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, start in enumerate(batch["first"].to_pylist()):
                totals[start] = totals.get(start, 0) + arrays.unpack_varints(
                    batch["counts"].slice(row, 1)
                )
        return (
            (self.ids[start : start + len(counts)], counts)
            for start, counts in totals.items()
        )


def _deduplicate_by_hash(
    places: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[encoded.indices.to_numpy()] = places
    order = np.argsort(unique_hashes)
    return positions[order], unique_hashes[order]


def _symbols(values: pa.Array, alphabet: pa.Array) -> np.ndarray:
    """Return each value's index in ``alphabet``. Unknown values map to ``len(alphabet)``."""
    return pc.index_in(values, alphabet).fill_null(len(alphabet)).to_numpy()
