"""Exact substring deduplication of a corpus using super-k-mer partitioning.

A window is ``width`` consecutive words. Its minimiser is its three-word n-gram with the lowest hash, so
identical windows share a minimiser and are shuffled to the same bucket. Adjacent windows usually share a
minimiser too, and are shuffled together as one compressed string, called a run. Each word is therefore shuffled
about three times instead of ``width`` times. Each bucket sorts its windows and emits the duplicates.

Two rules limit bucket skew. A task emits the same string at most twice, since a third copy is a known duplicate.
Runs with a frequent minimiser are split into individual windows, each bucketed by its own hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, rebatch_by_key, split_by_size, map_batches
from shelfcast.llm.frames import row_key, store, sanitize_text, join_by_row_key
from shelfcast.llm.words import Words
from shelfcast.operators.sizes import broadcast_if_small, get_shuffle_partitions

MINIMISER_WORDS = 3
RUNS_PER_PARTITION = 500_000
# A minimiser is frequent if it accounts for more than 1 / BUCKETS_PER_PARTITION of a partition's runs.
BUCKETS_PER_PARTITION = 32
MIN_FREQUENT_RUNS = 64
SAMPLE_RUNS = 4_000_000
CACHE_BYTES = 32 << 20

# Runs are compressed with a zstd dictionary trained on this many snippets. Compression is lossless, so the
# sample affects only the shuffle size, never the result.
DICTIONARY_SNIPPETS = 2_000
SNIPPET_CHARS = 500
DICTIONARY_BYTES = 64 << 10


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove duplicated passages from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and the ``removed`` word index ranges per row.
    A word is removed if it lies in a window that also occurs elsewhere, in the same document or another.
    All occurrences are removed, and duplicates are detected on the original input. The remaining words are
    joined with single spaces.

    Null and empty texts have no words, texts under ``width`` words lose none, and long texts are not truncated.
    Duplicate rows count as copies of each other. Rows with a null or shared id are evaluated on their own text.
    Empty input returns no rows, and other columns are ignored.
    """
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    spans = F.collect_set(F.array("first", "end")).alias("spans")
    repeats = store(find_repeats(docs, width).groupBy("row_key").agg(spans))
    (span_count,) = repeats.agg(F.sum(F.size("spans"))).first()
    return map_batches(
        join_by_row_key(docs, broadcast_if_small(repeats, span_count or 0)),
        "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first:int,end:int>>",
        _remove_spans,
    )


def find_repeats(docs: DataFrame, width: int) -> DataFrame:
    """Return the word ranges ``[first, end)`` covered by duplicate windows in each document, keyed by ``row_key``."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    num_partitions, frequent_minimisers = _estimate_partitioning(texts, width)
    dictionary = _train_zstd_dictionary(texts)
    runs = map_batches(
        texts,
        "bucket long, row_key binary, first int, end int, packed binary",
        lambda batches: _RunPartitioner(width, frequent_minimisers, dictionary).send(
            batches
        ),
    )
    return map_batches(
        runs.repartition(num_partitions, "bucket").sortWithinPartitions("bucket"),
        "row_key binary, first int, end int",
        lambda batches: _count_windows(batches, width, dictionary),
    )


@dataclass(frozen=True)
class _MinimiserRuns:
    """Runs of consecutive windows sharing a minimiser, with their hash, text index and word range in the batch."""

    minimisers: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray, width: int) -> _MinimiserRuns:
        ngram_size = min(MINIMISER_WORDS, width)
        ngram_hashes = arrays.rolling_hashes(hashes, ngram_size)
        # Pack the position into the low 32 bits so the minimum also gives its position and ties go to the leftmost.
        minima = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        span, target_span = 1, width - ngram_size + 1
        while span < target_span:
            step = min(span, target_span - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        starts, text_ids = words.windows(width)
        positions = minima[starts].astype(np.uint32)
        bounds = arrays.run_offsets(positions)
        heads, tails = bounds[:-1], bounds[1:] - 1
        return cls(
            ngram_hashes[positions[heads]].view(np.int64),
            text_ids[heads],
            starts[heads],
            starts[tails] + width,
        )


def _estimate_partitioning(texts: DataFrame, width: int) -> tuple[int, frozenset[int]]:
    """Return the partition count and the frequent minimisers (at most ``BUCKETS_PER_PARTITION`` per partition)."""

    def aggregate_counts(buffer: list[np.ndarray]) -> Sequence:
        """Count runs per minimiser, grouping those seen only once in this large buffer under a null key."""
        minimisers, run_counts = np.unique(np.concatenate(buffer), return_counts=True)
        repeated = run_counts > 1
        return [*minimisers[repeated].tolist(), None], np.append(
            run_counts[repeated], np.count_nonzero(~repeated)
        )

    def count_minimisers(batches: Batches) -> Iterator[Sequence]:
        buffer = []
        for batch in split_by_size(batches, "text"):
            words = Words.of(batch["text"])
            buffer.append(_MinimiserRuns.of(words, words.hashes(), width).minimisers)
            if sum(map(len, buffer)) >= SAMPLE_RUNS:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    partial_counts = map_batches(
        texts.select("text"), "minimiser long, runs long", count_minimisers
    )
    counts = store(partial_counts.groupBy("minimiser").agg(F.sum("runs").alias("runs")))
    total_runs = counts.agg(F.sum("runs")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(texts), math.ceil(total_runs / RUNS_PER_PARTITION)
    )
    threshold = max(
        MIN_FREQUENT_RUNS, total_runs / (num_partitions * BUCKETS_PER_PARTITION)
    )
    frequent_df = counts.filter(
        (F.col("runs") > threshold) & F.col("minimiser").isNotNull()
    )
    return num_partitions, frozenset(row.minimiser for row in frequent_df.collect())


def _train_zstd_dictionary(texts: DataFrame) -> bytes:
    prefixes = texts.select(F.left("text", F.lit(SNIPPET_CHARS))).take(
        DICTIONARY_SNIPPETS
    )
    snippets = [prefix.encode() for (prefix,) in prefixes]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, snippets, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""  # Too little text to train on; compression still works without a dictionary.


class _RunPartitioner:
    """Splits a partition's texts into runs and assigns their buckets. Known duplicates get a null payload."""

    def __init__(
        self, width: int, frequent_minimisers: frozenset[int], dictionary: bytes
    ):
        self._width = width
        self._frequent = frequent_minimisers
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        self._sent: dict[bytes, int] = {}

    def send(self, batches: Batches) -> Iterator[Sequence]:
        for batch in split_by_size(batches, "text"):
            words = Words.of(batch["text"])
            if rows := list(_merge_known_repeats(self._address(words))):
                *int_columns, payloads = zip(*rows, strict=True)
                buckets, text_ids, starts, ends = map(np.array, int_columns)
                keys = batch["row_key"].take(text_ids)
                payloads = pa.array(payloads, pa.binary())
                starts = starts - words.offsets[text_ids]
                ends = ends - words.offsets[text_ids]
                # Known duplicates need no comparison, so spread them evenly across partitions.
                salts = arrays.hash_bytes(*arrays.unpack_bytes(keys)) ^ arrays.mix(
                    text_ids << 32 | starts
                )
                buckets = np.where(
                    payloads.is_valid().to_numpy(zero_copy_only=False),
                    buckets,
                    salts.view(np.int64),
                )
                yield buckets, keys, starts, ends, payloads
            self._forget()

    def _address(self, words: Words) -> Iterator[tuple]:
        """Yield ``(bucket, text index, start, end, compressed words)`` for each run or window, in word order."""
        width = self._width
        hashes = words.hashes()
        data = words.data.tobytes()
        runs = _MinimiserRuns.of(words, hashes, width)
        is_frequent = [
            minimiser in self._frequent for minimiser in runs.minimisers.tolist()
        ]
        window_buckets = (
            arrays.rolling_hashes(hashes, width).view(np.int64)
            if any(is_frequent)
            else None
        )
        byte_starts = words.starts[runs.firsts]
        byte_ends = words.starts[runs.ends]
        columns = (
            runs.minimisers,
            runs.texts,
            runs.firsts,
            runs.ends,
            byte_starts,
            byte_ends,
        )
        for is_hot, bucket, text_id, start, end, lo, hi in zip(
            is_frequent, *(c.tolist() for c in columns), strict=True
        ):
            if not self._is_news(run := data[lo:hi]):
                yield bucket, text_id, start, end, None
            elif not is_hot:
                yield bucket, text_id, start, end, self._compress(run)
            else:
                for pos in range(start, end - width + 1):
                    window = data[words.starts[pos] : words.starts[pos + width]]
                    payload = (
                        self._compress(window) if self._is_news(b" " + window) else None
                    )
                    yield window_buckets[pos], text_id, pos, pos + width, payload

    def _is_news(self, key: bytes) -> bool:
        """Count ``key`` and return whether it has occurred at most twice. Single-window keys start with a space."""
        self._sent[key] = count = self._sent.get(key, 0) + 1
        return count <= 2

    def _forget(self) -> None:
        """Evict the least frequent keys to bound memory. Eviction only causes them to be shuffled again."""
        min_count = 2
        while sum(map(len, self._sent)) > CACHE_BYTES:
            self._sent = {
                key: count for key, count in self._sent.items() if count >= min_count
            }
            min_count *= 2


def _merge_known_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge overlapping ranges of known duplicates, so each additional copy of a text shuffles only one row."""
    repeats: list[list] = []
    for row in rows:
        bucket, text_id, start, end, payload = row
        if payload is not None:
            yield row
        elif repeats and start < repeats[-1][-1]:
            repeats[-1][-1] = end
        else:
            repeats.append([bucket, text_id, start, end])
    yield from ((*repeat, None) for repeat in repeats)


def _count_windows(
    batches: Batches, width: int, dictionary: bytes
) -> Iterator[Sequence]:
    decompress = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["packed"].is_null()).select(
            ["row_key", "first", "end"]
        ).columns
        runs = batch.filter(batch["packed"].is_valid())
        # Each window of a run has the minimiser at a different offset, so a single-run bucket has no duplicates.
        bucket_sizes = np.diff(arrays.run_offsets(runs["bucket"].to_numpy()))
        runs = runs.filter(np.repeat(bucket_sizes > 1, bucket_sizes))
        words = Words.of(
            pa.array(map(decompress, runs["packed"].to_pylist()), pa.large_binary())
        )
        starts, run_ids = words.repeated_windows(width, within_text=False)
        span_bounds = arrays.run_offsets(starts - np.arange(len(starts)) + run_ids)
        heads = span_bounds[:-1]
        tails = span_bounds[1:] - 1
        shifts = (runs["first"].to_numpy() - words.offsets[:-1])[run_ids[heads]]
        yield runs["row_key"].take(run_ids[heads]), starts[heads] + shifts, starts[
            tails
        ] + shifts + width


def _remove_spans(batches: Batches) -> Iterator[Sequence]:
    for batch in split_by_size(batches, "text"):
        words = Words.of(batch["text"])
        shifts = np.repeat(
            words.offsets[:-1],
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        starts, ends = batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2).T
        removed = arrays.covered(len(words), starts + shifts, ends + shifts)
        word_bytes = np.diff(words.starts)
        kept_bytes = arrays.pack_bytes(
            words.data[np.repeat(~removed, word_bytes)],
            arrays.lengths_to_offsets(word_bytes * ~removed)[words.offsets],
        )
        kept_text = pc.ascii_rtrim(kept_bytes.cast(pa.large_string()), " ")
        n_removed = arrays.row_sums(removed, words.offsets)
        yield batch["doc_id"], words.counts(), n_removed, kept_text, _mask_to_ranges(
            removed, words
        )


def _mask_to_ranges(removed: np.ndarray, words: Words) -> pa.Array:
    """Return the maximal contiguous ranges of removed words in each text."""
    text_ids = arrays.owners(words.offsets)
    bounds = arrays.run_offsets(2 * text_ids + removed)
    is_removed_range = removed[bounds[:-1]]
    starts = bounds[:-1][is_removed_range]
    ends = bounds[1:][is_removed_range]
    shifts = words.offsets[text_ids[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - shifts, ends - shifts], ["first", "end"]
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, words.offsets), ranges)
