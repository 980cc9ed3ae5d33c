"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform floor and the maximum-likelihood estimates of each order.
The weights are bucketed by the frequency of the longest known context. Expectation-maximisation (EM) fits them
on the tuning documents, whose counts are excluded during fitting and included in the final scores.

Counts are exact and are never collected to the driver. The corpus is split into blocks of a few megabytes. Each
block shuffles its distinct n-grams and local counts to the partitions that own their hash ranges, and receives
the global counts in the same order. A frequent n-gram therefore costs one entry per block, not one per
occurrence. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import Batches, split_by_size, map_batches
from shelfcast.llm.frames import store, sanitize_text
from shelfcast.llm.words import Words
from shelfcast.operators.sizes import get_shuffle_partitions

MAX_ORDER = 3
BASE_SMOOTHING = 0.1
TOKENS_PER_HASH_RANGE = 1_000_000

# Tuning tokens are aggregated by their estimates, quantised to this many levels per power of two. This caps a
# bucket at 256 ** order distinct keys, regardless of corpus size. The last level represents zero.
LEVELS_PER_OCTAVE = 2
ZERO_LEVEL = 255
# EM stops when an iteration improves the mean log-likelihood by less than this.
CONVERGENCE_TOLERANCE = 1e-7

# This byte never occurs in valid UTF-8, so the end-of-text token cannot collide with a word.
_END_OF_TEXT = b"\xff"
_START_OF_TEXT = np.uint64(1)
_BUCKETS_PER_ORDER = 64


class DocumentRole(IntEnum):
    """How a document is used to fit the model. Documents are scored regardless of role."""

    TRAIN = 0
    TUNE = 1
    SCORE_ONLY = 2


@dataclass(frozen=True)
class CorpusTotals:
    """Corpus size statistics. ``types`` is the number of distinct tokens."""

    documents: int
    tokens: int
    types: int


@dataclass(frozen=True)
class CountedCorpus:
    """Tokenised ``blocks``, and the corpus-wide ``counts`` of each block's n-grams."""

    blocks: DataFrame
    counts: DataFrame
    order: int
    totals: CorpusTotals
    tuning_totals: CorpusTotals

    def map_blocks(
        self, schema: str, func: Callable[[_TokenBlock, pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``func`` to each block and its counts."""
        cogrouped = self.blocks.groupBy("block").cogroup(
            self.counts.drop("types").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, counts: func(_TokenBlock.of(block), counts.sort_by("owner")),
            schema,
        )


def score_documents(docs: DataFrame, role: Column, order: int = MAX_ORDER) -> DataFrame:
    """Fit the model on documents whose ``role`` is TRAIN or TUNE, then score every document.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The output columns are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under add-0.1 unigrams), ``score`` (the same under the mixture) and ``perplexity``.

    A null or empty text has only the end-of-text token, and long texts are not truncated. A null role is treated
    as SCORE_ONLY. Duplicate rows and rows with null ids are counted and returned. Without training text all
    scores are 0, and without tuning text the weights are uniform. Empty input returns no rows. Other columns
    are ignored.
    """
    corpus = count_ngrams(docs, role, order)
    scores_df = corpus.map_blocks(
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
        partial(
            _score_block, totals=corpus.totals, weights=fit_mixture_weights(corpus)
        ),
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def count_ngrams(
    docs: DataFrame, role: Column, order: int = MAX_ORDER
) -> CountedCorpus:
    """Count the n-grams of the training and tuning documents, one order at a time to limit disk usage."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    role = F.coalesce(role.cast("int"), F.lit(DocumentRole.SCORE_ONLY.value))
    blocks_df = store(
        map_batches(
            docs.select(
                F.col("doc_id").cast("long"),
                role.alias("role"),
                sanitize_text().alias("text"),
            ),
            "block long, documents array<struct<doc_id:long,role:int,n_tokens:long>>, vocabulary binary, tokens binary",
            _tokenise,
        )
    )
    role_stats = (
        blocks_df.select(F.inline("documents"))
        .groupBy("role")
        .agg(F.count("*"), F.sum("n_tokens"))
        .collect()
    )
    n_partitions = max(
        get_shuffle_partitions(docs),
        math.ceil(sum(tokens for _, _, tokens in role_stats) / TOKENS_PER_HASH_RANGE),
    )

    def aggregate_counts(length: int) -> DataFrame:
        base_schema = "block long, length int, owner int, counted binary, tuning binary"
        requests_df = map_batches(
            blocks_df,
            f"{base_schema}, ngrams binary",
            partial(_emit_count_requests, length=length, owners=n_partitions),
        )
        by_owner = requests_df.repartition(n_partitions, "owner").groupBy("owner")
        return store(
            by_owner.applyInArrow(_resolve_global_counts, f"{base_schema}, types long")
        )

    count_dfs = [aggregate_counts(length) for length in range(1, order + 1)]
    vocab_size = count_dfs[0].agg(F.sum("types")).first()[0] or 0

    def get_totals(*roles: DocumentRole) -> CorpusTotals:
        selected = [row for row in role_stats if row.role in roles]
        return CorpusTotals(
            sum(row[1] for row in selected), sum(row[2] for row in selected), vocab_size
        )

    counts_df = reduce(DataFrame.unionByName, count_dfs)
    return CountedCorpus(
        blocks_df,
        counts_df,
        order,
        get_totals(DocumentRole.TRAIN, DocumentRole.TUNE),
        get_totals(DocumentRole.TRAIN),
    )


def fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the mixture weights, returning a row per bucket with columns for the uniform floor and each order."""
    order = corpus.order
    count_tokens = partial(
        _count_tuning_tokens, totals=corpus.tuning_totals, order=order
    )
    block_counts_df = corpus.map_blocks(
        "bucket long, levels long, tokens long", count_tokens
    )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        bucket = histogram["bucket"][0].as_py()
        levels = (
            histogram["levels"].to_numpy()[:, None]
            >> 8 * np.arange(bucket // _BUCKETS_PER_ORDER)
            & 0xFF
        )
        estimates = np.where(
            levels == ZERO_LEVEL, 0.0, 2.0 ** (-levels / LEVELS_PER_OCTAVE)
        )
        bucket_weights = maximise_likelihood(
            np.insert(estimates, 0, uniform_prob, axis=1),
            histogram["tokens"].to_numpy(),
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    uniform_prob = 1 / (corpus.totals.types + 1)
    histogram_df = store(
        block_counts_df.groupBy("bucket", "levels").agg(F.sum("tokens").alias("tokens"))
    )
    order_mask = (
        np.arange(order + 1)
        <= (np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER)[:, None]
    )
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    for bucket, fitted in (
        histogram_df.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    ):
        weights[bucket, : len(fitted)] = fitted
    return weights


def maximise_likelihood(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column of ``estimates`` with EM, weighting rows by ``token_counts``.

    Each column gets a pseudocount of one, so no weight reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    prev_log_likelihood = -np.inf
    while True:
        mixture_probs = estimates @ weights
        log_likelihood = (
            token_counts @ np.log(mixture_probs) + np.log(weights).sum()
        ) / token_counts.sum()
        if log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE:
            return weights
        expected_counts = weights * ((token_counts / mixture_probs) @ estimates) + 1
        weights = expected_counts / expected_counts.sum()
        prev_log_likelihood = log_likelihood


@dataclass(frozen=True)
class _TokenBlock:
    """A block of complete documents, with tokens encoded as indices into a ``vocabulary`` of hashes."""

    doc_ids: pa.Array
    roles: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> _TokenBlock:
        doc_ids, roles, lengths = row["documents"][0].values.flatten()
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        offsets = arrays.lengths_to_offsets(lengths.to_numpy())
        return cls(
            doc_ids,
            roles.to_numpy(),
            offsets,
            vocabulary,
            arrays.unpack_varints(row["tokens"]),
        )

    def token_roles(self) -> np.ndarray:
        return np.repeat(self.roles, np.diff(self.offsets))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, and the index of the n-gram ending at each token."""
        if length == 1:
            distinct, inverse = np.unique(self.vocabulary, return_inverse=True)
            return distinct, inverse[self.tokens]
        word_hashes = hashes = self.vocabulary[self.tokens]
        for _ in range(length - 1):
            hashes = arrays.combine_hashes(
                self.previous(hashes, _START_OF_TEXT), word_hashes
            )
        return np.unique(hashes, return_inverse=True)

    def look_up(
        self, counts: pa.Table, order: int, without_tuning: bool = False
    ) -> list[np.ndarray]:
        """Return, for each n-gram length, the corpus-wide count of the n-gram ending at each token."""
        ngram_counts = []
        for length in range(1, order + 1):
            responses = counts.filter(pc.equal(counts["length"], length))
            totals = arrays.unpack_varints(responses["counted"])
            if without_tuning:
                totals -= arrays.unpack_varints(responses["tuning"])
            ngram_counts.append(totals[self.ngrams(length)[1]])
        return ngram_counts

    def estimates(
        self, counts: Sequence[np.ndarray], totals: CorpusTotals
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its maximum-likelihood estimate at each order.

        Every token except end-of-text has a successor, so a context's count equals that of the matching n-gram.
        """
        context_counts = [np.full(len(self.tokens), totals.tokens)]
        context_counts += [
            self.previous(count, totals.documents) for count in counts[:-1]
        ]
        buckets = np.zeros(len(self.tokens), np.int64)
        for length, n_context in enumerate(context_counts, start=1):
            buckets = np.where(
                n_context > 0,
                length * _BUCKETS_PER_ORDER + np.frexp(n_context)[1] * (length > 1),
                buckets,
            )
        return buckets, [
            count / np.maximum(n_context, 1)
            for count, n_context in zip(counts, context_counts, strict=True)
        ]


def _tokenise(batches: Batches) -> Iterator[Sequence]:
    suffix_and_sep = [
        pa.scalar(part, pa.large_binary()) for part in (_END_OF_TEXT, b" ")
    ]
    for batch_index, batch in enumerate(split_by_size(batches, "text")):
        words = Words.of(
            pc.binary_join_element_wise(
                arrays.as_bytes(batch["text"]), *suffix_and_sep
            ),
            lower=True,
        )
        word_ids, vocabulary = words.numbered()
        # Give frequent words small ids, which encode as shorter varints.
        by_frequency = np.argsort(-np.bincount(word_ids))
        doc_fields = [batch["doc_id"], batch["role"], words.counts()]
        documents = pa.StructArray.from_arrays(
            doc_fields, ["doc_id", "role", "n_tokens"]
        )
        yield (
            [TaskContext.get().partitionId() << 32 | batch_index],
            pa.ListArray.from_arrays([0, len(documents)], documents),
            [
                arrays.hash_bytes(*arrays.unpack_bytes(vocabulary))[
                    by_frequency
                ].tobytes()
            ],
            arrays.pack_varints(
                np.argsort(by_frequency)[word_ids], np.array([0, len(words)])
            ),
        )


def _emit_count_requests(
    batches: Batches, length: int, owners: int
) -> Iterator[Sequence]:
    """Yield one row per block and owner partition, with the n-grams in that hash range and their local counts."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        block = _TokenBlock.of(row)
        ngrams, ngram_ids = block.ngrams(length)
        roles = block.token_roles()
        owner_ids = (ngrams >> 32) * np.uint64(owners) >> 32
        offsets = arrays.run_offsets(owner_ids)
        local_counts, tuning_counts = (
            arrays.pack_varints(
                np.bincount(ngram_ids[mask], minlength=len(ngrams)), offsets
            )
            for mask in (roles != DocumentRole.SCORE_ONLY, roles == DocumentRole.TUNE)
        )
        n_rows = len(offsets) - 1
        key_columns = (
            np.full(n_rows, row["block"][0].as_py()),
            np.full(n_rows, length),
            owner_ids[offsets[:-1]],
        )
        yield *key_columns, local_counts, tuning_counts, arrays.pack_bytes(
            ngrams, offsets
        )


def _resolve_global_counts(asked: pa.Table) -> pa.Table:
    """Replace each block's local counts with global sums. The first row's ``types`` is the distinct n-gram count."""
    data, offsets = arrays.unpack_bytes(asked["ngrams"])
    _, ngram_ids = np.unique(np.frombuffer(data, np.uint64), return_inverse=True)
    global_counts = {
        name: np.bincount(ngram_ids, arrays.unpack_varints(asked[name])).astype(
            np.int64
        )
        for name in ("counted", "tuning")
    }
    responses = asked.select(["block", "length", "owner"])
    for name, totals in global_counts.items():
        responses = responses.append_column(
            name, arrays.pack_varints(totals[ngram_ids], offsets // 8).cast(pa.binary())
        )
    distinct_counts = np.zeros(asked.num_rows, np.int64)
    distinct_counts[0] = np.count_nonzero(global_counts["counted"])
    return responses.append_column("types", pa.array(distinct_counts))


def _count_tuning_tokens(
    block: _TokenBlock, counts: pa.Table, totals: CorpusTotals, order: int
) -> pa.Table:
    """Count a block's tuning tokens by bucket and quantised estimates, using only training counts for the estimates."""
    buckets, estimates = block.estimates(
        block.look_up(counts, order, without_tuning=True), totals
    )
    is_tuning = block.token_roles() == DocumentRole.TUNE
    keys = buckets[is_tuning] << 32
    for i, estimate in enumerate(estimates):
        with np.errstate(divide="ignore"):
            levels = np.minimum(
                np.rint(-LEVELS_PER_OCTAVE * np.log2(estimate[is_tuning])), ZERO_LEVEL
            )
        keys |= levels.astype(np.int64) << 8 * i
    keys, token_counts = np.unique(keys, return_counts=True)
    return pa.table(
        {"bucket": keys >> 32, "levels": keys & 0xFFFFFFFF, "tokens": token_counts}
    )


def _score_block(
    block: _TokenBlock, counts: pa.Table, totals: CorpusTotals, weights: np.ndarray
) -> pa.Table:
    ngram_counts = block.look_up(counts, weights.shape[1] - 1)
    buckets, estimates = block.estimates(ngram_counts, totals)
    mixture_probs = sum(
        weights[buckets, i] * prob
        for i, prob in enumerate([1 / (totals.types + 1), *estimates])
    )
    base_probs = (ngram_counts[0] + BASE_SMOOTHING) / (
        totals.tokens + BASE_SMOOTHING * (totals.types + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.roles == DocumentRole.SCORE_ONLY,
            "n_tokens": np.diff(block.offsets),
            "n_known": arrays.row_sums(ngram_counts[0] > 0, block.offsets),
            "train_tokens": np.full(len(block.roles), totals.tokens),
            "base_score": arrays.row_sums(np.log10(base_probs), block.offsets),
            "score": arrays.row_sums(np.log10(mixture_probs), block.offsets),
        }
    )
