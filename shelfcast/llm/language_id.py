"""Mixed-language identification, following Lui, Lau and Baldwin (2014).

Each word is modelled as drawn from one language, with a likelihood based on its byte trigrams. Expectation-maximisation
(EM) estimates the share of every language in a text. Languages are then selected greedily in descending order of
share, for as long as refitting with one more improves the log likelihood by more than a penalty.

Small models are broadcast. Larger models stay in a table and are joined to the trigrams in each block of texts.
Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.batches import (
    Batches,
    add_columns,
    add_columns_by_join,
    split_by_size,
    map_batches,
)
from shelfcast.llm.frames import store, sanitize_text
from shelfcast.llm.words import Words
from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.sources.inputs import create_local_df

UNDETERMINED_LANG = "und"
NGRAM_BYTES = 3
# Smoothing weight for interpolating a language's trigram frequencies with the mean across all languages.
BACKGROUND_WEIGHT = 0.05
# Floor on a word's likelihood relative to its most likely language, since any text may quote a foreign word.
QUOTE_PROBABILITY = 1e-3
# Words are weighted by trigram count so that scripts without spaces count in full. This many trigrams have weight 1.
NGRAMS_PER_WORD = 6
EM_ITERATIONS = 12

# Maximum number of (language, trigram) pairs to broadcast. Each takes 8 bytes in every Python worker.
MAX_MODEL_ENTRIES = 16_000_000
# Batch size limit, measured as bytes of text times the number of languages.
BATCH_CELLS = 8 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, confidence double, mixture array<struct<lang:string,share:double>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """In-memory model: each language's sorted ``grams`` and their log-likelihood ``gains`` over an unseen trigram."""

    languages: tuple[str, ...]
    grams: tuple[np.ndarray, ...]
    gains: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, languages: tuple[str, ...], entries: pa.Table) -> LanguageProfiles:
        """Build profiles from some or all rows of a ``LanguageProfileTable``."""
        grams = np.repeat(
            entries["key"].to_numpy(),
            pc.list_value_length(entries["places"]).to_numpy(),
        )
        lang_ids, gains = (
            pc.list_flatten(entries[name]).to_numpy() for name in ("places", "gains")
        )
        order = np.lexsort([grams, lang_ids])
        rows = [
            order[start:end]
            for start, end in pairwise(
                np.searchsorted(lang_ids[order], range(len(languages) + 1))
            )
        ]
        return cls(
            languages,
            tuple(grams[indices] for indices in rows),
            tuple(gains[indices] for indices in rows),
        )

    def likelihoods(self, trigrams: _Trigrams) -> np.ndarray:
        """Return a language-by-word likelihood matrix, scaled relative to each word's most likely language."""
        log_scores = np.zeros((len(self.languages), len(trigrams.offsets) - 1))
        for lang_id, (grams, gains) in enumerate(
            zip(self.grams, self.gains, strict=True)
        ):
            if not len(grams):
                continue
            indices = np.searchsorted(grams, trigrams.distinct).clip(max=len(grams) - 1)
            matched_gains = np.where(
                grams[indices] == trigrams.distinct, gains[indices], 0
            ).astype(np.float64)
            log_scores[lang_id] = arrays.row_sums(
                matched_gains[trigrams.numbers], trigrams.offsets
            )
        # Each byte appears in three overlapping trigrams, so scale down to avoid triple-counting it.
        return np.maximum(
            np.exp((log_scores - log_scores.max(axis=0)) / NGRAM_BYTES),
            QUOTE_PROBABILITY,
        )


@dataclass(frozen=True)
class LanguageProfileTable:
    """Table-backed model: ``entries`` maps a trigram (``key``) to language indices (``places``) and ``gains``."""

    languages: tuple[str, ...]
    entries: DataFrame


def fit_language_profiles(
    docs: DataFrame, min_count: int = 1
) -> LanguageProfiles | LanguageProfileTable:
    """Fit profiles by counting the trigrams of each full ``text`` by ``lang``, dropping those below ``min_count``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. A language has at most
    2^24 trigrams, and typically on the order of ten thousand. A model too large to broadcast stays in a scratch table.
    """
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    grouped = map_batches(
        labelled_df, "lang string, gram int, count long", _count_trigrams
    ).groupBy("lang", "gram")
    counts_df = store(
        grouped.agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)
    )
    totals = sorted(
        counts_df.groupBy("lang").agg(F.sum("count"), F.count("*")).collect()
    )
    languages = tuple(language for language, _, _ in totals)
    lang_rows = [
        (language, lang_id, total)
        for lang_id, (language, total, _) in enumerate(totals)
    ]
    lang_df = broadcast_if_small(
        create_local_df(docs.sparkSession, lang_rows, "lang string, place int, n long"),
        len(totals),
    )

    frequency = F.col("count") / F.col("n")
    lang_freqs = F.collect_list(F.struct("place", frequency.alias("frequency"))).alias(
        "known"
    )
    gram_df = (
        counts_df.join(lang_df, "lang")
        .groupBy("gram")
        .agg(lang_freqs, F.sum(frequency / len(totals)).alias("pooled"))
    )
    gains = F.transform(
        "known.frequency",
        lambda freq: F.log1p((1 / BACKGROUND_WEIGHT - 1) * freq / F.col("pooled")),
    )
    entries_df = gram_df.select("gram", "known.place", gains.cast("array<float>")).toDF(
        "key", "places", "gains"
    )
    if sum(size for _, _, size in totals) > MAX_MODEL_ENTRIES:
        return LanguageProfileTable(languages, store(entries_df))
    return LanguageProfiles.of(languages, entries_df.toArrow())


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles | LanguageProfileTable,
    penalty: float = 8.0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's language ``mixture``, its main language as ``lang_pred``, and that language's share as ``score``.

    A share measures how much of a text is in a language, not certainty: a single word in an unknown script is assigned
    entirely to one language. ``confidence`` is the posterior probability that the words assigned to ``lang_pred`` are
    in that language, under a uniform prior over the trained languages. With no evidence it is 1 / number of languages.

    Each additional language must improve the log likelihood by more than ``penalty`` plus half the log of the word
    count. Ties are broken by language name. A text that is null or has no letters gets ``und``, a score and confidence
    of 0 and an empty mixture, as does every text if the model has no languages. Long texts are not truncated.

    Predictions depend only on the text, so null ids and duplicate rows pass through. Empty input returns no rows. The
    columns in ``keep`` (all by default) are retained unless an output column has the same name.
    """
    if isinstance(profiles, LanguageProfiles):
        profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
        return add_columns(
            docs,
            _PREDICTION_SCHEMA,
            lambda texts: _identify_batch(texts, profiles_bc.value, penalty),
            keep,
        )
    languages = profiles.languages

    def extract_trigrams(texts: pa.Array) -> np.ndarray:
        return _Trigrams.of(Words.of(texts).numbered()[1]).distinct

    def identify(texts: pa.Array, entries: pa.Table) -> Sequence:
        return _identify_batch(texts, LanguageProfiles.of(languages, entries), penalty)

    block_bytes = BATCH_CELLS // (len(languages) + 1)
    return add_columns_by_join(
        docs,
        _PREDICTION_SCHEMA,
        profiles.entries,
        extract_trigrams,
        identify,
        block_bytes,
        keep,
    )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> Sequence:
    labels = pa.array([*profiles.languages, UNDETERMINED_LANG])
    chunks = split_by_size(
        [pa.record_batch({"text": texts})], "text", BATCH_CELLS // len(labels)
    )
    results = [
        infer_language_shares(chunk["text"], profiles, penalty) for chunk in chunks
    ]
    shares, confidence = map(np.concatenate, zip(*results, strict=True))
    ranked = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, ranked, axis=1)
    sizes = (shares > 0).sum(axis=1)
    lang_ids = ranked[shares > 0]
    nonzero_shares = shares[shares > 0]
    offsets = arrays.lengths_to_offsets(sizes)
    top_indices = np.where(sizes > 0, offsets[:-1], -1)
    components = pa.StructArray.from_arrays(
        [labels.take(lang_ids), nonzero_shares], ["lang", "share"]
    )
    mixtures = pa.LargeListArray.from_arrays(offsets, components)
    main_languages = labels.take(np.append(lang_ids, len(labels) - 1)[top_indices])
    return (
        main_languages,
        np.append(nonzero_shares, 0.0)[top_indices],
        confidence,
        mixtures,
    )


def infer_language_shares(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-language matrix of shares, and the confidence in each text's main language.

    Languages not selected for a text have a share of 0. All shares are 0 for a text with no letters.
    """
    shares = np.zeros((len(texts), len(profiles.languages)))
    confidence = np.zeros(len(texts))
    if not profiles.languages:
        return shares, confidence
    words = Words.of(texts)
    word_ids, vocabulary = words.numbered()
    trigrams = _Trigrams.of(vocabulary)
    likelihoods = profiles.likelihoods(trigrams)
    weights = np.diff(trigrams.offsets) / NGRAMS_PER_WORD
    has_letters = weights[word_ids] > 0
    word_ids = word_ids[has_letters]
    counts = arrays.row_sums(has_letters, words.offsets)
    starts = arrays.lengths_to_offsets(counts)[:-1]
    active = np.flatnonzero(counts)

    initial_shares, _ = fit_mixtures(
        likelihoods[:, word_ids], weights[word_ids], counts[active]
    )
    ranked = np.argsort(-initial_shares, axis=0, kind="stable")
    best_scores = np.full(len(active), -np.inf)
    for n_langs in range(1, len(profiles.languages) + 1):
        if not len(active):
            break
        active_word_ids = word_ids[arrays.ranges(starts[active], counts[active])]
        selected_likelihoods = likelihoods[
            np.repeat(ranked[:n_langs], counts[active], axis=1), active_word_ids
        ]
        fitted_shares, log_likelihood = fit_mixtures(
            selected_likelihoods, weights[active_word_ids], counts[active]
        )
        penalised_scores = log_likelihood - (n_langs - 1) * (
            penalty + np.log(counts[active]) / 2
        )
        improved = penalised_scores > best_scores
        active = active[improved]
        ranked = ranked[:, improved]
        best_scores = penalised_scores[improved]
        shares[active, ranked[:n_langs]] = fitted_shares[:, improved]
    nonempty = counts > 0
    confidence[nonempty] = _compute_confidence(
        likelihoods[:, word_ids],
        weights[word_ids],
        counts[nonempty],
        shares[nonempty].T,
    )
    return shares, confidence


def _compute_confidence(
    likelihoods: np.ndarray, weights: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior of each text's main language, weighting words by that language's mixture responsibility.

    Words in the text's other languages therefore do not lower the confidence. Array layouts match ``fit_mixtures``.
    """
    main_ids = shares.argmax(axis=0)
    starts = arrays.lengths_to_offsets(counts)[:-1]
    marginal = sum(
        np.repeat(share, counts) * row
        for share, row in zip(shares, likelihoods, strict=True)
    )
    main_joint = (
        np.repeat(shares.max(axis=0), counts)
        * likelihoods[np.repeat(main_ids, counts), np.arange(len(weights))]
    )
    main_weights = weights * main_joint / marginal
    log_likelihoods = np.array(
        [np.add.reduceat(main_weights * np.log(row), starts) for row in likelihoods]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    return odds[main_ids, np.arange(len(counts))] / odds.sum(axis=0)


def fit_mixtures(
    likelihoods: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts, starting from uniform shares, and return their shares and log likelihoods.

    ``likelihoods`` has a row per language and a column per word. ``counts`` gives the number of consecutive words
    that belong to each text.
    """
    starts = arrays.lengths_to_offsets(counts)[:-1]
    shares = np.full((len(likelihoods), len(counts)), 1 / len(likelihoods))
    joint = np.ascontiguousarray(likelihoods) / len(likelihoods)
    for _ in range(EM_ITERATIONS if len(likelihoods) > 1 else 0):
        joint *= weights / joint.sum(axis=0)
        expected_counts = np.add.reduceat(joint, starts, axis=1)
        shares = expected_counts / expected_counts.sum(axis=0)
        for lang_id, language_shares in enumerate(shares):
            np.multiply(
                np.repeat(language_shares, counts),
                likelihoods[lang_id],
                out=joint[lang_id],
            )
    return shares, np.add.reduceat(weights * np.log(joint.sum(axis=0)), starts)


@dataclass(frozen=True)
class _Trigrams:
    """Dictionary-encoded trigrams: ``numbers`` indexes into ``distinct``, and ``offsets`` groups them by word."""

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _Trigrams:
        """Extract trigrams from space-terminated words.

        Each word is lowercased and prefixed with a space, and each run of non-letters is replaced with a space.
        """
        text = vocabulary.cast(pa.large_string())
        padded = pc.utf8_replace_slice(pc.utf8_lower(text), 0, 0, " ")
        data, offsets = arrays.unpack_bytes(
            pc.replace_substring_regex(padded, r"[^\p{L}\p{M}]+", " ")
        )
        has_letter = pc.match_substring_regex(text, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        counts = np.where(has_letter, np.diff(offsets) - NGRAM_BYTES + 1, 0)
        starts = arrays.ranges(offsets[:-1], counts)
        grams = sum(
            data[starts + i].astype(np.int32) << 8 * i for i in range(NGRAM_BYTES)
        )
        encoded = pa.array(grams).dictionary_encode()
        return cls(
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
            arrays.lengths_to_offsets(counts),
        )


def _count_trigrams(batches: Batches) -> Iterator[Sequence]:
    """Yield each batch's trigram counts by language. Trigrams are extracted once per distinct word in the batch."""
    for batch in split_by_size(batches, "text"):
        words = Words.of(batch["text"])
        encoded_langs = batch["lang"].dictionary_encode()
        word_ids, vocabulary = words.numbered()
        trigrams = _Trigrams.of(vocabulary)
        word_lang_ids = np.repeat(encoded_langs.indices.to_numpy(), words.counts())
        for lang_id, language in enumerate(encoded_langs.dictionary):
            word_counts = np.bincount(
                word_ids[word_lang_ids == lang_id], minlength=len(vocabulary)
            )
            counts = np.bincount(
                trigrams.numbers, np.repeat(word_counts, np.diff(trigrams.offsets))
            ).astype(np.int64)
            observed = np.flatnonzero(counts)
            yield pa.repeat(language, len(observed)), trigrams.distinct[
                observed
            ], counts[observed]
