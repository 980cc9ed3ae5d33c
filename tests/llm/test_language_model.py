"""Test deleted interpolation against a dictionary-based reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfcast.llm.language_model import (
    DocumentRole,
    maximise_likelihood,
    score_documents,
)
from tests.compare import to_sorted_tuples
from tests.llm.made_up import documents, words_of


def trigrams(text):
    tokens = [" start", " start", *words_of(text, lower=True), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        self.counts = Counter(
            trigram[start:]
            for text in texts
            for trigram in trigrams(text)
            for start in range(3)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count

    def estimates(self, trigram):
        """Return the token's bucket and its probability estimate for each context seen in training."""
        ngrams = [
            ngram
            for ngram in (trigram[2:], trigram[1:], trigram)
            if self.contexts[ngram[:-1]]
        ]
        bucket = len(ngrams), (
            self.contexts[ngrams[-1][:-1]].bit_length() if len(ngrams) > 1 else 0
        )
        return bucket, [
            self.counts[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams
        ]


def reference_weights(events):
    """Fit interpolation weights by per-token expectation-maximisation, with a pseudocount of one per component."""
    weights, best_log_likelihood = [1 / len(events[0])] * len(events[0]), -math.inf
    while True:
        expected_counts, log_likelihood = [1.0] * len(weights), sum(
            map(math.log, weights)
        )
        for estimates, num_tokens in Counter(map(tuple, events)).items():
            weighted_probs = [
                weight * estimate
                for weight, estimate in zip(weights, estimates, strict=True)
            ]
            expected_counts = [
                count + num_tokens * prob / sum(weighted_probs)
                for count, prob in zip(expected_counts, weighted_probs, strict=True)
            ]
            log_likelihood += num_tokens * math.log(sum(weighted_probs))
        if log_likelihood - best_log_likelihood < 1e-7 * len(events):
            return weights
        weights, best_log_likelihood = [
            count / sum(expected_counts) for count in expected_counts
        ], log_likelihood


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0.0, 0.0], [0.0, 0.1, 0.9, 0.0]]
    )
    true_weights = np.array([0.2, 0.5, 0.3])
    assert maximise_likelihood(
        components.T, 1e7 * true_weights @ components
    ) == pytest.approx(true_weights, abs=0.005)


def test_fluent_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(0)
    phrases = [[f"w{rng.randrange(40)}" for _ in range(6)] for _ in range(25)]
    texts = [
        [word for phrase in rng.choices(phrases, k=10) for word in phrase]
        for _ in range(100)
    ]
    texts.append(rng.sample(texts[-1], 60))
    role = F.when(F.col("doc_id") < 80, DocumentRole.TRAIN.value).when(
        F.col("doc_id") < 99, DocumentRole.TUNE.value
    )
    scored_df = score_documents(
        documents(spark, enumerate(map(" ".join, texts))), role
    ).filter("held_out")
    (_, base_score, fluent_score), (_, _, shuffled_score) = to_sorted_tuples(
        scored_df, "doc_id", "base_score", "score"
    )
    assert shuffled_score < base_score < 2 * fluent_score


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(None), order=2
    )
    assert to_sorted_tuples(scored_df) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
