"""Tests for URL rules, word segmentation and naive Bayes classification. All hostnames are synthetic."""

import math
import random
import string
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from shelfcast.llm.url_filter import (
    UrlRule,
    Segmenter,
    add_url_features,
    fit_naive_bayes,
    classify_urls,
    fit_vocabulary,
)
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.made_up import with_clashing_columns

GOOD = "garden recipe school museum river".split()
BAD = "casino bonus jackpot pills".split()
NEUTRAL = ["best", "my"]
SEGMENTER = Segmenter.from_counts(
    dict.fromkeys([*GOOD, *BAD, *NEUTRAL, "example", "page"], 100)
)


def test_vocabulary_includes_corpus_and_listed_words(spark):
    texts_df = create_local_df(
        spark, [("Sun sun, SUN sea sea",), (None,), ("sky sand",)], "text string"
    )
    vocabulary = fit_vocabulary(texts_df, listed=["surf", "sea"])
    expected = Segmenter.from_counts(
        {"sun": 3, "sea": 2, "sky": 1, "sand": 1}, ["surf", "sea"]
    )
    assert dict(vocabulary.costs.collect()) == pytest.approx(expected.costs)
    assert vocabulary.unseen_cost == expected.unseen_cost


def test_shuffle_joins_preserve_word_order(spark, as_if_huge):
    urls = [
        (0, "http://mybestriver7.example/my%20page/12/mymyzq"),
        (1, "http://-/"),
        (2, None),
    ]
    features_df = add_url_features(
        create_local_df(spark, urls, "page_id long, url string"), [], SEGMENTER
    )
    words = ["my", "best", "river", "0", "example"], [
        "my",
        "page",
        "0",
        "my",
        "my",
        "zq",
    ]
    assert to_sorted_tuples(features_df, "page_id", "host_words", "path_words") == [
        (0, *words),
        (1, [], []),
        (2, [], []),
    ]


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    segmenter = Segmenter.from_counts(
        {
            "".join(rng.choices("ab", k=1 + n % 4)): rng.randint(1, 999)
            for n in range(15)
        }
    )

    def cost(words):
        return sum(
            segmenter.costs.get(word, segmenter.unseen_cost + len(word) * math.log(26))
            for word in words
        )

    for text in ("".join(rng.choices("aabbc", k=8)) for _ in range(40)):
        splits = (
            split for count in range(8) for split in combinations(range(1, 8), count)
        )
        min_cost = min(
            cost(text[start:end] for start, end in pairwise((0, *split, 8)))
            for split in splits
        )
        assert "".join(segmenter.split(text)) == text
        assert cost(segmenter.split(text)) == pytest.approx(min_cost)


def test_naive_bayes_matches_formula_and_generalises_to_unseen_hosts(spark):
    rng = random.Random(1)
    host_labels = {
        (*rng.sample(NEUTRAL, 1), *rng.sample(words, 2)): words is BAD
        for words in [GOOD, GOOD, BAD] * 30
    }
    pages = [
        (n, f"http://{''.join(host)}.example/page/{n}", bad)
        for n, (host, bad) in enumerate(host_labels.items())
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, pages, "page_id long, url string, bad boolean").coalesce(
            2
        )
    )
    features_df = add_url_features(pages_df, [], SEGMENTER)
    model = fit_naive_bayes(features_df, F.when(F.col("page_id") % 4 > 0, F.col("bad")))
    predictions = to_sorted_tuples(
        classify_urls(features_df, model), "page_id", "verdict", "block_score"
    )
    assert [verdict == "block" for _, verdict, _ in predictions] == list(
        host_labels.values()
    )

    tokens = [[*host, "example", "/page", "/0"] for host in host_labels]
    train_by_class = [
        [tokens[n] for n, _, bad in pages if n % 4 and bad == label]
        for label in (False, True)
    ]
    counts = [
        Counter(token for url_tokens in urls for token in url_tokens)
        for urls in train_by_class
    ]
    vocab_size = len(counts[0] | counts[1])
    for (_, _, score), url_tokens in zip(predictions, tokens, strict=True):
        allow, block = (
            math.log(len(urls) + 1)
            + sum(
                math.log((freq[token] + 1) / (freq.total() + vocab_size))
                for token in url_tokens
            )
            for urls, freq in zip(train_by_class, counts, strict=True)
        )
        assert score == pytest.approx(block - allow, abs=1e-5)


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    page_df = create_local_df(spark, [("http://a.test/x/y",)], "url string")
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/x/")]
    assert to_sorted_tuples(
        add_url_features(page_df, rules, SEGMENTER), "rule", "verdict"
    ) == [("test/x/", "block")]
    with pytest.raises(ValueError, match="allow or block"):
        add_url_features(page_df, [UrlRule("maybe", "test", "/")], SEGMENTER)
