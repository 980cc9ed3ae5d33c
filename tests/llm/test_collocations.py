"""Test tries, phrase counts and collocations against brute-force counting. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfcast.llm import arrays, phrase_counts
from shelfcast.llm.collocations import (
    rank_top_collocations,
    mine_collocations,
    score_phrases,
)
from shelfcast.llm.double_array import DEAD, ROOT, DoubleArray
from shelfcast.llm.phrase_counts import count_phrases
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    "New York",
    "new york city hall",
    "ad hoc",
    "É",
    "é",
    "the",
    "the",
    "of",
    "ha ha ha",
    "\U0001f600 ～",
]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)

    def make_text():
        return "".join(
            rng.choice(TEXT_FRAGMENTS)
            + rng.choice([" ", " ", " ", " \t", ".", "; ", "\x0b"])
            for _ in range(60)
        )

    return [
        (n, make_text(), rng.choice(["en", "", "und", None])) for n in range(120)
    ] + [(*row, "xx") for row in make_edge_case_rows()]


def reference_counts(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            ngrams = (
                words[start : start + n]
                for start in range(len(words))
                for n in range(5)
                if start + n <= len(words)
            )
            counts.update(("und" if lang is None else lang, ngram) for ngram in ngrams)
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(counts):
    max_superphrase_counts = Counter()
    for (lang, words), count in counts.items():
        for start, end in product(range(len(words) + 1), repeat=2):
            if 0 < end - start < len(words):
                max_superphrase_counts[lang, words[start:end]] = max(
                    max_superphrase_counts[lang, words[start:end]], count
                )
    for (lang, words), phrase_count in counts.items():
        if (
            len(words) > 1
            and 100 * max_superphrase_counts[lang, words] < 80 * phrase_count
        ):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            part_counts = min(
                split_counts, key=lambda pair: 2_000_000 * phrase_count // sum(pair)
            )
            yield lang, " ".join(words), phrase_count, *part_counts, counts[
                lang, ()
            ], 2_000_000 * phrase_count // sum(part_counts)


@pytest.mark.parametrize("alphabet", [2, 32, 33, 70_000])
def test_trie_reaches_only_key_prefixes(alphabet):
    rng = random.Random(alphabet)
    symbols = [0, alphabet - 1, *rng.choices(range(alphabet), k=10)]
    keys = sorted({tuple(rng.choices(symbols, k=rng.randrange(4))) for _ in range(500)})
    trie = DoubleArray.of(*arrays.flatten(keys), alphabet)
    paths = np.array(list(product(symbols, repeat=3)))
    states, state_by_prefix = np.full(len(paths), ROOT), {(): ROOT}
    for step in range(3):
        states = trie.advance(states, paths[:, step])
        state_by_prefix |= {
            tuple(path[: step + 1]): state
            for path, state in zip(paths.tolist(), states)
            if state != DEAD
        }
    assert state_by_prefix.keys() == {key[:end] for key in keys for end in range(4)}
    assert len(set(state_by_prefix.values())) == len(state_by_prefix)
    assert [state_by_prefix[key] for key in keys] == trie.accepting.tolist()


@pytest.mark.parametrize(
    ("bytes_per_cell", "trie_bytes"), [(1, 10**9), (2_000, 500_000)]
)
def test_counts_are_exact_despite_cell_collisions_and_small_tries(
    spark, labelled, monkeypatch, bytes_per_cell, trie_bytes
):
    monkeypatch.setattr(phrase_counts, "BYTES_PER_CELL", bytes_per_cell)
    counts_df = count_phrases(
        with_clashing_columns(documents(spark, labelled)), 3, 4, trie_bytes
    )
    expected = (
        (lang, " ".join(words), count)
        for (lang, words), count in reference_counts(labelled, 3).items()
    )
    assert to_sorted_tuples(counts_df) == sort_rows(expected)


def test_counts_all_batches_in_a_partition(spark):
    docs_df = spark.range(6, numPartitions=1).selectExpr(
        "repeat(concat('w', id % 2, ' x. '), 300000) text", "'en' lang"
    )
    expected = {"": 12, "x": 6, "w0": 3, "w1": 3, "w0 x": 3, "w1 x": 3}
    assert to_sorted_tuples(count_phrases(docs_df, 30, 4)) == sort_rows(
        ("en", phrase, n * 300_000) for phrase, n in expected.items()
    )


def test_ranks_top_collocations_per_language(spark, labelled):
    scored = sorted(
        reference_collocations(reference_counts(labelled, 5)),
        key=lambda r: (-r[-1], -r[2], r[1].encode()),
    )
    by_language = [
        [row for row in scored if row[0] == lang] for lang in ("en", "", "und", "xx")
    ]
    expected = [
        (row[0], rank, *row[1:])
        for rows in by_language
        for rank, row in enumerate(rows[:40], 1)
    ]
    ranked_df = rank_top_collocations(
        mine_collocations(documents(spark, labelled), least_count=5), 40
    )
    assert len(expected) == 160 and to_sorted_tuples(ranked_df) == sort_rows(expected)


def test_scoring_and_fragment_filtering_are_exact_beyond_64_bits(spark, as_if_huge):
    """Both splits of the longest phrase tie after rounding down. Its count is exactly 80% of the "a b" count."""
    scale = 10**18
    counts = {
        "": 9 * scale,
        "a": 6 * scale - 1,
        "b": 8 * scale,
        "c": 6 * scale + 7,
        "a b": 5 * scale,
        "b c": 5 * scale + 1,
    }
    rows = [("en", *row) for row in (counts | {"a b c": 4 * scale}).items()]
    assert to_sorted_tuples(
        score_phrases(
            create_local_df(spark, rows, "lang string, phrase string, count long")
        )
    ) == [
        ("en", "a b c", 4 * scale, 6 * scale - 1, 5 * scale + 1, 9 * scale, 727_272),
        ("en", "b c", 5 * scale + 1, 8 * scale, 6 * scale + 7, 9 * scale, 714_285),
    ]
