"""Test spelling variant grouping against brute-force enumeration of single edits. All misspellings are synthetic."""

import random
from collections import Counter

import pytest

from shelfcast.llm import sieve
from shelfcast.llm.spelling import group_variants
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.made_up import sort_rows, with_clashing_columns


def brute_force(counts, shortest=5, least_count=3):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= shortest and n >= least_count
    }
    replacements = ["", *set("".join(counts))]
    neighbours = {}
    preferred_forms = {}
    for word, n in counts.items():
        edit_spans = [
            (start, start + num_removed)
            for start in range(len(word) + 1)
            for num_removed in (0, 1)
        ]
        neighbours[word] = {
            word[:start] + char + word[end:]
            for start, end in edit_spans
            for char in replacements
        } & counts.keys()
        neighbours[word].discard(word)
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        preferred_forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sort_rows(
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms[w]),
        )
        for w, n in counts.items()
    )


def make_words_df(spark, counts):
    return with_clashing_columns(
        create_local_df(
            spark, zip([*counts.elements(), None, ""]), "word string"
        ).coalesce(3)
    )


@pytest.mark.parametrize("symbols", [1, 2, 8])
def test_groups_dense_vocabulary_exactly_for_any_alphabet_size(spark, symbols):
    rng = random.Random(symbols)
    words = (
        "".join(rng.choices("aaabié\U0001d4b6", k=rng.randint(1, 8)))
        for _ in range(6_000)
    )
    counts = Counter(words)
    grouped_df = group_variants(
        make_words_df(spark, counts), shortest=1, least_count=1, symbols=symbols
    )
    assert to_sorted_tuples(grouped_df) == brute_force(
        counts, shortest=1, least_count=1
    )


def test_resolves_long_chain_to_root_with_shuffle_joins_and_saturated_filter(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(sieve, "MOST_CELLS", 1)
    counts = Counter({"chain" + "s" * step: 3 * 2**step for step in range(9)})
    assert to_sorted_tuples(
        group_variants(make_words_df(spark, counts))
    ) == brute_force(counts)


def test_rejects_dominance_ratio_of_one(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(make_words_df(spark, Counter()), dominance=1)
