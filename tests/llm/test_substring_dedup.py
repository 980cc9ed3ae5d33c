"""Test substring deduplication against brute-force counting of every window."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfcast.llm import substring_dedup
from shelfcast.llm.substring_dedup import remove_repeats
from tests.compare import to_sorted_tuples
from tests.llm.made_up import documents, mutate_text, generate_text, words_of


def brute_force(rows, width):
    """Yield each row's id, words, removed word positions and remaining text."""
    words_per_doc = [words_of(text) for _, text in rows]
    windows_per_doc = [
        [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(window for windows in windows_per_doc for window in windows)
    for (doc_id, _), words, windows in zip(
        rows, words_per_doc, windows_per_doc, strict=True
    ):
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(width)
        }
        yield doc_id, words, removed_positions, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def hot_texts():
    shared_line = generate_text(1, 12)
    original = generate_text(2, 60)
    return [
        f"{generate_text(seed, 30)} {shared_line} {generate_text(-seed - 1_000, 30)}"
        for seed in range(3, 303)
    ] + [mutate_text(original, seed % 2, seed) for seed in range(300)]


def few_words():
    rng = random.Random(0)
    return [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(200)]


@pytest.mark.parametrize(
    ("texts", "width"), [(hot_texts, 13), (few_words, 9), (few_words, 2)]
)
def test_matches_brute_force_with_frequent_minimisers_and_ties(spark, texts, width):
    rows = list(enumerate(texts()))
    result_rows = to_sorted_tuples(
        remove_repeats(documents(spark, rows), width), "doc_id", "kept_text", "removed"
    )
    actual = [
        (kept_text, {i for start, end in removed_spans for i in range(start, end)})
        for _, kept_text, removed_spans in result_rows
    ]
    assert actual == [
        (kept_text, removed_positions)
        for _, _, removed_positions, kept_text in brute_force(rows, width)
    ]


def test_spreads_hot_lines_and_duplicate_groups_across_buckets(spark):
    texts = hot_texts()
    _, frequent_minimisers = substring_dedup._estimate_partitioning(
        documents(spark, enumerate(texts)), 13
    )
    batch = pa.record_batch({"row_key": [b"one hot key"] * len(texts), "text": texts})
    output_batches = substring_dedup._RunPartitioner(13, frequent_minimisers, b"").send(
        iter([batch])
    )
    assert (
        frequent_minimisers
        and max(
            Counter(
                bucket for buckets, *_ in output_batches for bucket in buckets
            ).values()
        )
        <= 64
    )


def test_emits_three_rows_for_a_single_repeated_word():
    batch = pa.record_batch({"row_key": [b"key"], "text": ["again " * 100_000]})
    ((_, _, starts, ends, _),) = substring_dedup._RunPartitioner(
        35, frozenset(), b""
    ).send(iter([batch]))
    assert list(zip(starts, ends, strict=True)) == [(0, 35), (1, 36), (2, 100_000)]
