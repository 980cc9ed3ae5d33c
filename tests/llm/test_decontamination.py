"""Test detection of benchmark contamination in documents. All questions are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest
from shelfcast.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from shelfcast.llm.tables import read_table
from tests.compare import to_sorted_tuples
from tests.llm.made_up import sort_rows, generate_text

WALK_TEMPLATE = "{0} walks {2} {4} to the lake and then {1} walks {3} {4} back home, so how much farther than {1} does {0} go?"
QUESTION = WALK_TEMPLATE.format("Tom", "Ada", 5, 3, "km")
GERMAN_ITEM = "Die Straße am großen Fluß ist lang, und wer sie bis zum Ende geht, der sieht dort weder Haus noch Hof."
SHORT_ITEM = "what colour is the harbour gate?"
NUMBER_SEQUENCE_ITEM = "Continue: 2, 3, 5, 7, 11, 13, 17, 19, 23"
WAGE_TEMPLATE = (
    "{0} earns ${1} an hour. On {2}, {0} worked {3} minutes. How much did {0} earn?"
)
SLOT_VALUES = [
    "Ada Tom Noor Ivo Eva Li".split(),
    [*map(str, range(40))],
    "km kg days euros cups".split(),
]
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, GERMAN_ITEM),
    (3, SHORT_ITEM),
    (4, "Yes, 12."),
]
BENCHMARK_ITEMS += [
    (5, None),
    (6, ""),
    (7, NUMBER_SEQUENCE_ITEM),
    (None, generate_text(9, 20)),
]

# Each case is (passage, expected item ids, is re-parameterised). The ids are None for a clean document.
CASES = [
    (QUESTION, [1], False),
    (QUESTION.upper().replace(" ", " \n "), [1], False),
    (GERMAN_ITEM.upper(), [2], False),
    (GERMAN_ITEM.lower().replace(",", ""), [2], False),
    (" ".join(GERMAN_ITEM.split()[3:17]), [2], False),
    (f"{SHORT_ITEM} {QUESTION} {QUESTION}", [1, 3], False),
    (WALK_TEMPLATE.format("Noor", "Ivo", "1,200.5", "twelve", "miles"), [1], True),
    (generate_text(9, 20), [], False),
    (
        WALK_TEMPLATE.format("Noor", "Ivo", 1, 2, "km").replace(
            "Ivo does Noor", "Eva does Li"
        ),
        None,
        False,
    ),
    (WALK_TEMPLATE.format("Noor", "Noor", 7, 8, "miles"), None, False),
    (" ".join(GERMAN_ITEM.split()[3:12]), None, False),
    ("Yes, 12.", None, False),
    (GERMAN_ITEM.title(), [2], False),
    (NUMBER_SEQUENCE_ITEM, [7], False),
    ("Scores: 9, 4, 6, 6, 10, 12, 20, 31, 8", None, False),
]


@pytest.fixture(scope="module")
def planted(write_corpus):
    """Write a contaminated corpus and return its directory and the expected result for each document."""
    rows = [
        (
            n,
            f"{generate_text(n + 50, 40)} {case[0]} {generate_text(n + 80, 40)}",
            *case[1:],
        )
        for n, case in enumerate(CASES)
    ]
    rows += [
        rows[0],
        (0, generate_text(1, 50), None, False),
        (None, SHORT_ITEM, [3], False),
        (None, None, None, False),
    ]
    rows += [
        (50, "", None, False),
        (51, f"{generate_text(2, 50_000)} {GERMAN_ITEM}", [2], False),
    ]
    expected = [
        (doc_id, item_ids is not None, item_ids or [], reparameterised)
        for doc_id, _, item_ids, reparameterised in rows
    ]
    return write_corpus([row[:2] for row in rows], BENCHMARK_ITEMS), sort_rows(expected)


def test_shuffle_joins_flag_contamination_and_preserve_extra_columns(
    spark, planted, as_if_huge
):
    source, expected = planted
    flagged_df = flag_contaminated(
        *(
            read_table(spark, source, name).coalesce(2)
            for name in ("documents", "benchmark")
        )
    )
    actual = to_sorted_tuples(
        flagged_df,
        "doc_id",
        "contaminated",
        "item_ids",
        "reparameterised",
        "row_key",
        "`a.b`",
    )
    assert actual == [(*row, "extra", "extra") for row in expected]


def test_numeric_document_matches_only_the_quoted_item(spark, write_corpus):
    numbers = [str(number) for number in random.Random(0).sample(range(10**6), 20_600)]
    items = [
        (n, f"find the median of {' '.join(numbers[30 * n : 30 * n + 30])}")
        for n in range(20)
    ]
    source = write_corpus([(0, " ".join(numbers[570:]))], items)
    overlaps_df = find_benchmark_overlaps(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    assert to_sorted_tuples(overlaps_df, "item_id", "matched_tokens") == [(19, 30)]


def reference_matched_tokens(item_tokens, doc_tokens):
    """Return the maximum number of tokens covered by matching 8-grams in any one alignment, by brute force."""
    slot_types = {
        value: slot_type
        for slot_type, values in enumerate(SLOT_VALUES)
        for value in values
    }
    item_template, doc_template = (
        [slot_types.get(token, token) for token in tokens]
        for tokens in (item_tokens, doc_tokens)
    )

    def get_covered_positions(left, right, shift):
        starts = (
            i
            for i in range(max(-shift, 0), len(left) - 7)
            if left[i : i + 8] == right[i + shift :][:8]
        )
        return {start + offset for start in starts for offset in range(8)}

    max_matched = 0
    for shift in range(-len(item_tokens), len(doc_tokens)):
        positions = get_covered_positions(item_template, doc_template, shift)
        substitutions = {
            (item_tokens[i], doc_tokens[i + shift])
            for i in positions
            if item_tokens[i] in slot_types
        }
        names = [
            replacement
            for original, replacement in substitutions
            if original in SLOT_VALUES[0]
        ]
        is_consistent = len(dict(substitutions)) == len(substitutions) and len(
            set(names)
        ) == len(names)
        is_variant = (
            is_consistent
            and sum(item_tokens[i] not in slot_types for i in positions) >= 4
        )
        max_matched = max(
            max_matched,
            len(positions) * is_variant,
            len(get_covered_positions(item_tokens, doc_tokens, shift)),
        )
    return max_matched


def test_plan_has_no_python_udfs_or_cross_joins(spark, sample, capsys):
    find_benchmark_overlaps(
        read_table(spark, sample, "documents"), read_table(spark, sample, "benchmark")
    ).explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )
