"""Test secret detection rules, learned formats and redaction. All credentials are fake, and most are random."""

import hashlib
import random
import re
import string
import tracemalloc
from itertools import combinations_with_replacement

import pytest
from shelfcast.llm.automata import infer_automaton
from shelfcast.llm.secret_scan import (
    NON_SECRET_KIND,
    SecretFormats,
    CandidateShape,
    fit_secret_formats,
    redact_secrets,
)
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples
from tests.llm.made_up import SYLLABLES, documents, with_clashing_columns

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
SECRET_GENERATORS = {
    "demo": lambda rng: "demo_"
    + "".join(rng.choices(string.ascii_letters + string.digits, k=24)),
    "grouped": lambda rng: "-".join(
        "".join(rng.choices(string.ascii_uppercase + "2345", k=5)) for _ in range(4)
    ),
    "hex": lambda rng: rng.randbytes(16).hex(),
    NON_SECRET_KIND: lambda rng: (
        "".join(rng.choices(SYLLABLES, k=7))
        if rng.random() < 0.9
        else str(rng.getrandbits(60))
    ),
}


def generate_examples(seed, count):
    rng = random.Random(seed)
    return {
        kind: [generate(rng) for _ in range(count)]
        for kind, generate in SECRET_GENERATORS.items()
    }


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_scan_matches_brute_force_scoring_of_all_spans():
    rng = random.Random(8)
    examples = generate_examples(7, 300)
    generators = [
        *SECRET_GENERATORS.values(),
        lambda rng: "v1." + ".".join(rng.randbytes(4).hex() for _ in range(3)),
    ]
    formats = SecretFormats.learn(
        examples | {"dotted": [generators[-1](rng) for _ in range(300)]}
    )
    detected_kinds = set()
    for text in (
        ".".join(rng.choice(generators)(rng) for _ in range(6)) for _ in range(100)
    ):
        ((_, parts),) = formats.shape.runs(text, [])
        pairs = combinations_with_replacement(range(len(parts)), 2)
        spans = [
            (parts[first][0], parts[last][1])
            for first, last in pairs
            if last - first < formats.shape.parts
        ]
        secrets = [
            (f"like_{kind}", *span)
            for span in spans
            if (kind := formats.kind_of(text[slice(*span)]))
        ]
        outermost = [
            s
            for s in secrets
            if not any(t != s and t[1] <= s[1] and s[2] <= t[2] for t in secrets)
        ]
        assert list(formats.secrets_among(text, parts)) == outermost
        detected_kinds |= {kind for kind, *_ in outermost}
    assert detected_kinds == {"like_demo", "like_dotted", "like_grouped", "like_hex"}


def test_learns_kind_with_only_long_credentials(spark):
    rng = random.Random(10)
    values = ["long_" + "".join(rng.choices(string.digits, k=600)) for _ in range(61)]
    labelled_df = create_local_df(
        spark, [("long", value) for value in values[1:]], "kind string, value string"
    )
    assert fit_secret_formats(labelled_df).kind_of(values[0]) == "long"
    assert fit_secret_formats(
        labelled_df, characters_per_kind=100
    ).credentials.keys() == {"long"}


def test_candidate_shape_covers_unsampled_credentials(spark):
    values = [
        *generate_examples(6, 200)["demo"],
        "demo_1",
        "demo_a.b.c.d",
        "demo_" + "x~" * 2 + "y" * 300 + "==",
    ]
    labelled_df = create_local_df(
        spark, [("demo", value) for value in values], "kind string, value string"
    )
    formats = fit_secret_formats(labelled_df, examples_per_kind=10)
    assert (formats.shape, formats.credentials["demo"][1]) == (
        CandidateShape(6, ".~", 4),
        6,
    )


def test_distinguishes_held_out_credentials_from_non_secrets():
    formats = SecretFormats.learn(generate_examples(1, 400))
    for kind, values in generate_examples(2, 200).items():
        num_correct = sum(
            (formats.kind_of(value) or NON_SECRET_KIND) == kind for value in values
        )
        assert num_correct >= (200 if kind == NON_SECRET_KIND else 194)


def test_state_merging_infers_loop_and_preserves_prefix():
    rng = random.Random(0)
    examples = [
        "id-" + "".join(rng.choices(string.digits, k=1 + int(rng.expovariate(0.2))))
        for _ in range(2_000)
    ]
    automaton = infer_automaton(examples)
    assert len(automaton.arcs) == 5
    assert automaton == infer_automaton(reversed(examples))
    assert automaton.bits("id-" + "7" * 200) / 200 == pytest.approx(3.6, abs=0.2)
    assert automaton.bits("di-777") > automaton.bits("id-777") + 20
    for arcs, final_cost in zip(automaton.arcs, automaton.endings, strict=True):
        assert 0.99 < sum(2**-cost for cost, _ in arcs.values()) + 2**-final_cost <= 1


def test_redaction_replaces_overlapping_spans_once(spark):
    labelled_rows = [
        (kind, value)
        for kind, values in generate_examples(3, 300).items()
        for value in values
    ]
    labelled_rows += [
        (None, "unlabelled"),
        ("demo", None),
        ("demo", ""),
        *labelled_rows[:50],
    ]
    formats = fit_secret_formats(
        create_local_df(spark, labelled_rows, "kind string, value string"),
        examples_per_kind=200,
    )
    key = SECRET_GENERATORS["demo"](random.Random(4))
    cases = [
        (f"é {key}, token = '{'ab12' * 8}'.", "é [REDACTED], token = '[REDACTED]'.", 2),
        (key, "[REDACTED]", 1),
        ("nothing to hide", "nothing to hide", 0),
        ("", "", 0),
        (None, None, 0),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    redacted = to_sorted_tuples(
        redact_secrets(docs_df, formats), "doc_id", "text", "n_redacted", "secrets"
    )
    assert redacted == [(n, *case[1:], "extra") for n, case in enumerate(cases)]
