"""Detect credentials with regex rules and with formats learned from labelled examples.

A probabilistic automaton is fitted for each kind of credential, and another for the corpus's ordinary strings.
Every candidate is scored against all of them. It is classified as a secret if some format fits it far better than
both the ordinary automaton and a uniform random baseline over its own character classes.

In a run such as "a.b.c", every contiguous segment of parts is a candidate. Segments are never enumerated: the
automata advance along the run and are scored at the end of each part, so time and memory are linear in its length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.automata import Automaton, class_of, infer_automaton
from shelfcast.llm.batches import Batches, add_columns, split_by_size, map_batches
from shelfcast.llm.frames import join_side, store, sanitize_text
from shelfcast.sources.inputs import create_local_df

# Rule name -> (regex whose last capture group is the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Runs of at least this many key characters are always candidates. Labelled credentials can relax both defaults.
MIN_CANDIDATE_LENGTH = 12
KEY_CHARACTERS = r"A-Za-z0-9+/_\-"
PADDING_PATTERN = "={0,2}"

NON_SECRET_KIND = "ordinary"
LEARNED_KIND_PREFIX = "like_"
REDACTION_MARKER = "[REDACTED]"
CANDIDATE_CACHE_SIZE = 200_000
# Above this many active segments, those in the same automaton states are pruned to the most likely one.
MAX_SEPARATE_SEGMENTS = 8

_COMPILED_RULES = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_ANY_RULE_PATTERN = "|".join(f"(?:{pattern})" for pattern, _ in RULES.values())
_PART_PATTERN = re.compile(f"[{KEY_CHARACTERS}]+{PADDING_PATTERN}")

Bounds = tuple[int, int]


class Span(NamedTuple):
    """A match covering the half-open code point range from ``start`` to ``end``."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class CandidateShape:
    """Candidate constraints: minimum length (``shortest``), allowed separators (``signs``) and maximum ``parts``."""

    shortest: int = MIN_CANDIDATE_LENGTH
    signs: str = ""
    parts: int = 1

    @classmethod
    def of(cls, credentials: Iterable[str]) -> CandidateShape:
        """Return the default shape, relaxed so that it matches all ``credentials``."""
        values = [re.sub(rf"{PADDING_PATTERN}\Z", "", value) for value in credentials]
        return cls(
            min([MIN_CANDIDATE_LENGTH, *(len(value) for value in values if value)]),
            re.sub(f"[{KEY_CHARACTERS}]", "", "".join(sorted(set().union(*values)))),
            max([1, *(len(_PART_PATTERN.findall(value)) for value in values)]),
        )

    @cached_property
    def _run(self) -> re.Pattern:
        return re.compile(
            f"[{KEY_CHARACTERS}{re.escape(self.signs)}]{{{self.shortest},}}{PADDING_PATTERN}"
        )

    def runs(
        self, text: str, excluded_spans: Iterable[Span]
    ) -> Iterator[tuple[Bounds, list[Bounds]]]:
        """Yield each run outside ``excluded_spans``, stripped of outer periods, and its parts if it has separators."""
        for gap in _iter_gaps(text, excluded_spans):
            for run in self._run.finditer(text, *gap):
                start, end = run.end() - len(run[0].lstrip(".")), run.start() + len(
                    run[0].rstrip(".")
                )
                if end - start >= self.shortest:
                    is_multipart = self.signs and not _PART_PATTERN.fullmatch(
                        text, start, end
                    )
                    yield (start, end), (
                        [
                            part.span()
                            for part in _PART_PATTERN.finditer(text, start, end)
                        ]
                        if is_multipart
                        else []
                    )

    def examples(self, text: str, excluded_spans: Iterable[Span]) -> Iterator[str]:
        """Yield training candidates: each run, its parts, and non-overlapping segments cycling through all lengths."""
        for run_bounds, parts in self.runs(text, excluded_spans):
            bounds, first_part, lengths = (
                [run_bounds, *parts],
                0,
                cycle(range(self.parts, 0, -1)),
            )
            while segment := parts[first_part : first_part + next(lengths)]:
                bounds.append((segment[0][0], segment[-1][1]))
                first_part += len(segment)
            yield from (
                text[start:end] for start, end in bounds if end - start >= self.shortest
            )


class _Segment(NamedTuple):
    """Consecutive parts of a run, with their (bits, state) under the ``secret`` and ``ordinary`` automata."""

    first_part: int
    start: int
    end: int
    secret: tuple[float, int] = (0.0, 0)
    ordinary: tuple[float, int] = (0.0, 0)
    classes: frozenset[str] = frozenset()
    bits: float = 0.0
    lead: float = 0.0

    def through(
        self, text: str, end: int, secret: Automaton, ordinary: Automaton
    ) -> _Segment:
        """Extend to ``end``. ``bits`` is the cost of a secret ending there, ``lead`` its margin over the best baseline."""
        suffix = text[self.end : end]
        secret_state = secret.advance(*self.secret, suffix)
        ordinary_state = ordinary.advance(*self.ordinary, suffix)
        classes = self.classes.union(map(class_of, suffix))
        bits = secret_state[0] + secret.endings[secret_state[1]]
        baseline = min(
            ordinary_state[0] + ordinary.endings[ordinary_state[1]],
            _random_entropy_bits(end - self.start, classes),
        )
        return _Segment(
            self.first_part,
            self.start,
            end,
            secret_state,
            ordinary_state,
            classes,
            bits,
            baseline - bits,
        )


@dataclass(frozen=True)
class SecretFormats:
    """The automaton and minimum length per credential kind. A secret must beat the baselines by ``margin_bits``."""

    credentials: Mapping[str, tuple[Automaton, int]]
    ordinary: Automaton
    margin_bits: float
    shape: CandidateShape = CandidateShape()

    @classmethod
    def learn(
        cls,
        examples: Mapping[str, Sequence[str]],
        margin_bits: float = 10.0,
        shape_examples: Iterable[Sequence[str]] = (),
    ) -> SecretFormats:
        """Fit the formats. ``shape_examples`` are extra (kind, value) pairs used only for shape and minimum lengths."""
        by_kind = {
            kind: list(strings)
            for kind, strings in sorted(examples.items())
            if strings and kind != NON_SECRET_KIND
        }
        for kind, value in shape_examples:
            by_kind.get(kind, []).append(value)
        credentials = {
            kind: (infer_automaton(examples[kind]), min(map(len, by_kind[kind])))
            for kind in by_kind
        }
        shape = CandidateShape.of(
            value for values in by_kind.values() for value in values
        )
        return cls(
            credentials,
            infer_automaton(examples.get(NON_SECRET_KIND, ())),
            margin_bits,
            shape,
        )

    def kind_of(self, candidate: str) -> str | None:
        """Return the most likely credential kind, with ties broken by name, or None if ``candidate`` is not a secret."""
        max_bits = (
            _random_entropy_bits(len(candidate), set(map(class_of, set(candidate))))
            - self.margin_bits
        )
        scores = (
            (automaton.bits(candidate, max_bits), kind)
            for kind, (automaton, min_length) in self.credentials.items()
            if len(candidate) >= min_length
        )
        bits, kind = min(scores, default=(math.inf, None))
        return (
            kind
            if bits <= max_bits
            and bits <= self.ordinary.bits(candidate) - self.margin_bits
            else None
        )

    def secrets_among(self, text: str, parts: Sequence[Bounds]) -> Iterator[Span]:
        """Yield the secret segments of ``parts`` not contained in a longer one, each with its most likely kind."""
        matches = [
            (s.start, -s.end, s.bits, kind)
            for kind in self.credentials
            for s in self._scan(text, parts, kind)
        ]
        max_end = 0
        for start, neg_end, _, kind in sorted(matches):
            if -neg_end > max_end:
                max_end = -neg_end
                yield Span(LEARNED_KIND_PREFIX + kind, start, max_end)

    def _scan(
        self, text: str, parts: Sequence[Bounds], kind: str
    ) -> Iterator[_Segment]:
        """For each part, yield the longest segment ending there that is a secret of this ``kind``, if any."""
        automaton, min_length = self.credentials[kind]
        segments: list[_Segment] = []
        for index, (start, end) in enumerate(parts):
            if parts[-1][1] - start >= min_length:
                segments.append(_Segment(index, start, start))
            active = (
                segment
                for segment in segments
                if index - segment.first_part < self.shape.parts
            )
            segments = [
                segment.through(text, end, automaton, self.ordinary)
                for segment in active
            ]
            yield from [
                s
                for s in segments
                if end - s.start >= min_length and s.lead >= self.margin_bits
            ][:1]
            if len(segments) > MAX_SEPARATE_SEGMENTS:
                by_margin = sorted(segments, key=lambda segment: segment.lead)
                best_by_state = {
                    (
                        s.secret[1],
                        s.ordinary[1],
                        s.classes,
                        end - s.start >= min_length,
                    ): s
                    for s in by_margin
                }
                segments = sorted(best_by_state.values())


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Build training examples from a corpus, labelling each ``value`` a rule matches with that rule's ``kind``.

    All other candidates with the shape of those values are labelled ordinary, so training and scoring see the same
    kind of input.
    """

    def label_secrets(batches: Batches) -> Iterator[Sequence]:
        for batch in split_by_size(batches, "text"):
            matches = _iter_rule_spans(batch["text"])
            if examples := {
                (kind, text[start:end])
                for text, spans in matches
                for kind, start, end in spans
            }:
                yield map(list, zip(*examples, strict=True))

    def label_non_secrets(batches: Batches) -> Iterator[Sequence]:
        for batch in split_by_size(batches, "text"):
            matches = _iter_rule_spans(batch["text"])
            if values := {
                value
                for text, spans in matches
                for value in shape.examples(text, spans)
            }:
                yield [NON_SECRET_KIND] * len(values), list(values)

    texts_df = docs.select(sanitize_text().alias("text"))
    schema = "kind string, value string"
    secrets_df = store(map_batches(texts_df, schema, label_secrets))
    shape = CandidateShape.of(value for _, value in _collect_shape_examples(secrets_df))
    return secrets_df.unionByName(map_batches(texts_df, schema, label_non_secrets))


def fit_secret_formats(
    labelled_df: DataFrame,
    examples_per_kind: int = 5_000,
    margin_bits: float = 10.0,
    characters_per_kind: int = 500_000,
) -> SecretFormats:
    """Fit secret formats from rows of ``kind`` and ``value``, where the kind ``ordinary`` marks non-secrets.

    Each kind is fitted on a sample of distinct, untruncated values taken in hash order, limited to
    ``examples_per_kind`` values and ``characters_per_kind`` characters in total. If every value exceeds that budget,
    only the shortest is used. Null and empty values are ignored. The candidate shape is derived from all labelled
    credentials, not just the sample.
    """
    distinct_df = store(
        labelled_df.select("kind", "value")
        .dropna()
        .filter(F.col("value") != "")
        .distinct()
    )
    keyed_df = distinct_df.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("value"), 1)
    )
    counted_df = keyed_df.join(
        join_side(store(distinct_df.groupBy("kind").count())), "kind"
    )
    candidates_df = counted_df.filter(
        F.col("key") / 2.0**63 * F.col("count") < examples_per_kind
    )
    by_kind: dict[str, list[tuple[int, int]]] = {}
    for key, kind, length in sorted(
        candidates_df.select("key", "kind", F.length("value")).collect()
    ):
        by_kind.setdefault(kind, []).append((length, key))
    selected = {
        kind: _select_within_budget(values[:examples_per_kind], characters_per_kind)
        for kind, values in by_kind.items()
    }
    sample_keys = [(kind, key) for kind, keys in selected.items() for key in keys]
    sample_df = keyed_df.join(
        create_local_df(labelled_df.sparkSession, sample_keys, "kind string, key long"),
        ["kind", "key"],
    )
    examples: dict[str, list[str]] = {}
    for kind, value in sample_df.select("kind", "value").collect():
        examples.setdefault(kind, []).append(value)
    return SecretFormats.learn(
        examples, margin_bits, _collect_shape_examples(distinct_df)
    )


def find_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    keep_columns: Sequence[str] | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end`` (in code points), ordered by start and then by rule.

    All rule matches are reported, even if they overlap. The learned formats add candidates that no rule covers, as
    ``like_<kind>``. Null and empty texts have no secrets, and long texts are scanned in full. Rows are processed
    independently, so null ids and duplicate rows pass through, and empty input gives empty output. The columns in
    ``keep_columns`` (all by default) are retained, except that an existing ``secrets`` column is replaced. The span
    of an assignment covers its value, or with ``whole_matches`` the full regex match, starting at the name.
    """

    def find_spans(texts: pa.Array) -> Sequence:
        return ([spans for _, spans in _iter_all_spans(texts, formats, whole_matches)],)

    return add_columns(
        docs,
        "secrets array<struct<kind:string,start:int,end:int>>",
        find_spans,
        keep_columns,
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the spans that ``find_secrets`` detects with ``marker``, merging overlaps, and add ``n_redacted``.

    Texts without secrets (including nulls) and all other columns are left unchanged.
    """

    def redact(texts: pa.Array) -> Sequence:
        gap_texts = [
            _extract_gap_texts(text, spans) if spans else []
            for text, spans in _iter_all_spans(texts, formats)
        ]
        return (
            [
                {
                    "text": marker.join(parts) if parts else None,
                    "count": max(len(parts) - 1, 0),
                }
                for parts in gap_texts
            ],
        )

    redacted_df = add_columns(docs, "n_redacted struct<text:string,count:long>", redact)
    redaction = F.col("n_redacted")
    return redacted_df.withColumns(
        {
            "text": F.coalesce(redaction["text"], "text"),
            "n_redacted": redaction["count"],
        }
    )


def _select_within_budget(
    candidates: Sequence[tuple[int, int]], char_budget: int
) -> list[int]:
    """Greedily select keys from (length, key) pairs within the budget, falling back to the shortest if none fits."""
    keys = []
    for length, key in candidates:
        if length <= char_budget:
            keys.append(key)
            char_budget -= length
    return keys or [min(candidates)[1]]


def _random_entropy_bits(length: int, classes: Iterable[str]) -> float:
    return length * math.log2(sum(map(len, classes)))


def _collect_shape_examples(labelled_df: DataFrame) -> list[Sequence[str]]:
    """Collect the (kind, value) pairs that determine the shape: shortest and most parts, per kind and separator."""
    unpadded = F.regexp_replace("value", rf"{PADDING_PATTERN}\z", "")
    separators = F.array_union(
        F.regexp_extract_all(unpadded, F.lit(f"[^{KEY_CHARACTERS}]"), 0), F.lit([""])
    )
    sort_keys = (
        F.length("value"),
        F.nullif(F.length(unpadded), F.lit(0)),
        -F.regexp_count(unpadded, F.lit(_PART_PATTERN.pattern)),
    )
    return (
        labelled_df.filter(F.col("kind") != NON_SECRET_KIND)
        .select(
            "kind",
            "value",
            F.array(*sort_keys).alias("orders"),
            F.explode(separators).alias("sign"),
        )
        .groupBy("kind", "sign")
        .agg(
            F.array(
                *(F.min_by("value", F.col("orders")[i]) for i in range(len(sort_keys)))
            ).alias("values")
        )
        .select("kind", F.explode(F.array_compact("values")))
        .collect()
    )


def _iter_rule_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its rule matches. A vectorized prefilter selects the few texts where any rule matches."""
    texts = texts.cast(pa.large_string())
    for text, has_match in zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _ANY_RULE_PATTERN).to_pylist(),
        strict=True,
    ):
        yield text, _find_rule_spans(text) if has_match else []


def _find_rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    spans = [
        Span(kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, (pattern, min_length) in _COMPILED_RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


def _iter_all_spans(
    texts: pa.Array, formats: SecretFormats, whole_matches: bool = False
) -> Iterator[tuple[str, list[Span]]]:
    classify = lru_cache(CANDIDATE_CACHE_SIZE)(formats.kind_of)
    for text, spans in _iter_rule_spans(texts):
        learned_spans = []
        for (start, end), parts in formats.shape.runs(text, spans):
            if kind := classify(text[start:end]):
                learned_spans.append(Span(LEARNED_KIND_PREFIX + kind, start, end))
            elif parts:
                learned_spans += formats.secrets_among(text, parts)
        rule_spans = (
            _find_rule_spans(text, whole_matches) if spans and whole_matches else spans
        )
        yield text, sorted(rule_spans + learned_spans, key=lambda span: span.start)


def _iter_gaps(text: str, spans: Iterable[Span]) -> Iterator[tuple[int, int]]:
    """Yield the bounds of the gaps before, between and after ``spans``, which must be sorted by start."""
    max_end = 0
    for index, span in enumerate(spans):
        if span.start > max_end or index == 0:
            yield max_end, span.start
        max_end = max(max_end, span.end)
    yield max_end, len(text)


def _extract_gap_texts(text: str, spans: Iterable[Span]) -> list[str]:
    return [text[start:end] for start, end in _iter_gaps(text, spans)]
