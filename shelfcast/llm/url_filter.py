"""Allow or block pages by URL, using rules first and falling back to a naive Bayes classifier.

Hostnames concatenate words, as in "bestcasinobonus". A unigram model segments them with the Viterbi algorithm,
so the weight learned for "casino" generalises to unseen hosts.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches, split_by_size, map_batches
from shelfcast.llm.frames import digest, join_side, store, broadcast_text_if_small
from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.shipping import ship_library

ALLOW, BLOCK = "allow", "block"

# Words that mark a host as gambling, adult content, drug spam, advertising or abuse.
BLOCK_WORDS = (
    *(
        "bet",
        "bets",
        "betting",
        "casino",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
        "slots",
    ),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "popunder"),
    *("keygen", "malware", "phishing", "spam", "warez"),
)

# Maximum length of the word prefix used as a join key. Longer words are compared in full after the join.
STEM_LETTERS = 24
# Minimum probability assigned to a listed word, even if it is rarer in the corpus.
LISTED_WORD_PROBABILITY = 1e-4
# Approximate number of substrings a task holds in memory. A name yields up to STEM_LETTERS substrings per letter.
BATCH_SUBSTRINGS = 500_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LETTERS_OR_DIGITS = re.compile(r"([^\W\d_]+)|\d+")
_NUMBER_TOKEN = "0"
_LETTER_COST = math.log(len(string.ascii_lowercase))


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Segmenter:
    """An in-memory unigram model with a negative log probability per word and an out-of-vocabulary cost."""

    costs: Mapping[str, float]
    unseen_cost: float

    @classmethod
    def from_counts(
        cls, counts: Mapping[str, float], listed: Iterable[str] = ()
    ) -> Segmenter:
        total = max(sum(counts.values()), 1 / LISTED_WORD_PROBABILITY)
        counts = {
            **counts,
            **{
                word: max(counts.get(word, 0), total * LISTED_WORD_PROBABILITY)
                for word in listed
            },
        }
        return cls(
            {word: math.log(total / count) for word, count in counts.items()},
            math.log(total),
        )

    @cached_property
    def _lengths(self) -> set[int]:
        return set(map(len, self.costs)) - {0}

    def split(self, name: str) -> list[str]:
        """Return the most likely segmentation of ``name``.

        Unknown words incur an extra per-letter cost. Ties go to the longest final word.
        """
        best, unknown = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(unknown, (best[-1][0] + self.unseen_cost, end - 1))
            unknown = cost + _LETTER_COST, start
            starts = (end - length for length in self._lengths if length <= end)
            known = (
                (best[start][0] + self.costs.get(name[start:end], math.inf), start)
                for start in starts
            )
            best.append(min([unknown, *known]))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


@dataclass(frozen=True)
class Vocabulary:
    """A distributed unigram model. Like ``Segmenter``, but ``costs`` is a DataFrame of ``word`` and ``cost``."""

    costs: DataFrame
    unseen_cost: float


@dataclass(frozen=True)
class NaiveBayes:
    """The prior log odds of blocking, and a DataFrame of the log-odds ``weight`` that each ``token`` adds."""

    prior: float
    weights: DataFrame


def fit_vocabulary(texts: DataFrame, listed: Iterable[str] = BLOCK_WORDS) -> Vocabulary:
    """Fit a unigram model on the words in ``text`` plus ``listed``, with costs as in ``Segmenter.from_counts``.

    Null and empty texts have no words, word length is unlimited, and duplicate rows are each counted. Empty
    input produces a vocabulary of only the listed words.
    """
    words = texts.select(F.explode(F.split("text", r"\P{L}+")).alias("word"))
    non_empty_words = words.filter(F.col("word") != "")
    counts = store(non_empty_words.groupBy(F.lower("word").alias("word")).count())
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1 / LISTED_WORD_PROBABILITY)
    min_counts = dict.fromkeys(listed, total * LISTED_WORD_PROBABILITY)
    is_listed = F.col("word").isin(*min_counts)
    listed_counts = (
        create_local_df(
            texts.sparkSession, list(min_counts.items()), "word string, count double"
        )
        .unionByName(counts.filter(is_listed))
        .groupBy("word")
        .agg(F.max("count").alias("count"))
    )
    cost = F.log(F.lit(total) / F.col("count")).alias("cost")
    return Vocabulary(
        counts.filter(~is_listed).unionByName(listed_counts).select("word", cost),
        math.log(total),
    )


def extract_visible_text(html: str = "html") -> Column:
    """Strip tags, scripts and styles from an HTML column."""
    return F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>", " "
    )


def add_url_features(
    pages: DataFrame, rules: Sequence[UrlRule], segmenter: Segmenter | Vocabulary
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``, ``host_words`` and ``path_words``.

    The host follows the first ``://`` and is ASCII-lowercased. If ``url`` is null or has no ``://``, host and path
    are empty. Block rules win ties between equally long rules. Existing columns with these names are replaced.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    if isinstance(segmenter, Segmenter):
        costs = create_local_df(
            pages.sparkSession,
            list(segmenter.costs.items()),
            "word string, cost double",
        )
        segmenter = Vocabulary(costs, segmenter.unseen_cost)

    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    features = (
        pages.drop("host_words", "path_words")
        .withColumns({"host": host, "path": F.regexp_extract(url, _URL_PATTERN, 2)})
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumns(
            {"rule": F.col("rule")["name"], "verdict": F.col("rule")["verdict"]}
        )
    )
    parts = features.select(F.explode(F.array("host", "path")).alias("part")).distinct()
    segmented = _broadcast_words_if_small(_segment_url_parts(parts, segmenter)).alias(
        "split"
    )
    for column in ("host", "path"):
        joined = features.alias("pages").join(
            segmented, F.col(f"pages.{column}") == F.col("split.part"), "left"
        )
        features = joined.select(
            "pages.*", F.coalesce("split.words", F.lit([])).alias(f"{column}_words")
        )
    return features


def blocked_by_rule_or_word(block_words: Sequence[str] = BLOCK_WORDS) -> Column:
    """Return a weak label for unlabelled URL features: true if a rule blocks or the host contains a block word."""
    return F.col("verdict").eqNullSafe(BLOCK) | F.arrays_overlap(
        "host_words", F.lit(list(block_words))
    )


def fit_naive_bayes(
    features: DataFrame, is_blocked: Column, smoothing: float = 1.0
) -> NaiveBayes:
    """Fit a multinomial naive Bayes model on the URL tokens of rows whose ``is_blocked`` label is not null."""
    # Append an empty sentinel token to each URL so the same aggregation also produces the class counts.
    tokens = F.explode(F.array_append(_url_tokens(), "")).alias("token")
    labelled = features.filter(is_blocked.isNotNull()).select(
        is_blocked.alias("label"), tokens
    )
    count_exprs = F.count_if(~F.col("label")).alias(ALLOW), F.count_if("label").alias(
        BLOCK
    )
    counts = store(labelled.groupBy("token").agg(*count_exprs))
    is_sentinel = F.col("token") == ""
    allow_count = F.col(ALLOW) + smoothing
    block_count = F.col(BLOCK) + smoothing
    log_odds = dict(
        counts.groupBy(is_sentinel)
        .agg(F.log(F.sum(block_count) / F.sum(allow_count)))
        .collect()
    )
    # Use decimals so the score does not depend on summation order.
    weight = (F.log(block_count / allow_count) - log_odds.get(False, 0.0)).cast(
        "decimal(16, 12)"
    )
    return NaiveBayes(
        log_odds.get(True, 0.0),
        counts.filter(~is_sentinel).select("token", weight.alias("weight")),
    )


def classify_urls(features: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add ``block_score``, the log odds of blocking, and fill in ``verdict`` where no rule matched.

    A positive score blocks, and a zero score allows. Unseen tokens are ignored, and a URL with no tokens,
    such as a null or empty one, is allowed. Long URLs are not truncated. Rows are scored independently, so null
    ids and duplicate rows pass through, and empty input returns no rows.
    """
    key = digest(F.array_join(_url_tokens(), " "))
    tokens = features.select(
        key.alias("key"), F.explode(_url_tokens()).alias("token")
    ).distinct()
    sums = (
        tokens.join(broadcast_text_if_small(model.weights), "token")
        .groupBy("key")
        .agg(F.sum("weight").alias("evidence"))
    )
    pages = features.drop("block_score").alias("pages")
    joined = pages.join(
        join_side(store(sums)).alias("sums"), key == F.col("sums.key"), "left"
    )
    log_odds = model.prior + F.coalesce(
        F.col("sums.evidence").cast("double"), F.lit(0.0)
    )
    scored = joined.select("pages.*", log_odds.alias("block_score"))
    should_block = (F.col("block_score") > 0) & (
        F.size("host_words") + F.size("path_words") > 0
    )
    return scored.withColumn(
        "verdict", F.coalesce("verdict", F.when(should_block, BLOCK).otherwise(ALLOW))
    )


def _segment_url_parts(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Segment each distinct host or path ``part`` into ``words``, dropping parts that have none.

    A name is a run of consecutive letters within a part.
    """

    def extract_names(parts: pa.Array) -> pa.Array:
        matches = [
            _LETTERS_OR_DIGITS.findall(unquote(part).lower())
            for part in parts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    ship_library(parts.sparkSession)
    parts_with_names = store(
        parts.withColumn("names", F.arrow_udf(extract_names, "array<string>")("part"))
    )
    # A part can be long, so keep it only on the row for its first name.
    names = (
        parts_with_names.withColumn("key", digest(F.col("part")))
        .select("key", "part", F.posexplode("names").alias("place", "name"))
        .withColumn("part", F.when(F.col("place") == 0, F.col("part")))
    )
    segmented = _segment_names(
        names.select("name").filter(F.col("name") != "").distinct(), vocabulary
    )
    indexed_words = F.struct(
        "place", F.coalesce("words", F.lit([_NUMBER_TOKEN])).alias("words")
    )
    return (
        names.join(_broadcast_words_if_small(segmented), "name", "left")
        .groupBy("key")
        .agg(
            F.max("part").alias("part"),
            F.flatten(F.sort_array(F.collect_list(indexed_words))["words"]).alias(
                "words"
            ),
        )
        .drop("key")
    )


def _segment_names(names: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Segment each distinct ``name`` into ``words``. Viterbi only needs its substrings' costs, fetched by a join."""
    unseen_cost = vocabulary.unseen_cost

    def generate_substrings(batches: Batches) -> Iterator[Sequence]:
        pairs = (
            (key, name[start:end])
            for batch in batches
            for key, name in zip(
                batch["key"].to_pylist(), batch["name"].to_pylist(), strict=True
            )
            for end in range(1, len(name) + 1)
            for start in range(max(end - STEM_LETTERS, 0), end)
        )
        while chunk := list(islice(pairs, BATCH_SUBSTRINGS)):
            yield [key for key, _ in chunk], [word for _, word in chunk]

    def segment_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_by_size(batches, "name", BATCH_SUBSTRINGS // STEM_LETTERS):
            rows = zip(
                batch["name"].to_pylist(), batch["costs"].to_pylist(), strict=True
            )
            yield batch["name"], [
                Segmenter(dict(costs or ()), unseen_cost).split(name)
                for name, costs in rows
            ]

    names = store(names.withColumn("key", digest(F.col("name"))))
    substrings = map_batches(names, "key binary, stem string", generate_substrings)
    vocab = vocabulary.costs.withColumn("stem", F.substring("word", 1, STEM_LETTERS))
    candidates = store(vocab.join(substrings.select("stem").distinct(), "stem"))
    is_short = F.col("word") == F.col("stem")
    matches = substrings.join(join_side(candidates.filter(is_short)), "stem")
    if not (long_words := candidates.filter(~is_short)).isEmpty():
        prefix_matches = (
            substrings.join(long_words.select("stem"), "stem", "semi")
            .distinct()
            .join(long_words, "stem")
        )
        matches = matches.unionByName(
            prefix_matches.join(names, "key")
            .filter(F.contains("name", "word"))
            .drop("name")
        )
    cost_maps = matches.groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias("costs")
    )
    return map_batches(
        names.join(cost_maps, "key", "left"),
        "name string, words array<string>",
        segment_batches,
    )


def _broadcast_words_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for a join, adding a broadcast hint if its total number of ``words`` is small."""
    stored_df = store(df)
    return broadcast_if_small(
        stored_df, stored_df.agg(F.sum(F.size("words"))).first()[0] or 0
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _url_tokens() -> Column:
    """Return a URL's tokens. Path words are prefixed with a slash to distinguish them from host words.

    Tokens are deduplicated per URL so that a single URL repeating a word cannot dominate its class.
    """
    return F.array_union(
        "host_words", F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    )
