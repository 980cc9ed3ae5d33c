"""Quality filters based on tokeniser fertility: prose in a language tokenises consistently, and junk text does not.

Every text is tokenised with two public vocabularies. All-caps text and noise have few characters per token, broken
encodings trigger byte fallback, and menus and keyword lists repeat their tokens. Typical values vary by language
and script, so the tolerance bands are set around the corpus's own medians.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays, text_statistics
from shelfcast.llm.batches import add_columns
from shelfcast.llm.chunks import ChunkEncoder, byte_level_boundaries, make_batch_encoder
from shelfcast.llm.frames import join_side, store
from shelfcast.llm.piece_transducer import compile_transducer
from shelfcast.llm.pieces import read_piece_model

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Entropy is computed over blocks of this many tokens, so that texts of different lengths are comparable.
ENTROPY_BLOCK_TOKENS = 128
# Pre-tokenisation pattern for byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Equivalent pattern that matches long whitespace runs in chunks; one step per character would overflow the regex stack.
_BOUNDED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:(?>\s{500})(?=\s\s))*\s+(?!\S)"
)

METRIC_COLUMNS = (
    "chars_per_piece",
    "chars_per_token",
    "fallback_share",
    "token_entropy",
)
# Metrics are rounded to this many decimals before taking medians, which bounds the size of each group's histogram.
MEDIAN_DECIMALS = 3

# Typical (min, max) for prose of each of the METRIC_COLUMNS, used when the corpus has no reliable medians.
# The vocabularies merge Latin and Cyrillic letters, split most other scripts into characters, and use bytes otherwise.
LATIN_PROSE_RANGES = ((1.5, 4.5), (2.4, 5.0), (0.0, 0.02), (0.84, 1.0))
BYTE_FALLBACK_PROSE_RANGES = ((0.8, 2.0), (0.5, 3.0), (0.0, 0.3), (0.58, 1.0))
PROSE_RANGES_BY_SCRIPT = {
    text_statistics.NO_SCRIPT: LATIN_PROSE_RANGES,
    "latin": LATIN_PROSE_RANGES,
    "cyrillic": ((1.5, 3.5), (1.5, 4.0), (0.0, 0.02), (0.84, 1.0)),
    "other": ((0.33, 1.5), (0.33, 2.5), (0.0, 1.0), (0.45, 1.0)),
}


@dataclass(frozen=True)
class ToleranceBands:
    """Allowed deviation of a text's metrics from the medians for its language and script.

    The margins for characters per piece and per token are fractions of the median. Pieces have a wider lower
    margin because they encode numbers digit by digit. The fallback share may be up to ``more_fallback`` above its
    median, and the entropy up to ``less_entropy`` below. Short texts have higher variance, so the margins for a
    text of ``n`` pieces are scaled by ``sqrt(1 + short_text_pieces / n)``. A language with fewer than
    ``fewest_documents`` documents falls back to the medians of its script. Scripts below that threshold, and texts
    without letters, would only be compared with themselves, so their margins are applied to fixed ranges instead.
    """

    fewer_chars_per_piece: float = 0.3
    fewer_chars_per_token: float = 0.2
    more_chars: float = 1.0
    more_fallback: float = 0.15
    less_entropy: float = 0.05
    short_text_pieces: int = 100
    fewest_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    piece_model_path: str,
    ranks_path: str,
    bands: ToleranceBands = ToleranceBands(),
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns from ``measure``, plus ``base_failed``, ``band``, the rejection ``reasons`` and ``kept``.

    ``band`` identifies the baseline used: the ``language`` medians, the ``script`` medians, or ``fixed`` ranges.
    The base rules reject texts with fewer than 10 words, or with over 20% of their words in repeated 5-grams, so null
    and empty texts are rejected. Long texts are not truncated. A null ``lang`` falls back to the script's baseline.
    Every row is returned, and duplicates and rows with null ids count towards the medians like any other. Band limits
    are inclusive. Empty input gives empty output. ``lang`` and ``keep_columns`` (default: all) are retained unless
    replaced by a new column of the same name.
    """
    keep_columns = (
        None if keep_columns is None else list(dict.fromkeys([*keep_columns, "lang"]))
    )
    metrics_df = store(measure(docs, piece_model_path, ranks_path, keep_columns))
    return apply_tolerance_bands(
        metrics_df, compute_median_metrics(metrics_df, bands.fewest_documents), bands
    )


def measure(
    docs: DataFrame,
    piece_model_path: str,
    ranks_path: str,
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add each text's basic counts, ``script``, ``n_pieces`` and the ``METRIC_COLUMNS``, which are 0 for empty texts.

    ``chars_per_token`` uses the byte-level BPE rank file, and the other metrics use the SentencePiece model.
    ``token_entropy`` is normalised by the maximum possible entropy for the number of tokens.
    """
    model_bytes = read_piece_model(piece_model_path)
    ranks_bytes = Path(ranks_path).read_bytes()

    def compute_metrics(texts: pa.Array) -> Sequence:
        transducer = compile_transducer(model_bytes)
        n_chars = text_statistics.count_code_points(texts)
        n_tokens = np.maximum(
            np.diff(_build_tiktoken_encoder(ranks_bytes).encode(texts)[1]), 1
        )
        ids, offsets = transducer.encode(transducer.normaliser.apply(texts))
        n_pieces = np.maximum(np.diff(offsets), 1)
        n_fallback = arrays.row_sums(transducer.is_fallback[ids], offsets)
        metrics = (
            n_chars / n_pieces,
            n_chars / n_tokens,
            n_fallback / n_pieces,
            _normalised_entropy(ids, offsets),
        )
        return (
            *text_statistics.counts(texts),
            text_statistics.detect_main_scripts(texts),
            np.diff(offsets),
            *metrics,
        )

    metrics_schema = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
    schema = f"{text_statistics.COUNTS_SCHEMA}, script string, n_pieces long, {metrics_schema}"
    return add_columns(docs, schema, compute_metrics, keep_columns)


def compute_median_metrics(
    metrics_df: DataFrame, min_documents: int = ToleranceBands.fewest_documents
) -> DataFrame:
    """Return the median metrics (``typical``) by ``script`` and ``lang``, over texts that pass the base rules.

    The row with a null ``lang`` aggregates the whole script.
    """
    lang_keys = F.array_distinct(F.array(F.col("lang").cast("string"), F.lit(None)))
    medians = F.struct(
        *(
            F.median(F.round(name, MEDIAN_DECIMALS)).alias(name)
            for name in METRIC_COLUMNS
        )
    )
    return store(
        metrics_df.filter(~_fails_base_rules())
        .select("script", F.explode(lang_keys).alias("lang"), *METRIC_COLUMNS)
        .groupBy("script", "lang")
        .agg(medians.alias("typical"), F.count("*").alias("documents"))
        .filter(F.col("lang").isNull() | (F.col("documents") >= min_documents))
    )


def apply_tolerance_bands(
    metrics_df: DataFrame,
    medians_df: DataFrame,
    bands: ToleranceBands = ToleranceBands(),
) -> DataFrame:
    """Check each text's metrics against ``medians_df``, from this corpus or another, falling back to fixed ranges."""
    is_reliable = (F.col("script") != text_statistics.NO_SCRIPT) & (
        F.col("documents") >= bands.fewest_documents
    )
    medians_df = join_side(medians_df.filter(is_reliable))
    same_language = (F.col("judged.script") == F.col("own.script")) & (
        F.col("judged.lang") == F.col("own.lang")
    )
    same_script = (F.col("judged.script") == F.col("wider.script")) & F.col(
        "wider.lang"
    ).isNull()
    joined_df = (
        metrics_df.drop("base_failed", "band", "reasons", "kept")
        .alias("judged")
        .join(medians_df.alias("own"), same_language, "left")
        .join(medians_df.alias("wider"), same_script, "left")
    )
    baseline = F.coalesce("own.typical", "wider.typical", _clamp_to_prose_ranges())
    margin_scale = F.sqrt(
        1 + bands.short_text_pieces / F.greatest("n_pieces", F.lit(1))
    )
    deviations = {
        name: (F.col(name) - baseline[name]) / margin_scale for name in METRIC_COLUMNS
    }
    piece_deviation, token_deviation = (
        deviations[name] / baseline[name]
        for name in ("chars_per_piece", "chars_per_token")
    )
    rules = {
        "base_rules": _fails_base_rules(),
        "few_chars_per_token": (piece_deviation < -bands.fewer_chars_per_piece)
        | (token_deviation < -bands.fewer_chars_per_token),
        "many_chars_per_token": F.greatest(piece_deviation, token_deviation)
        > bands.more_chars,
        "byte_fallback": deviations["fallback_share"] > bands.more_fallback,
        "low_entropy": deviations["token_entropy"] < -bands.less_entropy,
    }
    reasons = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    band = F.when(F.isnotnull("own.typical"), "language").when(
        F.isnotnull("wider.typical"), "script"
    )
    result_columns = (
        _fails_base_rules().alias("base_failed"),
        band.otherwise("fixed").alias("band"),
        reasons.alias("reasons"),
    )
    result_df = joined_df.select("judged.*", *result_columns)
    return result_df.withColumn("kept", F.size("reasons") == 0)


def _clamp_to_prose_ranges() -> Column:
    """Return the fallback baseline: a text's own metrics, clamped to the fixed ranges for its script."""

    def clamp(ranges: Sequence[tuple[float, float]]) -> Column:
        limits = zip(METRIC_COLUMNS, ranges, strict=True)
        return F.struct(
            *(
                F.least(F.greatest(name, F.lit(low)), F.lit(high)).alias(name)
                for name, (low, high) in limits
            )
        )

    script_cases = (
        F.when(F.col("judged.script") == script, clamp(ranges))
        for script, ranges in PROSE_RANGES_BY_SCRIPT.items()
    )
    return F.coalesce(*script_cases, clamp(BYTE_FALLBACK_PROSE_RANGES))


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


@lru_cache(maxsize=1)
def _build_tiktoken_encoder(content: bytes) -> ChunkEncoder:
    lines = (line.rpartition(b" ") for line in content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_BOUNDED_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return ChunkEncoder(
        byte_level_boundaries(), make_batch_encoder(encoding.encode_ordinary)
    )


def _normalised_entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy of each text's token blocks, divided by the maximum (all tokens in each block distinct)."""
    text_block_offsets = arrays.lengths_to_offsets(
        -(-np.diff(offsets) // ENTROPY_BLOCK_TOKENS)
    )
    text_indices = arrays.owners(text_block_offsets)
    block_starts = offsets[text_indices] + ENTROPY_BLOCK_TOKENS * (
        np.arange(text_block_offsets[-1]) - text_block_offsets[text_indices]
    )
    block_bounds = np.append(block_starts, len(ids))
    run_offsets = arrays.run_offsets(np.sort(arrays.owners(block_bounds) << 32 | ids))
    counts = np.arange(ENTROPY_BLOCK_TOKENS + 1)
    n_log_n = counts * np.log2(np.maximum(counts, 1))
    max_bits = arrays.row_sums(n_log_n[np.diff(block_bounds)], text_block_offsets)
    redundant_bits = arrays.row_sums(
        n_log_n[np.diff(run_offsets)], np.searchsorted(run_offsets, offsets)
    )
    return (max_bits - redundant_bits) / np.maximum(max_bits, 1)
