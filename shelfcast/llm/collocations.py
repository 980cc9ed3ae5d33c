"""Collocation mining: find frequent phrases whose parts rarely occur separately.

Each phrase is scored by the minimum Dice coefficient over all two-way splits, so a high score requires a strong
association at every word boundary. N-gram counts come from ``phrase_counts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import floor_divide, to_wide_decimal
from shelfcast.llm.frames import store, broadcast_text_if_small
from shelfcast.llm.phrase_counts import count_phrases
from shelfcast.operators.groups import Grouping

# Scores are Dice coefficients scaled by this factor and stored as integers.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    least_count: int = 30,
    max_words: int = 4,
    fragment_percent: int = 80,
) -> DataFrame:
    """Score each language's phrases of 2 to ``max_words`` words that occur at least ``least_count`` times.

    See ``score_phrases`` for the output schema. Only ``text`` and ``lang`` are read, and a null ``lang`` is treated as
    ``und``. Null and empty texts contribute no words, long texts are not truncated, and duplicate rows are each
    counted. Empty input returns no rows.
    """
    if least_count < 1 or max_words < 2:
        raise ValueError("a collocation has to occur, and to have two words")
    return score_phrases(count_phrases(docs, least_count, max_words), fragment_percent)


def score_phrases(counts_df: DataFrame, fragment_percent: int = 80) -> DataFrame:
    """Score each phrase by its minimum Dice coefficient, using exact arithmetic.

    Returns ``lang``, ``phrase``, ``a`` (phrase count), ``l`` and ``r`` (left and right part counts), ``n`` (total words
    in the language) and ``score``. The parts come from the lowest-scoring split, with ties broken by earliest position.
    A phrase is dropped as a fragment if a longer phrase containing it has at least ``fragment_percent`` percent of
    its count.
    """
    num_words = F.size("words")
    phrases_df = counts_df.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    phrases_df = phrases_df.filter(num_words > 1)
    part_counts_df = broadcast_text_if_small(
        counts_df.select("lang", "phrase", "count")
    )

    def slice_phrase(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("words", start + 1, end - start), " ")

    split_pos = F.col("cut")
    score = floor_divide(
        to_wide_decimal(F.col("a")) * (2 * SCORE_SCALE),
        to_wide_decimal(F.col("l")) + to_wide_decimal(F.col("r")),
    )
    scored_df = (
        phrases_df.withColumn("cut", F.explode(F.sequence(F.lit(1), num_words - 1)))
        .withColumns(
            {
                "first": slice_phrase(F.lit(0), split_pos),
                "rest": slice_phrase(split_pos, num_words),
            }
        )
        .join(part_counts_df.toDF("lang", "first", "l"), ["lang", "first"])
        .join(part_counts_df.toDF("lang", "rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase")
        .agg(
            F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("weakest")
        )
        .select("lang", "phrase", "weakest.*")
    )
    superphrase_counts_df = (
        phrases_df.filter(num_words > 2)
        .withColumn("width", F.explode(F.sequence(F.lit(2), num_words - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), num_words - F.col("width")))
        )
        .groupBy(
            "lang",
            slice_phrase(F.col("start"), F.col("start") + F.col("width")).alias(
                "phrase"
            ),
        )
        .agg(F.max("a").alias("held"))
    )
    is_standalone = F.isnull("held") | (
        to_wide_decimal(F.col("held")) * 100
        < to_wide_decimal(F.col("a")) * fragment_percent
    )
    word_totals_df = broadcast_text_if_small(
        store(
            counts_df.filter(F.col("phrase") == "").select(
                "lang", F.col("count").alias("n")
            )
        )
    )
    collocations_df = (
        scored_df.join(superphrase_counts_df, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .join(word_totals_df, "lang")
    )
    return collocations_df.select("lang", "phrase", "a", "l", "r", "n", "score")


def rank_top_collocations(scored_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language with their ``rank``, ordered by score, count, then UTF-8 bytes.

    The data may be heavily skewed towards one language, so each language is ranked in slices.
    """
    ranked_df = Grouping(["lang"]).with_rank(
        store(scored_df), [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    return ranked_df.filter(F.col("rank") <= top_n).select(
        "lang", "rank", *scored_df.drop("lang").columns
    )
