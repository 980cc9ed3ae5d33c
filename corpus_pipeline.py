"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and tokenisation.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last returns exactly the ``documents`` columns, which prevents column name collisions. Empty input produces
empty output, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import secret_scan
from shelfcast.llm.decontamination import flag_contaminated
from shelfcast.llm.frames import RollingCheckpoint
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.pieces import encode_pieces
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.tables import (
    DOCUMENT_COLUMNS,
    MULTILINGUAL_RANKS_FILE,
    PIECE_MODEL_FILE,
    read_table,
    tokenizer_file,
)
from shelfcast.sources.scratch import temporary


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    tokenizer_files = tokenizer_file(PIECE_MODEL_FILE), tokenizer_file(
        MULTILINGUAL_RANKS_FILE
    )
    evaluated_df = evaluate_quality(docs.select(*DOCUMENT_COLUMNS), *tokenizer_files)
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), MinHash(shingle_words=5, threshold=0.8)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars`` for modified texts. No rows are dropped."""
    secret_formats = secret_scan.fit_secret_formats(secret_scan.label_by_rules(docs))
    redacted_df = secret_scan.redact_secrets(
        docs.select(*DOCUMENT_COLUMNS), secret_formats
    )
    n_chars = F.when(F.col("n_redacted") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ids, verified by round-trip decoding. Null and empty texts produce no tokens."""
    return encode_pieces(
        docs.select(*DOCUMENT_COLUMNS), tokenizer_file(PIECE_MODEL_FILE)
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet in the shared directory.

    After each checkpoint is written, the stage's temporary tables and the previous checkpoint are released.
    """
    checkpoint = RollingCheckpoint(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        with temporary(spark):
            checkpoint.replace(stage(spark, checkpoint.rows, sf_dir))
    return checkpoint.rows
