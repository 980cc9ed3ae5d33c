"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Public vocabularies used by the jobs: a SentencePiece model, a tokenizers file and a tiktoken rank file.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``<source>/<name>.parquet``."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
