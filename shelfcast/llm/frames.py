"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.sources.scratch import IterationState, pin

DIGEST_BYTES = 16
# Approximate size of a row with a few numeric columns. The broadcast limit is measured in such rows.
ROW_BYTES = 64
CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def digest(value: Column) -> Column:
    """Return a 128-bit hash of ``value``, wide enough to avoid collisions across trillions of texts."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def row_key() -> Column:
    """Return a surrogate key for documents whose id may be null or not unique. Only duplicate rows share a key."""
    return digest(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit(":"),
            sanitize_text(),
        )
    )


def store(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory and read it back, cleaning up its upstream shuffle files.

    Those shuffles are as large as the corpus and are no longer needed once the table is written.
    """
    with _checkpoint_conf(df.sparkSession):
        return pin(df)


class RollingCheckpoint(IterationState):
    """A checkpoint whose ``rows`` are rewritten on each loop iteration. Only the latest version is kept on disk."""

    def replace(self, df: DataFrame) -> None:
        with _checkpoint_conf(df.sparkSession):
            super().replace(df)


@contextmanager
def _checkpoint_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in CHECKPOINT_CONF}
    for name, value in CHECKPOINT_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def join_side(stored_df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Count a checkpointed table and add a broadcast hint if it is small. Each row counts as ``row_weight`` rows.

    Larger tables use a regular shuffle join, where adaptive query execution splits skewed keys.
    """
    return broadcast_if_small(stored_df, stored_df.count() * row_weight)


def broadcast_text_if_small(stored_df: DataFrame) -> DataFrame:
    """Like ``join_side``, but for tables with unbounded strings, whose bytes count toward the broadcast limit."""
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in stored_df.dtypes
        if dtype == "string"
    )
    (total_bytes,) = stored_df.agg(
        F.sum(sum(lengths, F.lit(ROW_BYTES).cast("long")))
    ).first()
    return broadcast_if_small(stored_df, (total_bytes or 0) // ROW_BYTES)


def join_by_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which has one row per ``row_key``. Its columns replace same-named columns in ``docs``."""
    result_cols = [name for name in results.columns if name != "row_key"]
    left = docs.drop(*result_cols).alias("docs")
    right = results.alias("findings")
    joined = left.join(right, row_key() == F.col("findings.row_key"), "left")
    return joined.select("docs.*", *(f"findings.{name}" for name in result_cols))
