"""CSV I/O: ingest raw lines, and export tables with headers and ISO dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.published import Publication, Snapshot
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import Table

CSV_OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd"}

# Spark pads part file numbers to five digits, so file name order matches partition order only up to this limit.
MAX_ORDERED_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the text files at ``path``, with a ``position`` column that orders them within each file.

    Large files are split across tasks. The result is materialized because positions depend on those splits.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("in_block")
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        position.alias("position"),
        F.col("value").alias("line_text"),
    )
    return pin(lines_df)


def write_csv(publication: Publication, table: Table, df: DataFrame) -> None:
    """Publish ``df`` as CSV with one file per partition, replacing any previous export."""
    table.conform(df).write.options(**CSV_OPTIONS).csv(
        publication.replace_files(table.name)
    )


def read_csv(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a published CSV export, failing on a header mismatch or a malformed line."""
    paths = snapshot.paths(table.name)
    if not paths:
        return table.empty(snapshot.spark)
    return (
        snapshot.spark.read.schema(table.schema)
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(paths)
    )
