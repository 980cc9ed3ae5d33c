"""Read stores, products and sales from a SQLite file, for retail chains migrating off SQLite."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.tables import Table

SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")
BATCH_ROWS = 50_000


def read_sqlite(
    spark: SparkSession, path: str, table: Table, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Read a table in parallel, with one rowid range per task. Dates must be stored as ISO strings.

    The file is opened read-only and must be available at the same ``path`` on every executor.
    """
    db_uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    range_starts = _get_range_starts(db_uri, table, rows_per_task)
    query = f"SELECT {', '.join(table.columns)} FROM {table.name} WHERE rowid >= ? ORDER BY rowid LIMIT ?"
    source_schema = StructType.fromDDL(table.schema.replace(" DATE", " STRING"))
    record_type = pa.struct(to_arrow_schema(source_schema))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as connection:
            for task_id in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                cursor = connection.execute(
                    query, (range_starts[task_id], rows_per_task)
                )
                while rows := cursor.fetchmany(BATCH_ROWS):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    tasks_df = spark.range(len(range_starts), numPartitions=max(len(range_starts), 1))
    return table.conform(tasks_df.mapInArrow(read_ranges, source_schema))


def _get_range_starts(db_uri: str, table: Table, rows_per_task: int) -> list[int]:
    """Return every ``rows_per_task``-th rowid, so that gaps in the ids do not skew task sizes."""
    offset_query = f"SELECT rowid FROM {table.name} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    with closing(sqlite3.connect(db_uri, uri=True)) as connection:
        range_starts, row = (
            [],
            connection.execute(offset_query, (-(2**63), 0)).fetchone(),
        )
        while row:
            range_starts.append(row[0])
            row = connection.execute(offset_query, (row[0], rows_per_task)).fetchone()
    return range_starts
