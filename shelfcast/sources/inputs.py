"""Readers for the input tables. Each table is a file or folder at ``<source>/<name>.parquet``.

An output folder can also be used as a source, so any job can run on the stored tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.defaults import SERIES_DAY_KEYS
from shelfcast.sources import catalog, files
from shelfcast.sources.published import OutputStore, Snapshot
from shelfcast.sources.tables import SALES, INPUT_TO_STORED_TABLE, Table

# By default, a file stream silently skips new files whose timestamp is more than a week older than the latest file's.
MAX_FILE_AGE = "36500d"


def _input_path(source: str, table: Table) -> str:
    return f"{str(source).rstrip('/')}/{table.name}.parquet"


def read(
    spark: SparkSession, source: str, table: Table, missing_ok: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. With ``missing_ok``, a missing table reads as empty."""
    if not files.exists(spark, _input_path(source, table)):
        if table in INPUT_TO_STORED_TABLE and (
            snapshot := OutputStore(spark, source).snapshot()
        ).has(INPUT_TO_STORED_TABLE[table]):
            return read_published_table(snapshot, INPUT_TO_STORED_TABLE[table]).select(
                *table.columns
            )
        if missing_ok:
            return table.empty(spark)
    return read_source_table(spark, source, table)


def read_source_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read an input table with no fallback to a stored table, since republishing one would make old data look new."""
    return spark.read.schema(table.schema).parquet(_input_path(source, table))


def read_published_table(
    snapshot: Snapshot, table: Table, partitions: Sequence[str] | None = None
) -> DataFrame:
    """Read a published table, or only the given ``partitions``. Full reads use the bucketed copy if it is current.

    Merged sales rows without an id get a negative surrogate id, hashed from their key.
    """
    if partitions is None and catalog.has_current_bucketed_copy(snapshot, table):
        return catalog.read_bucketed_copy(snapshot, table)
    if table != SALES:
        return snapshot.read(table, partitions)
    surrogate_id = F.xxhash64(*SERIES_DAY_KEYS).bitwiseOR(-(1 << 63))
    return snapshot.read(SALES, partitions).withColumn(
        "id", F.coalesce("id", surrogate_id)
    )


def read_stream(
    spark: SparkSession, source: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    path = _input_path(source, table)
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as model weights, without needing Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
