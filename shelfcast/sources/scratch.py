"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
INLINE_ROWS = 5_000

# Folders created inside the innermost ``temporary`` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only a local session falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return the session's subfolder of the shared folder. It is deleted when the application ends."""
    return _create_run_folder(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when the application or the ``temporary`` block ends."""
    folder = f"{get_run_folder(spark)}/{uuid4().hex}"
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that the current thread created inside the block."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            files.remove_scratch_folder(spark, folder)


@cache
def _create_run_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def pin(
    rows: DataFrame, reader: SparkSession | None = None, row_count: int | None = None
) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Downstream steps get column pruning, filter pushdown and accurate size statistics for join planning. If
    ``row_count`` is known and at most ``INLINE_ROWS``, the result is inlined into the query plan instead.
    """
    spark = reader or rows.sparkSession
    if row_count is not None and row_count <= INLINE_ROWS:
        return spark.createDataFrame(rows.toArrow()).coalesce(1)
    return _write(rows, new_scratch_path(spark), spark)


def with_session_conf(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``rows`` in a new session with ``settings`` applied, so the caller's other queries are unaffected."""
    spark = rows.sparkSession.newSession()
    view_name = f"rows_{uuid4().hex}"
    for name, value in settings.items():
        spark.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``pin``, this preserves partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _temporary_folders.get([]).append(_get_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def _get_checkpoint_folder(frozen: DataFrame) -> str:
    return frozen._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()


class IterationState:
    """Holds the ``rows`` that a loop replaces on each iteration. Only the latest version is kept in storage."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder = new_scratch_path(rows.sparkSession)
        self._version = 0

    def replace(self, rows: DataFrame) -> None:
        self.rows = _write(
            rows, f"{self._folder}/{self._version + 1}", rows.sparkSession
        )
        files.remove_scratch_folder(
            rows.sparkSession, f"{self._folder}/{self._version}"
        )
        self._version += 1


class CheckpointedIterationState:
    """Like ``IterationState``, but preserves partitioning. The initial ``rows`` are never deleted."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> None:
        self.rows = checkpoint_rows(rows)
        if self._folder:
            files.remove_scratch_folder(rows.sparkSession, self._folder)
        self._folder = _get_checkpoint_folder(self.rows)


def _write(rows: DataFrame, folder: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(folder)
    return reader.read.schema(rows.schema).parquet(folder)
