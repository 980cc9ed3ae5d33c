"""Distribute this library to the executors for steps that run Python workers."""

from __future__ import annotations

import gc
import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfcast.sources import files, scratch

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors via the shared folder."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # The library was submitted as an archive, which Spark has already distributed.
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            zip_path = (
                f"{scratch.get_run_folder(spark)}/{package_dir.name}-{uuid4().hex}.zip"
            )
            files.write_new_file(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
            _shipped_contexts.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Exclude a Python worker's imports from garbage collection. Call this in stages with many short tasks.

    Workers run a GC after every task, and traversing pandas and Arrow objects can take longer than the task itself.
    """
    gc.freeze()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
