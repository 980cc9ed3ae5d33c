"""Atomic table publishing with snapshot isolation for readers.

Spark writes every change to a new folder. A small manifest then lists the folders that make up each
table, and writing that manifest commits the change. Files are never overwritten or deleted, so a
failed job leaves the previous results readable and in-progress reads are unaffected.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import files, scratch
from shelfcast.sources.tables import Table

_PART = "part"
_WHOLE = ""
# Maximum number of layers (folders) to merge on read for a keyed table. Exceeding it triggers compaction.
MOST_LAYERS = 16


class Snapshot:
    """The tables and metadata of a single manifest, unaffected by later publications."""

    def __init__(self, spark: SparkSession, root: str, manifest: Mapping[str, Any]):
        self.spark = spark
        self.root = root
        self.version: int = manifest.get("version", 0)
        self.folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def parts(self, table: Table) -> list[str]:
        return sorted(self.folders.get(table.name, {}))

    def paths(self, name: str, parts: Sequence[str] | None = None) -> list[str]:
        """Return the folder paths for ``name``, optionally limited to the given partitions."""
        partition_folders = self.folders.get(name, {})
        selected_partitions = partition_folders if parts is None else parts
        return [
            f"{self.root}/{folder}"
            for partition in selected_partitions
            for folder in partition_folders.get(partition, [])
        ]

    def read(self, table: Table, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions.

        An unpublished table reads as empty. Missing or corrupt files in a published table raise
        an error.
        """
        paths = self.paths(table.name, parts)
        if not paths:
            return table.empty(self.spark)
        if table.key:
            return self._newest_rows(table, paths)
        reader = self.spark.read.schema(table.schema)
        if table.part in table.columns:
            return (
                reader.option("basePath", f"{self.root}/{table.name}")
                .parquet(*paths)
                .select(*table.columns)
            )
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def query(self, sql: str, tables: Sequence[Table], **parameters: Any) -> DataFrame:
        """Run ``sql``, where ``{name}`` refers to one of ``tables`` and ``:name`` is a bound parameter."""
        return self.spark.sql(
            sql, args=parameters, **{table.name: self.read(table) for table in tables}
        )

    def _newest_rows(self, table: Table, paths: Sequence[str]) -> DataFrame:
        layer_dfs = [
            self.spark.read.schema(table.schema).parquet(path) for path in paths
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = (
            layer_df.withColumn("_layer", F.lit(index))
            for index, layer_df in enumerate(layer_dfs)
        )
        latest_row = F.max_by(F.struct(*table.columns), "_layer").alias("_row")
        return (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*table.key)
            .agg(latest_row)
            .select("_row.*")
        )


class Publication(Snapshot):
    """An open transaction of written but unpublished changes. Reads through it include those changes."""

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the whole table with ``rows`` and return them read back from storage."""
        self.folders[table.name] = self._write(table, rows)
        return self.read(table)

    def replace_apart(
        self, table: Table, rows: DataFrame, split_condition: Column
    ) -> list[str]:
        """Replace the table in one write. Return the main folder, then the one for rows matching ``split_condition``.

        ``rows`` must have the table's types and be clustered by ``table.part``, which must be one of its columns.
        """
        folders = [self._new_folder(table.name), self._new_folder(table.name)]
        main_version, split_version = (folder.partition("=")[2] for folder in folders)
        versioned_df = rows.select(
            *table.columns,
            F.when(split_condition, split_version)
            .otherwise(main_version)
            .alias("version"),
        )
        versioned_df.write.mode("append").partitionBy("version", table.part).parquet(
            f"{self.root}/{table.name}"
        )
        partition_folders = self.folders[table.name] = {}
        for folder in folders:
            for partition, written_folders in self._parts_in(
                folder, table.part
            ).items():
                partition_folders.setdefault(partition, []).extend(written_folders)
        return folders

    def parts_outside(self, table: Table, folders: Sequence[str]) -> list[str]:
        """Return the table's partitions that have data outside the given ``folders``."""
        partition_folders = self.folders.get(table.name, {})
        return [
            partition
            for partition in partition_folders
            if not all(
                folder.startswith(tuple(folders))
                for folder in partition_folders[partition]
            )
        ]

    def withdraw_folder(self, table: Table, folder: str) -> None:
        """Remove the rows in ``folder`` from a table without deleting their files."""
        partition_folders = self.folders[table.name]
        remaining = {
            partition: [
                path
                for path in partition_folders[partition]
                if not path.startswith(folder)
            ]
            for partition in partition_folders
        }
        self.folders[table.name] = {
            partition: folders for partition, folders in remaining.items() if folders
        }

    def replace_files(self, name: str) -> str:
        """Return a new folder path for the caller to write to, which will be published as ``name``."""
        self.folders[name] = {_WHOLE: [self._new_folder(name)]}
        return self.paths(name)[0]

    @contextmanager
    def replace_parts(
        self, name: str, partition_column: str, retained_partitions: Sequence[str]
    ) -> Iterator[str]:
        """Like ``replace_files``, for output partitioned by ``partition_column``. Keeps ``retained_partitions``."""
        folder = self._new_folder(name)
        yield f"{self.root}/{folder}"
        self.folders[name] = {
            partition: self.folders[name][partition]
            for partition in retained_partitions
        } | self._parts_in(folder, partition_column)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return only those rows, read back from storage."""
        written_folders = self._write(table, rows)
        partition_folders = self.folders.setdefault(table.name, {})
        for partition, folders in written_folders.items():
            partition_folders.setdefault(partition, []).extend(folders)
        return Snapshot(
            self.spark, self.root, {"folders": {table.name: written_folders}}
        ).read(table)

    def rewrite(
        self,
        table: Table,
        parts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows. Other partitions are not read.

        Set ``clustered`` to skip the shuffle if each table partition already spans as few Spark partitions as it needs.
        """
        written_folders = (
            self._write(table, transform(self.read(table, parts)), clustered)
            if parts
            else {}
        )
        if unexpected_partitions := written_folders.keys() - set(parts):
            raise ValueError(
                f"a rewrite of {table.name} produced rows for other parts: {sorted(unexpected_partitions)}"
            )
        partition_folders = self.folders.get(table.name, {})
        self.folders[table.name] = {
            partition: partition_folders[partition]
            for partition in partition_folders
            if partition not in parts
        } | written_folders

    def upsert(self, table: Table, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing any existing rows with the same ``key``."""
        rows = table.conform(rows)
        self.rewrite(
            table,
            get_partition_values(table, rows),
            lambda existing_df: existing_df.join(rows, list(key), "anti").unionByName(
                rows
            ),
        )

    def put(self, table: Table, rows: DataFrame) -> None:
        """Write ``rows``, which must be unique by key, as the newest layer of a keyed (merge-on-read) table.

        When there are too many layers, the newest are compacted, stopping at the first layer larger than their combined
        size. A large layer is therefore only rewritten once at least as many rows have been written on top of it.
        """
        layer_sizes = self.notes.setdefault("layers", {}).setdefault(table.name, [])
        layer_sizes.append(self.append(table, rows).count())
        if len(layer_sizes) > MOST_LAYERS:
            start_index = len(layer_sizes) - 2
            while start_index and layer_sizes[start_index - 1] <= sum(
                layer_sizes[start_index:]
            ):
                start_index -= 1
            compacted_df = self._newest_rows(
                table, self.paths(table.name)[start_index:]
            )
            del (
                layer_sizes[start_index:],
                self.folders[table.name][_WHOLE][start_index:],
            )
            self.put(table, compacted_df)

    def withdraw(self, *tables: Table) -> None:
        """Unpublish tables without deleting their files."""
        for table in tables:
            self.folders.pop(table.name, None)

    def _new_folder(self, name: str) -> str:
        return f"{name}/version={self.version + 1:010d}-{uuid4().hex}"

    def _write(
        self, table: Table, rows: DataFrame, clustered: bool = False
    ) -> dict[str, list[str]]:
        folder = self._new_folder(table.name)
        path = f"{self.root}/{folder}"
        if table.part is None:
            table.conform(rows).write.parquet(path)
            return {_WHOLE: [folder]}
        partition_column = table.part if table.part in table.columns else _PART
        rows = table.conform(rows).withColumn(partition_column, F.expr(table.part))
        # Rebalance to write one file per small partition and several per large one, instead of one from every task.
        (
            rows if clustered else rows.hint("rebalance", partition_column)
        ).write.partitionBy(partition_column).parquet(path)
        return self._parts_in(folder, partition_column)

    def _parts_in(self, folder: str, partition_column: str) -> dict[str, list[str]]:
        entries = files.list_names(self.spark, f"{self.root}/{folder}")
        partition_names = (
            name for name in entries if name.startswith(f"{partition_column}=")
        )
        return {
            name.partition("=")[2]: [f"{folder}/{name}"] for name in partition_names
        }


def get_partition_values(table: Table, rows: DataFrame) -> list[str]:
    """Return the partitions of ``table`` that ``rows`` belong to: at most one per calendar day or hash bucket."""
    if table.part is None:
        return [_WHOLE]
    partitions_df = (
        rows.select(F.expr(table.part).alias(_PART))
        .distinct()
        .select(F.col(_PART).cast("string"))
    )
    return sorted(partition for (partition,) in partitions_df.collect())


class OutputStore:
    """A folder of published tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch.new_scratch_path(spark)
        self._manifests = f"{self.root}/manifests"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. Version 0 is the empty state before any publication."""
        if version is None:
            return Snapshot(self.spark, self.root, self._latest_manifest())
        manifest = (
            files.read_text(self.spark, f"{self._manifests}/{version:010d}.json")
            if version
            else "{}"
        )
        return Snapshot(self.spark, self.root, json.loads(manifest))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def publish(self) -> Iterator[Publication]:
        """Atomically publish all changes made in the block. Nothing is published if the block raises."""
        publication = Publication(self.spark, self.root, self._latest_manifest())
        yield publication
        version = publication.version + 1
        manifest = {
            "version": version,
            "folders": publication.folders,
            "notes": publication.notes,
        }
        files.write_text_atomically(
            self.spark,
            f"{self._manifests}/{version:010d}.json",
            json.dumps(manifest, indent=1),
            draft=f"{self._manifests}/{uuid4().hex}.draft",
        )

    def _latest_manifest(self) -> dict[str, Any]:
        manifest_names = [
            name
            for name in files.list_names(self.spark, self._manifests)
            if name.endswith(".json")
        ]
        return (
            json.loads(
                files.read_text(self.spark, f"{self._manifests}/{manifest_names[-1]}")
            )
            if manifest_names
            else {}
        )
