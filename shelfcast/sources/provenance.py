"""Lineage tracking and staleness checks for published results.

Jobs never invalidate results explicitly. Each result records the versions of its stored input tables, and stays
current as long as those versions are unchanged and the inputs are themselves current. A table that was not stored at
the time has no version, so a result built from a source folder goes stale as soon as that table is stored. Such a
result also records a fingerprint of the source files it read, and goes stale when a file is added, changed or removed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources import files
from shelfcast.sources.published import OutputStore, Publication, Snapshot
from shelfcast.sources.tables import FORECASTS, PRODUCTS, INPUT_TO_STORED_TABLE, Table

MISSING = "missing"
CURRENT = "current"
STALE = "stale"
UNCHANGED, CHANGED = ("unchanged", "changed")

# Dependency name for the products table excluding stock, which forecasts do not use.
PRODUCT_NAMES = "product_names"

_RECORDS, _RESTOCKED = ("made_from", "restocked")
_SOURCE_SUFFIX = ".parquet"
_FALLBACK_TABLES = {
    input_table.name + _SOURCE_SUFFIX: stored_table
    for input_table, stored_table in INPUT_TO_STORED_TABLE.items()
}


class DependencyStatus(NamedTuple):
    """The status of one of a result's dependencies: unchanged, changed, or unchanged but itself stale."""

    result: str
    table: str
    role: str
    was_stored: bool
    standing: str


class _SourceTableState(NamedTuple):
    """The state of an input table in a source folder. It is stale if it is a stale result of another output folder."""

    version: str | None
    is_stale: bool = False


# Inspect each source table once per snapshot, so that repeated lookups are consistent.
_source_state_cache: WeakKeyDictionary[Snapshot, dict[str, _SourceTableState]] = (
    WeakKeyDictionary()
)


def get_source_path(spark: SparkSession, source: str, table: Table) -> str:
    """Return the fully qualified path of a source table, which also serves as its dependency name."""
    return files.qualify_path(spark, f"{source}/{table.name}{_SOURCE_SUFFIX}")


def get_version(snapshot: Snapshot, name: str) -> str | None:
    """Return a table's version, or None. Stored folders are immutable, so their names identify the contents."""
    if name.endswith(_SOURCE_SUFFIX):
        return _get_source_state(snapshot, name).version
    if name == PRODUCT_NAMES:
        products_version = get_version(snapshot, PRODUCTS.name)
        return snapshot.notes.get(_RESTOCKED, {}).get(
            products_version, products_version
        )
    if name not in snapshot.folders:
        return None
    return get_partitions_version(snapshot, name, snapshot.folders[name])


def get_partitions_version(
    snapshot: Snapshot, name: str, partitions: Iterable[str]
) -> str:
    """Return a version hash for the given partitions of a stored table, unaffected by changes to other partitions."""
    folders = {partition: snapshot.folders[name][partition] for partition in partitions}
    return hashlib.sha256(json.dumps(folders, sort_keys=True).encode()).hexdigest()[:16]


def update_product_stock(publication: Publication, products_df: DataFrame) -> None:
    """Replace the products, treating only their stock as changed. ``products_df`` must yield the same forecast."""
    names_version = get_version(publication, PRODUCT_NAMES)
    publication.replace(PRODUCTS, products_df)
    publication.notes[_RESTOCKED] = (
        {get_version(publication, PRODUCTS.name): names_version}
        if names_version
        else {}
    )


def record(
    publication: Publication,
    name: str,
    inputs: Mapping[str, str | None],
    partners: Sequence[str] = (),
    **settings: Any,
) -> None:
    """Record the versions of the ``inputs`` and the ``settings`` that produced the current version of ``name``.

    ``partners`` are tables that must stay in sync with the result: it goes stale if one is replaced without it.
    """
    partner_versions = {
        table: get_version(publication, table) for table in (name, *partners)
    }
    provenance_record = {
        "input": dict(inputs),
        "partner": partner_versions,
        "settings": settings,
        "published_in": publication.version + 1,
    }
    publication.notes.setdefault(_RECORDS, {})[name] = provenance_record


def iter_result_snapshots(snapshot: Snapshot, name: str) -> Iterator[Snapshot]:
    """Yield the snapshots in which the result ``name`` was replaced, newest first, without scanning the rest."""
    output_store = OutputStore(snapshot.spark, snapshot.root)
    while version := _get_provenance_record(snapshot, name).get("published_in"):
        yield output_store.snapshot(version)
        snapshot = output_store.snapshot(version - 1)


def get_settings(snapshot: Snapshot, name: str) -> Mapping[str, Any]:
    return _get_provenance_record(snapshot, name).get("settings", {})


def links(snapshot: Snapshot, name: str) -> Iterator[DependencyStatus]:
    for role in ("input", "partner"):
        for table, version in (
            _get_provenance_record(snapshot, name).get(role, {}).items()
        ):
            if table == name:
                continue
            if version != get_version(snapshot, table):
                status = CHANGED
            else:
                status = (
                    STALE
                    if role == "input" and _is_stale_result(snapshot, table)
                    else UNCHANGED
                )
            yield DependencyStatus(
                name,
                table,
                role,
                version is not None and not table.endswith(_SOURCE_SUFFIX),
                status,
            )


def get_state(snapshot: Snapshot, name: str, through_inputs: bool = True) -> str:
    """Return whether a result is missing, current or stale. A result published without provenance is stale.

    Staleness propagates from inputs unless ``through_inputs`` is False, as rebuilding this result alone would not help.
    """
    if name not in snapshot.folders:
        return MISSING
    is_recorded = _get_provenance_record(snapshot, name).get("partner", {}).get(
        name
    ) == get_version(snapshot, name)
    invalidating_statuses = {
        dependency.standing for dependency in links(snapshot, name)
    } & ({CHANGED, STALE} if through_inputs else {CHANGED})
    return CURRENT if is_recorded and not invalidating_statuses else STALE


def _get_provenance_record(snapshot: Snapshot, name: str) -> Mapping[str, Any]:
    return snapshot.notes.get(_RECORDS, {}).get(name, {})


def _is_stale_result(snapshot: Snapshot, name: str) -> bool:
    if name.endswith(_SOURCE_SUFFIX):
        return _get_source_state(snapshot, name).is_stale
    return (
        name == FORECASTS.name or bool(_get_provenance_record(snapshot, name))
    ) and get_state(snapshot, name) == STALE


def _get_source_state(snapshot: Snapshot, path: str) -> _SourceTableState:
    cached_states = _source_state_cache.setdefault(snapshot, {})
    if path not in cached_states:
        cached_states[path] = _inspect_source(snapshot.spark, path)
    return cached_states[path]


def _inspect_source(spark: SparkSession, path: str) -> _SourceTableState:
    """Fingerprint a source table from its file paths, sizes and modification times, without opening the files."""
    if files.exists(spark, path):
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        hashes_df = files_df.select(
            F.xxhash64("path", "length", "modificationTime").alias("mark")
        )
        file_count, fingerprint = (
            hashes_df.coalesce(spark.sparkContext.defaultParallelism)
            .agg(F.count("*"), F.bit_xor("mark"))
            .first()
        )
        return _SourceTableState(f"{file_count}:{fingerprint}")
    source, _, name = path.rpartition("/")
    if name not in _FALLBACK_TABLES:
        return _SourceTableState(None)
    upstream_snapshot = OutputStore(spark, source).snapshot()
    stored_name = _FALLBACK_TABLES[name].name
    return _SourceTableState(
        get_version(upstream_snapshot, stored_name),
        _is_stale_result(upstream_snapshot, stored_name),
    )
