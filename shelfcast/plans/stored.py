"""Inputs for jobs that publish results: read stored tables from the output folder, falling back to the source."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from shelfcast.sources import provenance
from shelfcast.sources.inputs import read, read_published_table
from shelfcast.sources.models import load_model, get_model_key
from shelfcast.sources.published import Snapshot
from shelfcast.sources.tables import (
    DAILY_SALES,
    PRODUCTS,
    SALES,
    SHELVES,
    STORES,
    Table,
)


class TrackedInputs:
    """Reads the input tables for one result and tracks their ``versions`` for its provenance record."""

    def __init__(
        self, snapshot: Snapshot, source: str | None = None, missing_ok: bool = False
    ):
        self.published = snapshot
        self.source = source
        self._missing_ok = missing_ok
        self.versions: dict[str, str | None] = {}

    def depend_on(self, name: str) -> bool:
        """Track ``name`` as a dependency and return whether it exists. The result goes stale when it changes."""
        self.versions[name] = provenance.get_version(self.published, name)
        return self.versions[name] is not None

    def stored(self, table: Table) -> DataFrame:
        self.depend_on(table.name)
        return read_published_table(self.published, table)

    def from_source(self, table: Table) -> DataFrame:
        if self.source is None:
            raise RuntimeError(
                f"run the load stage first: {self.published.root} lacks {table.name}"
            )
        self.depend_on(
            provenance.get_source_path(self.published.spark, self.source, table)
        )
        return read(self.published.spark, self.source, table, self._missing_ok)

    def sales(self) -> DataFrame:
        return (
            self.stored(SALES)
            if self.depend_on(SALES.name)
            else self.from_source(DAILY_SALES)
        )

    def stores(self) -> DataFrame:
        return self._listed(STORES, STORES.name)

    def products(self) -> DataFrame:
        return self._listed(PRODUCTS, PRODUCTS.name)

    def own_shelves(self) -> DataFrame | None:
        """Return store-specific shelf capacities, or None. Falls back to the source only if the stores do too."""
        if self.depend_on(SHELVES.name):
            return self.published.read(SHELVES)
        if self.source is None or self.published.has(STORES):
            return None
        source_has_shelves = self.depend_on(
            provenance.get_source_path(self.published.spark, self.source, SHELVES)
        )
        return self.from_source(SHELVES) if source_has_shelves else None

    def names(self) -> tuple[DataFrame, DataFrame]:
        """Return the stores and products, excluding stock so that a stock update does not invalidate the result."""
        return self.stores(), self._listed(PRODUCTS, provenance.PRODUCT_NAMES).drop(
            "warehouse_stock"
        )

    def model(self, name: str) -> Transformer | None:
        return (
            load_model(self.published, name)
            if self.depend_on(get_model_key(name))
            else None
        )

    def _listed(self, table: Table, dependency_name: str) -> DataFrame:
        return (
            self.published.read(table)
            if self.depend_on(dependency_name)
            else self.from_source(table)
        )
