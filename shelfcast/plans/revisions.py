"""Read-only jobs on earlier versions of published results. They read from ``output``, defaulting to ``source``."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import SHELF_CAPACITY
from shelfcast.operators import revisions
from shelfcast.operators.shelves import Shelves
from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.sources import provenance
from shelfcast.sources.inputs import create_local_df, read_published_table
from shelfcast.sources.published import OutputStore, Snapshot
from shelfcast.sources.tables import ALLOCATIONS, FORECASTS, PRODUCTS, SALES, SHELVES


def plan_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the shipments that the latest plan changes, and why, so that the warehouse amends only those.

    The first plan is compared with an empty plan. Stock changes are reported as a cause only if products are stored.
    """
    outputs = OutputStore(spark, output or source)
    empty = outputs.snapshot(0)
    after, before, *_ = (
        *islice(
            provenance.iter_result_snapshots(outputs.snapshot(), ALLOCATIONS.name), 2
        ),
        empty,
        empty,
    )
    return shipment_changes(before, after)


def shipment_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the shipments that differ between the allocation plans of two snapshots, with their causes."""
    restocked = revisions.find_restocked_products(
        before.read(PRODUCTS), after.read(PRODUCTS)
    )
    if not before.has(PRODUCTS):
        restocked = restocked.filter("false")
    plans = before.read(ALLOCATIONS), after.read(ALLOCATIONS)
    return revisions.diff_shipments(
        *plans, restocked, _read_shelf_capacities(before), _read_shelf_capacities(after)
    )


def _read_shelf_capacities(snapshot: Snapshot) -> Shelves:
    default_capacity = provenance.get_settings(snapshot, ALLOCATIONS.name).get(
        "shelf_capacity", SHELF_CAPACITY
    )
    return Shelves(
        default_capacity, snapshot.read(SHELVES) if snapshot.has(SHELVES) else None
    )


def forecast_track_record(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Evaluate every published forecast version against the actual sales stored since, by version and day.

    Unlike test-set errors, these are the errors of the forecasts actually used for planning. Versions are numbered
    from 1 in ``edition``, and all are read in one scan. A day without actuals yet has no scored rows and null errors.
    """
    published = OutputStore(spark, output or source).snapshot()
    methods = {
        snapshot.paths(FORECASTS.name)[0]: provenance.get_settings(
            snapshot, FORECASTS.name
        ).get("method")
        for snapshot in provenance.iter_result_snapshots(published, FORECASTS.name)
    }
    version_rows = [
        (path.rpartition("=")[2], number, methods[path])
        for number, path in enumerate(reversed(methods), 1)
    ]
    versions_df = create_local_df(
        spark, version_rows, "version STRING, edition INT, method STRING"
    )
    reader = spark.read.schema(f"{FORECASTS.schema}, version STRING")
    if methods:
        reader = reader.option("basePath", f"{published.root}/{FORECASTS.name}")
    errors = revisions.compute_daily_errors(
        reader.parquet(*methods), read_published_table(published, SALES), ["version"]
    )
    return (
        broadcast_if_small(versions_df, len(version_rows))
        .join(errors, "version")
        .drop("version")
    )
