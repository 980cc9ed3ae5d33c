"""Streaming job that keeps the allocation plan up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import HORIZON_DAYS, LABEL_COLUMN, SERIES_KEYS, SHELF_CAPACITY
from shelfcast.operators.allocation import build_demand_pairs, aggregate_demand_by_id
from shelfcast.operators.catalogue import filter_known_ids
from shelfcast.operators.joins import with_global_stats
from shelfcast.operators.series import filter_last_days
from shelfcast.operators.uploads import latest_upload_per_day, valid_deliveries
from shelfcast.plans.allocation import publish_allocation
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import provenance
from shelfcast.sources.inputs import read_stream
from shelfcast.sources.published import OutputStore, Publication
from shelfcast.sources.tables import ALLOCATIONS, LATEST_WEEK, SALES_UPLOADS, SUMMARY
from shelfcast.streaming.runner import FILES_PER_BATCH, catch_up


def stream_reallocation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shelf_capacity: int = SHELF_CAPACITY,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Recompute the optimal allocation as uploads arrive, using the latest seven days of sales as demand.

    The window only moves forward, so older days are dropped. It is published atomically with the plan and
    its summary, so readers never see a partially updated plan. Stores and stock come from the published tables
    if they exist, and a run recomputes the plan after they change even if there are no new uploads.
    """

    def process_batch(publication: Publication, valid_df: DataFrame) -> None:
        inputs = TrackedInputs(publication, source)
        stores_df = inputs.stores()
        products_df = inputs.products()
        matched_df = filter_known_ids(
            publication.read(LATEST_WEEK).unionByName(valid_df), stores_df, products_df
        )
        publication.replace(
            LATEST_WEEK,
            latest_upload_per_day(filter_last_days(matched_df, HORIZON_DAYS)),
        )
        demand_df = build_demand_pairs(
            aggregate_demand_by_id(inputs.stored(LATEST_WEEK), LABEL_COLUMN),
            products_df,
        )
        publish_allocation(publication, inputs, demand_df, shelf_capacity)

    output_store = OutputStore(spark, output)
    stream_df = valid_deliveries(
        read_stream(spark, source, SALES_UPLOADS, files_per_batch)
    )
    snapshot = catch_up(stream_df, output_store, "reallocation", process_batch)
    allocation_state = provenance.get_state(
        snapshot, ALLOCATIONS.name, through_inputs=False
    )
    if snapshot.has(LATEST_WEEK) and allocation_state == provenance.STALE:
        with output_store.publish() as snapshot:
            process_batch(snapshot, LATEST_WEEK.empty(spark))
    plan_df = snapshot.read(ALLOCATIONS).select(*SERIES_KEYS, "demand", "optimal_units")
    return with_global_stats(
        plan_df, snapshot.read(SUMMARY).select("optimal_fulfilled")
    )
