"""Pipeline stages. Each stage's status is derived from the provenance of its results."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from shelfcast.sources import provenance, tables
from shelfcast.sources.provenance import CURRENT, MISSING, STALE
from shelfcast.sources.published import Publication, Snapshot
from shelfcast.sources.tables import (
    ALLOCATIONS,
    FORECASTS,
    METRICS,
    PRODUCTS,
    SALES,
    STORES,
    SUMMARY,
    Table,
)

STAGES = LOAD, FORECAST, ALLOCATE = ("load", "forecast", "allocate")
NOT_RUN = "not_run"
FINISHED = "finished"
OUT_OF_DATE = "out_of_date"

LOAD_STAGE_TABLES = (STORES, PRODUCTS, SALES)
# A stage's result tables must be consistent with each other. The next stage depends on the first one.
RESULTS_BY_STAGE = {FORECAST: (FORECASTS, METRICS), ALLOCATE: (ALLOCATIONS, SUMMARY)}
# The draft plan comparison is not a stage, but becomes stale in the same way as an allocation.
DRAFT_RESULTS = (tables.PLAN_ALLOCATIONS, tables.PLAN_SUMMARY)


def status(snapshot: Snapshot, stage: str) -> str:
    if stage == LOAD:
        return FINISHED if all(map(snapshot.has, LOAD_STAGE_TABLES)) else NOT_RUN
    return {MISSING: NOT_RUN, CURRENT: FINISHED, STALE: OUT_OF_DATE}[
        get_result_state(snapshot, RESULTS_BY_STAGE[stage][0])
    ]


def get_result_state(snapshot: Snapshot, table: Table) -> str:
    return provenance.get_state(snapshot, table.name)


def publish_results(
    publication: Publication,
    results: Mapping[Table, DataFrame],
    inputs: Mapping[str, str | None],
    **settings: Any,
) -> None:
    """Overwrite some or all result tables of one stage, invalidating any that are not included."""
    (stage_tables,) = (
        group for group in RESULTS_BY_STAGE.values() if results.keys() <= set(group)
    )
    for table, df in results.items():
        publication.replace(table, df)
    for table in results:
        provenance.record(
            publication,
            table.name,
            inputs,
            [stage_table.name for stage_table in stage_tables],
            **settings,
        )


def require_finished(snapshot: Snapshot, stage: str) -> None:
    if (stage_status := status(snapshot, stage)) != FINISHED:
        raise RuntimeError(
            f"run the {stage} stage first: its status in {snapshot.root} is {stage_status}"
        )
