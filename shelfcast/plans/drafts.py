"""Jobs that audit, repair and evaluate manually drafted shipping plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import SHELF_CAPACITY
from shelfcast.operators import drafts
from shelfcast.operators.allocation import fulfilled
from shelfcast.operators.reports import build_plan_report
from shelfcast.plans.allocation import read_forecast_pairs
from shelfcast.plans.common import read_catalogue, read_named_pairs, read_pairs
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import provenance
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore, Snapshot
from shelfcast.sources.stages import DRAFT_RESULTS
from shelfcast.sources.tables import (
    DAILY_SALES,
    DRAFT_PLANS,
    PLAN_ALLOCATIONS,
    PLAN_SUMMARY,
    PRODUCTS,
)


def allocation_status(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Audit each plan for constraint violations, fulfilled demand and the gap to the optimum."""
    plans = read(spark, source, DRAFT_PLANS)
    products = read(spark, source, PRODUCTS)
    return drafts.audit_drafts(
        plans, read_pairs(spark, source), products, shelf_capacity
    )


def repair_plans(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Adjust each plan to satisfy the stock and shelf capacity constraints, removing as few units as possible."""
    return drafts.repair_drafts(
        read(spark, source, DRAFT_PLANS), *read_catalogue(spark, source), shelf_capacity
    )


def plan_vs_actual(spark: SparkSession, source: str) -> DataFrame:
    """Compare each plan with the last week of actual sales, reporting units covered, left over and missed."""
    return drafts.compare_with_sales(
        read(spark, source, DRAFT_PLANS), read(spark, source, DAILY_SALES)
    )


def fulfilled_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the forecast demand fulfilled by each plan and by the even-split baseline, per store and product."""
    return drafts.compare_with_even_split(
        read(spark, source, DRAFT_PLANS), read_named_pairs(spark, source)
    ).select(
        *drafts.PLAN_LINE_KEY,
        "demand",
        fulfilled("plan_units").alias("plan_fulfilled"),
        fulfilled("naive_units").alias("naive_fulfilled"),
    )


def publish_allocations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each plan's comparison with the even-split baseline and return the published totals."""
    return _publish_comparison(spark, source, output).read(PLAN_SUMMARY)


def allocation_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each plan's comparison with the even-split baseline and report its rows, both totals and the gain."""
    snapshot = _publish_comparison(spark, source, output)
    return build_plan_report(
        snapshot.read(PLAN_ALLOCATIONS), snapshot.read(PLAN_SUMMARY)
    )


def _publish_comparison(
    spark: SparkSession, source: str, output: str | None
) -> Snapshot:
    """Publish the comparison, using stored demand and stock if available. It becomes stale when they change."""
    with OutputStore(spark, output).publish() as publication:
        inputs = TrackedInputs(publication, source)
        comparison = drafts.compare_with_even_split(
            read(spark, source, DRAFT_PLANS), read_forecast_pairs(inputs)
        )
        publication.replace(
            PLAN_SUMMARY,
            drafts.aggregate_plan_totals(
                publication.replace(PLAN_ALLOCATIONS, comparison)
            ),
        )
        for table in DRAFT_RESULTS:
            provenance.record(publication, table.name, inputs.versions)
    return publication
