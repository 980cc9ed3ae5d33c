"""Jobs that allocate warehouse stock to stores.

Unless stated otherwise, demand is the planner forecast summed per store and product. Jobs that take ``output`` read
forecasts, stores and stock from there, falling back to ``source`` for anything missing. They also apply per-store
shelf capacities, so ``shelf_capacity`` is the default for stores without their own.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SHELF_CAPACITY
from shelfcast.functions.numbers import indicator
from shelfcast.operators import allocation, catalogue, scenarios
from shelfcast.operators.allocation import apportion, fulfilled, with_even_split
from shelfcast.operators.groups import Grouping
from shelfcast.operators.joins import with_global_stats
from shelfcast.operators.optimiser import optimise
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.plans.common import read_catalogue, read_named_pairs, read_pairs
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import stages, tables
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore, Publication
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import (
    ALLOCATIONS,
    FORECASTS,
    PLANNER_FORECASTS,
    SALES,
    SUMMARY,
)

log = logging.getLogger(__name__)

# Relative optimality gap accepted by the jobs that trade exactness for speed.
QUICK_TOLERANCE = 0.02


def read_forecast_pairs(inputs: TrackedInputs) -> DataFrame:
    """Build named store-product demand pairs from the stored forecasts, falling back to planner forecasts.

    Stored forecasts are joined by id because names may not be unique.
    """
    stores = inputs.stores()
    products = inputs.products()
    if not inputs.depend_on(FORECASTS.name):
        demand_df = allocation.aggregate_demand_by_name(
            inputs.from_source(PLANNER_FORECASTS), stores, products
        )
        return allocation.build_demand_pairs(demand_df, products)
    forecasts = inputs.stored(FORECASTS)
    if forecasts.dropna(subset=SERIES_KEYS).isEmpty() and not forecasts.isEmpty():
        raise RuntimeError(
            f"none of the forecasts in {inputs.published.root} is linked to a store and a product"
        )
    demand_df = catalogue.filter_known_ids(
        allocation.aggregate_demand_by_id(forecasts, "predicted_units"),
        stores,
        products,
    )
    return allocation.build_demand_pairs(
        catalogue.with_names(demand_df, stores, products), products
    )


def publish_allocation(
    publication: Publication,
    inputs: TrackedInputs,
    pairs_df: DataFrame,
    shelf_capacity: int,
    amend: bool = False,
) -> DataFrame:
    """Overwrite the allocations and their summary, whose ``status`` indicates whether the plan is proven optimal.

    With ``amend``, warm-start from the published plan. That plan is not tracked as a dependency, because the result
    is optimal regardless of the starting point.
    """
    previous_df = (
        publication.read(ALLOCATIONS)
        if amend and publication.has(ALLOCATIONS)
        else None
    )
    result = allocation.allocate(
        pairs_df, shelf_capacity, inputs.own_shelves(), previous_df
    )
    allocations_df = catalogue.with_names(
        result.pairs, inputs.stores(), inputs.products()
    )
    _publish_results(
        publication,
        inputs,
        {ALLOCATIONS: allocations_df, SUMMARY: result.summary},
        shelf_capacity,
    )
    log.info("allocation: %s", publication.read(SUMMARY).first().asDict())
    return publication.read(ALLOCATIONS)


def _publish_results(
    publication: Publication,
    inputs: TrackedInputs,
    results: Mapping,
    shelf_capacity: int,
) -> None:
    """Publish results so that newer sales or forecasts make them stale, regardless of the demand source."""
    for table in (SALES, FORECASTS):
        inputs.depend_on(table.name)
    stages.publish_results(
        publication, results, inputs.versions, shelf_capacity=shelf_capacity
    )


def allocate_stock(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shelf_capacity: int = SHELF_CAPACITY,
) -> DataFrame:
    """Run the full allocation: maximise fulfilled demand and publish the plan with the even-split baseline.

    A plan built from stale stored forecasts is itself published as stale.
    """
    with OutputStore(spark, output).publish() as publication:
        inputs = TrackedInputs(publication, source)
        if not publication.has(FORECASTS):
            _quarantine_unresolved(
                publication,
                inputs.from_source(PLANNER_FORECASTS),
                inputs.stores(),
                inputs.products(),
            )
        allocations_df = publish_allocation(
            publication, inputs, read_forecast_pairs(inputs), shelf_capacity
        )
    return with_global_stats(
        allocations_df,
        publication.read(SUMMARY).select("optimal_fulfilled", "naive_fulfilled"),
    )


def weekly_demand(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate daily forecasts keyed by name into demand per store and product id, with each product's stock."""
    forecasts = read(spark, source, PLANNER_FORECASTS)
    with OutputStore(spark, output).publish() as publication:
        inputs = TrackedInputs(publication, source)
        stores = inputs.stores()
        products = inputs.products()
        _quarantine_unresolved(publication, forecasts, stores, products)
    return catalogue.with_warehouse_stock(
        allocation.aggregate_demand_by_name(forecasts, stores, products), products
    )


def _quarantine_unresolved(
    publication: Publication,
    forecasts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> None:
    publication.replace(
        tables.REFUSED_FORECASTS,
        catalogue.find_unresolved_rows(forecasts, stores, products),
    )


def resolve_ids(spark: SparkSession, source: str) -> DataFrame:
    """Add ids to planner forecasts, keeping rows whose names match exactly one store and one product."""
    return catalogue.resolved(
        read(spark, source, PLANNER_FORECASTS), *read_catalogue(spark, source)
    )


def attach_stock(spark: SparkSession, source: str) -> DataFrame:
    """Return the allocation input: demand and product stock per store-product pair, both floored at 0."""
    return read_pairs(spark, source)


def even_split(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Apply the head-office even split and report fulfilled, surplus and unmet units, flagging over-capacity stores."""
    pairs_df = pin(read_pairs(spark, source))
    fulfilled_units = fulfilled("naive_units")
    metric_columns = {
        "fulfilled": fulfilled_units,
        "surplus": F.col("naive_units") - fulfilled_units,
        "unmet": F.col("demand") - fulfilled_units,
    }
    shares_df = with_even_split(pairs_df).drop("stock").withColumns(metric_columns)
    with_totals_df = Grouping.of(pairs_df, ["store_id"]).with_totals(
        shares_df, store_units=F.sum("naive_units")
    )
    return with_totals_df.withColumn(
        "over_shelf", F.col("store_units") > shelf_capacity
    )


def integer_math(spark: SparkSession, source: str) -> DataFrame:
    """Report the effect of integer division on the even split: each product's store share and unallocated stock."""
    pairs_df = with_even_split(pin(read_pairs(spark, source)))
    return pairs_df.groupBy("product_id", "stock", "naive_units").agg(
        (F.col("stock") - F.sum("naive_units")).alias("left_in_warehouse"),
        F.sum(indicator(F.col("demand") > F.col("naive_units"))).alias("short_stores"),
    )


def top_shortfalls(spark: SparkSession, source: str, per_store: int = 3) -> DataFrame:
    """Return each store's top ``per_store`` products by unmet demand under the even split."""
    pairs_df = with_even_split(pin(read_named_pairs(spark, source).drop("store_name")))
    shortfalls_df = pairs_df.withColumn(
        "unmet", F.col("demand") - F.col("naive_units")
    ).filter(F.col("unmet") > 0)
    return top_n_per_group(
        shortfalls_df, ["store_id"], [F.desc("unmet"), "product_id"], per_store
    ).select(
        "store_id",
        "place",
        "product_id",
        "product_name",
        "demand",
        "naive_units",
        "unmet",
    )


def proportional_split(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Allocate each product's stock in proportion to demand, then scale down stores that exceed shelf capacity."""
    pairs_df = pin(read_pairs(spark, source))
    shares_df = apportion(
        pairs_df, "product_id", "demand", F.col("stock"), "store_id", "share_units"
    )
    capped_df = apportion(
        pin(shares_df),
        "store_id",
        "share_units",
        F.lit(shelf_capacity),
        "product_id",
        "shelf_units",
    )
    return capped_df.drop("stock")


def optimal_allocation(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Return the integer allocation that maximises fulfilled demand, without publishing it."""
    plan_df = optimise(
        allocation.build_optimiser_lines(read_pairs(spark, source), shelf_capacity)
    ).lines
    return plan_df.select(*SERIES_KEYS, "demand", F.col("units").alias("optimal_units"))


def near_optimal_allocation(
    spark: SparkSession,
    source: str,
    shelf_capacity: int = SHELF_CAPACITY,
    tolerance: float = QUICK_TOLERANCE,
) -> DataFrame:
    """Find a plan within ``tolerance`` of optimal in fewer passes, with the upper bound that certifies the gap."""
    solution = optimise(
        allocation.build_optimiser_lines(read_pairs(spark, source), shelf_capacity),
        tolerance=tolerance,
    )
    return solution.lines.select(
        *SERIES_KEYS,
        "demand",
        "units",
        F.lit(solution.value).cast("bigint").alias("total_units"),
        F.lit(solution.upper_bound).cast("bigint").alias("upper_bound"),
    )


def fulfilment_summary(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Summarise demand fulfilled by the optimal plan and the even split, with the bound that proves optimality."""
    return allocation.allocate(read_pairs(spark, source), shelf_capacity).summary


def allocation_gain(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shelf_capacity: int = SHELF_CAPACITY,
) -> DataFrame:
    """Publish the summary and report how many more units the optimal plan fulfils than the even split.

    Previously published allocations become stale, because this summary is computed from a new plan.
    """
    with OutputStore(spark, output).publish() as publication:
        inputs = TrackedInputs(publication, source)
        summary_df = allocation.allocate(
            read_forecast_pairs(inputs), shelf_capacity, inputs.own_shelves()
        ).summary
        _publish_results(publication, inputs, {SUMMARY: summary_df}, shelf_capacity)
    return allocation.with_optimisation_gain(
        publication.read(SUMMARY).drop("upper_bound", "status")
    )


def allocation_bottlenecks(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Find the products and stores where more stock or shelf capacity would increase fulfilled demand."""
    return scenarios.find_bottlenecks(read_pairs(spark, source), shelf_capacity)


def stock_level_sweep(
    spark: SparkSession,
    source: str,
    percents: Sequence[int] = (10, 50, 100, 200, 1000),
    shelf_capacity: int = SHELF_CAPACITY,
) -> DataFrame:
    """Rerun the allocation with scarce, balanced and abundant stock to show when optimisation helps."""
    return scenarios.sweep_stock_levels(
        read_pairs(spark, source), percents, shelf_capacity
    )


def shelf_capacity_sweep(
    spark: SparkSession,
    source: str,
    capacities: Sequence[int] = (1500, 3000, 4500, 6000, 9000),
) -> DataFrame:
    """Rerun the allocation at several shelf capacities to measure the effect on fulfilled demand."""
    return scenarios.sweep_shelf_capacities(read_pairs(spark, source), capacities)


def revenue_weighted_allocation(
    spark: SparkSession, source: str, shelf_capacity: int = SHELF_CAPACITY
) -> DataFrame:
    """Maximise revenue instead of units, so that limited shelf capacity goes to higher-priced products."""
    return scenarios.maximise_revenue(
        read_pairs(spark, source),
        read(spark, source, tables.PRODUCT_PRICES),
        shelf_capacity,
    )


def stochastic_allocation(
    spark: SparkSession,
    source: str,
    weeks: int = 4,
    shelf_capacity: int = SHELF_CAPACITY,
    tolerance: float = QUICK_TOLERANCE,
) -> DataFrame:
    """Maximise expected sales, treating each of the last ``weeks`` weeks as an equally likely demand scenario."""
    pairs_df = scenarios.build_demand_scenarios(
        read(spark, source, tables.DAILY_SALES), *read_catalogue(spark, source), weeks
    )
    return scenarios.maximise_expected_sales(pairs_df, shelf_capacity, tolerance)
