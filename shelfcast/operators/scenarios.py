"""What-if analysis for the allocation: alternative constraints, alternative objectives and uncertain demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SHELF_CAPACITY
from shelfcast.functions.numbers import non_negative, floor_divide, scale_floor, total
from shelfcast.operators.allocation import (
    build_optimiser_lines,
    fulfilled,
    with_even_split,
)
from shelfcast.operators.catalogue import filter_known_ids, with_available_stock
from shelfcast.operators.joins import look_up, scalar_aggregate
from shelfcast.operators.optimiser import find_binding_constraints, optimise
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.series import filter_last_days
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import pin

PRICE_BANDS = 8


def sweep_stock_levels(
    pairs: DataFrame, percentages: Sequence[int], shelf: int = SHELF_CAPACITY
) -> DataFrame:
    """Compare the optimal plan with an even split, with stock scaled to each of ``percentages``, in one solver run."""
    scaled_pairs = pairs.withColumn(
        "stock_pct", F.explode(F.lit(list(percentages)))
    ).withColumn("stock", scale_floor(F.col("stock"), F.col("stock_pct"), 100))
    plans = with_even_split(
        optimise(build_optimiser_lines(scaled_pairs, shelf), ["stock_pct"]).lines
    )
    totals = plans.groupBy("stock_pct").agg(
        F.sum("units").alias("optimal_fulfilled"),
        F.sum(fulfilled("naive_units")).alias("naive_fulfilled"),
    )
    return _fill_missing_levels(percentages, "stock_pct INT", totals).withColumn(
        "gain_units", F.col("optimal_fulfilled") - F.col("naive_fulfilled")
    )


def sweep_shelf_capacities(pairs: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Compare the optimal plan at each shelf capacity with the optimum for unlimited shelves, in one solver run."""
    pairs = pin(pairs)
    capacity_col = F.explode(F.lit(list(capacities)))
    lines = build_optimiser_lines(
        pairs.withColumn("shelf_capacity", capacity_col), F.col("shelf_capacity")
    )
    totals = (
        optimise(lines, ["shelf_capacity"])
        .lines.groupBy("shelf_capacity", "store_id")
        .agg(F.sum("units").alias("units"), F.sum("demand").alias("demand"))
        .groupBy("shelf_capacity")
        .agg(
            F.sum("units").alias("optimal_fulfilled"),
            F.count_if(F.col("demand") > F.col("shelf_capacity")).alias(
                "crowded_stores"
            ),
        )
    )
    sellable_units = pairs.groupBy("product_id").agg(
        F.least(F.sum("demand"), F.max("stock")).alias("units")
    )
    lost_units = scalar_aggregate(sellable_units, total("units")) - F.col(
        "optimal_fulfilled"
    )
    return _fill_missing_levels(capacities, "shelf_capacity BIGINT", totals).select(
        "shelf_capacity",
        "optimal_fulfilled",
        lost_units.alias("lost_to_shelves"),
        "crowded_stores",
    )


def find_bottlenecks(pairs: DataFrame, shelf: int = SHELF_CAPACITY) -> DataFrame:
    """Return each store's and product's demand and limit, and whether raising that limit by one improves the plan."""
    plan = optimise(build_optimiser_lines(pairs, shelf)).lines

    def summarise_constraints(
        kind: str, limit_col: str, binding_flags: DataFrame
    ) -> DataFrame:
        return (
            plan.groupBy(f"{kind}_id")
            .agg(F.sum("demand").alias("demand"), F.max(limit_col).alias("limit_units"))
            .join(binding_flags, f"{kind}_id")
            .select(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_id").alias("id"),
                "demand",
                "limit_units",
                "binding",
            )
        )

    stores, products = find_binding_constraints(plan)
    return summarise_constraints("store", "shelf", stores).union(
        summarise_constraints("product", "stock", products)
    )


def maximise_revenue(
    pairs: DataFrame, prices: DataFrame, shelf: int = SHELF_CAPACITY
) -> DataFrame:
    """Return the plan that maximises revenue. Products without a positive price earn nothing and are not shipped.

    Only the rank of each price matters. The optimiser moves a store by one price level per pass, so when
    there are many levels they are first bucketed into a few wide bands, which are then refined.
    """
    price_levels = (
        prices.filter(F.col("price_cents") > 0).select("price_cents").distinct()
    )
    ranked_prices = prices.join(
        with_global_row_number(price_levels, ["price_cents"], "level"), "price_cents"
    )
    lines = look_up(pairs, ranked_prices, ["product_id"], "left").fillna(
        0, ["price_cents", "level"]
    )
    band_widths = [1]
    level_count = price_levels.count()
    while band_widths[0] * PRICE_BANDS < level_count:
        band_widths.insert(0, band_widths[0] * PRICE_BANDS)
    for width in band_widths:
        band = floor_divide(F.col("level") + (width - 1), width)
        lines = optimise(
            build_optimiser_lines(lines, shelf, value=band),
            resume=width < band_widths[0],
        ).lines
    revenue = scalar_aggregate(lines, F.sum(F.col("units") * F.col("price_cents")))
    return lines.select(
        *SERIES_KEYS,
        "demand",
        "price_cents",
        "units",
        revenue.alias("total_revenue_cents"),
    )


def build_demand_scenarios(
    sales: DataFrame, stores: DataFrame, products: DataFrame, weeks: int
) -> DataFrame:
    """Return known store-product pairs with ``stock`` and their weekly sales for the last ``weeks`` as ``outcomes``."""
    weeks_ago = floor_divide(F.datediff("last_day", "sale_date"), 7)
    weekly_sales = (
        non_negative(F.sum(F.when(weeks_ago == week, F.col("units_sold"))))
        for week in range(weeks)
    )
    outcomes = (
        filter_last_days(sales, 7 * weeks)
        .groupBy(*SERIES_KEYS)
        .agg(F.array(*weekly_sales).alias("outcomes"))
    )
    return with_available_stock(filter_known_ids(outcomes, stores, products), products)


def maximise_expected_sales(
    pairs: DataFrame, shelf: int = SHELF_CAPACITY, tolerance: float = 0.0
) -> DataFrame:
    """Return the plan that maximises expected sales, treating each pair's demand ``outcomes`` as equally likely.

    The units between two consecutive outcomes form one optimiser line, valued by the number of outcomes that sell them.
    """
    pairs = pin(pairs.withColumn("outcomes", F.sort_array("outcomes", asc=False)))
    outcomes = F.col("outcomes")
    outcome_rank = F.col("place") + 1
    demand_segments = pairs.select(
        "*", F.posexplode(outcomes).alias("place", "top")
    ).withColumn(
        "demand", F.col("top") - F.coalesce(F.get(outcomes, outcome_rank), F.lit(0))
    )
    lines = build_optimiser_lines(demand_segments, shelf, value=outcome_rank).drop(
        "outcomes", "place", "top"
    )
    allocations = (
        optimise(lines, tolerance=tolerance)
        .lines.groupBy(*SERIES_KEYS)
        .agg(F.sum("units").alias("units"))
    )

    def expected_value(func):
        return F.aggregate(
            outcomes, F.lit(0.0), lambda acc, demand: acc + func(demand)
        ) / F.size(outcomes)

    return pairs.join(allocations, list(SERIES_KEYS)).select(
        *SERIES_KEYS,
        expected_value(lambda demand: demand).alias("mean_demand"),
        F.array_max(outcomes).alias("max_demand"),
        "units",
        expected_value(lambda demand: F.least(demand, "units")).alias(
            "expected_fulfilled"
        ),
    )


def _fill_missing_levels(
    levels: Sequence[int], schema: str, totals: DataFrame
) -> DataFrame:
    """Return ``totals`` with a row for every level, zero-filled where there was nothing to allocate."""
    all_levels = create_local_df(
        totals.sparkSession, [(level,) for level in levels], schema
    )
    return all_levels.join(totals, all_levels.columns, "left").fillna(0)
