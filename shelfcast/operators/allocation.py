"""Demand aggregation and allocation of warehouse stock to stores.

The operators work on *pairs*: one row per store and product, with the pair's ``demand`` and the
product's ``stock``, both non-negative.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SHELF_CAPACITY
from shelfcast.functions.numbers import (
    non_negative,
    indicator,
    floor_divide,
    scale_floor,
    total,
    to_wide_decimal,
)
from shelfcast.operators.catalogue import resolved, with_available_stock
from shelfcast.operators.constraints import ConstraintError
from shelfcast.operators.groups import Grouping
from shelfcast.operators.joins import look_up, scalar_aggregate
from shelfcast.operators.optimiser import optimise
from shelfcast.operators.shelves import Shelves
from shelfcast.sources.scratch import pin


def aggregate_demand_by_name(
    forecasts: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum daily forecasts by store and product name, then resolve the IDs. Aggregating first keeps the joins small."""
    demand_df = forecasts.groupBy("store_name", "product_name").agg(
        F.count("*").alias("forecast_rows"), total("predicted_units").alias("demand")
    )
    return resolved(demand_df, stores, products)


def aggregate_demand_by_id(
    df: DataFrame, units: Column | str, *extra_keys: str
) -> DataFrame:
    return df.groupBy(*extra_keys, *SERIES_KEYS).agg(total(units).alias("demand"))


def build_demand_pairs(demand_df: DataFrame, products: DataFrame) -> DataFrame:
    """Build pairs from aggregated demand. Negative demand, where returns exceed sales, is clipped to zero."""
    return with_available_stock(
        demand_df.withColumn("demand", non_negative("demand")), products
    )


def build_optimiser_lines(
    pairs: DataFrame,
    shelf_capacity: Column | int = SHELF_CAPACITY,
    value: Column | int = 1,
) -> DataFrame:
    """Add the ``shelf`` and ``value`` columns that ``optimise`` requires. By default all units have equal value."""
    if isinstance(shelf_capacity, int) and shelf_capacity < 0:
        raise ValueError(
            f"the shelf capacity must not be negative, but is {shelf_capacity}"
        )
    return pairs.withColumns(
        {
            "shelf": F.lit(shelf_capacity).cast("bigint"),
            "value": F.lit(value).cast("bigint"),
        }
    )


def fulfilled(units: Column | str) -> Column:
    """Return the demand fulfilled by shipping ``units`` to a pair."""
    return F.least(units, "demand")


def with_even_split(pairs: DataFrame, scenario_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``naive_units``, an equal share of the stock for every store, ignoring demand and shelf capacity."""
    store_count = F.count_distinct("store_id").alias("_stores")
    if scenario_keys:
        store_count_df = look_up(
            pairs, pairs.groupBy(*scenario_keys).agg(store_count), scenario_keys
        )
    else:
        store_count_df = pairs.withColumn(
            "_stores", scalar_aggregate(pairs, store_count)
        )
    return store_count_df.select(
        *pairs.columns,
        floor_divide(F.col("stock"), F.col("_stores")).alias("naive_units"),
    )


def apportion(
    df: DataFrame,
    group_key: str,
    weight_col: str,
    limit: Column,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Scale integer weights down to sum to at most ``limit`` per ``group_key``, using the largest remainder method.

    Each row gets its proportional share rounded down. The remaining units go one each to the rows with the
    largest remainders, with ties broken by ascending ``tiebreak_col``.
    """
    groups = Grouping.of(df, [group_key])
    denominator = F.greatest("_weights", F.lit(1))
    target = F.least(limit, "_weights")
    shares_df = groups.with_totals(df, _weights=F.sum(weight_col)).withColumns(
        {
            output_col: scale_floor(F.col(weight_col), target, denominator),
            "_remainder": to_wide_decimal(F.col(weight_col))
            * to_wide_decimal(target)
            % denominator,
        }
    )
    ranked_df = groups.with_rank(
        shares_df, [F.desc("_remainder"), tiebreak_col], "_rank"
    )
    return (
        groups.with_totals(ranked_df, _given=F.sum(output_col))
        .withColumn(
            output_col,
            F.col(output_col) + indicator(F.col("_rank") <= target - F.col("_given")),
        )
        .select(*df.columns, output_col)
    )


def warm_start_from_plan(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Initialise ``units`` from the ``earlier`` plan's ``optimal_units``, reduced to meet the current constraints.

    Each pair is capped at its demand. Products that exceed their stock, then stores that exceed their shelf
    capacity, are scaled down proportionally so that any shortage is shared.
    """
    joined_df = lines.join(
        earlier.select(*SERIES_KEYS, "optimal_units"), list(SERIES_KEYS), "left"
    )
    demand_capped_df = joined_df.withColumn(
        "wanted", fulfilled(non_negative("optimal_units"))
    )
    stock_capped_df = apportion(
        pin(demand_capped_df),
        "product_id",
        "wanted",
        F.col("stock"),
        "store_id",
        "in_stock",
    )
    feasible_df = apportion(
        pin(stock_capped_df),
        "store_id",
        "in_stock",
        F.col("shelf"),
        "product_id",
        "units",
    )
    return feasible_df.select(*lines.columns, "units")


def count_constraint_violations(
    shipments: DataFrame,
    units_col: str,
    shelf_capacity: Column | int,
    plan_keys: Sequence[str] = (),
) -> DataFrame:
    """Count the products that exceed their ``stock`` and the stores that exceed ``shelf_capacity``, per plan."""
    key_cols = [F.col(name) for name in plan_keys]
    store_id = F.col("store_id")
    product_id = F.col("product_id")
    return (
        shipments.groupingSets(
            [[*key_cols, store_id], [*key_cols, product_id]],
            *key_cols,
            store_id,
            product_id,
        )
        .agg(
            F.sum(units_col).alias("shipped"),
            F.max("stock").alias("stock"),
            F.max(F.lit(shelf_capacity)).alias("shelf"),
        )
        .groupBy(*plan_keys)
        .agg(
            F.count_if(
                product_id.isNotNull() & (F.col("shipped") > F.col("stock"))
            ).alias("stock_breaches"),
            F.count_if(
                store_id.isNotNull() & (F.col("shipped") > F.col("shelf"))
            ).alias("shelf_breaches"),
        )
    )


@dataclass(frozen=True)
class Allocation:
    """Pairs with ``optimal_units`` and ``naive_units``, and a single-row summary of both plans."""

    pairs: DataFrame
    summary: DataFrame


def allocate(
    pairs: DataFrame,
    shelf_capacity: int = SHELF_CAPACITY,
    capacity_overrides: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> Allocation:
    """Compute the plan that maximises fulfilled demand, along with the even-split baseline.

    The plan is validated against the stock and shelf constraints. Stores in ``capacity_overrides`` use their own
    ``capacity`` instead of ``shelf_capacity``. The optimum is generally not unique, so passing an ``earlier`` plan
    warm-starts the optimiser from its feasible part and keeps the result close to it.
    """
    lines = Shelves(shelf_capacity, capacity_overrides).attach(
        build_optimiser_lines(
            pairs.select(*SERIES_KEYS, "demand", "stock"), shelf_capacity
        )
    )
    solution = (
        optimise(lines)
        if earlier is None
        else optimise(warm_start_from_plan(lines, earlier), resume=True)
    )
    violations = count_constraint_violations(
        solution.lines, "units", F.col("shelf")
    ).first()
    if any(violations):
        raise ConstraintError(f"the plan breaks its limits: {violations}")
    plan_df = with_even_split(solution.lines).select(
        *SERIES_KEYS, "demand", F.col("units").alias("optimal_units"), "naive_units"
    )
    summary = plan_df.agg(
        total("demand").alias("total_demand"),
        total(fulfilled("optimal_units")).alias("optimal_fulfilled"),
        total(fulfilled("naive_units")).alias("naive_fulfilled"),
        F.lit(solution.upper_bound).cast("bigint").alias("upper_bound"),
        F.lit(solution.status).alias("status"),
    )
    return Allocation(plan_df, summary)


def with_optimisation_gain(summary: DataFrame) -> DataFrame:
    """Add the optimal plan's gain over the even split. It can be negative, as the even split ignores shelf capacity."""
    gain = F.col("optimal_fulfilled") - F.col("naive_fulfilled")
    return summary.withColumns(
        {"gain_units": gain, "gain_pct": F.try_divide(100.0 * gain, "naive_fulfilled")}
    )
