"""Audit and repair manually drafted shipping plans, and evaluate them against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON_DAYS, SERIES_KEYS, SHELF_CAPACITY
from shelfcast.functions.numbers import non_negative
from shelfcast.operators.allocation import (
    build_optimiser_lines,
    aggregate_demand_by_id,
    fulfilled,
    count_constraint_violations,
    with_even_split,
)
from shelfcast.operators.catalogue import (
    select_dimension,
    filter_known_ids,
    with_available_stock,
)
from shelfcast.operators.groups import Grouping
from shelfcast.operators.joins import expand_grid
from shelfcast.operators.optimiser import optimise
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.series import filter_last_days
from shelfcast.sources.scratch import pin

PLAN_LINE_KEY = ("plan_name", *SERIES_KEYS)


def get_plan_names(drafts: DataFrame) -> DataFrame:
    return drafts.select("plan_name").distinct()


def shipments(drafts: DataFrame) -> DataFrame:
    """Sum units per plan, store and product, ignoring rows with non-positive units or a null id."""
    valid_df = drafts.filter(F.col("units") > 0).dropna(subset=list(SERIES_KEYS))
    return valid_df.groupBy(*PLAN_LINE_KEY).agg(F.sum("units").alias("units"))


def audit_drafts(
    drafts: DataFrame,
    pairs: DataFrame,
    products: DataFrame,
    shelf_capacity: int = SHELF_CAPACITY,
) -> DataFrame:
    """Report each plan's constraint violations and fulfilled demand, alongside the feasible optimum."""
    optimum = optimise(build_optimiser_lines(pairs, shelf_capacity))
    plan_lines = pin(
        shipments(drafts)
        .join(optimum.lines.select(*SERIES_KEYS, "demand"), list(SERIES_KEYS), "left")
        .join(
            select_dimension(products, "product", "warehouse_stock"),
            "product_id",
            "left",
        )
        .withColumns(
            {"demand": non_negative("demand"), "stock": non_negative("warehouse_stock")}
        )
    )
    plan_totals = plan_lines.groupBy("plan_name").agg(
        F.sum("units").alias("shipped"), F.sum(fulfilled("units")).alias("fulfilled")
    )
    status = (
        F.when(F.col("stock_breaches") + F.col("shelf_breaches") > 0, "infeasible")
        .when(F.col("fulfilled") == optimum.value, "optimal")
        .otherwise("feasible")
    )
    return (
        get_plan_names(drafts)
        .join(plan_totals, "plan_name", "left")
        .join(
            count_constraint_violations(
                plan_lines, "units", shelf_capacity, ["plan_name"]
            ),
            "plan_name",
            "left",
        )
        .fillna(0)
        .select("plan_name", "shipped", "stock_breaches", "shelf_breaches", "fulfilled")
        .withColumns(
            {"best_possible": F.lit(optimum.value).cast("bigint"), "status": status}
        )
    )


def repair_drafts(
    drafts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    shelf_capacity: int = SHELF_CAPACITY,
) -> DataFrame:
    """Make each plan feasible with minimal cuts, by solving the allocation problem with the draft as demand."""
    demand_df = with_available_stock(
        filter_known_ids(shipments(drafts), stores, products), products
    ).withColumnRenamed("units", "demand")
    repaired_lines = optimise(
        build_optimiser_lines(demand_df, shelf_capacity), ["plan_name"]
    ).lines
    lines_with_totals = Grouping(["plan_name"]).with_totals(
        repaired_lines, kept_total=F.sum("units")
    )
    column_mapping = {"demand": "draft_units", "units": "kept_units"}
    return lines_with_totals.select(
        *PLAN_LINE_KEY, *column_mapping, "kept_total"
    ).withColumnsRenamed(column_mapping)


def compare_with_sales(
    drafts: DataFrame, sales: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare shipped units with the sales of the last ``days`` days, per plan and store."""
    actual_demand = pin(
        aggregate_demand_by_id(filter_last_days(sales, days), "units_sold").filter(
            F.col("demand") > 0
        )
    )
    store_shipments = (
        shipments(drafts)
        .join(actual_demand, list(SERIES_KEYS), "left")
        .fillna(0, ["demand"])
        .groupBy("plan_name", "store_id")
        .agg(
            F.sum("units").alias("shipped"), F.sum(fulfilled("units")).alias("covered")
        )
    )
    store_sales = expand_grid(
        actual_demand.groupBy("store_id").agg(F.sum("demand").alias("sold")),
        get_plan_names(drafts),
    )
    return (
        store_shipments.join(store_sales, ["plan_name", "store_id"], "full")
        .select("plan_name", "store_id", "shipped", "sold", "covered")
        .fillna(0)
        .withColumns(
            {
                "left_over": F.col("shipped") - F.col("covered"),
                "missed": F.col("sold") - F.col("covered"),
                "fill_rate": F.try_divide("covered", "sold"),
            }
        )
    )


def compare_with_even_split(drafts: DataFrame, named_pairs: DataFrame) -> DataFrame:
    """Compare each plan's units with the even split for every store-product pair. Pairs are numbered once, in name order."""
    baseline_df = with_global_row_number(
        with_even_split(pin(named_pairs)), ["store_name", "product_name"]
    )
    plan_lines = shipments(drafts).withColumnRenamed("units", "plan_units")
    return (
        expand_grid(baseline_df, get_plan_names(drafts))
        .join(plan_lines, list(PLAN_LINE_KEY), "left")
        .fillna(0, ["plan_units"])
    )


def aggregate_plan_totals(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.groupBy("plan_name").agg(
        F.sum(fulfilled("plan_units")).alias("plan_fulfilled"),
        F.sum(fulfilled("naive_units")).alias("naive_fulfilled"),
    )
