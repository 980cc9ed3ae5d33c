"""Summary metrics and reports for planners. All functions accept empty tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import weekday_digit, weekday_name
from shelfcast.functions.numbers import mean_half_even, mean_half_up, format_thousands
from shelfcast.operators.ordering import number_rows_with_duplicates
from shelfcast.sources.tables import PLANNER_FORECASTS


def summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("sale_rows"),
        F.sum("units_sold").alias("total_units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]


def by_weekday(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate summary metrics and mean units by ``keys`` and weekday. Supports streaming DataFrames."""
    return (
        sales.groupBy(*keys, weekday_digit("sale_date").alias("weekday"))
        .agg(*summary_aggregates())
        .withColumn("avg_units", mean_half_up(F.col("total_units"), F.col("sale_rows")))
    )


def overview(sales: DataFrame) -> DataFrame:
    """Return mean units per weekday, with table-level summary metrics on every row."""
    agg_funcs = {
        "sale_rows": F.sum,
        "total_units": F.sum,
        "first_date": F.min,
        "last_date": F.max,
    }
    global_aggs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return (
        _aggregate_weekdays_with_totals(
            sales, F.struct("weekday", "avg_units"), *global_aggs
        )
        .withColumns(
            {
                f"{name}_text": format_thousands(name)
                for name in ("sale_rows", "total_units")
            }
        )
        .orderBy("weekday")
    )


def summarise_load_by_weekday(sales: DataFrame) -> DataFrame:
    """Return row counts and mean units by weekday name. An unexpected weekly pattern indicates a bad load."""
    avg_units = mean_half_even(F.col("total_units"), F.col("sale_rows"))
    weekday_struct = F.struct(
        weekday_name("first_date").alias("weekday"),
        "sale_rows",
        avg_units.alias("avg_units"),
    )
    return _aggregate_weekdays_with_totals(
        sales, weekday_struct, F.sum("sale_rows").alias("total_rows")
    )


def build_forecast_report(forecasts: DataFrame) -> DataFrame:
    """Number and sort forecasts by store name, product name, date and units."""
    return number_rows_with_duplicates(
        forecasts.select(*PLANNER_FORECASTS.columns)
    ).orderBy("row_no")


def build_allocation_report(allocations: DataFrame) -> DataFrame:
    sorted_df = allocations.orderBy(
        "store_name", "product_name", "store_id", "product_id"
    )
    return sorted_df.select(
        "store_name", "product_name", "optimal_units", "naive_units"
    )


def build_plan_report(comparison_df: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each manual plan's rows in order, with its totals and its gain over the even-split baseline."""
    gains_df = totals.withColumn(
        "gain_text",
        format_thousands(F.col("plan_fulfilled") - F.col("naive_fulfilled")),
    )
    return (
        comparison_df.drop("demand")
        .join(gains_df, "plan_name")
        .orderBy("plan_name", "row_no")
    )


def _aggregate_weekdays_with_totals(
    sales: DataFrame, weekday_struct: Column, *totals: Column
) -> DataFrame:
    """Return one row per weekday with ``totals`` rolled up from the weekday aggregates, so sales are scanned once."""
    summary_df = by_weekday(sales).agg(
        F.collect_list(weekday_struct).alias("weekdays"), *totals
    )
    return summary_df.select(F.inline("weekdays"), *summary_df.columns[1:])
