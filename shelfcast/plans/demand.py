"""Jobs that analyse demand levels, seasonality and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.uplift import DemandFactors
from shelfcast.operators import patterns
from shelfcast.operators.factors import fit_factors
from shelfcast.sources.inputs import read
from shelfcast.sources.tables import DAILY_SALES, PRODUCTS


def demand_uplift(
    spark: SparkSession, source: str, factors: DemandFactors = DemandFactors()
) -> DataFrame:
    """Apply the assumed calendar and promotion factors to compute expected and seasonally adjusted units."""
    expected_df = patterns.with_expected_units(
        read(spark, source, DAILY_SALES), factors
    )
    return expected_df.select(
        "id", "uplift", "base_rate", "expected_units", "adjusted_units"
    )


def fit_demand_factors(spark: SparkSession, source: str) -> DataFrame:
    """Fit the weekday, payday, month and promotion multipliers to the sales history."""
    return fit_factors(read(spark, source, DAILY_SALES))


def calendar_effects(spark: SparkSession, source: str) -> DataFrame:
    """Profile each category's average sales by weekday, month, payday and promotion."""
    return patterns.compute_calendar_effects(
        read(spark, source, DAILY_SALES), read(spark, source, PRODUCTS)
    )


def promo_lift(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's promotional lift, controlling for store and weekday."""
    return patterns.compute_promo_lift(read(spark, source, DAILY_SALES))


def weekly_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up weekly sales at chain, category, product and store level, with the week-over-week change."""
    return patterns.build_weekly_rollup(
        read(spark, source, DAILY_SALES), read(spark, source, PRODUCTS)
    )


def stock_cover(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's warehouse stock cover relative to last week's sales."""
    return patterns.compute_stock_cover(
        read(spark, source, DAILY_SALES), read(spark, source, PRODUCTS)
    )


def approx_active_series(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of active stores and series, per month and over the full history."""
    return patterns.estimate_monthly_activity(read(spark, source, DAILY_SALES))


def approx_demand_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily demand quantiles for each product and weekday, as a basis for service levels."""
    return patterns.estimate_weekday_quantiles(read(spark, source, DAILY_SALES))
