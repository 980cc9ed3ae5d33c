"""Input readers shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS, SERIES_KEYS
from shelfcast.operators import features
from shelfcast.operators.allocation import build_demand_pairs, aggregate_demand_by_name
from shelfcast.operators.horizon import build_series_state
from shelfcast.operators.splitting import TIME_ORDER, Split, split_by_time
from shelfcast.sources.inputs import read
from shelfcast.sources.tables import DAILY_SALES, PLANNER_FORECASTS, PRODUCTS, STORES


def read_catalogue(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the store and product dimension tables."""
    return read(spark, source, STORES), read(spark, source, PRODUCTS)


def read_examples(spark: SparkSession, source: str) -> DataFrame:
    return features.examples(read(spark, source, DAILY_SALES))


def read_split(
    spark: SparkSession, source: str, feature_columns: Sequence[str] = FEATURE_COLUMNS
) -> Split:
    """Split the examples chronologically, pruning unneeded feature columns before they are materialised."""
    selected_columns = dict.fromkeys(
        [*TIME_ORDER, LABEL_COLUMN, "promo", *feature_columns]
    )
    return split_by_time(read_examples(spark, source).select(*selected_columns))


def read_series_state(spark: SparkSession, source: str) -> DataFrame:
    return build_series_state(read(spark, source, DAILY_SALES))


def read_named_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return planner demand and stock per store-product pair, including store and product names."""
    stores, products = read_catalogue(spark, source)
    return build_demand_pairs(
        aggregate_demand_by_name(
            read(spark, source, PLANNER_FORECASTS), stores, products
        ),
        products,
    )


def read_pairs(spark: SparkSession, source: str) -> DataFrame:
    return read_named_pairs(spark, source).select(*SERIES_KEYS, "demand", "stock")
