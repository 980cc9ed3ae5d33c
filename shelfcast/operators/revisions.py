"""Compare versions of a result with each other and with actual sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS
from shelfcast.operators.accuracy import forecast_metrics, with_actuals
from shelfcast.operators.joins import look_up
from shelfcast.operators.shelves import Shelves


def diff_shipments(
    before_df: DataFrame,
    after_df: DataFrame,
    restocked_df: DataFrame,
    shelves_before: Shelves,
    shelves_after: Shelves,
) -> DataFrame:
    """Return the store-product pairs whose units differ between two plans. Missing pairs have zero demand and units.

    ``cause`` is the first changed input, in order of precedence: the pair's ``demand``, its product's ``stock`` (if the
    product is in ``restocked_df``), or its store's ``shelves``. Otherwise, units moved to or from ``other_pairs``.
    """

    def select_with_suffix(plan: DataFrame, suffix: str) -> DataFrame:
        return plan.select(*SERIES_KEYS, "demand", "optimal_units").toDF(
            *SERIES_KEYS, f"demand_{suffix}", f"units_{suffix}"
        )

    def has_changed(metric: str) -> Column:
        return F.col(f"{metric}_before") != F.col(f"{metric}_after")

    metric_cols = ["demand_before", "demand_after", "units_before", "units_after"]
    joined_df = (
        select_with_suffix(before_df, "before")
        .join(select_with_suffix(after_df, "after"), list(SERIES_KEYS), "full")
        .fillna(0, metric_cols)
    )
    restock_flags_df = restocked_df.select(
        "product_id", F.lit(True).alias("is_restocked")
    )
    cause = F.when(has_changed("demand"), "demand").when(F.col("is_restocked"), "stock")
    changed_df = shelves_after.attach(
        shelves_before.attach(joined_df.filter(has_changed("units")), "shelf_before"),
        "shelf_after",
    )
    return look_up(changed_df, restock_flags_df, ["product_id"], "left").select(
        *SERIES_KEYS,
        *metric_cols,
        (F.col("units_after") - F.col("units_before")).alias("units_change"),
        cause.when(has_changed("shelf"), "shelves")
        .otherwise("other_pairs")
        .alias("cause"),
    )


def find_restocked_products(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the IDs of products whose stock differs between two snapshots. Missing or negative stock counts as 0."""
    stock_before_df, stock_after_df = (
        products.select(
            F.col("id").alias("product_id"),
            F.greatest("warehouse_stock", F.lit(0)).alias(name),
        )
        for name, products in (("earlier", before_df), ("later", after_df))
    )
    return (
        stock_before_df.join(stock_after_df, "product_id", "full")
        .fillna(0)
        .filter("earlier != later")
        .select("product_id")
    )


def compute_daily_errors(
    forecasts: DataFrame, sales: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count non-null forecasts by ``keys`` and forecast date, and compute error metrics for those with actuals."""
    group_keys = [*keys, "sale_date"]
    valid_df = forecasts.dropna(subset=["forecast_date", "predicted_units"])
    valid_df = valid_df.withColumnRenamed("forecast_date", "sale_date")
    counts_df = valid_df.groupBy(*group_keys).agg(F.count("*").alias("forecast_rows"))
    metrics_df = (
        with_actuals(valid_df, sales).groupBy(*group_keys).agg(*forecast_metrics())
    )
    return (
        counts_df.join(metrics_df, group_keys, "left")
        .fillna(0, "scored_rows")
        .withColumnRenamed("sale_date", "forecast_date")
    )
