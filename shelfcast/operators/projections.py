"""Extensions of the week-ahead forecast: recursive and top-down forecasts, prediction intervals and promo scenarios."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import (
    HORIZON_DAYS,
    LABEL_COLUMN,
    LAGS,
    ROLLING_WINDOW_SIZE,
    SERIES_KEYS,
)
from shelfcast.functions.dates import calendar_parts, next_dates
from shelfcast.functions.errors import residual
from shelfcast.functions.numbers import non_negative, floor_divide, total
from shelfcast.operators.catalogue import select_dimension
from shelfcast.operators.features import WARM_UP_ROWS, get_latest_rows
from shelfcast.operators.groups import Grouping
from shelfcast.operators.horizon import build_future_features
from shelfcast.operators.joins import look_up
from shelfcast.operators.ridge import RidgeModel
from shelfcast.operators.selection import predict
from shelfcast.operators.series import filter_last_days
from shelfcast.sources.scratch import pin

RECURSIVE_FORECAST_SCHEMA = "store_id BIGINT, product_id BIGINT, forecast_date DATE, horizon INT, prediction DOUBLE"


def forecast_recursive(
    sales: DataFrame, model: RidgeModel, days: int = 4 * HORIZON_DAYS
) -> DataFrame:
    """Forecast each series with a record on the latest date, using each prediction as history for the next.

    Each series' latest rows are collected into a short array, so all ``days`` steps run in a single expression.
    """

    def append_prediction(history: Column, forecast_date: Column) -> Column:
        rolling_sum = sum(
            F.element_at(history, -offset)
            for offset in range(1, ROLLING_WINDOW_SIZE + 1)
        )
        features = {f"lag_{lag}": F.element_at(history, -lag) for lag in LAGS}
        features |= {
            f"rolling_{ROLLING_WINDOW_SIZE}": rolling_sum / ROLLING_WINDOW_SIZE,
            "promo": F.lit(0),
            **calendar_parts(forecast_date),
        }
        return F.concat(history, F.array(model.prediction(**features)))

    active_series_df = filter_last_days(sales, 1).select(*SERIES_KEYS)
    sorted_history = F.sort_array(
        F.collect_list(F.struct("age", LABEL_COLUMN)), asc=False
    )[LABEL_COLUMN]
    extended_history = F.aggregate(
        next_dates("last_day", days), "past", append_prediction
    )
    return (
        get_latest_rows(sales, WARM_UP_ROWS + 1)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("sale_date").alias("last_day"),
            sorted_history.cast("array<double>").alias("past"),
        )
        .filter(F.size("past") > WARM_UP_ROWS)
        .join(active_series_df, list(SERIES_KEYS), "semi")
        .select(
            *SERIES_KEYS,
            "last_day",
            F.posexplode(F.slice(extended_history, -days, days)).alias(
                "step", "prediction"
            ),
        )
        .withColumn("horizon", F.col("step") + 1)
        .select(
            *SERIES_KEYS,
            F.date_add("last_day", "horizon").alias("forecast_date"),
            "horizon",
            "prediction",
        )
    )


def forecast_top_down(
    sales: DataFrame, products: DataFrame, weeks: int = 4
) -> DataFrame:
    """Forecast each category by weekday from the last ``weeks``, then disaggregate by each series' share of sales."""
    units = non_negative(LABEL_COLUMN)
    weekdays = range(7)
    series_df = pin(
        filter_last_days(sales, 7 * weeks)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum(units).alias("pair_sold"),
            F.array(
                *(
                    total(F.when(F.weekday("sale_date") == day, units))
                    for day in weekdays
                )
            ).alias("by_weekday"),
        )
        .join(select_dimension(products, "product", "category"), "product_id")
    )
    product_totals_df = series_df.groupBy("category", "product_id").agg(
        F.sum("pair_sold").alias("product_sold"),
        F.array(*(F.sum(F.col("by_weekday")[day]) for day in weekdays)).alias(
            "by_weekday"
        ),
    )
    category_totals_df = product_totals_df.groupBy("category").agg(
        F.sum("product_sold").alias("category_sold"),
        F.array(*(F.sum(F.col("by_weekday")[day]) / weeks for day in weekdays)).alias(
            "usual"
        ),
    )
    hierarchy_df = product_totals_df.join(category_totals_df, "category").drop(
        "category", "by_weekday"
    )

    def disaggregate(sold_col: str) -> Column:
        return F.col("category_units") * F.coalesce(
            F.try_divide(sold_col, "category_sold"), F.lit(0.0)
        )

    return (
        look_up(series_df, hierarchy_df, ["product_id"])
        .withColumn("forecast_date", F.explode(next_dates("last_day", HORIZON_DAYS)))
        .withColumn("category_units", F.get("usual", F.weekday("forecast_date")))
        .select(
            *SERIES_KEYS,
            "forecast_date",
            "category",
            "category_units",
            disaggregate("product_sold").alias("product_units"),
            disaggregate("pair_sold").alias("predicted_units"),
        )
    )


def compute_interval_half_widths(
    calibration_df: DataFrame, coverage_pct: int = 90
) -> DataFrame:
    """Return each product's smallest interval half-width that covers ``coverage_pct`` percent of calibration rows."""
    errors_df = calibration_df.select(
        "id", "product_id", F.abs(residual()).alias("half_width")
    )
    target_ranks_df = errors_df.groupBy("product_id").agg(
        floor_divide(F.count("*") * coverage_pct + 99, 100).alias("place")
    )
    ranked_df = Grouping.of(errors_df, ["product_id"]).with_rank(
        errors_df, ["half_width", "id"]
    )
    return ranked_df.join(target_ranks_df, ["product_id", "place"], "semi").select(
        "product_id", "half_width"
    )


def forecast_promo_scenarios(
    state: DataFrame, model: Transformer | None, days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each series' total units over the next ``days`` days, with and without a promotion."""
    scenarios_df = build_future_features(state, days).withColumn(
        "promo", F.explode(F.lit([0, 1]))
    )

    def sum_predictions(promo: int) -> Column:
        return F.sum(F.when(F.col("promo") == promo, F.col("prediction")))

    return (
        predict(model, scenarios_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.max(f"rolling_{ROLLING_WINDOW_SIZE}") * days).alias("recent_units"),
            sum_predictions(0).alias("base_units"),
            sum_predictions(1).alias("promo_units"),
        )
    )
