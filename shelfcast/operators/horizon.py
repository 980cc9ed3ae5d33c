"""Build model features for the forecast horizon and produce forecasts in the published schema.

Future lags are looked up by date. The trailing mean is held constant at each series' recent level, which
is also the fallback for a lag whose date is missing. Future dates are assumed to have no promotions.
"""

from __future__ import annotations

from collections.abc import Sequence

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
from shelfcast.functions.numbers import round_to_units
from shelfcast.operators.catalogue import filter_known_ids, with_names
from shelfcast.operators.features import WARM_UP_ROWS, get_latest_rows
from shelfcast.operators.joins import expand_grid
from shelfcast.operators.selection import predict
from shelfcast.operators.series import by_day, filter_last_days, latest_per_day
from shelfcast.sources.scratch import pin

FORECAST_KEY = (*SERIES_KEYS, "forecast_date")


def recent_levels(
    sales: DataFrame, width: int = ROLLING_WINDOW_SIZE, warm_up: int = WARM_UP_ROWS
) -> DataFrame:
    """Return each series' last date and the mean of its last ``width`` rows, excluding warm-up rows.

    A series with fewer such rows uses all of them, and one with none is dropped. Rows count regardless of their age.
    """
    units_newest_first = F.sort_array(F.collect_list(F.struct("age", LABEL_COLUMN)))[
        LABEL_COLUMN
    ]
    total_units = F.aggregate(
        F.slice("units", 1, "used"), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        get_latest_rows(sales, width + warm_up)
        .groupBy(*SERIES_KEYS)
        .agg(
            units_newest_first.alias("units"),
            (F.max("age") - warm_up).alias("used"),
            F.max("sale_date").alias("last_date"),
        )
        .filter(F.col("used") > 0)
        .select(
            *SERIES_KEYS,
            (total_units / F.col("used")).alias("recent_level"),
            "last_date",
        )
    )


def units_by_date() -> Column:
    """Aggregate a group into a map of date to units. The caller must bound the date range and ensure dates are unique."""
    return F.map_from_entries(F.collect_list(F.struct("sale_date", LABEL_COLUMN)))


def build_series_state(
    sales: DataFrame, lags: Sequence[int] = LAGS, width: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Materialise the state needed for forecasting, with one row per series that has training examples.

    ``last_day`` is the latest example date across all series, and ``recent_units`` maps example dates within
    the maximum lag to their units. The history is reduced before each shuffle and is never fully sorted.
    """
    return _build_state(sales, max(lags), width, warm_up=max([*lags, width]))


def build_state_from_examples(
    examples: DataFrame, lags: Sequence[int] = LAGS, width: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Like ``build_series_state``, but reads stored examples instead of sales. These already exclude the warm-up rows."""
    return _build_state(examples, max(lags), width, warm_up=0)


def _build_state(sales: DataFrame, max_lag: int, width: int, warm_up: int) -> DataFrame:
    levels = pin(recent_levels(sales, width, warm_up))
    last_day = F.lit(levels.agg(F.max("last_date")).first()[0]).cast("date")
    cutoff_date = F.date_sub(last_day, max_lag)
    # Rows on or before the cutoff are read only to count the warm-up rows.
    input_df = sales if warm_up else sales.filter(F.col("sale_date") > cutoff_date)
    recent_units_df = (
        input_df.groupBy(
            *SERIES_KEYS, F.greatest("sale_date", cutoff_date).alias("sale_date")
        )
        .agg(
            F.count("*").alias("entries"),
            F.max_by(LABEL_COLUMN, "id").alias(LABEL_COLUMN),
        )
        .withColumn("rows_so_far", F.sum("entries").over(by_day()))
        .filter((F.col("sale_date") > cutoff_date) & (F.col("rows_so_far") > warm_up))
        .groupBy(*SERIES_KEYS)
        .agg(units_by_date().alias("recent_units"))
    )
    return pin(
        levels.drop("last_date")
        .join(recent_units_df, list(SERIES_KEYS), "left")
        .withColumn("last_day", last_day)
    )


def build_future_features(
    state: DataFrame,
    days: int = HORIZON_DAYS,
    lags: Sequence[int] = LAGS,
    width: int = ROLLING_WINDOW_SIZE,
    promo: int = 0,
) -> DataFrame:
    """Build model features for each row of ``state`` for the ``days`` days after its ``last_day``."""
    passthrough_cols = [
        name
        for name in state.columns
        if name not in ("recent_level", "recent_units", "last_day")
    ]

    def build_lag_feature(lag: int) -> Column:
        lagged_units = F.try_element_at(
            "recent_units", F.date_sub("forecast_date", lag)
        )
        return F.coalesce(lagged_units.cast("double"), "recent_level")

    feature_cols = {
        **calendar_parts("forecast_date"),
        "promo": F.lit(promo),
        **{f"lag_{lag}": build_lag_feature(lag) for lag in lags},
        f"rolling_{width}": F.col("recent_level"),
    }
    horizon_df = state.withColumn(
        "forecast_date", F.explode(next_dates("last_day", days))
    )
    return horizon_df.withColumns(feature_cols).select(
        *passthrough_cols, "forecast_date", *feature_cols
    )


def expand_to_all_pairs(state: DataFrame) -> DataFrame:
    """Expand ``state`` to the cross product of its stores and products. Unsold pairs have a null ``recent_level``."""
    pairs = expand_grid(
        state.select("store_id", "last_day").distinct(),
        state.select("product_id").distinct(),
    )
    return pairs.join(state.drop("last_day"), list(SERIES_KEYS), "left")


def forecast(
    model: Transformer | None,
    state: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build the published forecast for all store-product pairs, with names and in whole units. Unsold pairs get null."""
    predictions = predict(
        model, build_future_features(with_names(state, stores, products), days)
    )
    unsold_pairs = with_names(
        expand_to_all_pairs(state).filter(F.isnull("recent_level")), stores, products
    )
    key_and_name_cols = [*FORECAST_KEY, "store_name", "product_name"]
    return predictions.select(
        *key_and_name_cols, round_to_units("prediction").alias("predicted_units")
    ).unionByName(
        unsold_pairs.withColumn(
            "forecast_date", F.explode(next_dates("last_day", days))
        ).select(*key_and_name_cols),
        allowMissingColumns=True,
    )


def forecast_seasonal_naive(
    sales: DataFrame, stores: DataFrame, products: DataFrame, corrected: bool = False
) -> DataFrame:
    """Build a seasonal naive forecast for known stores and products by shifting the last seven days forward a week.

    Entries for the same day are summed, unless ``corrected`` is set, in which case only the latest is used.
    """
    last_week = (
        latest_per_day(filter_last_days(sales, 7))
        if corrected
        else filter_last_days(sales, 7)
    )
    by_forecast_date = last_week.groupBy(
        *SERIES_KEYS, F.date_add("sale_date", 7).alias("forecast_date")
    )
    forecast_df = filter_known_ids(
        by_forecast_date.agg(F.sum(LABEL_COLUMN).alias("predicted_units")),
        stores,
        products,
    )
    return with_names(forecast_df, stores, products)
