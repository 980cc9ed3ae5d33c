"""Forecast accuracy metrics, backtests and model evaluation against actual sales."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.defaults import (
    HORIZON_DAYS,
    LABEL_COLUMN,
    FEATURE_COLUMNS,
    ROLLING_WINDOW_SIZE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_ORDER_COLUMNS,
)
from shelfcast.functions.dates import calendar_parts, week_start
from shelfcast.functions.errors import mae, mae_and_rmse, naive_mae, residual
from shelfcast.functions.rows import each_of
from shelfcast.operators.catalogue import select_dimension, resolved
from shelfcast.operators.features import (
    HISTORY_FEATURES,
    WARM_UP_ROWS,
    drop_warm_up_rows,
    history_feature_columns,
)
from shelfcast.operators.joins import look_up, scalar_aggregate, prepare_for_skew_join
from shelfcast.operators.ordering import with_lookback_window
from shelfcast.operators.ridge import (
    Ridge,
    linear_prediction,
    compute_moments,
    compute_cumulative_moments,
    fit_ridge_by_group,
)
from shelfcast.operators.series import by_day, deduplicate_daily_series, latest_per_day
from shelfcast.operators.sizes import broadcast_if_small
from shelfcast.operators.splitting import Split, split_by_time
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import pin


def select_scorable_forecasts(
    forecasts: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the forecasts that have a date, a prediction and names that resolve to unambiguous IDs.

    ``forecast_date`` is renamed to ``sale_date``.
    """
    non_null_df = forecasts.dropna(subset=["forecast_date", "predicted_units"])
    return resolved(non_null_df, stores, products).withColumnRenamed(
        "forecast_date", "sale_date"
    )


def with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner join forecasts to the actual ``units_sold``, reading only sales within the forecast date range."""
    min_date, max_date = (
        scalar_aggregate(forecasts, agg_func("sale_date"))
        for agg_func in (F.min, F.max)
    )
    actuals = latest_per_day(
        sales.filter(F.col("sale_date").between(min_date, max_date))
    )
    return forecasts.join(
        prepare_for_skew_join(actuals.select(*SERIES_DAY_KEYS, LABEL_COLUMN)),
        list(SERIES_DAY_KEYS),
    )


def forecast_metrics() -> list[Column]:
    error = residual("predicted_units")
    return [
        F.count("*").alias("scored_rows"),
        *mae_and_rmse(error),
        F.avg(error).alias("bias"),
    ]


def compute_metrics_by_scope(scored_df: DataFrame, products: DataFrame) -> DataFrame:
    scope_columns = {
        "chain": F.lit("all"),
        "category": F.col("category"),
        "product": F.col("product_name"),
        "store": F.col("store_name"),
    }
    return (
        scored_df.join(select_dimension(products, "product", "category"), "product_id")
        .select("*", each_of(scope_columns, "scope", "member"))
        .groupBy("scope", "member")
        .agg(*forecast_metrics())
    )


def backtest_baselines(sales: DataFrame) -> DataFrame:
    """Backtest three naive baselines with a forecast origin every Sunday, reporting errors by horizon.

    Each series is aggregated to one row per week. A week is scored only if the previous two weeks are complete.
    """
    units = F.col(LABEL_COLUMN)
    units_by_weekday = F.array(
        *(F.max(F.when(F.col("weekday") == day, units)) for day in range(7))
    )
    last_week = F.col("last_week")
    week_before = F.col("week_before")
    weekday = F.col("weekday")
    baselines = {
        "last_week": last_week[weekday],
        "two_week_mean": (last_week[weekday] + week_before[weekday]) / 2,
        "recent_mean": sum(last_week[day] for day in range(7)) / 7,
    }
    return (
        deduplicate_daily_series(sales)
        .withColumn("weekday", F.weekday("sale_date"))
        .groupBy(*SERIES_KEYS, week_start("sale_date").alias("sale_date"))
        .agg(
            F.count("*").alias("days"),
            units_by_weekday.cast("array<double>").alias("week"),
        )
        .withColumns(
            {
                "days_before": F.sum("days").over(by_day().rangeBetween(-14, -1)),
                "last_week": F.lag("week", 1).over(by_day()),
                "week_before": F.lag("week", 2).over(by_day()),
            }
        )
        .filter(F.col("days_before") == 14)
        .select("*", F.posexplode("week").alias("weekday", LABEL_COLUMN))
        .filter(units.isNotNull())
        .select("sale_date", weekday, units, each_of(baselines, "method", "prediction"))
        .groupBy(
            F.date_sub("sale_date", 1).alias("origin_date"),
            (weekday + 1).alias("horizon"),
            "method",
        )
        .agg(F.count("*").alias("scored_rows"), *mae_and_rmse(residual()))
    )


def backtest_monthly_refit(examples: DataFrame) -> DataFrame:
    """Score each month with a linear model trained on all earlier months.

    Takes one pass over the data to fit all the models and another to score them.
    """
    examples = pin(examples).withColumn("month_start", F.trunc("sale_date", "month"))
    model_rows = [
        (month, prior_moments.rows, list(prior_moments.fit().weights().values()))
        for (_, prior_moments), (month, _) in pairwise(
            compute_cumulative_moments(examples, "month_start").items()
        )
    ]
    models_df = create_local_df(
        examples.sparkSession,
        model_rows,
        "month_start DATE, train_rows BIGINT, terms ARRAY<DOUBLE>",
    )
    return (
        examples.join(broadcast_if_small(models_df, len(model_rows)), "month_start")
        .withColumn("prediction", linear_prediction(F.col("terms"), FEATURE_COLUMNS))
        .groupBy("month_start", "train_rows")
        .agg(F.count("*").alias("scored_rows"), *mae_and_rmse(residual()), naive_mae())
    )


def evaluate_by_horizon(sales: DataFrame) -> DataFrame:
    """Compute the linear model's test errors by horizon, using a rolling mean that is one to seven rows old."""
    rolling_mean_col = f"rolling_{ROLLING_WINDOW_SIZE}"
    lagged_mean_cols = [
        f"{rolling_mean_col}_{lag}_before" for lag in range(1, HORIZON_DAYS)
    ]

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_means = {
            name: F.lag(rolling_mean_col, lag).over(window)
            for lag, name in enumerate(lagged_mean_cols, 1)
        }
        return df.withColumns(history_feature_columns(window)).withColumns(lagged_means)

    features_df = with_lookback_window(
        sales, SERIES_KEYS, SERIES_ORDER_COLUMNS, WARM_UP_ROWS, add_features
    )
    split = split_by_time(
        drop_warm_up_rows(features_df).withColumns(calendar_parts("sale_date"))
    )
    model = Ridge().fit(split.train)
    predictions = (
        model.prediction(**{rolling_mean_col: F.col(name)})
        for name in (rolling_mean_col, *lagged_mean_cols)
    )
    return (
        split.test.filter(F.lit(split.train_rows > 0))
        .select(
            LABEL_COLUMN,
            F.posexplode(F.array(*predictions)).alias("step", "prediction"),
        )
        .groupBy((F.col("step") + 1).alias("horizon"))
        .agg(F.count("*").alias("test_rows"), *mae_and_rmse(residual()))
    )


def evaluate_feature_ablation(split: Split) -> DataFrame:
    """Compute the linear model's validation errors with all features, and refitted with each feature left out."""
    train_moments = compute_moments(split.train)
    models = {"none": train_moments.fit()} | {
        name: train_moments.fit(without=name) for name in train_moments.inputs
    }
    predictions = {name: model.prediction() for name, model in models.items()}
    return (
        split.validation.filter(F.lit(split.train_rows > 0))
        .select(LABEL_COLUMN, each_of(predictions, "dropped", "prediction"))
        .groupBy("dropped")
        .agg(*mae_and_rmse(residual()))
    )


def evaluate_per_series_models(split: Split) -> DataFrame:
    """Fit a separate linear model for each series and compute its validation errors."""
    feature_cols = [name for name in FEATURE_COLUMNS if name not in SERIES_KEYS]
    return (
        look_up(
            split.validation,
            fit_ridge_by_group(split.train, SERIES_KEYS, feature_cols),
            SERIES_KEYS,
        )
        .groupBy(*SERIES_KEYS, "train_rows")
        .agg(
            F.count("*").alias("validation_rows"),
            mae(residual(linear_prediction(F.col("terms"), feature_cols))).alias("mae"),
            naive_mae(),
        )
    )


def select_best_baselines(split: Split) -> DataFrame:
    """Select the lag or rolling mean with the lowest validation error for each series, and report its test error.

    Errors are scaled by the rolling window size to whole numbers, so floating-point noise cannot break ties.
    """
    in_test = ~split.before_test

    def sum_scaled_abs_error(predictor: str, condition: Column) -> Column:
        return F.sum(
            F.when(condition, F.abs(F.rint(residual(predictor) * ROLLING_WINDOW_SIZE)))
        )

    candidates = (
        F.struct(
            sum_scaled_abs_error(name, ~in_test).alias("validation"),
            F.lit(index).alias("place"),
            F.lit(name).alias("name"),
            sum_scaled_abs_error(name, in_test).alias("test"),
        )
        for index, name in enumerate(HISTORY_FEATURES)
    )
    return (
        split.examples.filter(~split.in_train)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.least(*candidates).alias("best"),
            F.count_if(~in_test).alias("validation_rows"),
            F.count_if(in_test).alias("test_rows"),
        )
        .filter(F.col("validation_rows") > 0)
        .select(
            *SERIES_KEYS,
            F.col("best.name").alias("predictor"),
            (
                F.col("best.validation")
                / (F.col("validation_rows") * ROLLING_WINDOW_SIZE)
            ).alias("validation_mae"),
            "test_rows",
            F.try_divide("best.test", F.col("test_rows") * ROLLING_WINDOW_SIZE).alias(
                "test_mae"
            ),
        )
    )
