"""Jobs that evaluate the accuracy of planner forecasts, baselines and the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, SERIES_DAY_KEYS
from shelfcast.functions.errors import mae_and_rmse, naive_mae, residual, rmse
from shelfcast.functions.numbers import mean_half_even
from shelfcast.operators import accuracy
from shelfcast.operators.features import HISTORY_FEATURES
from shelfcast.plans.common import read_catalogue, read_examples, read_split
from shelfcast.sources.inputs import read
from shelfcast.sources.scratch import pin
from shelfcast.sources.tables import DAILY_SALES, PLANNER_FORECASTS, PRODUCTS


def seasonal_naive_mae(spark: SparkSession, source: str) -> DataFrame:
    """Compute the validation MAE of the seasonal naive (lag 7) forecast, the baseline every model must beat."""
    validation_df = read_split(spark, source, ["lag_7"]).validation
    return validation_df.agg(
        F.count("*").alias("validation_rows"), naive_mae().alias("mae")
    )


def best_baseline_per_series(spark: SparkSession, source: str) -> DataFrame:
    """Select the baseline with the lowest validation error for each series and evaluate it on the test set."""
    return accuracy.select_best_baselines(read_split(spark, source, HISTORY_FEATURES))


def rolling_origin_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest three weekly baselines with every Sunday as a forecast origin, and report errors by horizon."""
    return accuracy.backtest_baselines(read(spark, source, DAILY_SALES))


def monthly_refit_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Run walk-forward validation of the linear model: refit before each month and evaluate on that month."""
    return accuracy.backtest_monthly_refit(read_examples(spark, source))


def ridge_horizon_error(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the linear model at forecast horizons of one to seven days.

    The standard test error uses the previous day's actual sales, which are unavailable at longer horizons.
    """
    return accuracy.evaluate_by_horizon(read(spark, source, DAILY_SALES))


def per_series_ridge(spark: SparkSession, source: str) -> DataFrame:
    """Fit a separate linear model for each store and product, and compare each with the baseline."""
    return accuracy.evaluate_per_series_models(read_split(spark, source))


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Measure feature importance by ablation, refitting the linear model without each feature in turn."""
    return accuracy.evaluate_feature_ablation(read_split(spark, source))


def forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate planner forecasts against actual sales at chain, category, product and store level."""
    return accuracy.compute_metrics_by_scope(
        _read_forecasts_with_actuals(spark, source), read(spark, source, PRODUCTS)
    )


def error_terms(spark: SparkSession, source: str) -> DataFrame:
    """Return row-level errors for planner forecasts, so that a poor metric can be traced to specific dates."""
    error = residual("predicted_units")
    scored_df = _read_forecasts_with_actuals(spark, source).select(
        *SERIES_DAY_KEYS, LABEL_COLUMN, "predicted_units"
    )
    return scored_df.withColumns(
        {"error": error, "absolute_error": F.abs(error), "squared_error": error * error}
    )


def error_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the overall MAE and RMSE across all planner forecasts."""
    scored_df = _read_forecasts_with_actuals(spark, source)
    return scored_df.agg(
        F.count("*").alias("scored_rows"), *mae_and_rmse(residual("predicted_units"))
    )


def round_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the daily MAE and RMSE of planner forecasts, rounded half to even to two decimals for reporting."""
    total_absolute_error = F.sum(F.abs(F.col(LABEL_COLUMN) - F.col("predicted_units")))
    return (
        _read_forecasts_with_actuals(spark, source)
        .groupBy("sale_date")
        .agg(
            mean_half_even(total_absolute_error, F.count("*")).alias("mae"),
            F.bround(rmse(residual("predicted_units")), 2).alias("rmse"),
        )
    )


def _read_forecasts_with_actuals(spark: SparkSession, source: str) -> DataFrame:
    forecasts_df = accuracy.select_scorable_forecasts(
        read(spark, source, PLANNER_FORECASTS), *read_catalogue(spark, source)
    )
    return accuracy.with_actuals(pin(forecasts_df), read(spark, source, DAILY_SALES))
