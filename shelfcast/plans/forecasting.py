"""Jobs that fit demand models and generate forecasts.

Unless a job says otherwise, its models are trained on the oldest 70% of the examples, validated on the
next 15% and tested on the rest. A job with an ``output`` reads the tables stored there and falls back
to its ``source`` for any that are missing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from enum import Enum
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, RIDGE_PENALTY, SERIES_KEYS
from shelfcast.functions.errors import mae, naive_mae, residual, rmse
from shelfcast.functions.numbers import round_to_units
from shelfcast.operators import accuracy, features, horizon, projections
from shelfcast.operators.boosting import BoostedTrees, compute_learning_curve
from shelfcast.operators.joins import look_up
from shelfcast.operators.ridge import Ridge, RidgeModel
from shelfcast.operators.selection import (
    Candidates,
    boosted_candidates,
    fit_candidates,
    fit_one,
    predict,
    seasonal_naive_model,
    select_and_refit,
    select_model,
    standard_candidates,
    with_predictions,
)
from shelfcast.operators.splitting import split_by_time
from shelfcast.plans.candidates import keep_candidates
from shelfcast.plans.common import read_examples, read_split
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import stages
from shelfcast.sources.inputs import create_local_df, read
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.published import OutputStore, Publication
from shelfcast.sources.scratch import pin, temporary
from shelfcast.sources.tables import (
    DAILY_SALES,
    FORECASTS,
    LEADERBOARD,
    METRICS,
    PRODUCTS,
)

log = logging.getLogger(__name__)

LINEAR_MODEL = "ridge_linear"
SERVING_MODEL = "serving"


class ForecastMethod(str, Enum):
    """Forecast methods that need only stored tables. Each forecast records its method so that it can be recomputed."""

    LEARNED = "learned"
    SAVED_MODEL = "saved_model"
    SEASONAL = "seasonal"
    FLAT = "flat"
    SUMMED_WEEK = "summed_week"
    CORRECTED_WEEK = "corrected_week"


def publish_forecast(
    publication: Publication,
    inputs: TrackedInputs,
    forecasts: DataFrame,
    metrics: DataFrame | None = None,
    method: ForecastMethod | None = None,
    **settings: Any,
) -> DataFrame:
    """Replace the forecasts, record the ``inputs`` versions and drop the previous model's metrics and leaderboard."""
    publication.withdraw(METRICS, LEADERBOARD)
    results = (
        {FORECASTS: forecasts}
        if metrics is None
        else {FORECASTS: forecasts, METRICS: metrics}
    )
    stages.publish_results(
        publication, results, inputs.versions, method=method, **settings
    )
    return publication.read(FORECASTS)


def make_forecast(
    publication: Publication,
    method: ForecastMethod,
    source: str | None = None,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Forecast next week using ``method``. ``LEARNED`` also stores the test metrics, leaderboard and candidates."""
    inputs = TrackedInputs(publication, source)
    sales = inputs.sales()
    name_lookups = inputs.names()
    if method is ForecastMethod.LEARNED:
        split = split_by_time(features.examples(sales))
        selection = select_model(split, candidates)
        log.info(
            "validation MAE: %s; same day last week: %s",
            selection.validation_maes,
            selection.naive_mae,
        )
        predictions = horizon.forecast(
            selection.model,
            horizon.build_state_from_examples(split.examples),
            *name_lookups,
        )
        saved_candidates = keep_candidates(publication, candidates)
        forecasts = publish_forecast(
            publication,
            inputs,
            predictions,
            selection.test_metrics(),
            method,
            candidates=saved_candidates,
        )
        publication.replace(LEADERBOARD, selection.leaderboard())
        return forecasts
    if method in (ForecastMethod.SUMMED_WEEK, ForecastMethod.CORRECTED_WEEK):
        predictions = horizon.forecast_seasonal_naive(
            sales, *name_lookups, corrected=method is ForecastMethod.CORRECTED_WEEK
        )
    else:
        baseline_models = {
            ForecastMethod.SEASONAL: seasonal_naive_model(),
            ForecastMethod.FLAT: RidgeModel(["rolling_7"], [0.0, 1.0]),
        }
        predictions = horizon.forecast(
            baseline_models.get(method) or inputs.model(SERVING_MODEL),
            horizon.build_series_state(sales),
            *name_lookups,
        )
    return publish_forecast(publication, inputs, predictions, method=method)


def publish_planner_forecast(
    publication: Publication, planner_forecasts: DataFrame
) -> None:
    """Publish complete planner forecasts with unambiguous names, plus error metrics for dates with stored sales."""
    inputs = TrackedInputs(publication)
    sales = inputs.sales()
    valid_forecasts = pin(
        accuracy.select_scorable_forecasts(planner_forecasts, *inputs.names())
    )
    error = residual("predicted_units")
    metrics = accuracy.with_actuals(valid_forecasts, sales).agg(
        F.lit("planners").alias("champion"),
        F.count("*").alias("test_rows"),
        F.bround(mae(error), 2).alias("mae"),
        F.bround(rmse(error), 2).alias("rmse"),
        F.lit(None).alias("naive_mae"),
    )
    publish_forecast(
        publication,
        inputs,
        valid_forecasts.withColumnRenamed("sale_date", "forecast_date"),
        metrics,
    )


def forecast_next_week(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Run the end-to-end forecast job: select a model, compute its test metrics and publish next week's forecast."""
    return _run_standalone_forecast(
        OutputStore(spark, output), ForecastMethod.LEARNED, source, candidates
    )


def seasonal_naive_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a seasonal naive forecast that repeats the same weekday of the previous week, without fitting a model."""
    return _run_standalone_forecast(
        OutputStore(spark, output), ForecastMethod.SEASONAL, source
    )


def publish_forecasts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a flat forecast that predicts the series' recent level for every day, without fitting a model."""
    return _run_standalone_forecast(
        OutputStore(spark, output), ForecastMethod.FLAT, source
    )


def _run_standalone_forecast(
    output_store: OutputStore,
    method: ForecastMethod,
    source: str,
    candidates: Candidates | None = None,
) -> DataFrame:
    with temporary(output_store.spark), output_store.publish() as publication:
        return make_forecast(publication, method, source, candidates)


def round_units(spark: SparkSession, source: str) -> DataFrame:
    """Return each series' recent level and its published value in whole units, rounded half to even."""
    levels = horizon.recent_levels(read(spark, source, DAILY_SALES))
    return levels.select(
        *SERIES_KEYS,
        "recent_level",
        round_to_units("recent_level").alias("predicted_units"),
    )


def ridge_linear(
    spark: SparkSession, source: str, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit one ridge regression across all stores and products, and return its weights."""
    split = read_split(spark, source)
    weights = Ridge(penalty).fit(split.train).weights() if split.train_rows else {}
    rows = [(term, weight, split.train_rows) for term, weight in weights.items()]
    return create_local_df(spark, rows, "term STRING, weight DOUBLE, train_rows BIGINT")


def gbm_default(spark: SparkSession, source: str) -> DataFrame:
    """Fit the default gradient-boosted model (100 trees) and predict on the validation set."""
    return _predict_validation(spark, source, standard_candidates()["gbm_default"])


def gbm_deeper(spark: SparkSession, source: str) -> DataFrame:
    """Fit the larger gradient-boosted model (300 trees of depth 6) and predict on the validation set."""
    return _predict_validation(spark, source, standard_candidates()["gbm_deeper"])


def _predict_validation(
    spark: SparkSession, source: str, estimator: Estimator
) -> DataFrame:
    split = read_split(spark, source)
    return predict(fit_one(estimator, split.train), split.validation).select(
        "id", LABEL_COLUMN, "lag_7", "prediction"
    )


def boosting_curve(
    spark: SparkSession,
    source: str,
    candidates: Mapping[str, BoostedTrees] | None = None,
) -> DataFrame:
    """Compute each boosted model's error per boosting round, to show whether the larger model improves or overfits."""
    split = read_split(spark, source)
    models = (
        fit_candidates(candidates or boosted_candidates(), split.train)
        if split.validation_rows
        else {}
    )
    (baseline_mae,) = split.validation.agg(naive_mae()).first()
    rows = [
        (name, round_no, *errors, baseline_mae)
        for name, model in models.items()
        for round_no, errors in enumerate(
            compute_learning_curve(model, split.train, split.validation), 1
        )
    ]
    schema = "model STRING, round_no INT, train_rmse DOUBLE, validation_mae DOUBLE, naive_mae DOUBLE"
    return create_local_df(spark, rows, schema)


def select_champion(
    spark: SparkSession, source: str, candidates: Candidates | None = None
) -> DataFrame:
    """Fit the candidates and return a leaderboard that includes the baseline and flags the lowest validation error."""
    return select_model(read_split(spark, source), candidates).leaderboard()


def holdout_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Evaluate the champion model once on the held-out test set and publish its metrics.

    Existing forecasts become stale because they were not produced by this fit.
    """
    with OutputStore(spark, output).publish() as publication, temporary(spark):
        inputs = TrackedInputs(publication, source)
        selection = select_model(
            split_by_time(features.examples(inputs.sales())), candidates
        )
        publication.replace(LEADERBOARD, selection.leaderboard())
        stages.publish_results(
            publication, {METRICS: selection.test_metrics()}, inputs.versions
        )
    return publication.read(METRICS)


def refit_champion(
    spark: SparkSession, source: str, candidates: Candidates | None = None
) -> DataFrame:
    """Refit the champion model on the train and validation sets, and compare its test MAE before and after."""
    candidates = candidates or standard_candidates()
    split = read_split(spark, source)
    selection, refitted_model = select_and_refit(
        split, candidates, split.train_and_validation
    )
    return with_predictions(
        split.test, {"before": selection.model, "after": refitted_model}
    ).agg(
        F.lit(selection.champion).cast("string").alias("champion"),
        F.lit(split.train_rows + split.validation_rows)
        .cast("bigint")
        .alias("refit_rows"),
        F.count("*").alias("test_rows"),
        mae(residual("before")).alias("mae_before"),
        mae(residual("after")).alias("mae_after"),
        naive_mae(),
    )


def score_horizon(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a linear model, then score the seven-day forecast horizon in one batch."""
    output_store = OutputStore(spark, output)
    split = split_by_time(
        features.examples(TrackedInputs(output_store.snapshot(), source).sales())
    )
    if model := fit_one(Ridge(), split.train):
        with output_store.publish() as publication:
            save_model(publication, LINEAR_MODEL, model)
        model = load_model(publication, LINEAR_MODEL)
    predictions = predict(
        model,
        horizon.build_future_features(
            horizon.build_state_from_examples(split.examples)
        ),
    )
    return predictions.select(
        *horizon.FORECAST_KEY,
        "prediction",
        round_to_units("prediction").alias("predicted_units"),
    )


def prediction_intervals(
    spark: SparkSession, source: str, percent: int = 90
) -> DataFrame:
    """Add per-product prediction intervals to the linear model's test predictions, based on validation residuals.

    The interval width indicates how much safety stock a product needs.
    """
    split = read_split(spark, source)
    model = Ridge().fit(split.train)
    half_widths = projections.compute_interval_half_widths(
        model.transform(split.validation), percent
    )
    predictions = model.transform(split.test.filter(F.lit(split.train_rows > 0)))
    intervals = look_up(predictions, half_widths, ["product_id"], "left")
    return intervals.select(
        "id", "product_id", LABEL_COLUMN, "prediction", "half_width"
    )


def promo_scenario_forecast(
    spark: SparkSession, source: str, estimator: Estimator | None = None
) -> DataFrame:
    """Forecast next week with and without a promotion, using boosted trees fitted on all examples."""
    examples = pin(read_examples(spark, source).sortWithinPartitions("sale_date"))
    model = fit_one(estimator or BoostedTrees(), examples)
    return projections.forecast_promo_scenarios(
        horizon.build_state_from_examples(examples), model
    )


def recursive_forecast(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    """Extend the linear forecast to ``days`` days by feeding each prediction into the features of later days."""
    model = fit_one(Ridge(), read_split(spark, source).train)
    if model is None:
        return create_local_df(spark, [], projections.RECURSIVE_FORECAST_SCHEMA)
    return projections.forecast_recursive(read(spark, source, DAILY_SALES), model, days)


def hierarchical_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast next week per category and disaggregate top-down, so that totals reconcile across all levels."""
    return projections.forecast_top_down(
        read(spark, source, DAILY_SALES), read(spark, source, PRODUCTS)
    )
