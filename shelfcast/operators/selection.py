"""Champion model selection: fit on the training set, compare on validation, and only then evaluate on test."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.errors import mae, naive_mae, residual, rmse
from shelfcast.operators.binning import lay_out
from shelfcast.operators.boosting import (
    FEWEST_TASK_ROWS,
    BoostedTrees,
    fit_together,
    underutilizes_cores,
)
from shelfcast.operators.regressors import fit_regressor
from shelfcast.operators.ridge import Ridge, RidgeModel
from shelfcast.operators.splitting import Split
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import temporary
from shelfcast.sources.tables import LEADERBOARD

# Unfitted regressors by name, in order of preference. Each is a shelfcast or MLlib regressor, or a pipeline ending in one.
Candidates = Mapping[str, Estimator]

PARALLEL_JOBS = 8


def boosted_candidates() -> dict[str, BoostedTrees]:
    return {
        "gbm_default": BoostedTrees(),
        "gbm_deeper": BoostedTrees(trees=300, depth=6),
    }


def standard_candidates() -> dict[str, Estimator]:
    return {"ridge_linear": Ridge(), **boosted_candidates()}


def seasonal_naive_model() -> RidgeModel:
    """Return the seasonal naive baseline as a model that predicts ``lag_7``."""
    return RidgeModel(["lag_7"], [0.0, 1.0])


def fit_candidates(candidates: Candidates, train: DataFrame) -> dict[str, Transformer]:
    """Fit all candidates on ``train``. Return no models if ``train`` is empty."""
    if not candidates or train.isEmpty():
        return {}
    boosters = {
        name: estimator
        for name, estimator in candidates.items()
        if isinstance(estimator, BoostedTrees)
    }
    parallel_fits = {
        name: partial(fit_regressor, candidates[name], train)
        for name in candidates
        if name not in boosters
    }
    sequential_fits = {
        name: parallel_fits.pop(name)
        for name in _get_sequential_candidates(candidates, train)
    }
    with temporary(train.sparkSession):
        layout_steps = {
            booster.inputs: partial(lay_out, train, booster.inputs)
            for booster in boosters.values()
        }
        results = _run_concurrently(train.sparkSession, parallel_fits | layout_steps)
        results |= {name: fit() for name, fit in sequential_fits.items()}
        results |= zip(
            boosters,
            fit_together(
                [(booster, results[booster.inputs]) for booster in boosters.values()]
            ),
            strict=True,
        )
    return {name: results[name] for name in candidates}


def fit_one(estimator: Estimator, train: DataFrame) -> Transformer | None:
    return fit_candidates({"only": estimator}, train).get("only")


def _get_sequential_candidates(candidates: Candidates, train: DataFrame) -> list[str]:
    """Return the regressors to fit sequentially because ``train`` is large enough for one fit to saturate all cores.

    Each MLlib fit caches its own copy of the training data, at hundreds of bytes per row for trees. Concurrent
    fits evict each other's copies from memory, forcing later passes to read from disk.
    """
    names = [
        name
        for name, estimator in candidates.items()
        if not isinstance(estimator, (Ridge, BoostedTrees))
    ]
    row_threshold = (
        train.sparkSession.sparkContext.defaultParallelism * FEWEST_TASK_ROWS
    )
    return names if len(names) > 1 and train.count() > row_threshold else []


def _run_concurrently(spark: SparkSession, steps: Mapping[object, Callable]) -> dict:
    """Run steps in threads that inherit the job group and scratch scope, and return their results by key.

    A failure cancels the pending steps.
    """
    wrapped_steps = [
        partial(copy_context().run, inheritable_thread_target(spark)(step))
        for step in steps.values()
    ]
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        return dict(
            zip(steps, pool.map(lambda step: step(), wrapped_steps), strict=True)
        )


def predict(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, which is null if no model could be fitted."""
    return (
        rows.withColumn("prediction", F.lit(None).cast("double"))
        if model is None
        else model.transform(rows)
    )


def with_predictions(
    rows: DataFrame, models: Mapping[str, Transformer | None]
) -> DataFrame:
    """Add a prediction column named after each model, so that all models are scored in one pass."""
    for name, model in models.items():
        rows = predict(model, rows).select(
            *rows.columns, F.col("prediction").alias(name)
        )
    return rows


@dataclass(frozen=True)
class ModelSelection:
    """Fitted candidates and their validation MAEs. An MAE is None if there are no validation rows or no fitted model."""

    split: Split
    models: Mapping[str, Transformer]
    validation_maes: Mapping[str, float | None]
    naive_mae: float | None

    @property
    def champion(self) -> str | None:
        """The name of the fitted candidate with the lowest MAE. Ties go to the first, and the baseline is excluded."""
        maes = self.validation_maes
        return min(
            self.models,
            key=lambda name: math.inf if maes[name] is None else maes[name],
            default=None,
        )

    @property
    def model(self) -> Transformer | None:
        return self.models.get(self.champion)

    def leaderboard(self) -> DataFrame:
        rows = [
            (
                name,
                error,
                name == self.champion,
                self.split.validation_rows,
                self.naive_mae,
            )
            for name, error in self.validation_maes.items()
        ]
        return create_local_df(
            self.split.examples.sparkSession, rows, LEADERBOARD.schema
        )

    def test_metrics(self) -> DataFrame:
        return compute_holdout_errors(self.champion, self.model, self.split)


def compute_holdout_errors(
    name: str | None, model: Transformer | None, split: Split
) -> DataFrame:
    """Compute a model's test MAE and RMSE, rounded to two decimal places, along with the baseline MAE."""
    return predict(model, split.test).agg(
        F.lit(name).cast("string").alias("champion"),
        F.count("*").alias("test_rows"),
        F.bround(mae(residual()), 2).alias("mae"),
        F.bround(rmse(residual()), 2).alias("rmse"),
        naive_mae(),
    )


def select_model(
    split: Split,
    candidates: Candidates | None = None,
    fitted: Mapping[str, Transformer] | None = None,
) -> ModelSelection:
    """Fit and compare ``candidates``, by default the standard ones. Already ``fitted`` models are included and win ties."""
    candidates = candidates or ({} if fitted else standard_candidates())
    models = {**(fitted or {}), **fit_candidates(candidates, split.train)}
    models_to_score = {
        name: models.get(name) for name in [*(fitted or {}), *candidates]
    }
    predictions = with_predictions(
        split.validation,
        {f"_{i}": model for i, model in enumerate(models_to_score.values())},
    )
    *maes, baseline_mae = predictions.agg(
        *(mae(residual(f"_{i}")) for i in range(len(models_to_score))), naive_mae()
    ).first()
    maes = [None if error is None or math.isnan(error) else error for error in maes]
    return ModelSelection(
        split, models, dict(zip(models_to_score, maes, strict=True)), baseline_mae
    )


def select_and_refit(
    split: Split,
    candidates: Candidates,
    examples: DataFrame,
    likely_champion: str | None = None,
) -> tuple[ModelSelection, Transformer | None]:
    """Select the champion and refit it on ``examples``, which include the training set.

    If boosting leaves cores idle between passes, a boosted ``likely_champion`` is refitted speculatively during selection.
    It defaults to the booster that would take longest to refit. The refit is discarded if another candidate wins.
    """
    fit_costs = {
        name: estimator.trees * estimator.depth
        for name, estimator in candidates.items()
        if isinstance(estimator, BoostedTrees)
    }
    likely_champion = likely_champion or max(fit_costs, key=fit_costs.get, default=None)
    spark = examples.sparkSession
    steps = {"contest": partial(select_model, split, candidates)}
    if (
        likely_champion in fit_costs
        and split.train_rows
        and underutilizes_cores(spark, split.train_rows)
    ):
        steps["refit"] = partial(fit_one, candidates[likely_champion], examples)
    results = _run_concurrently(spark, steps)
    selection = results["contest"]
    if "refit" in results and selection.champion == likely_champion:
        return selection, results["refit"]
    return selection, (
        fit_one(candidates[selection.champion], examples)
        if selection.champion
        else None
    )
