"""Tests for gradient boosting, champion model selection and the published forecast."""

from threading import Barrier

import numpy as np
import pytest
from pyspark.ml import Estimator

from shelfcast.jobs import JOBS
from shelfcast.operators import horizon, selection
from shelfcast.operators.boosting import BoostedTrees, fit_together
from shelfcast.operators.ridge import RidgeModel
from shelfcast.plans import forecasting
from shelfcast.plans.common import read_series_state, read_split
from shelfcast.plans.common_sql import RECENT_LEVELS_CTE, SPLIT_EXAMPLES_CTE
from shelfcast.plans.forecasting_sql import SEASONAL_NAIVE_FORECAST
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import LEADERBOARD, METRICS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_to_pandas,
    to_pandas,
    to_sorted_tuples,
)
from tests.made_up import make_linear_series


class SeasonalNaiveStub(Estimator):
    """Stub estimator that predicts ``lag_7`` plus a constant and records the row count of each fit."""

    def __init__(self, constant):
        super().__init__()
        self.constant, self.fitted_on = constant, []

    def _fit(self, dataset):
        self.fitted_on.append(dataset.count())
        return RidgeModel(["lag_7"], [self.constant, 1.0])


def query_recent_levels(tables):
    return run_sql_to_pandas(tables, f"WITH {RECENT_LEVELS_CTE} SELECT * FROM levels")


@pytest.fixture(scope="module")
def full_fits():
    return {}


@pytest.fixture
def fit_once(full_fits, monkeypatch):
    """Cache full-size models across jobs, keyed by tree count, depth and training block contents and order."""

    def cached_fit(fit_requests):
        keys = [
            (
                estimator.trees,
                estimator.depth,
                tuple(train.blocks.drop("ends").collect()),
            )
            for estimator, train in fit_requests
        ]
        cache_misses = {
            key: fit_request
            for key, fit_request in zip(keys, fit_requests, strict=True)
            if key not in full_fits
        }
        full_fits.update(
            zip(cache_misses, fit_together(list(cache_misses.values())), strict=True)
        )
        return [full_fits[key] for key in keys]

    monkeypatch.setattr(selection, "fit_together", cached_fit)


def test_both_boosters_fit_all_trees_on_full_training_set(
    spark, sample, fit_once, full_fits
):
    split = read_split(spark, sample)
    models = selection.select_model(split).models
    for name, num_trees, depth in (("gbm_default", 100, 5), ("gbm_deeper", 300, 6)):
        fitted_trees, no_split_bin = models[name].trees(), len(models[name].bins()) - 1
        last_split_index = max(
            np.flatnonzero(tree.cuts != no_split_bin).max() for tree in fitted_trees
        )
        assert (len(fitted_trees), int(last_split_index + 1).bit_length()) == (
            num_trees,
            depth,
        )
    label_counts = {
        sum(len(np.frombuffer(block.labels)) for block in blocks)
        for *_, blocks in full_fits
    }
    assert label_counts == {split.train_rows}


def test_boosting_curve_reports_every_round(spark, sample, fit_once):
    curve = to_pandas(forecasting.boosting_curve(spark, sample))
    leaderboard = to_pandas(forecasting.select_champion(spark, sample)).set_index(
        "model"
    )
    for name, num_trees in (("gbm_default", 100), ("gbm_deeper", 300)):
        rounds = curve[curve.model == name].set_index("round_no").sort_index()
        assert list(rounds.index) == list(range(1, num_trees + 1))
        assert rounds.train_rmse.is_monotonic_decreasing
        assert rounds.validation_mae[num_trees] == pytest.approx(
            leaderboard.validation_mae[name]
        )
    assert rounds.train_rmse[300] < 0.97 * rounds.train_rmse[100]


def test_default_candidates_beat_naive_baseline_and_track_recent_sales(
    spark, sample, output, fit_once
):
    forecast = to_pandas(forecasting.forecast_next_week(spark, sample, output)).merge(
        query_recent_levels(sample), how="left"
    )
    assert (forecast.predicted_units.isna() == forecast.recent_level.isna()).all()
    assert forecast.predicted_units.corr(forecast.recent_level) > 0.8
    assert forecast.predicted_units.mean() == pytest.approx(
        forecast.recent_level.mean(), rel=0.2
    )

    leaderboard = to_pandas(OutputStore(spark, output).read(LEADERBOARD)).set_index(
        "model"
    )
    assert (leaderboard.validation_mae < 0.85 * leaderboard.naive_mae)[
        ["gbm_default", "gbm_deeper"]
    ].all()
    (metrics,) = OutputStore(spark, output).read(METRICS).collect()
    assert (
        [metrics.champion]
        == [leaderboard.validation_mae.idxmin()]
        == list(leaderboard.index[leaderboard.is_champion])
    )
    assert metrics.mae <= metrics.rmse and metrics.mae < 0.85 * metrics.naive_mae


@pytest.mark.parametrize("name", ["gbm_default", "gbm_deeper"])
def test_boosted_trees_predict_every_validation_example(spark, sample, fit_once, name):
    predictions = to_pandas(JOBS[name](spark, sample))
    validation_query = f"WITH {SPLIT_EXAMPLES_CTE} SELECT id, units_sold, lag_7 FROM split WHERE split_name = 'validation'"
    assert_same_rows(
        predictions.drop(columns="prediction"),
        run_sql_to_pandas(sample, validation_query),
    )
    assert np.isfinite(predictions.prediction).all()
    mae = (
        predictions[["prediction", "lag_7"]]
        .sub(predictions.units_sold, axis=0)
        .abs()
        .mean()
    )
    assert mae.prediction < 0.85 * mae.lag_7


def test_promotions_increase_forecast(spark, sample):
    scenarios = to_pandas(forecasting.promo_scenario_forecast(spark, sample)).merge(
        query_recent_levels(sample), how="outer"
    )
    assert list(scenarios.recent_units) == pytest.approx(
        list(7 * scenarios.recent_level)
    )
    assert scenarios.base_units.corr(scenarios.recent_units) > 0.8
    assert scenarios.base_units.sum() == pytest.approx(
        scenarios.recent_units.sum(), rel=0.2
    )
    assert 1.2 < scenarios.promo_units.sum() / scenarios.base_units.sum() < 2


def test_boosting_is_independent_of_partitioning(spark, awkward):
    split = read_split(spark, awkward)
    original, repartitioned = (
        to_sorted_tuples(
            BoostedTrees(trees=3).fit(train_df).transform(split.test),
            "id",
            "prediction",
        )
        for train_df in (split.train, split.train.repartition(5, "sale_date"))
    )
    assert original == repartitioned


def test_predictions_are_not_capped_at_max_label(spark):
    """Promotions and weekends each add 10 units but never co-occur in training, where the maximum label is 10."""
    rows = [(0, 0, 0), (1, 0, 10), (0, 5, 10)] * 20 + [(1, 5, 0)]
    schema = "id BIGINT, promo INT, dayofweek INT, units_sold BIGINT"
    df = create_local_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )
    model = BoostedTrees(
        trees=12, depth=1, learning_rate=1.0, inputs=["promo", "dayofweek"]
    ).fit(df.where("id < 60"))
    assert model.transform(df.where("id = 60")).first().prediction == pytest.approx(
        20, abs=0.1
    )


def test_empty_training_set_produces_no_model(spark, source):
    single_example_tables = source(daily_sales=make_linear_series(range(1, 16)))
    assert to_sorted_tuples(
        forecasting.holdout_metrics(spark, single_example_tables)
    ) == [(None, 1, None, None, 7)]
    assert (
        to_sorted_tuples(
            forecasting.select_champion(spark, single_example_tables), "is_champion"
        )
        == [(False,)] * 3
    )
    assert (
        to_sorted_tuples(
            forecasting.forecast_next_week(spark, single_example_tables),
            "predicted_units",
        )
        == [(None,)] * 7
    )


def test_series_state_from_examples_matches_state_from_sales(spark, awkward):
    state_df = horizon.build_state_from_examples(read_split(spark, awkward).examples)
    assert to_sorted_tuples(state_df) == to_sorted_tuples(
        read_series_state(spark, awkward)
    )


def test_selects_lowest_validation_error_and_breaks_ties_by_order(spark, source):
    candidates = {
        "far": SeasonalNaiveStub(40.0),
        "high": SeasonalNaiveStub(17.0),
        "low": SeasonalNaiveStub(-3.0),
    }
    leaderboard_df = forecasting.select_champion(
        spark, source(daily_sales=make_linear_series(range(1, 105))), candidates
    )
    assert to_sorted_tuples(leaderboard_df) == [
        ("far", 33, False, 14, 7),
        ("high", 10, True, 14, 7),
        ("low", 10, False, 14, 7),
    ]


def test_holdout_labels_do_not_leak_into_selection_or_training(spark, source, output):
    """Sales rise by 100 per week in the last 14 days, which only the rejected candidate would have predicted."""
    history = [
        (*row[:4], row[4] + 93 * max(0, (row[4] - 84) // 7), 0)
        for row in make_linear_series(range(1, 105))
    ]
    tables = source(daily_sales=history)
    candidates = {"jumps": SeasonalNaiveStub(100.0), "steady": SeasonalNaiveStub(7.0)}
    assert to_sorted_tuples(forecasting.refit_champion(spark, tables, candidates)) == [
        ("steady", 76, 14, 93, 93, 100)
    ]
    assert [candidate.fitted_on for candidate in candidates.values()] == [
        [62],
        [62, 76],
    ]
    metrics_df = forecasting.holdout_metrics(spark, tables, output, candidates)
    assert (
        to_sorted_tuples(metrics_df)
        == to_sorted_tuples(OutputStore(spark, output).read(METRICS))
        == [("steady", 14, 93, 93, 100)]
    )


def test_published_forecast_uses_champion_model(spark, awkward):
    candidates = {"far": SeasonalNaiveStub(1e4), "last_week": SeasonalNaiveStub(0.0)}
    forecast_df = forecasting.forecast_next_week(spark, awkward, candidates=candidates)
    assert_matches_sql(forecast_df, awkward, SEASONAL_NAIVE_FORECAST)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("forecast_next_week", 0),
        ("gbm_deeper", 0),
        ("boosting_curve", 0),
        ("select_champion", 3),
        ("holdout_metrics", 1),
        ("refit_champion", 1),
        ("score_horizon", 0),
        ("recursive_forecast", 0),
        ("promo_scenario_forecast", 0),
        ("monthly_refit_backtest", 0),
        ("stream_model_scoring", 0),
        ("stream_reallocation", 0),
    ],
)
def test_jobs_handle_empty_history(spark, empty, name, rows):
    assert len(JOBS[name](spark, empty).collect()) == rows


def require_concurrent_fits(monkeypatch):
    """Block boosting until two threads reach it, and return a list that records each fit's tree and row counts."""
    barrier, fit_calls = Barrier(2, timeout=120), []

    def fit_spy(fit_requests):
        barrier.wait()
        fit_calls.extend(
            (estimator.trees, train.rows) for estimator, train in fit_requests
        )
        return fit_together(fit_requests)

    monkeypatch.setattr(selection, "fit_together", fit_spy)
    return fit_calls


def test_largest_booster_is_refitted_once_concurrently_with_selection(
    spark, source, monkeypatch
):
    tables = source(daily_sales=make_linear_series(range(1, 105)))
    large_booster = BoostedTrees(trees=3, leaf_rows=5)
    split = read_split(spark, tables)
    models = large_booster.fit(split.train), large_booster.fit(
        split.train_and_validation
    )
    expected_maes = [
        to_pandas(model.transform(split.test))
        .eval("abs(units_sold - prediction)")
        .mean()
        for model in models
    ]
    fit_calls = require_concurrent_fits(monkeypatch)
    (row,) = forecasting.refit_champion(
        spark, tables, {"small": BoostedTrees(1, 1), "large": large_booster}
    ).collect()
    assert row.champion == "large" and [row.mae_before, row.mae_after] == pytest.approx(
        expected_maes
    )
    assert sorted(fit_calls) == [(1, 62), (3, 62), (3, 76)]


def test_speculative_refit_is_discarded_when_another_candidate_wins(spark, source):
    candidates = {"trees": BoostedTrees(trees=2), "exact": SeasonalNaiveStub(7.0)}
    refit_df = forecasting.refit_champion(
        spark, source(daily_sales=make_linear_series(range(1, 105))), candidates
    )
    assert to_sorted_tuples(refit_df) == [("exact", 76, 14, 0, 0, 7)] and candidates[
        "exact"
    ].fitted_on == [62, 76]
