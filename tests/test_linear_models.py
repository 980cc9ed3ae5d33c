"""Tests for the ridge regression jobs against a single-node least-squares reference."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from shelfcast.defaults import FEATURE_COLUMNS
from shelfcast.plans import accuracy, forecasting
from shelfcast.plans.common_sql import (
    FUTURE_FEATURES_CTE,
    PARSED_UPLOADS_CTE,
    SPLIT_EXAMPLES_CTE,
)
from shelfcast.sources.models import load_model
from shelfcast.sources.published import OutputStore
from shelfcast.streaming.forecasts import stream_model_scoring
from tests.brute_force import ReferenceRidge
from tests.compare import (
    assert_same_rows,
    run_sql_to_pandas,
    to_pandas,
    to_sorted_tuples,
)
from tests.made_up import make_linear_series

KEY_COLUMNS = ["store_id", "product_id"]


@pytest.fixture(params=["awkward", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def examples(tables):
    return run_sql_to_pandas(tables, f"WITH {SPLIT_EXAMPLES_CTE} SELECT * FROM split")


@pytest.fixture
def sets(examples):
    return {name: rows for name, rows in examples.groupby("split_name")}


@pytest.fixture
def model(sets):
    return ReferenceRidge(sets["train"])


@pytest.fixture
def history(tables):
    return run_sql_to_pandas(tables, "SELECT * FROM daily_sales ORDER BY sale_date, id")


def assert_close(actual_df, expected):
    """Assert approximate equality. ``expected`` is a pandas DataFrame or rows in ``actual_df``'s column order."""
    assert len(expected) > 0
    assert_same_rows(
        to_pandas(actual_df),
        pd.DataFrame(expected, columns=actual_df.columns),
        rtol=1e-7,
    )


def naive_mae(rows):
    return (rows.units_sold - rows.lag_7).abs().mean()


def test_ridge_linear(spark, tables, sets, model):
    terms = zip(
        ["intercept", *FEATURE_COLUMNS], [model.intercept, *model.weights], strict=True
    )
    expected = sorted(
        (term, pytest.approx(weight, rel=1e-7, abs=0), len(sets["train"]))
        for term, weight in terms
    )
    assert to_sorted_tuples(forecasting.ridge_linear(spark, tables)) == expected


def test_constant_features_have_zero_weight_regardless_of_magnitude(spark, source):
    weights_df = forecasting.ridge_linear(
        spark, source(daily_sales=make_linear_series(range(1, 31), store=10**12))
    )
    zero_weight_terms = [
        term
        for term, weight in to_sorted_tuples(weights_df, "term", "weight")
        if weight == 0
    ]
    assert zero_weight_terms == ["month", "product_id", "promo", "store_id"]


def test_score_horizon_uses_saved_model(spark, tables, model, output):
    future_features = run_sql_to_pandas(
        tables,
        f"WITH {FUTURE_FEATURES_CTE} SELECT * FROM future WHERE rolling_7 IS NOT NULL",
    )
    predictions = model.predict(future_features)
    expected = future_features.assign(
        prediction=predictions, predicted_units=predictions.round().astype(int)
    )
    assert_close(forecasting.score_horizon(spark, tables, output), expected)
    saved_model = load_model(
        OutputStore(spark, output).snapshot(), forecasting.LINEAR_MODEL
    )
    assert saved_model.getInputCols() == list(FEATURE_COLUMNS)


def test_prediction_intervals(spark, tables, sets, model):
    validation = sets["validation"]
    test = sets["test"]
    abs_errors = (validation.units_sold - model.predict(validation)).abs()
    half_widths = abs_errors.groupby(validation.product_id).agg(
        lambda errors: sorted(errors)[-(-9 * len(errors) // 10) - 1]
    )
    expected = test.assign(
        prediction=model.predict(test), half_width=test.product_id.map(half_widths)
    )
    assert_close(forecasting.prediction_intervals(spark, tables), expected)


def test_recursive_forecast(spark, tables, history, model):
    last_date, expected = history.sale_date.max(), []
    for key, rows in history.groupby(KEY_COLUMNS):
        units = list(rows.units_sold)
        if len(units) > 14 and rows.sale_date.max() == last_date:
            for horizon in range(1, 29):
                forecast_date = last_date + timedelta(days=horizon)
                features = [
                    *key,
                    forecast_date.weekday(),
                    forecast_date.month,
                    forecast_date.day,
                    0,
                    units[-7],
                    units[-14],
                    np.mean(units[-7:]),
                ]
                units.append(model.intercept + model.weights @ features)
                expected.append((*key, forecast_date, horizon, units[-1]))
    assert_close(forecasting.recursive_forecast(spark, tables), expected)


def test_monthly_refit_backtest(spark, tables, examples):
    expected = [
        (
            month,
            len(train),
            len(rows),
            *ReferenceRidge(train).errors(rows),
            naive_mae(rows),
        )
        for month, rows in examples.groupby(
            examples.sale_date.map(lambda sale_date: sale_date.replace(day=1))
        )
        if len(train := examples[examples.sale_date < month])
    ]
    assert_close(accuracy.monthly_refit_backtest(spark, tables), expected)


def test_ridge_horizon_error(spark, tables, history, sets, model):
    units = history.set_index("id").groupby(KEY_COLUMNS).units_sold
    test = sets["test"]
    expected = []
    for horizon in range(1, 8):
        lagged_mean = sum(units.shift(lag) for lag in range(horizon, horizon + 7)) / 7
        expected.append(
            (
                horizon,
                len(test),
                *model.errors(test.assign(rolling_7=test.id.map(lagged_mean))),
            )
        )
    assert_close(accuracy.ridge_horizon_error(spark, tables), expected)


def test_per_series_ridge(spark, tables, sets):
    train_by_series = {key: rows for key, rows in sets["train"].groupby(KEY_COLUMNS)}
    expected = [
        (
            *key,
            len(train_by_series[key]),
            len(rows),
            ReferenceRidge(train_by_series[key]).errors(rows)[0],
            naive_mae(rows),
        )
        for key, rows in sets["validation"].groupby(KEY_COLUMNS)
        if key in train_by_series
    ]
    assert_close(accuracy.per_series_ridge(spark, tables), expected)


def test_feature_importance(spark, tables, sets):
    feature_subsets = {
        dropped: [name for name in FEATURE_COLUMNS if name != dropped]
        for dropped in ("none", *FEATURE_COLUMNS)
    }
    expected = [
        (
            dropped,
            *ReferenceRidge(sets["train"], feature_subsets[dropped]).errors(
                sets["validation"]
            ),
        )
        for dropped in feature_subsets
    ]
    assert_close(accuracy.feature_importance(spark, tables), expected)


def test_stream_model_scoring(spark, tables, examples):
    uploads = run_sql_to_pandas(
        tables,
        f"""WITH {FUTURE_FEATURES_CTE}, {PARSED_UPLOADS_CTE}
            SELECT DISTINCT upload_id, units_sold, u.promo, f.* EXCLUDE (promo)
            FROM parsed u JOIN future f ON (f.store_id, f.product_id, forecast_date) = (u.store_id, u.product_id, day)
            WHERE u.promo IS NOT NULL AND rolling_7 IS NOT NULL""",
    )
    assert_close(
        stream_model_scoring(spark, tables),
        uploads.assign(prediction=ReferenceRidge(examples).predict(uploads)),
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasting.ridge_linear,
        forecasting.prediction_intervals,
        accuracy.monthly_refit_backtest,
        accuracy.ridge_horizon_error,
        accuracy.per_series_ridge,
        accuracy.feature_importance,
    ],
)
def test_single_example_produces_empty_result(spark, source, job):
    assert (
        job(spark, source(daily_sales=make_linear_series(range(1, 16)))).collect() == []
    )
