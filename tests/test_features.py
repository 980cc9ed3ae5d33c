"""Tests for feature engineering and the chronological split, using series where day ``t`` sells ``t`` units."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import features as jobs
from shelfcast.plans.accuracy import seasonal_naive_mae
from shelfcast.plans.common import read_split
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import DAILY_SALES, LAG_FEATURES, SALES_UPLOADS
from tests.compare import to_sorted_tuples
from tests.made_up import day, append_input_file, make_linear_series, upload

LAG_COLUMNS = ("lag_7", "lag_14", "rolling_7")


def test_examples_start_after_warm_up_period(spark, source):
    tables = source(daily_sales=make_linear_series(range(1, 29)))
    expected = [(day(t), t - 7, t - 14, t - 4) for t in range(15, 29)]
    assert (
        to_sorted_tuples(
            jobs.training_features(spark, tables), "sale_date", *LAG_COLUMNS
        )
        == expected
    )
    assert to_sorted_tuples(seasonal_naive_mae(spark, tables)) == [(2, 7.0)]


def test_lags_use_row_offsets_and_dated_lags_use_day_offsets(spark, source):
    tables = source(daily_sales=make_linear_series(t for t in range(1, 29) if t != 10))
    assert to_sorted_tuples(
        jobs.training_features(spark, tables), "sale_date", *LAG_COLUMNS
    )[0] == (day(16), 8, 1, 82 / 7)
    assert (day(16), 9, 2, None) in to_sorted_tuples(
        jobs.dated_lag_features(spark, tables), "sale_date", *LAG_COLUMNS
    )


def test_lags_and_window_width_are_configurable(spark):
    examples = features.examples(
        create_local_df(spark, make_linear_series(range(1, 6)), DAILY_SALES.schema),
        lags=[1],
        width=3,
    )
    assert to_sorted_tuples(examples, "units_sold", "lag_1", "rolling_3") == [
        (4, 3, 2),
        (5, 4, 3),
    ]


def test_lag_features_have_no_target_leakage(spark, source):
    history = make_linear_series(range(1, 29))
    modified_history = [
        (*row[:4], 1000, 0) if row[3] == day(20) else row for row in history
    ]
    before, after = (
        to_sorted_tuples(
            jobs.training_features(spark, source(daily_sales=rows)), "id", *LAG_COLUMNS
        )
        for rows in (history, modified_history)
    )
    assert before[:6] == after[:6]
    assert before[6] != after[6]


def test_future_features_hold_trailing_mean_constant(spark, source):
    future_df = jobs.future_features(
        spark, source(daily_sales=make_linear_series(range(1, 29)))
    )
    assert to_sorted_tuples(future_df, "forecast_date", *LAG_COLUMNS, "promo") == [
        (day(t), t - 7, t - 14, 25, 0) for t in range(29, 36)
    ]


def test_future_lags_in_warm_up_period_fall_back_to_recent_level(spark, source):
    future_rows = to_sorted_tuples(
        jobs.future_features(
            spark, source(daily_sales=make_linear_series(range(1, 21)))
        ),
        "forecast_date",
        *LAG_COLUMNS
    )
    assert [row[1:] for row in future_rows] == [
        (lag, 17.5, 17.5) for lag in (17.5, 15, 16, 17, 18, 19, 20)
    ]


@pytest.mark.parametrize(
    ("examples", "sizes"),
    [(90, [62, 14, 14]), (14, [9, 2, 3]), (3, [2, 0, 1]), (1, [0, 0, 1])],
)
def test_split_boundaries_use_double_precision(spark, source, examples, sizes):
    tables = source(daily_sales=make_linear_series(range(1, 15 + examples)))
    split = read_split(spark, tables)
    assert [split.train.count(), split.validation.count(), split.test.count()] == sizes
    assert [split.train_rows, split.validation_rows, split.test_rows] == sizes
    numbered_df = jobs.chronological_split(spark, tables)
    assert to_sorted_tuples(split.labelled, "id", "split_name") == to_sorted_tuples(
        numbered_df, "id", "split_name"
    )


def test_incremental_features_match_full_rebuild(spark, source, output):
    history = (
        make_linear_series(t for t in range(1, 70) if t != 33)
        + make_linear_series(range(1, 14), store=2)
        + make_linear_series(range(1, 40), store=3)
    )
    batches = [
        [upload(5, 70, 9), upload(6, 14, 3, store=2)],
        [upload(2, 33, 500), upload(3, 1, 8, store=2)],
    ]
    tables = source(daily_sales=history)
    for batch in batches:
        append_input_file(tables, SALES_UPLOADS, batch)
        assert jobs.incremental_features(spark, tables, output).count() > 0
    assert jobs.incremental_features(spark, tables, output).count() == 0

    uploaded_sales = [
        (10**9 + row[0], *row[2:4], date.fromisoformat(row[4]), row[5], 0)
        for row in sum(batches, [])
    ]
    rebuilt_df = jobs.training_features(
        spark, source(daily_sales=history + uploaded_sales)
    )
    columns = ("store_id", "sale_date", *LAG_COLUMNS)
    assert to_sorted_tuples(
        OutputStore(spark, output).read(LAG_FEATURES), *columns
    ) == to_sorted_tuples(rebuilt_df, *columns)


@pytest.mark.parametrize("width", [1, 7, 9])
def test_trailing_mean_matches_window_avg_and_avoids_it_for_small_widths(spark, width):
    rows = [
        (*row[:4], None if row[4] % 5 == 0 else (-row[4]) ** 13, 0)
        for row in make_linear_series(range(1, 29))
    ]
    sales_df = create_local_df(spark, rows, DAILY_SALES.schema)
    series_window = Window.partitionBy("store_id").orderBy("id")
    sliding_avg = F.avg("units_sold").over(series_window.rowsBetween(-width, -1))
    expected_df = sales_df.select(
        "id",
        F.when(F.lag("units_sold", width).over(series_window).isNotNull(), sliding_avg),
    )
    actual_df = sales_df.select("id", features.trailing_mean(series_window, width))
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)
    assert ("avg(" in actual_df._jdf.queryExecution().executedPlan().toString()) == (
        width > 7
    )
