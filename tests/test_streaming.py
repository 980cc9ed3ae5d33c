"""Tests that streams produce the same final tables regardless of batching, arrival order and restarts."""

import os
import shutil

import pandas as pd
import pytest
from shelfcast.plans.loading import upsert_sales
from shelfcast.plans.loading_sql import QUARANTINE_UPLOADS
from shelfcast.sources.tables import (
    DAILY_SALES,
    REFUSED_UPLOADS,
    SALES_UPLOADS,
    TILL_LINES,
)
from shelfcast.streaming import forecasts, levels
from shelfcast.streaming.allocation import stream_reallocation
from tests.compare import to_pandas, to_sorted_tuples
from tests.made_up import make_edge_case_tables, day, make_linear_series


def test_revised_forecasts_are_scored_against_previously_ingested_sales(
    spark, source, output
):
    def make_forecast_rows(units_by_day):
        return [("A", "Tea", day(t), units) for t, units in units_by_day.items()]

    source_dir = source(
        stores=[(1, "A")],
        products=[(1, "Tea", "", 0)],
        daily_sales=make_linear_series([1, 2, 3]),
    )
    for units_by_day in ({1: 5, 2: 5}, {2: 9, 3: 9, 4: 9}):
        revised_dir = source(planner_forecasts=make_forecast_rows(units_by_day))
        shutil.copy(
            f"{revised_dir}/planner_forecasts.parquet/part-0.parquet",
            f"{source_dir}/planner_forecasts.parquet",
        )
        resumed_df = forecasts.stream_forecast_errors(spark, source_dir, output)
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(
        forecasts.stream_forecast_errors(spark, source_dir)
    )
    assert to_sorted_tuples(resumed_df, "forecast_date", "bias") == [
        (day(2), -7),
        (day(3), -6),
    ]


def test_skewed_series_is_reduced_before_shuffle():
    input_pdf = pd.DataFrame(
        {"store_id": 1, "product_id": 1, "day": 0, "id": range(9_000), "stands_for": 1}
    )
    (reduced_pdf,) = levels.thin_out([input_pdf[:5_000], input_pdf[5_000:]])
    assert (list(reduced_pdf.id), reduced_pdf.stands_for.sum()) == (
        list(range(8_999, 8_985, -1)),
        9_000,
    )
