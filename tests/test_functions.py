"""Tests for column expressions against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import dates, errors, numbers
from shelfcast.functions.uplift import DemandFactors
from shelfcast.sources.inputs import create_local_df
from tests.made_up import MONDAY


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_models_and_reports_number_weekdays_differently(evaluate):
    monday = F.lit(MONDAY)
    weekday_columns = (
        dates.calendar_parts(monday)["dayofweek"],
        dates.weekday_digit(monday),
        dates.weekday_name(monday),
    )
    assert evaluate(*weekday_columns) == [0, "1", "Monday"]


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(evaluate):
    # Synthetic, deliberately malformed dates.
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09 ",
        "2024-02-09\n",
        "0000-01-01",
        "+2024-02-09",
        "2024-02",
        "",
    ]
    parsed = evaluate(
        *(dates.parse_iso_date(F.lit(text)) for text in ["2024-02-29", *invalid_dates])
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_predictions_round_half_to_even(evaluate):
    assert evaluate(
        *(numbers.round_to_units(F.lit(value)) for value in (2.5, 3.5, -0.6, -2.5))
    ) == [2, 4, -1, -2]


@pytest.mark.parametrize(
    ("summed", "count", "half_even", "half_up"),
    [
        (201, 200, 1.0, 1.01),
        (535, 200, 2.68, 2.68),
        (-1, 8, -0.12, -0.13),
        (2, 3, 0.67, 0.67),
    ],
)
def test_mean_rounding_modes_handle_exact_ties(
    evaluate, summed, count, half_even, half_up
):
    means = (
        mean_fn(F.lit(summed), F.lit(count))
        for mean_fn in (numbers.mean_half_even, numbers.mean_half_up)
    )
    assert evaluate(*means) == [half_even, half_up]


def test_scale_floor_is_exact_when_product_exceeds_bigint(evaluate):
    units = 9 * 10**18 + 1
    numerator = 10**18 - 1
    denominator = 10**18 + 3
    assert evaluate(
        numbers.scale_floor(F.lit(units), F.lit(numerator), F.lit(denominator))
    ) == [units * numerator // denominator]


def test_number_formats(evaluate):
    formatted_columns = numbers.format_thousands(
        F.lit(-1200)
    ), numbers.format_thousands(F.lit(2**63 - 1))
    assert evaluate(*formatted_columns, numbers.format_two_decimals(F.lit(4.1))) == [
        "-1,200",
        f"{2**63 - 1:,}",
        "4.10",
    ]


def test_uplift_multiplies_applicable_factors(evaluate):
    cases = [
        (date(2024, 7, 1), 0),
        (date(2024, 7, 10), 0),
        (date(2025, 1, 14), 0),
        (date(2024, 12, 28), 1),
    ]
    demand_columns = (
        10 * DemandFactors().uplift(F.lit(day), F.lit(promo)) for day, promo in cases
    )
    assert evaluate(*demand_columns) == pytest.approx([11.05, 10.0, 8.075, 43.68])


def test_mae_and_rmse_aggregate_over_all_rows(spark):
    df = create_local_df(
        spark,
        [(10, 12.0), (20, 18.0), (30, 35.0)],
        "units_sold BIGINT, prediction DOUBLE",
    )
    assert tuple(
        df.agg(*errors.mae_and_rmse(errors.residual())).first()
    ) == pytest.approx((3.0, 11**0.5))
