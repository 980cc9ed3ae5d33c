"""Tests for fitted demand factors and sketch-based estimates, checked against exact results."""

import os

import pandas as pd
import pytest

from shelfcast.operators import factors
from shelfcast.plans import demand
from tests.brute_force import fit_poisson_multipliers
from tests.compare import run_sql_to_pandas, to_pandas, to_sorted_tuples
from tests.made_up import day


@pytest.fixture(params=["awkward", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["awkward", "empty", "large"])
def sketched(request):
    """Input datasets for sketch tests. Includes the largest sample because sketches are exact on small data."""
    large_path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return (
        large_path
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_factors_match_full_poisson_regression(spark, tables):
    sales = run_sql_to_pandas(
        tables,
        "SELECT *, store_id || ' ' || product_id AS series FROM daily_sales WHERE units_sold >= 0",
    )
    dates = pd.to_datetime(sales.sale_date).dt
    indicators = pd.get_dummies(dates.day_name().str.lower()).drop(columns="wednesday")
    indicators = indicators.assign(
        payday=~dates.day.between(2, 24),
        december=dates.month == 12,
        january=dates.month == 1,
        promo=sales.promo != 0,
    )
    has_sales = sales.groupby("series").units_sold.transform("sum") > 0
    expected = fit_poisson_multipliers(
        indicators[has_sales], sales.series[has_sales], sales.units_sold[has_sales]
    )

    fitted = to_pandas(demand.fit_demand_factors(spark, tables)).set_index("factor")
    assert fitted.sale_rows.to_dict() == indicators.sum().to_dict()
    assert fitted.multiplier.to_dict() == pytest.approx(expected.to_dict(), rel=1e-6)


def test_handles_unobserved_zero_sales_and_extreme_factors(spark, source):
    units_by_weekday = [0, 10, 10, 10, 10, 100_000, 5]
    history = [
        (t, 1, 1, day(t), units_by_weekday[day(t).weekday()], 0) for t in range(2, 23)
    ]
    fitted = dict(
        to_sorted_tuples(
            demand.fit_demand_factors(spark, source(daily_sales=history)),
            "factor",
            "multiplier",
        )
    )
    assert [
        fitted[name] for name in ("payday", "december", "january", "promo", "monday")
    ] == [None] * 4 + [0]
    assert [
        fitted[name] for name in ("tuesday", "saturday", "sunday")
    ] == pytest.approx([1, 10_000, 0.5])


def test_fits_identifiable_factors_when_others_are_unidentifiable(spark, source):
    """Only promo days have sales, so the promo factor has no finite estimate. The whole series falls in December."""
    history = [
        (2 * t + promo, 1, 1, day(t), promo * (day(t).weekday() + 1), promo)
        for t in range(156, 170)
        for promo in (0, 1)
    ]
    fitted = dict(
        to_sorted_tuples(
            demand.fit_demand_factors(spark, source(daily_sales=history)),
            "factor",
            "multiplier",
        )
    )
    assert [fitted["monday"], fitted["sunday"]] == pytest.approx([1 / 3, 7 / 3])
    assert fitted["promo"] is None


def test_raises_when_fit_does_not_converge(spark, awkward, monkeypatch):
    monkeypatch.setattr(factors, "MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        demand.fit_demand_factors(spark, awkward)


def test_empty_history_returns_null_multipliers(spark, empty):
    assert (
        to_sorted_tuples(
            demand.fit_demand_factors(spark, empty), "sale_rows", "multiplier"
        )
        == [(0, None)] * 10
    )


def test_approx_active_series_is_within_tolerance(spark, sketched):
    exact_counts = run_sql_to_pandas(
        sketched,
        """SELECT period, count(*), count(DISTINCT store_id), count(DISTINCT (store_id, product_id))
           FROM (SELECT *, unnest([strftime(sale_date, '%Y-%m'), 'all']) AS period FROM daily_sales)
           WHERE units_sold > 0 GROUP BY 1 ORDER BY 1""",
    )
    expected = [
        (
            period,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in exact_counts.itertuples(index=False)
    ]
    assert to_sorted_tuples(demand.approx_active_series(spark, sketched)) == expected


def test_approx_quantiles_are_within_rank_error(spark, sketched):
    sales = run_sql_to_pandas(
        sketched,
        "SELECT product_id, isodow(sale_date) - 1 AS weekday, units_sold FROM daily_sales",
    )
    groups = sales.groupby(["product_id", "weekday"]).units_sold
    for (key, units), actual in zip(
        groups,
        to_sorted_tuples(demand.approx_demand_quantiles(spark, sketched)),
        strict=True,
    ):
        assert actual[:3] == (*key, len(units))
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            assert (units == value).any()
            assert (units < value).sum() <= (quantile + 0.005) * len(units) + 1
            assert (units <= value).sum() >= (quantile - 0.005) * len(units) - 1
