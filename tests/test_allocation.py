"""Tests for the allocation optimisation jobs, checked against a single-machine reference solver."""

import random

import pytest

from shelfcast.operators import scenarios
from shelfcast.operators.catalogue import with_available_stock
from shelfcast.plans import allocation, drafts
from shelfcast.plans.common_sql import PAIRS_CTE
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import (
    PRODUCT_PRICES,
    PRODUCTS,
    REFUSED_FORECASTS,
    SUMMARY,
)
from tests.brute_force import (
    assert_feasible,
    assert_optimal,
    max_total_value,
    max_fulfilled_units,
)
from tests.compare import (
    assert_same_rows,
    run_sql_to_pandas,
    get_stock_by_product,
    to_pandas,
    to_sorted_tuples,
)
from tests.made_up import day

KEY_COLUMNS = ["store_id", "product_id"]


@pytest.fixture(params=["awkward", "empty", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pairs(tables):
    return run_sql_to_pandas(tables, f"WITH {PAIRS_CTE} SELECT * FROM pairs")


@pytest.fixture
def stock(tables):
    return get_stock_by_product(tables)


def even_split_fulfilled_units(pairs, stock_percent=100):
    num_stores = pairs.store_id.nunique()
    return sum(
        min(row.demand, row.stock * stock_percent // 100 // num_stores)
        for row in pairs.itertuples()
    )


def test_allocate_stock(spark, tables, pairs, stock, output):
    plan = to_pandas(allocation.allocate_stock(spark, tables, output))
    input_columns = [
        *KEY_COLUMNS,
        "store_name",
        "product_name",
        "demand",
        "naive_units",
    ]
    assert_same_rows(plan[input_columns], pairs[input_columns])
    assert_optimal(plan, "optimal_units", stock)
    optimal = plan.optimal_units.sum()
    naive = even_split_fulfilled_units(pairs)
    assert (plan.optimal_fulfilled == optimal).all() and (
        plan.naive_fulfilled == naive
    ).all()
    assert to_sorted_tuples(OutputStore(spark, output).read(SUMMARY)) == [
        (pairs.demand.sum(), optimal, naive, optimal, "optimal")
    ]


def test_allocation_gain(spark, tables, pairs, stock):
    optimal = max_fulfilled_units(pairs, stock)
    naive = even_split_fulfilled_units(pairs)
    gain_pct = pytest.approx(100 * (optimal - naive) / naive) if naive else None
    assert to_sorted_tuples(allocation.allocation_gain(spark, tables)) == [
        (pairs.demand.sum(), optimal, naive, optimal - naive, gain_pct)
    ]


def test_shelf_capacity_is_configurable(spark, awkward):
    plan = to_pandas(allocation.optimal_allocation(spark, awkward, shelf_capacity=1234))
    assert_optimal(plan, "optimal_units", get_stock_by_product(awkward), 1234)


def test_near_optimal_allocation(spark, tables, pairs, stock):
    plan = to_pandas(allocation.near_optimal_allocation(spark, tables))
    assert_same_rows(plan[[*KEY_COLUMNS, "demand"]], pairs[[*KEY_COLUMNS, "demand"]])
    assert_feasible(plan, "units", stock)
    assert (plan.total_units == plan.units.sum()).all()
    assert (plan.upper_bound >= max_fulfilled_units(pairs, stock)).all()
    assert (plan.total_units >= 0.98 * plan.upper_bound).all()


def test_constraint_is_binding_iff_relaxing_it_improves_optimum(
    spark, tables, pairs, stock
):
    capacities = dict.fromkeys(pairs.store_id, 4500)
    optimal = max_fulfilled_units(pairs, stock)
    expected = [
        (
            "product",
            product,
            demand,
            stock[product],
            max_fulfilled_units(pairs, stock | {product: stock[product] + 1}) > optimal,
        )
        for product, demand in pairs.groupby("product_id").demand.sum().items()
    ] + [
        (
            "store",
            store,
            demand,
            4500,
            max_fulfilled_units(pairs, stock, capacities | {store: 4501}) > optimal,
        )
        for store, demand in pairs.groupby("store_id").demand.sum().items()
    ]
    assert (
        to_sorted_tuples(allocation.allocation_bottlenecks(spark, tables)) == expected
    )


def test_shelf_capacity_binds_indirectly_through_another_store(spark, source):
    """Extra capacity in B lets the scarce product move there from A, freeing A's shelf for the abundant product."""
    tables = source(
        stores=[(1, "A"), (2, "B"), (3, "C")],
        products=[
            (1, "scarce", "", 15),
            (2, "abundant", "", 99),
            (3, "just enough", "", 10),
        ],
        planner_forecasts=[
            (store, product, day(1), 20)
            for store, product in [
                ("A", "scarce"),
                ("A", "abundant"),
                ("B", "scarce"),
                ("C", "just enough"),
            ]
        ],
    )
    actual = to_sorted_tuples(
        allocation.allocation_bottlenecks(spark, tables, shelf_capacity=10),
        "kind",
        "id",
        "binding",
    )
    assert [(kind, entity_id) for kind, entity_id, binding in actual if binding] == [
        ("store", 1),
        ("store", 2),
    ]


def test_stock_level_sweep(spark, tables, pairs, stock):
    expected = []
    for percent in (10, 50, 100, 200, 1000):
        optimal = max_fulfilled_units(
            pairs, {product: units * percent // 100 for product, units in stock.items()}
        )
        naive = even_split_fulfilled_units(pairs, percent)
        expected.append((percent, optimal, naive, optimal - naive))
    assert to_sorted_tuples(allocation.stock_level_sweep(spark, tables)) == expected


def test_shelf_capacity_sweep(spark, tables, pairs, stock):
    unlimited = max_fulfilled_units(pairs, stock, 10**18)
    store_demand = pairs.groupby("store_id").demand.sum()
    optimal = {
        capacity: max_fulfilled_units(pairs, stock, capacity)
        for capacity in (1500, 3000, 4500, 6000, 9000)
    }
    expected = [
        (capacity, units, unlimited - units, (store_demand > capacity).sum())
        for capacity, units in optimal.items()
    ]
    assert to_sorted_tuples(allocation.shelf_capacity_sweep(spark, tables)) == expected


def test_revenue_weighted_allocation(spark, tables, stock):
    priced_pairs = run_sql_to_pandas(
        tables,
        f"""WITH {PAIRS_CTE} SELECT store_id, product_id, demand, greatest(price_cents, 0) AS price_cents
            FROM pairs LEFT JOIN product_prices USING (product_id)""",
    )
    plan = to_pandas(allocation.revenue_weighted_allocation(spark, tables))
    assert_same_rows(plan[priced_pairs.columns], priced_pairs)
    assert_feasible(plan, "units", stock)
    max_revenue = max_total_value(priced_pairs.to_numpy(), stock, 4500)
    assert (plan.units * plan.price_cents).sum() == max_revenue
    assert (plan.total_revenue_cents == max_revenue).all()


def test_revenue_stays_optimal_with_price_banding(spark, monkeypatch):
    monkeypatch.setattr(scenarios, "PRICE_BANDS", 3)
    rng = random.Random(5)
    price, stock = (
        {product: rng.randrange(limit) for product in range(12)}
        for limit in (10**6, 40)
    )
    pairs = [
        (store, p, rng.randrange(20), stock[p])
        for store in range(6)
        for p in rng.sample(range(12), 7)
    ]
    plan = scenarios.maximise_revenue(
        create_local_df(
            spark,
            pairs,
            "store_id BIGINT, product_id BIGINT, demand BIGINT, stock BIGINT",
        ),
        create_local_df(spark, price.items(), PRODUCT_PRICES.schema),
        shelf=25,
    )
    plan = to_pandas(plan)
    assert_feasible(plan, "units", stock, 25)
    assert (
        plan.total_revenue_cents
        == max_total_value([(*pair[:3], price[pair[1]]) for pair in pairs], stock, 25)
    ).all()


def test_stochastic_allocation(spark, tables, stock):
    week_exprs = ", ".join(
        f"greatest(sum(units_sold) FILTER (age // 7 = {week}), 0)::BIGINT"
        for week in range(4)
    )
    weekly_sales = run_sql_to_pandas(
        tables,
        f"""SELECT store_id, product_id, list_sort([{week_exprs}]) AS weeks
            FROM (SELECT *, max(sale_date) OVER () - sale_date AS age FROM daily_sales)
            WHERE age < 28 AND store_id IN (SELECT id FROM stores) AND product_id IN (SELECT id FROM products)
            GROUP BY ALL""",
    )
    plan = to_pandas(allocation.stochastic_allocation(spark, tables)).merge(
        weekly_sales, how="outer", validate="1:1"
    )
    assert_feasible(plan.assign(demand=plan.max_demand), "units", stock)
    segments = []
    for row in plan.itertuples():
        assert (row.mean_demand, row.max_demand) == (row.weeks.mean(), row.weeks.max())
        assert row.expected_fulfilled == row.weeks.clip(max=row.units).mean()
        steps = zip([0, *row.weeks[:-1]], row.weeks, (4, 3, 2, 1), strict=True)
        segments += [
            (row.store_id, row.product_id, high - low, weeks_sold)
            for low, high, weeks_sold in steps
        ]
    assert (
        plan.expected_fulfilled.sum()
        >= 0.98 * max_total_value(segments, stock, 4500) / 4
    )


def test_allocation_status(spark, tables, pairs, stock):
    optimal = max_fulfilled_units(pairs, stock)
    expected = []
    valid_rows = run_sql_to_pandas(
        tables,
        "FROM draft_plans WHERE units > 0 AND store_id IS NOT NULL AND product_id IS NOT NULL",
    )
    for name in run_sql_to_pandas(
        tables, "SELECT DISTINCT plan_name FROM draft_plans ORDER BY 1"
    ).plan_name:
        rows = valid_rows[valid_rows.plan_name == name]
        over_stock = sum(
            units > stock.get(key, 0)
            for key, units in rows.groupby("product_id").units.sum().items()
        )
        over_shelf = (rows.groupby("store_id").units.sum() > 4500).sum()
        fulfilled = (
            rows.groupby(KEY_COLUMNS, as_index=False)
            .units.sum()
            .merge(pairs)[["units", "demand"]]
            .min(axis=1)
            .sum()
        )
        status = (
            "infeasible"
            if over_stock or over_shelf
            else "optimal" if fulfilled == optimal else "feasible"
        )
        expected.append(
            (name, rows.units.sum(), over_stock, over_shelf, fulfilled, optimal, status)
        )
    assert to_sorted_tuples(drafts.allocation_status(spark, tables)) == expected


def test_repair_plans(spark, tables, stock):
    expected = run_sql_to_pandas(
        tables,
        """SELECT plan_name, store_id, product_id, sum(units)::BIGINT AS draft_units FROM draft_plans
           WHERE units > 0 AND store_id IN (SELECT id FROM stores) AND product_id IN (SELECT id FROM products)
           GROUP BY ALL""",
    )
    repaired = to_pandas(drafts.repair_plans(spark, tables))
    assert_same_rows(repaired[expected.columns], expected)
    for _, plan in repaired.groupby("plan_name"):
        assert_optimal(plan.assign(demand=plan.draft_units), "kept_units", stock)
        assert (plan.kept_total == plan.kept_units.sum()).all()


def test_forecasts_with_unknown_or_ambiguous_names_are_quarantined(
    spark, source, output
):
    tables = source(
        stores=[(1, "A"), (2, "Twin"), (3, "Twin")],
        products=[(1, "Tea", "", 5)],
        planner_forecasts=[
            ("A", "Tea", None, -4),
            ("Twin", "Tea", day(1), 2),
            ("a", None, day(1), 3),
        ],
    )
    assert to_sorted_tuples(allocation.weekly_demand(spark, tables, output)) == [
        (1, 1, "A", "Tea", 1, -4, 5)
    ]
    rejected = to_sorted_tuples(
        OutputStore(spark, output).read(REFUSED_FORECASTS), "predicted_units", "reasons"
    )
    assert rejected == [(2, "shared_store_name"), (3, "unknown_store,unknown_product")]


def test_stock_lookup_raises_for_unknown_product(spark):
    with pytest.raises(Exception, match="no stock is recorded for product 7"):
        with_available_stock(
            create_local_df(spark, [(7,)], "product_id BIGINT"), PRODUCTS.empty(spark)
        ).collect()
