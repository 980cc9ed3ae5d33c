"""Tests for per-store shelf capacities and amending a published plan. All test data is synthetic."""

import random

import pytest

from shelfcast.operators.allocation import allocate
from shelfcast.plans.shelves import merge_shelf_updates
from shelfcast.sources import stages
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import (
    ALLOCATIONS,
    REFUSED_SHELF_UPDATES,
    SHELVES,
    SUMMARY,
)
from tests.brute_force import max_fulfilled_units
from tests.compare import to_pandas, to_sorted_tuples
from tests.made_up import day

STORES = [(1, "A"), (2, "B"), (3, "C")]
PAIRS_SCHEMA = "store_id BIGINT, product_id BIGINT, demand BIGINT, stock BIGINT"
PLAN_SCHEMA = "store_id BIGINT, product_id BIGINT, optimal_units BIGINT"


@pytest.fixture
def report(spark, source, output):
    return lambda *updates: to_sorted_tuples(
        merge_shelf_updates(spark, source(stores=STORES, shelf_updates=updates), output)
    )


def test_latest_update_per_store_wins_regardless_of_arrival_order(
    spark, output, report
):
    invalid_updates = [(6, 1, -1), (7, 9, 5), (8, None, -5)]
    assert report((5, 1, 50), (5, 1, 50), (1, 1, 90), (2, 2, 0), *invalid_updates) == [
        (1, None, 50),
        (2, None, 0),
    ]
    assert report((4, 1, 70), (9, 2, None), invalid_updates[0]) == [(2, 0, None)]
    assert report((3, 2, 30)) == []
    assert to_sorted_tuples(OutputStore(spark, output).read(SHELVES)) == [(1, 50)]
    rejected_updates = to_sorted_tuples(
        OutputStore(spark, output).read(REFUSED_SHELF_UPDATES), "update_id", "reasons"
    )
    assert rejected_updates == [
        (6, "negative_capacity"),
        (7, "unknown_store"),
        (8, "unknown_store,negative_capacity"),
    ]


def test_previous_plan_is_unchanged_if_still_optimal(spark):
    pairs_df = create_local_df(
        spark,
        [(store, product, 9, 12) for store in (1, 2, 3) for product in (1, 2)],
        PAIRS_SCHEMA,
    )
    previous_plan = [(1, 1, 1), (1, 2, 7), (2, 1, 5), (2, 2, 3), (3, 1, 6), (3, 2, 2)]
    amended_df = allocate(
        pairs_df, 8, earlier=create_local_df(spark, previous_plan, PLAN_SCHEMA)
    ).pairs
    assert (
        to_sorted_tuples(amended_df, "store_id", "product_id", "optimal_units")
        == previous_plan
    )


@pytest.mark.parametrize("amend", [False, True])
def test_allocation_with_per_store_capacities_matches_brute_force_optimum(spark, amend):
    """The previous plan violates every constraint, omits one store and includes one that no longer exists."""
    rng = random.Random(3)
    stock = {product: rng.randrange(10, 60) for product in range(4)} | {4: 0}
    capacity_overrides = {store: rng.randrange(5, 40) for store in range(4)} | {4: 0}
    capacities = dict.fromkeys(range(7), 18) | capacity_overrides
    pairs = [
        (store, product, rng.randrange(20), units)
        for store in capacities
        for product, units in stock.items()
    ]
    previous_plan = [
        (store + 1, product, rng.randrange(30)) for store, product, _, _ in pairs
    ]
    result = allocate(
        create_local_df(spark, pairs, PAIRS_SCHEMA),
        18,
        create_local_df(spark, capacity_overrides.items(), SHELVES.schema),
        create_local_df(spark, previous_plan, PLAN_SCHEMA) if amend else None,
    )
    plan_pdf = to_pandas(result.pairs)
    assert plan_pdf.optimal_units.between(0, plan_pdf.demand).all() and len(
        plan_pdf
    ) == len(pairs)
    for key_column, limits in (("store_id", capacities), ("product_id", stock)):
        assert all(
            units <= limits[key]
            for key, units in plan_pdf.groupby(key_column).optimal_units.sum().items()
        )
    assert to_sorted_tuples(result.summary, "optimal_fulfilled", "status") == [
        (max_fulfilled_units(plan_pdf, stock, capacities), "optimal")
    ]
