"""Tests for the optimiser against hand-calculated cases and a single-node reference solver."""

import random
import re
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfcast.operators import optimiser, sizes
from shelfcast.operators.allocation import allocate, build_optimiser_lines
from shelfcast.operators.optimiser import optimise
from shelfcast.sources import scratch
from shelfcast.sources.inputs import create_local_df
from tests.brute_force import assert_feasible, max_total_value
from tests.compare import to_pandas, to_sorted_tuples

PAIRS_SCHEMA = "store_id BIGINT, product_id BIGINT, demand BIGINT, stock BIGINT"
LINES_SCHEMA = f"problem INT, {PAIRS_SCHEMA}, shelf BIGINT, value BIGINT"


def generate_random_problems(num_problems, values_fn, seed=0):
    """Yield lines for random problems whose stock and shelf limits are close to demand.

    ``values_fn`` returns the unit value of each line for a store-product pair.
    """
    rng = random.Random(seed)
    for problem in range(num_problems):
        num_stores, num_products = rng.randint(1, 8), rng.randint(1, 7)
        shelf_capacity = rng.randrange(6 * num_products)
        stock = [rng.randrange(7 * num_stores) for _ in range(num_products)]
        for store in range(num_stores):
            for product in rng.sample(
                range(num_products), rng.randint(1, num_products)
            ):
                for value in values_fn(rng, product):
                    yield problem, store, product, rng.randrange(14), stock[
                        product
                    ], shelf_capacity, value


def check(spark, lines, tolerance=0.0):
    solution = optimise(
        create_local_df(spark, lines, LINES_SCHEMA), ["problem"], tolerance
    )
    allocations = to_pandas(solution.lines)
    assert len(allocations) == len(lines)
    optimal_value = 0
    for _, allocation in allocations.groupby("problem"):
        stock = dict(zip(allocation.product_id, allocation.stock, strict=True))
        shelf_capacity = int(allocation.shelf.iloc[0])
        assert_feasible(allocation, "units", stock, shelf_capacity)
        optimal_value += max_total_value(
            allocation[["store_id", "product_id", "demand", "value"]].to_numpy(),
            stock,
            shelf_capacity,
        )
    assert solution.value == (allocations.units * allocations.value).sum()
    assert solution.value <= optimal_value <= solution.upper_bound
    assert solution.upper_bound - solution.value <= tolerance * solution.upper_bound
    return solution


@pytest.mark.parametrize(
    ("demand", "stock", "shelf", "optimal", "even"),
    [
        pytest.param([[10], [30]], [100], 99, 40, 40, id="abundant"),
        pytest.param([[10], [30]], [10], 99, 10, 10, id="scarce"),
        pytest.param([[10], [30]], [41], 99, 40, 30, id="balanced"),
        pytest.param(
            [[10, 10], [10, 0]], [10, 10], 10, 20, 15, id="shelves couple the products"
        ),
        pytest.param(
            [[10], [10]], [20], 4, 8, 20, id="the even split breaks the shelves"
        ),
    ],
)
def test_allocation_matches_hand_calculated_cases(
    spark, demand, stock, shelf, optimal, even
):
    pairs = [
        (s, p, units, stock[p])
        for s, row in enumerate(demand)
        for p, units in enumerate(row)
    ]
    summary = allocate(
        create_local_df(spark, pairs, PAIRS_SCHEMA), shelf
    ).summary.first()
    assert (summary.optimal_fulfilled, summary.naive_fulfilled, summary.status) == (
        optimal,
        even,
        "optimal",
    )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(lambda rng, product: [1], id="units"),
        pytest.param(lambda rng, product: [product * 37 % 5 * 10**9], id="prices"),
        pytest.param(
            lambda rng, product: rng.sample(range(5), 2), id="several lines per pair"
        ),
    ],
)
def test_random_problems_are_solved_exactly(spark, values):
    assert check(spark, list(generate_random_problems(150, values))).status == "optimal"


@settings(max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    demand=st.dictionaries(
        st.tuples(st.integers(-2, 2), st.integers(0, 3)),
        st.integers(0, 10**15),
        min_size=8,
    ),
    stock=st.lists(st.integers(0, 10**15), min_size=4, max_size=4),
    shelves=st.lists(st.integers(0, 10**15), min_size=5, max_size=5),
)
def test_arbitrary_quantities_are_solved_exactly(spark, demand, stock, shelves):
    problems = enumerate(shelves)
    check(
        spark,
        [
            (problem, s, p, units, stock[p], shelf_capacity, 1)
            for problem, shelf_capacity in problems
            for (s, p), units in demand.items()
        ],
    )


def test_finds_long_augmenting_path(spark):
    """Each product can go to two neighbouring stores, and only one matching allocates all stock."""
    path_edges = [
        (store, product)
        for product in range(5)
        for store in (product - 1, product)
        if store >= 0
    ]
    lines = [
        (sign, sign * store, sign * product, 9, 9, 9, 1)
        for sign in (1, -1)
        for store, product in path_edges
    ]
    assert check(spark, lines).value == 2 * 5 * 9


def test_pass_count_scales_with_path_length_while_scratch_usage_stays_bounded(
    spark, monkeypatch
):
    """Each product can go to two neighbouring stores. Placing the initially unallocated one reassigns all others."""
    num_products = 40
    original_settle = optimiser._FlowNetwork._settle
    scratch_counts = []
    scratch_dir = Path(scratch.new_scratch_path(spark).removeprefix("file:")).parent

    def settle_spy(network, valued):
        scratch_counts.append(
            len(list(scratch_dir.iterdir())) + len(list(scratch_dir.glob("*/[0-9]*")))
        )
        return original_settle(network, valued)

    monkeypatch.setattr(optimiser._FlowNetwork, "_settle", settle_spy)
    lines = [
        (0, s, p, 9, 9, 9, 1, 9 * (s < p))
        for p in range(num_products)
        for s in (p - 1, p)
        if s >= 0
    ]
    solution = optimise(
        create_local_df(spark, lines, f"{LINES_SCHEMA}, units BIGINT"), resume=True
    )
    assert (solution.value, solution.status) == (9 * num_products, "optimal")
    assert num_products < len(scratch_counts) <= 2 * num_products + 2
    assert max(scratch_counts) <= scratch_counts[0] + 2


def test_later_passes_scan_only_frontier_and_still_prove_optimality(
    spark, monkeypatch, capsys
):
    """An augmenting path spans 7 stores. Of the other 1,260, half have spare capacity and half are full."""
    original_revise = optimiser._FlowNetwork._revise
    original_move = optimiser._FlowNetwork.move
    scanned_stores = []
    move_counts = []

    def revise_spy(network, appraised, frontier):
        frontier.explain()
        scanned_stores.append(
            {store for (store,) in frontier.select("store_id").collect()}
        )
        return original_revise(network, appraised, frontier)

    monkeypatch.setattr(optimiser._FlowNetwork, "_revise", revise_spy)
    monkeypatch.setattr(
        optimiser._FlowNetwork,
        "move",
        lambda *args: move_counts.append(args[1].count()) or original_move(*args),
    )
    path_lines = [
        (0, s, p, 9, 9, 9, 1, 9 * (s < p))
        for p in range(8)
        for s in (p - 1, p)
        if s >= 0
    ]
    other_lines = [
        (0, store, 99, 4 + store % 2 * 5, 10**6, 9, 1, 4 + store % 2 * 5)
        for store in range(100, 1_360)
    ]
    solution = optimise(
        create_local_df(
            spark, path_lines + other_lines, f"{LINES_SCHEMA}, units BIGINT"
        ),
        resume=True,
    )
    assert (solution.value, solution.status) == (9 * 8 + 630 * (4 + 9), "optimal")
    assert len(scanned_stores) == 7 and all(
        6 - step in stores and len(stores) < 25
        for step, stores in enumerate(scanned_stores)
    )
    assert len(move_counts) == 8 and max(move_counts) <= len(path_lines)
    assert all(store < 7 or store % 2 for stores in scanned_stores for store in stores)
    assert re.search(r"InMemoryTableScan .*\(zone#\d+ = \d+\)", capsys.readouterr().out)


def test_zone_count_does_not_affect_allocation_or_upper_bound(spark, monkeypatch):
    lines = list(
        generate_random_problems(
            40, lambda rng, product: rng.sample(range(5), 2), seed=5
        )
    )
    multi_zone = check(spark, lines, tolerance=0.02)
    monkeypatch.setattr(optimiser, "ZONES", 1)
    single_zone = check(spark, lines, tolerance=0.02)
    assert (to_sorted_tuples(multi_zone.lines), multi_zone.upper_bound) == (
        to_sorted_tuples(single_zone.lines),
        single_zone.upper_bound,
    )


def test_tolerance_stops_early_with_valid_upper_bound(spark):
    solution = check(
        spark,
        list(generate_random_problems(60, lambda rng, product: [1, 2, 3])),
        tolerance=0.1,
    )
    assert solution.status == "feasible"


def test_allocation_is_independent_of_partitioning(spark, request, monkeypatch):
    lines = list(generate_random_problems(6, lambda rng, product: [1], seed=3))
    baseline = to_sorted_tuples(check(spark, lines).lines)
    monkeypatch.setattr(sizes, "MOST_PARTITION_ROWS", 10)
    assert to_sorted_tuples(check(spark, lines[::-1]).lines) == baseline
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(scratch, "INLINE_ROWS", 0)
    assert to_sorted_tuples(check(spark, lines).lines) == baseline


def test_empty_input_returns_optimal_status(spark):
    assert check(spark, []).status == "optimal"


def test_rejects_negative_shelf_capacity(spark):
    with pytest.raises(ValueError, match="negative"):
        build_optimiser_lines(create_local_df(spark, [], PAIRS_SCHEMA), -1)
