"""Tests for vectorized forest scoring against a per-example, per-tree traversal, using random trees."""

from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.operators import trees
from shelfcast.operators.trees import Bins, Tree, predicted


def reference_tree_prediction(tree, bins, example):
    node = 0
    while node < len(tree.cuts):
        split_bin = tree.cuts[node]
        node = 2 * node + 1 + int(example[bins.input_of[split_bin]] > split_bin)
    return tree.values[node - len(tree.cuts)]


@pytest.mark.parametrize(
    "depths", [[], [0], [6], [3] * 5, [5] * 9, [6] * 40, [0, 1, 7, 6, 2, 9, 5, 4, 3]]
)
@pytest.mark.parametrize("rows", [0, 1, 300])
def test_forest_prediction_equals_sum_of_tree_predictions(monkeypatch, depths, rows):
    monkeypatch.setattr(trees, "MASK_BYTES", 1_000)
    rng = np.random.default_rng(rows)
    bins = Bins([range(40), [], [0.5], range(0, 40, 7)])
    forest = [
        Tree.of(rng.integers(len(bins), size=2**depth - 1), rng.normal(size=2**depth))
        for depth in depths
    ]
    binned = bins.of(rng.uniform(-5, 45, (4, rows)))
    expected = [
        sum(reference_tree_prediction(tree, bins, example) for tree in forest)
        for example in binned.T
    ]
    assert list(predicted(iter(forest), bins, binned)) == pytest.approx(
        expected, abs=1e-12
    )


def test_first_and_last_of_64_leaves_are_reachable():
    bins = Bins([[0.5]])
    forest = [Tree.of([0] * 63, np.arange(64.0))] * 4
    assert list(predicted(forest, bins, bins.of([[0, 1]]))) == [0, 4 * 63]


def test_iter_leaf_indices_evaluates_each_distinct_split_once(monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([range(4), range(6)])
    packbits_calls = []
    original_packbits = np.packbits
    forest = [
        Tree.of(rng.integers(len(bins), size=63), rng.normal(size=64))
        for _ in range(50)
    ]
    binned = bins.of(rng.uniform(-1, 7, (2, 21)))
    monkeypatch.setattr(
        np,
        "packbits",
        lambda bits, **kwargs: packbits_calls.append(bits)
        or original_packbits(bits, **kwargs),
    )
    for tree, leaves in zip(
        forest, trees.iter_leaf_indices(forest, bins, binned), strict=True
    ):
        assert list(tree.values[leaves]) == [
            reference_tree_prediction(tree, bins, example) for example in binned.T
        ]
    assert len(packbits_calls) == len(bins)


def make_trees_of_each_depth(rng, bins):
    leaf_counts = (32, 16, 8, 4, 2)
    random_trees = [
        Tree.of(
            rng.integers(len(bins), size=num_leaves - 1),
            rng.integers(-99, 99, num_leaves) / 16,
        )
        for num_leaves in leaf_counts
    ]
    return [*random_trees, Tree.seedling()]


def test_example_is_accumulated_once_per_feature_across_active_trees(monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([range(4), range(6), range(9)])
    update_counts = []
    original_add = np.add
    active_trees = make_trees_of_each_depth(rng, bins)
    binned = bins.of(rng.uniform(-1, 9, (3, 500)))
    add_spy = SimpleNamespace(
        at=lambda array, indices, weights: update_counts.append(len(indices)),
        outer=original_add.outer,
    )
    monkeypatch.setattr(trees, "np", SimpleNamespace(**vars(np) | {"add": add_spy}))
    trees.update_accumulator(
        trees.create_accumulator(active_trees, bins),
        active_trees,
        bins,
        binned,
        np.ones(500),
    )
    assert sum(update_counts) == binned.size


@pytest.mark.parametrize("rows", [1, 500, 6_000, 10**6])
@pytest.mark.parametrize("alike", [0, 450])
def test_histograms_are_exact_regardless_of_accumulator_table_sharing(
    monkeypatch, rows, alike
):
    monkeypatch.setattr(trees, "COUNTED_ROWS", 128)
    rng = np.random.default_rng(rows)
    bins = Bins([range(4), range(6), range(9)])
    binned = bins.of(rng.uniform(-1, 9, (3, 500)))
    residuals = rng.integers(-9, 9, 500)
    binned[:, :alike] = binned[:, :1]
    active_trees = [
        tree._replace(fullest=int(tree.leaves(bins, binned)[0]))
        for tree in make_trees_of_each_depth(rng, bins)
    ]
    accumulator = trees.create_accumulator(active_trees, bins, rows)
    trees.update_accumulator(accumulator, active_trees, bins, binned, residuals)
    for tree, histogram in zip(
        active_trees, trees.build_histograms(accumulator, active_trees), strict=True
    ):
        expected = np.zeros_like(histogram)
        leaves = tree.leaves(bins, binned)
        for leaf, example, residual in zip(leaves, binned.T, residuals, strict=True):
            expected[leaf, example] += residual + 1j
        assert (histogram == expected).all()
        residuals = residuals - tree.values[leaves]


def test_frequent_routes_need_one_update_when_routes_exceed_table_capacity(monkeypatch):
    rng = np.random.default_rng(0)
    bins = Bins([range(254)] * 3)
    update_counts = []
    original_add = np.add
    active_trees = make_trees_of_each_depth(rng, bins)
    binned = bins.of(rng.uniform(0, 255, (3, 100_000)))
    add_spy = SimpleNamespace(
        at=lambda array, indices, weights: update_counts.append(len(indices)),
        outer=original_add.outer,
    )
    monkeypatch.setattr(trees, "np", SimpleNamespace(**vars(np) | {"add": add_spy}))
    trees.update_accumulator(
        trees.create_accumulator(active_trees, bins, 10**6),
        active_trees,
        bins,
        binned,
        np.ones(100_000),
    )
    assert binned.size <= sum(update_counts) < 1.05 * binned.size


@pytest.mark.parametrize("rows", [6_000, 20_000, 10**6])
def test_histograms_are_exact_when_routes_become_frequent_late_or_overflow_table(rows):
    rng = np.random.default_rng(rows)
    bins = Bins([range(9)] * 8)
    binned = bins.of(rng.uniform(-1, 9, (8, 9_000)))
    residuals = rng.integers(-999, 999, 9_000) / 8
    binned[0].sort()
    active_trees = make_trees_of_each_depth(rng, bins)
    accumulator = trees.create_accumulator(active_trees, bins, rows)
    for batch_indices in np.split(np.arange(9_000), [0, 1, *range(30, 900, 30), 4_000]):
        trees.update_accumulator(
            accumulator,
            active_trees,
            bins,
            binned[:, batch_indices],
            residuals[batch_indices],
        )
    for tree, histogram in zip(
        active_trees, trees.build_histograms(accumulator, active_trees), strict=True
    ):
        expected = np.zeros_like(histogram)
        leaves = tree.leaves(bins, binned)
        for feature_bins in binned:
            np.add.at(expected, (leaves, feature_bins), residuals + 1j)
        assert (histogram == expected).all()
        residuals = residuals - tree.values[leaves]
