"""Histogram-based regression trees for gradient boosting: per-block aggregation, split finding and prediction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

# Leaf values are quantised to this step, so residuals of integer labels sum exactly, in any order, up to about 1e10.
VALUE_STEP = 2.0**-16
# For levels with at most this many nodes, evaluating every split on every example beats a per-example lookup.
NARROW_LEVEL = 16
# Trees with at most this many leaves are traversed with one bitmask of examples per node. Prediction processes the
# examples in batches whose masks fit in the CPU cache.
MOST_MASK_LEAVES = 64
MASK_BYTES = 1 << 20
# Trees share a joint histogram table while it stays within this many cells and has this many examples per cell.
MOST_CELLS = 3 << 19
EXAMPLES_PER_CELL = 2
# A path (route) is a combination of one leaf from each tree being grown. With at most MOST_ROUTES paths, each path
# expected to exceed EXAMPLES_PER_ROUTE examples gets its own histogram slot. This only pays off with room for at least
# FEWEST_BUSY_ROUTES slots, and leaves about one in EXAMPLES_PER_STRAY examples for the fallback tables.
MOST_ROUTES = 1 << 15
EXAMPLES_PER_ROUTE = 64
FEWEST_BUSY_ROUTES = 128
EXAMPLES_PER_STRAY = 8
# Accumulation batch size, large enough to amortise loading a feature's histogram cells into the CPU cache.
COUNTED_ROWS = 1 << 17


class Bins:
    """Globally indexed bins for all features. ``thresholds`` holds each feature's upper bin edges, except the last."""

    def __init__(self, thresholds: Iterable[Sequence[float]]):
        self.thresholds = [np.asarray(edges, np.float64) for edges in thresholds]
        bin_counts = [len(edges) + 1 for edges in self.thresholds]
        self.firsts = np.cumsum([0, *bin_counts[:-1]])
        self.input_of = np.repeat(np.arange(len(bin_counts)), bin_counts)

    def __len__(self) -> int:
        return len(self.input_of)

    def of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        features = zip(self.firsts, self.thresholds, columns, strict=True)
        dtype = np.promote_types(np.uint16, np.min_scalar_type(len(self)))
        return np.array(
            [
                offset + np.searchsorted(edges, column)
                for offset, edges, column in features
            ],
            dtype,
        )

    def holding(self, fine_bins: Bins) -> np.ndarray:
        """Map each of ``fine_bins`` to the bin that contains it. Their thresholds must be a superset of these."""
        features = zip(self.firsts, self.thresholds, fine_bins.thresholds, strict=True)
        indices = [
            offset + np.searchsorted(edges, [*fine_edges, np.inf])
            for offset, edges, fine_edges in features
        ]
        return np.concatenate(indices).astype(np.uint16)


class Tree(NamedTuple):
    """A complete binary tree in level order. ``cuts`` holds each node's split: the last feature bin that goes left.

    During training, ``fullest`` is the index of the leaf with the most examples.
    """

    cuts: np.ndarray
    values: np.ndarray
    fullest: int = 0

    @classmethod
    def of(cls, cuts: Sequence[int], values: Sequence[float]) -> Tree:
        return cls(np.array(cuts, np.uint16), np.array(values))

    @classmethod
    def seedling(cls) -> Tree:
        return cls.of([], [0.0])

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length()

    def leaves(self, bins: Bins, binned: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example."""
        node_indices = np.zeros(binned.shape[1], np.min_scalar_type(len(self.cuts)))
        for level in range(self.depth):
            cuts = self.cuts[2**level - 1 : 2 ** (level + 1) - 1]
            node_indices += node_indices + _goes_right(
                cuts, bins.input_of[cuts], binned, node_indices
            )
        return node_indices.astype(np.intp)

    def deepened(
        self, bins: Bins, histogram: np.ndarray, leaf_rows: int, learning_rate: float
    ) -> Tree:
        """Return the tree grown by one level, splitting each leaf where the squared error decreases most.

        A new leaf's value is its mean residual scaled by ``learning_rate``. A leaf with no valid split is split after
        the last bin overall, so all its examples go left.
        """
        totals = histogram[:, bins.input_of == 0].sum(axis=1, keepdims=True)
        left = histogram.cumsum(axis=1) - bins.input_of * totals
        child_totals = np.array([left, totals - left])
        counts = child_totals.imag
        means = child_totals.real / np.maximum(child_totals.imag, 1)
        gains = (
            (counts.min(axis=0) >= leaf_rows)
            * counts[0]
            * counts[1]
            * (means[0] - means[1]) ** 2
        )
        cuts = np.where(gains.any(axis=1), gains.argmax(axis=1), len(bins) - 1).astype(
            np.uint16
        )
        values = learning_rate * means[:, np.arange(len(cuts)), cuts].T.ravel()
        largest_leaf = int(counts[:, np.arange(len(cuts)), cuts].T.argmax())
        return Tree(
            np.concatenate([self.cuts, cuts]),
            np.trunc(values / VALUE_STEP) * VALUE_STEP,
            largest_leaf,
        )


def _goes_right(
    cuts: np.ndarray, inputs: np.ndarray, binned: np.ndarray, node_indices: np.ndarray
) -> np.ndarray:
    """Return whether each example goes to its node's right child, for one level of a tree."""
    if len(cuts) <= NARROW_LEVEL:
        in_node = (
            node_indices == np.arange(len(cuts), dtype=node_indices.dtype)[:, None]
        )
        return (in_node & (binned[inputs] > cuts[:, None])).any(axis=0)
    node_indices = node_indices.astype(np.intp)
    return binned.take(
        (inputs * len(node_indices)).take(node_indices) + np.arange(len(node_indices))
    ) > cuts.take(node_indices)


def predicted(trees: Iterable[Tree], bins: Bins, binned: np.ndarray) -> np.ndarray:
    """Sum the predictions of ``trees``. Leaf indices are always valid, and clipping is faster than bounds checking."""
    trees = list(trees)
    predictions = np.zeros(binned.shape[1])
    batch_size = 8 * MASK_BYTES // MOST_MASK_LEAVES
    for start in range(0, len(predictions), batch_size):
        for tree, leaves in zip(
            trees,
            iter_leaf_indices(trees, bins, binned[:, start : start + batch_size]),
            strict=True,
        ):
            predictions[start : start + batch_size] += tree.values.take(
                leaves.astype(np.intp), mode="clip"
            )
    return predictions


def iter_leaf_indices(
    trees: Sequence[Tree], bins: Bins, binned: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the examples' leaf indices for each tree. A split shared by several nodes is evaluated only once."""
    small_tree_cuts = [
        tree.cuts for tree in trees if len(tree.values) <= MOST_MASK_LEAVES
    ]
    cuts = np.unique(np.concatenate([np.zeros(0, np.uint16), *small_tree_cuts]))
    right_masks = np.empty((len(cuts), math.ceil(binned.shape[1] / 8)), np.uint8)
    for mask, cut, feature_index in zip(
        right_masks, cuts.tolist(), bins.input_of[cuts].tolist(), strict=True
    ):
        mask[:] = np.packbits(binned[feature_index] > cut, bitorder="little")
    for tree in trees:
        if len(tree.values) <= MOST_MASK_LEAVES:
            yield _leaf_indices_from_bitmasks(
                right_masks.take(cuts.searchsorted(tree.cuts), axis=0), binned.shape[1]
            )
        else:
            yield tree.leaves(bins, binned)


def _leaf_indices_from_bitmasks(right_masks: np.ndarray, rows: int) -> np.ndarray:
    """Compute leaf indices from per-node bitmasks, in which a set bit means that the example goes right.

    At each level, an example's earlier branch decisions select its node's bit, each halving the candidate nodes.
    """
    decisions, leaves = [], np.zeros(rows, np.uint8)
    for level in range(len(right_masks).bit_length()):
        node_masks = right_masks[2**level - 1 : 2 ** (level + 1) - 1]
        for decision in decisions:
            left = node_masks[: len(node_masks) // 2]
            right = node_masks[len(node_masks) // 2 :]
            node_masks = left ^ ((left ^ right) & decision)
        decisions.append(node_masks[0])
        leaves += leaves + np.unpackbits(node_masks[0], count=rows, bitorder="little")
    return leaves


class HistogramAccumulator(NamedTuple):
    """Histogram buffers sized for approximately ``rows`` examples.

    Each cell is a complex number, so one addition updates both the residual sum (real part) and the count (imaginary
    part). Nearly all examples follow one of a few hundred paths through the trees being grown. Each frequent path has
    a slot (row) in ``by_route``, where one addition covers all trees. ``row_of`` maps every other path to slot 0, which
    is never read; those examples fall back to ``tables``. Each table has one axis per tree it covers and one for bins.
    """

    rows: int
    row_of: np.ndarray
    by_route: np.ndarray
    tables: list[np.ndarray]


def create_accumulator(
    trees: Sequence[Tree], bins: Bins, rows: int = MOST_CELLS
) -> HistogramAccumulator:
    """Create an empty accumulator for the ``trees`` being grown, with a cell budget based on ``rows``."""
    num_paths, shapes = math.prod(
        len(tree.values) for tree in trees
    ), _compute_table_shapes(trees, bins, rows)
    max_slots = min(MOST_CELLS, 2 * rows) // len(bins)
    if len(shapes) == 1 or num_paths > MOST_ROUTES or max_slots < FEWEST_BUSY_ROUTES:
        num_paths = 0
    else:
        shapes = _compute_table_shapes(trees, bins, rows // EXAMPLES_PER_STRAY)
    path_histograms = np.zeros(
        (1 + min(num_paths, max_slots), len(bins)), np.complex128
    )
    return HistogramAccumulator(
        rows,
        np.zeros(num_paths, np.intp),
        path_histograms,
        [np.zeros(shape, np.complex128) for shape in shapes],
    )


def _compute_table_shapes(
    trees: Sequence[Tree], bins: Bins, rows: int
) -> list[list[int]]:
    """Pack as many trees into each table as the cell budget allows, since one addition updates all of them."""
    shapes = []
    max_cells = min(MOST_CELLS, rows // EXAMPLES_PER_CELL)
    for tree in reversed(trees):
        if not shapes or len(tree.values) * math.prod(shapes[0]) > max_cells:
            shapes.insert(0, [len(bins)])
        shapes[0].insert(0, len(tree.values))
    return shapes


def update_accumulator(
    totals: HistogramAccumulator,
    trees: Sequence[Tree],
    bins: Bins,
    binned: np.ndarray,
    residuals: np.ndarray,
) -> None:
    """Accumulate examples by path and bin, falling back to the per-leaf tables for paths without a slot."""
    weights, leaves = residuals + 1j, list(iter_leaf_indices(trees, bins, binned))
    if len(totals.row_of):
        slots, fallback_indices = _assign_path_slots(totals, trees, leaves)
        _scatter_add(totals.by_route, slots, binned, weights)
        binned, weights, *leaves = (
            array.take(fallback_indices, axis=-1, mode="clip")
            for array in (binned, weights, *leaves)
        )
    _accumulate_by_leaf(totals.tables, zip(trees, leaves, strict=True), binned, weights)


def _assign_path_slots(
    totals: HistogramAccumulator, trees: Sequence[Tree], leaves: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign free slots to frequent paths. Return each example's slot and the indices of examples without one."""
    path_ids = np.zeros(len(leaves[0]), np.uint16)
    for tree, tree_leaves in zip(trees, leaves, strict=True):
        path_ids *= len(tree.values)
        path_ids += tree_leaves.astype(np.uint16)
    slots = totals.row_of.take(path_ids.astype(np.intp), mode="clip")
    unassigned_indices = np.flatnonzero(slots == 0)
    path_ids = path_ids.take(unassigned_indices).astype(np.intp)
    path_counts = np.bincount(path_ids)
    next_slot = totals.row_of.max() + 1
    frequent_paths = np.flatnonzero(
        path_counts * totals.rows > EXAMPLES_PER_ROUTE * len(slots)
    )
    selected_paths = frequent_paths[np.argsort(-path_counts[frequent_paths])][
        : len(totals.by_route) - next_slot
    ]
    totals.row_of[selected_paths] = next_slot + np.arange(len(selected_paths))
    slots[unassigned_indices] = new_slots = totals.row_of.take(path_ids, mode="clip")
    return slots, unassigned_indices[new_slots == 0]


def _accumulate_by_leaf(
    tables: Sequence[np.ndarray],
    trees_with_leaves: Iterator[tuple[Tree, np.ndarray]],
    binned: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Accumulate examples by leaves and bin in each table, using the residuals left by earlier tables' trees.

    Only the last table needs every example. If most examples fall in another table's largest leaves, they are skipped
    there and ``build_histograms`` recovers them by subtraction.
    """
    for table in tables:
        row_indices, values, largest_row = (
            np.zeros(len(weights), np.int32),
            np.zeros(1),
            0,
        )
        for tree, leaves in islice(trees_with_leaves, table.ndim - 1):
            row_indices *= len(tree.values)
            row_indices += leaves
            values = np.add.outer(values, tree.values).ravel()
            largest_row = largest_row * len(tree.values) + tree.fullest
        is_last = table is tables[-1]
        is_other = row_indices != largest_row
        if is_last or 2 * np.count_nonzero(is_other) > len(row_indices):
            _scatter_add(table, row_indices, binned, weights)
        else:
            other_indices = np.flatnonzero(is_other)
            _scatter_add(
                table,
                *(
                    array.take(other_indices, axis=-1, mode="clip")
                    for array in (row_indices, binned, weights)
                ),
            )
        if not is_last:
            weights.real -= values.take(row_indices.astype(np.intp), mode="clip")


def _scatter_add(
    table: np.ndarray, places: np.ndarray, binned: np.ndarray, weights: np.ndarray
) -> None:
    cells = table.reshape(-1)
    for start in range(0, len(places), COUNTED_ROWS):
        batch = slice(start, start + COUNTED_ROWS)
        row_offsets = places[batch].astype(np.intp, copy=False) * table.shape[-1]
        for feature_bins in binned[:, batch]:
            np.add.at(cells, row_offsets + feature_bins, weights[batch])


def build_histograms(
    totals: HistogramAccumulator, trees: Sequence[Tree]
) -> list[np.ndarray]:
    """Merge the fallback tables and path slots into one complete histogram per tree, with a row per leaf.

    For each tree, a path's residual sums are reduced by the earlier trees' leaf values times the example counts.
    """
    histograms = _histograms_from_tables(totals.tables, trees)
    path_ids = np.flatnonzero(totals.row_of)
    if len(path_ids):
        cells = totals.by_route[totals.row_of[path_ids]]
        prior_predictions = np.zeros(len(path_ids))
        counts = cells.imag.copy()
        leaves = np.unravel_index(path_ids, [len(tree.values) for tree in trees])
        for tree, tree_leaves, histogram in zip(trees, leaves, histograms, strict=True):
            leaf_indicator = (
                tree_leaves == np.arange(len(tree.values))[:, None]
            ).astype(np.float64)
            histogram += (leaf_indicator @ cells.view(np.float64)).view(np.complex128)
            histogram.real -= (leaf_indicator * prior_predictions) @ counts
            prior_predictions += tree.values[tree_leaves]
    return histograms


def _histograms_from_tables(
    tables: Sequence[np.ndarray], trees: Sequence[Tree]
) -> list[np.ndarray]:
    """Build each tree's histogram from the examples accumulated in the per-leaf tables.

    The next tree's residual sums are reduced by the current tree's leaf values times its counts. The last tree covers
    every example, so working backwards, each tree's largest leaf is the overall total minus its other leaves.
    """
    histograms = []
    for table in tables:
        while table.ndim > 1:
            prediction_sums = np.einsum(
                "l,l...->...", trees[len(histograms)].values, table.imag
            )
            histograms.append(table.sum(axis=tuple(range(1, table.ndim - 1))))
            table = table.sum(axis=0) - prediction_sums
    bin_totals = histograms[-1].sum(axis=0)
    for tree, histogram in zip(trees[-2::-1], histograms[-2::-1], strict=True):
        histogram[tree.fullest].imag += bin_totals.imag - histogram.imag.sum(axis=0)
        bin_totals = bin_totals + tree.values @ histogram.imag
        histogram[tree.fullest].real += bin_totals.real - histogram.real.sum(axis=0)
    return histograms
