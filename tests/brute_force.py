"""Single-machine reference implementations used to verify the distributed ones."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS


def max_total_value(
    rows: Iterable[Sequence[int]],
    stock: Mapping[int, int],
    shelf_capacities: Mapping[int, int] | int,
) -> int:
    """Return the maximum total value for (store, product, demand, value) rows, using successive shortest paths."""
    rows = [tuple(map(int, row)) for row in rows]
    arcs = []

    def add_arc(start, end, capacity, gain):
        arcs.extend([[start, end, capacity, gain], [end, start, 0, -gain]])

    for product in {row[1] for row in rows}:
        add_arc("warehouse", ("product", product), max(int(stock[product]), 0), 0)
    for store, product, demand, value in rows:
        add_arc(("product", product), ("store", store), demand, value)
    for store in {row[0] for row in rows}:
        add_arc(
            ("store", store),
            "sold",
            (
                shelf_capacities
                if isinstance(shelf_capacities, int)
                else shelf_capacities[store]
            ),
            0,
        )

    total_value = 0
    while True:
        best_paths = {"warehouse": (0, ())}
        improved = True
        while improved:
            improved = False
            for index, (start, end, capacity, gain) in enumerate(arcs):
                if (
                    capacity > 0
                    and start in best_paths
                    and best_paths[start][0] + gain
                    > best_paths.get(end, (-math.inf,))[0]
                ):
                    best_paths[end], improved = (
                        best_paths[start][0] + gain,
                        (*best_paths[start][1], index),
                    ), True
        gain, path = best_paths.get("sold", (0, ()))
        if gain <= 0:
            return total_value
        flow = min(arcs[index][2] for index in path)
        total_value += flow * gain
        for index in path:
            arcs[index][2] -= flow
            arcs[index ^ 1][2] += flow


def max_fulfilled_units(
    pairs: pd.DataFrame,
    stock: Mapping[int, int],
    shelf_capacities: Mapping[int, int] | int = 4500,
) -> int:
    return max_total_value(
        pairs.assign(value=1)[["store_id", "product_id", "demand", "value"]].to_numpy(),
        stock,
        shelf_capacities,
    )


def assert_feasible(
    plan: pd.DataFrame,
    units_col: str,
    stock: Mapping[int, int],
    shelf_capacity: int = 4500,
) -> None:
    assert plan[units_col].between(0, plan.demand).all()
    assert (plan.groupby("store_id")[units_col].sum() <= shelf_capacity).all()
    for product, allocated_units in plan.groupby("product_id")[units_col].sum().items():
        assert allocated_units <= max(stock[product], 0)


def assert_optimal(
    plan: pd.DataFrame,
    units_col: str,
    stock: Mapping[int, int],
    shelf_capacity: int = 4500,
) -> None:
    assert_feasible(plan, units_col, stock, shelf_capacity)
    assert plan[units_col].sum() == max_fulfilled_units(plan, stock, shelf_capacity)


class ReferenceRidge:
    """Ridge regression solved as ordinary least squares on centred data, augmented with one penalty row per weight."""

    def __init__(
        self,
        train_pdf: pd.DataFrame,
        inputs: Sequence[str] = FEATURE_COLUMNS,
        penalty: float = 1.0,
    ):
        self.inputs = list(inputs)
        features = train_pdf[self.inputs].to_numpy(float)
        labels = train_pdf[LABEL_COLUMN].to_numpy(float)
        self.means = features.mean(axis=0)
        self.mean_label = labels.mean()
        design_matrix = np.vstack(
            [features - self.means, math.sqrt(penalty) * np.eye(len(inputs))]
        )
        column_norms = np.linalg.norm(design_matrix, axis=0)
        targets = np.r_[labels - self.mean_label, np.zeros(len(inputs))]
        self.weights = (
            np.linalg.lstsq(design_matrix / column_norms, targets)[0] / column_norms
        )
        self.intercept = self.mean_label - self.means @ self.weights

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        return (
            pdf[self.inputs].to_numpy(float) - self.means
        ) @ self.weights + self.mean_label

    def errors(self, pdf: pd.DataFrame) -> tuple[float, float]:
        """Return the mean absolute error and root mean squared error."""
        residuals = pdf[LABEL_COLUMN].to_numpy(float) - self.predict(pdf)
        return np.abs(residuals).mean(), math.sqrt((residuals**2).mean())


def fit_poisson_multipliers(
    indicators: pd.DataFrame, series_ids: pd.Series, units: pd.Series
) -> pd.Series:
    """Fit a Poisson regression with per-series fixed effects by iteratively reweighted least squares."""
    design_matrix = np.hstack(
        [indicators.to_numpy(float), pd.get_dummies(series_ids).to_numpy(float)]
    )
    counts = units.to_numpy(float)
    expected = counts + 0.5
    for _ in range(30):
        sqrt_weights = np.sqrt(expected)
        coefficients = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            (np.log(expected) + counts / expected - 1) * sqrt_weights,
        )[0]
        expected = np.exp(design_matrix @ coefficients)
    return pd.Series(np.exp(coefficients[: indicators.shape[1]]), indicators.columns)
