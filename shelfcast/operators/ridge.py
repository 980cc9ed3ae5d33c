"""Ridge regression from sufficient statistics (cross-product sums), computed in one aggregation at any data size.

The model minimises the sum of squared errors plus ``penalty`` times the sum of squared weights, with
unscaled inputs and an unpenalised intercept. The sums are additive across groups and cover every subset
of the inputs, so a single pass can fit a model per month, per series or per excluded input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS, RIDGE_PENALTY, SERIES_KEYS


def linear_prediction(
    terms: Column | Sequence[float], inputs: Sequence[Column | str]
) -> Column:
    """Build the prediction from ``terms``: the intercept, then one weight per input, as a sequence or array column."""
    columns = (
        F.col(feature) if isinstance(feature, str) else feature for feature in inputs
    )
    return reduce(
        add, (column * terms[i] for i, column in enumerate(columns, 1)), F.lit(terms[0])
    )


class RidgeModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model that predicts with a single column expression, for batch and streaming DataFrames."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the intercept, then a weight per input",
        TypeConverters.toListFloat,
    )

    def __init__(self, inputs: Sequence[str] = (), terms: Sequence[float] = (0.0,)):
        super().__init__()
        self._set(inputCols=list(inputs), terms=list(terms))

    def weights(self) -> dict[str, float]:
        return dict(
            zip(
                ["intercept", *self.getInputCols()],
                self.getOrDefault(self.terms),
                strict=True,
            )
        )

    def prediction(self, **overrides: Column) -> Column:
        """Return the prediction expression, with ``overrides`` replacing the input columns of the same name."""
        return linear_prediction(
            self.getOrDefault(self.terms),
            [overrides.get(name, name) for name in self.getInputCols()],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", self.prediction())


class Ridge(Estimator):
    """Estimator that fits one ``RidgeModel`` on all rows. Constant inputs are allowed and get weight 0."""

    def __init__(
        self, penalty: float = RIDGE_PENALTY, inputs: Sequence[str] = FEATURE_COLUMNS
    ):
        super().__init__()
        self.penalty, self.inputs = penalty, tuple(inputs)

    def _fit(self, dataset: DataFrame) -> RidgeModel:
        return compute_moments(dataset, self.inputs).fit(self.penalty)


@dataclass(frozen=True)
class Moments:
    """Cross-product sums of the constant 1, the inputs and the label, with the last two shifted by ``origin``.

    The origin holds IDs taken from the data, so that the variance of large IDs is not lost to floating-point error.
    """

    inputs: tuple[str, ...]
    origin: np.ndarray
    sums: np.ndarray

    @property
    def rows(self) -> int:
        return int(self.sums[0])

    def fit(
        self, penalty: float = RIDGE_PENALTY, without: str | None = None
    ) -> RidgeModel:
        """Fit a model from these moments, optionally fixing the weight of the input ``without`` at 0."""
        mask = [
            without not in pair
            for pair in combinations_with_replacement(
                ["1", *self.inputs, LABEL_COLUMN], 2
            )
        ]
        intercept, *weights = _make_solver(len(self.inputs), penalty)(
            np.where(mask, self.sums, 0.0)[None]
        )[0]
        return RidgeModel(
            self.inputs,
            [intercept + self.origin[-1] - self.origin[:-1] @ weights, *weights],
        )


def compute_moments(df: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS) -> Moments:
    origin = _get_origin(df, inputs)
    (sums,) = (
        _shift_to_origin(df, inputs, origin).agg(_cross_product_sums(inputs)).first()
    )
    return Moments(tuple(inputs), origin, np.array([value or 0.0 for value in sums]))


def compute_cumulative_moments(
    df: DataFrame, period_col: str, inputs: Sequence[str] = FEATURE_COLUMNS
) -> dict[date, Moments]:
    """Return the cumulative moments up to and including each non-empty calendar period, in date order."""
    origin = _get_origin(df, inputs)
    periods = sorted(
        _shift_to_origin(df, inputs, origin, period_col)
        .groupBy(period_col)
        .agg(_cross_product_sums(inputs))
        .collect()
    )
    cumulative_sums = np.cumsum([sums for _, sums in periods], axis=0)
    return {
        start: Moments(tuple(inputs), origin, sums)
        for (start, _), sums in zip(periods, cumulative_sums, strict=True)
    }


def fit_ridge_by_group(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit one model per group and return its ``train_rows`` and its ``terms`` for ``linear_prediction``.

    Groups are partially aggregated before the shuffle, then solved in vectorised batches.
    """
    solve = _make_solver(len(inputs), penalty)

    @F.pandas_udf("array<double>")
    def solve_udf(sums: pd.Series) -> pd.Series:
        return pd.Series(list(solve(np.stack(sums.to_numpy()))))

    group_sums = (
        _shift_to_origin(df, inputs, np.zeros(len(inputs) + 1), *keys)
        .groupBy(*keys)
        .agg(_cross_product_sums(inputs))
    )
    return group_sums.select(
        *keys,
        F.col("sums")[0].cast("bigint").alias("train_rows"),
        solve_udf("sums").alias("terms"),
    )


def _get_origin(df: DataFrame, inputs: Sequence[str]) -> np.ndarray:
    """Return the IDs of the earliest row, which is in every time-based training set, and 0 for other columns."""
    earliest_row = df.orderBy("sale_date", *SERIES_KEYS).select(*SERIES_KEYS).first()
    ids = earliest_row.asDict() if earliest_row else {}
    return np.array([ids.get(name, 0) for name in (*inputs, LABEL_COLUMN)], dtype=float)


def _shift_to_origin(
    df: DataFrame, inputs: Sequence[str], origin: np.ndarray, *passthrough_cols: str
) -> DataFrame:
    offsets = zip([*inputs, LABEL_COLUMN], origin.tolist(), strict=True)
    return df.select(
        *passthrough_cols,
        *((F.col(name) - offset).alias(f"_{name}") for name, offset in offsets),
    )


def _cross_product_sums(inputs: Sequence[str]) -> Column:
    factors = ["1D", *(f"_{name}" for name in (*inputs, LABEL_COLUMN))]
    sum_exprs = (
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(factors, 2)
    )
    return F.expr(f"array({', '.join(sum_exprs)})").alias("sums")


def _make_solver(num_inputs: int, penalty: float):
    """Build a batch solver from cross-product sums to terms. It needs only NumPy, so it can be sent to executors."""

    def solve(sums: np.ndarray) -> np.ndarray:
        row_idx, col_idx = np.triu_indices(num_inputs + 2)
        gram = np.empty((len(sums), num_inputs + 2, num_inputs + 2))
        gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = sums
        totals = gram[:, 0, 1:]
        means = totals / np.maximum(gram[:, 0, :1], 1)
        centred = gram[:, 1:-1, 1:] - means[:, :-1, None] * totals[:, None, :]
        normal_matrix = centred[:, :, :-1] + penalty * np.eye(num_inputs)
        # Inputs differ by many orders of magnitude, so scale the system to a unit diagonal for numerical stability.
        scale = np.sqrt(
            np.maximum(
                np.diagonal(normal_matrix, axis1=1, axis2=2), np.finfo(float).tiny
            )
        )
        inverse = np.linalg.pinv(
            normal_matrix / scale[:, :, None] / scale[:, None, :], hermitian=True
        )
        weights = np.einsum("gij,gj->gi", inverse, centred[:, :, -1] / scale) / scale
        weights[np.diagonal(centred, axis1=1, axis2=2) <= 0] = 0.0
        return np.column_stack(
            [means[:, -1] - (weights * means[:, :-1]).sum(axis=1), weights]
        )

    return solve
