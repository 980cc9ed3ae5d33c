"""Estimate demand multipliers by Poisson regression with a separate base rate per series.

Given the multipliers, each base rate has a closed-form solution, which leaves a small concave problem
for Newton's method. The history is pre-aggregated to counts per series and factor combination, and
each Newton iteration makes one pass over those counts without shuffling them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.dates import is_payday
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import pin

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
BASE_WEEKDAY = "wednesday"

# Steps are measured in log-multipliers. A multiplier whose estimate is infinite never converges: it keeps
# changing even when expected and observed units match for every factor within the relative tolerance.
SETTLED_STEP = 1e-5
MATCHED_SHARE = 1e-9
LONGEST_STEP = 2.0
MOST_PASSES = 60


def standard_factors() -> dict[str, Column]:
    """Map each factor name to a boolean column indicating whether it applies to a sales row."""
    return {
        **{
            name: F.weekday("sale_date") == day
            for day, name in enumerate(WEEKDAYS)
            if name != BASE_WEEKDAY
        },
        "payday": is_payday("sale_date"),
        "december": F.month("sale_date") == 12,
        "january": F.month("sale_date") == 1,
        "promo": F.col("promo") != 0,
    }


def fit_factors(
    sales: DataFrame, factors: Mapping[str, Column] | None = None
) -> DataFrame:
    """Estimate the joint maximum-likelihood ``multiplier`` of each factor.

    The multiplier is null if the factor applies to no rows or has no finite estimate. Raises if the fit does not converge.
    """
    factors = factors or standard_factors()
    factor_bitmask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(factors.values())
    )
    series_counts = pin(
        sales.filter(F.col("units_sold") >= 0)
        .groupBy(*SERIES_KEYS, factor_bitmask.alias("combination"))
        .agg(F.count("*").alias("days"), F.sum("units_sold").alias("units"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("units").alias("sold"),
            F.collect_list(F.struct("combination", "days", "units")).alias("cells"),
        )
    )
    combination_totals = (
        series_counts.select(F.inline("cells"))
        .groupBy("combination")
        .sum("days", "units")
        .collect()
    )
    factor_days, factor_units = (
        [
            sum(
                row[col_index]
                for row in combination_totals
                if row.combination >> bit & 1
            )
            for bit in range(len(factors))
        ]
        for col_index in (1, 2)
    )
    multipliers = _maximise_likelihood(
        series_counts.filter(F.col("sold") > 0).select("sold", "cells"),
        np.array(factor_units, dtype=float),
    )
    rows = [
        (name, count, multiplier if count else None)
        for name, count, multiplier in zip(factors, factor_days, multipliers)
    ]
    return create_local_df(
        sales.sparkSession, rows, "factor STRING, sale_rows BIGINT, multiplier DOUBLE"
    )


class _LikelihoodStats(NamedTuple):
    """The base-rate term of the log-likelihood, the expected units per factor, and their covariance."""

    cost: float
    expected: np.ndarray
    covariance: np.ndarray


def _maximise_likelihood(
    series_counts: DataFrame, observed: np.ndarray
) -> list[float | None]:
    """Fit the multipliers by Newton's method with step halving. A factor with no units sold is fixed at exactly 0."""
    has_sales = observed > 0
    if not has_sales.any():
        return [0.0] * len(observed)
    log_multipliers = np.zeros(len(observed))
    step = np.zeros(len(observed))
    best_log_likelihood = -np.inf
    for _ in range(MOST_PASSES):
        stats = _compute_likelihood_stats(
            series_counts, np.exp(log_multipliers + step) * has_sales
        )
        log_likelihood = observed @ (log_multipliers + step) - stats.cost
        if log_likelihood < best_log_likelihood:
            step = step / 2
        else:
            log_multipliers = log_multipliers + step
            best_log_likelihood = log_likelihood
            step = np.linalg.lstsq(
                stats.covariance + np.diag(observed * 1e-10), observed - stats.expected
            )[0]
            step /= max(1.0, np.abs(step).max() / LONGEST_STEP)
        converged = np.abs(step) < SETTLED_STEP
        if converged.all() or np.allclose(
            stats.expected, observed, rtol=MATCHED_SHARE, atol=0
        ):
            return np.where(
                converged, np.exp(log_multipliers + step) * has_sales, None
            ).tolist()
    raise RuntimeError(
        f"the demand factors have not settled after {MOST_PASSES} passes"
    )


def _compute_likelihood_stats(
    series_counts: DataFrame, multipliers: np.ndarray
) -> _LikelihoodStats:
    num_factors = len(multipliers)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_factors + num_factors * num_factors)
        for batch in batches:
            units_sold = batch["sold"].to_numpy().astype(float)
            cell_counts = batch["cells"].value_lengths().to_numpy()
            offsets = np.cumsum(cell_counts) - cell_counts
            cells = batch["cells"].flatten()
            design_matrix = (
                cells.field("combination").to_numpy()[:, None] >> np.arange(num_factors)
                & 1
            )
            exposure = cells.field("days").to_numpy() * np.where(
                design_matrix, multipliers, 1.0
            ).prod(axis=1)
            series_exposure = np.add.reduceat(exposure, offsets)
            expected_by_cell = (
                design_matrix
                * (exposure * np.repeat(units_sold / series_exposure, cell_counts))[
                    :, None
                ]
            )
            expected_by_series = np.add.reduceat(expected_by_cell, offsets)
            covariance = (
                design_matrix.T @ expected_by_cell
                - (expected_by_series / units_sold[:, None]).T @ expected_by_series
            )
            sums += np.r_[
                units_sold @ np.log(series_exposure),
                expected_by_series.sum(axis=0),
                covariance.ravel(),
            ]
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    sums_df = (
        series_counts.mapInArrow(aggregate_partition, "place BIGINT, part DOUBLE")
        .groupBy("place")
        .sum("part")
    )
    sums = np.array([value for _, value in sorted(sums_df.collect())])
    return _LikelihoodStats(
        sums[0],
        sums[1 : num_factors + 1],
        sums[num_factors + 1 :].reshape(num_factors, num_factors),
    )
