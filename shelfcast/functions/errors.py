"""Forecast error metrics. Aggregates are computed over all rows in a group and return null for empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN


def residual(
    predicted: Column | str = "prediction", actual: str = LABEL_COLUMN
) -> Column:
    """Return actual minus predicted. A positive residual means the forecast was too low."""
    return F.col(actual).cast("double") - (
        F.col(predicted) if isinstance(predicted, str) else predicted
    )


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def mae_and_rmse(error: Column) -> list[Column]:
    return [mae(error).alias("mae"), rmse(error).alias("rmse")]


def naive_mae() -> Column:
    """Return the MAE of the seasonal naive forecast (sales a week earlier), the baseline for all models."""
    return mae(residual("lag_7")).alias("naive_mae")
