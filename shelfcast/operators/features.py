"""Model features for historical dates: calendar parts, lags and a trailing mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.defaults import (
    LABEL_COLUMN,
    LAGS,
    FEATURE_COLUMNS,
    ROLLING_WINDOW_SIZE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_ORDER_COLUMNS,
)
from shelfcast.functions.dates import calendar_parts
from shelfcast.operators.joins import look_up
from shelfcast.operators.ordering import top_n_per_group, with_lookback_window
from shelfcast.operators.series import by_day, deduplicate_daily_series

WARM_UP_ROWS = max(*LAGS, ROLLING_WINDOW_SIZE)
HISTORY_FEATURES = (*(f"lag_{lag}" for lag in LAGS), f"rolling_{ROLLING_WINDOW_SIZE}")
# A sliding window frame copies and re-aggregates its rows for every row. Summing lags is faster up to this width.
MAX_SUMMED_LAGS = 7

# Key and sort order for a series that mixes history and uploads. On the same day, 'history' sorts before 'upload'.
ENTRY_KEY = ("origin", "row_id")
ENTRY_ORDER = ("sale_date", *ENTRY_KEY)


def trailing_mean(window: WindowSpec, width: int = ROLLING_WINDOW_SIZE) -> Column:
    """Return the mean units over the preceding ``width`` rows, or null if there are fewer."""
    mean = F.avg(LABEL_COLUMN).over(window.rowsBetween(-width, -1))
    if 0 < width <= MAX_SUMMED_LAGS:
        lag_cols = [
            F.lag(LABEL_COLUMN, lag).over(window) for lag in range(width, 0, -1)
        ]
        total_units = sum(
            F.coalesce(col.cast("double"), F.lit(0.0)) for col in lag_cols
        )
        mean = F.try_divide(
            total_units, sum(col.isNotNull().cast("int") for col in lag_cols)
        )
    return F.when(F.lag(LABEL_COLUMN, width).over(window).isNotNull(), mean)


def history_feature_columns(
    window: WindowSpec, lags: Sequence[int] = LAGS, width: int = ROLLING_WINDOW_SIZE
) -> dict[str, Column]:
    lag_cols = {
        f"lag_{lag}": F.lag(LABEL_COLUMN, lag).over(window).cast("double")
        for lag in lags
    }
    return {**lag_cols, f"rolling_{width}": trailing_mean(window, width)}


def with_past(
    sales: DataFrame,
    lags: Sequence[int] = LAGS,
    width: int = ROLLING_WINDOW_SIZE,
    order: Sequence[str] = SERIES_ORDER_COLUMNS,
) -> DataFrame:
    """Add lag and trailing mean features. Both are row-based rather than date-based, and exclude the current row."""

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(history_feature_columns(window, lags, width))

    return with_lookback_window(
        sales, SERIES_KEYS, order, max([*lags, width]), add_features
    )


def drop_warm_up_rows(
    df: DataFrame, feature_cols: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Drop rows with too little history to compute all ``feature_cols``."""
    return df.dropna(subset=list(feature_cols))


def examples(
    sales: DataFrame, lags: Sequence[int] = LAGS, width: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Build training examples by adding all features to ``sales`` and dropping the warm-up rows."""
    sales_with_calendar = sales.withColumns(calendar_parts("sale_date"))
    features_df = with_past(sales_with_calendar, lags, width)
    return drop_warm_up_rows(
        features_df, features_df.columns[len(sales_with_calendar.columns) :]
    )


def feature_array(feature_cols: Sequence[str] = FEATURE_COLUMNS) -> Column:
    return F.array(*(F.col(name).cast("double") for name in feature_cols))


def with_date_based_lags(
    sales: DataFrame, lags: Sequence[int] = LAGS, width: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Compute lags and the trailing mean by calendar date, with one row per series and day. A missing day yields null."""
    trailing_window = by_day().rangeBetween(-width, -1)
    days_seen = F.count("*").over(trailing_window).cast("int")
    return deduplicate_daily_series(sales).select(
        *SERIES_DAY_KEYS,
        LABEL_COLUMN,
        *(
            F.max(LABEL_COLUMN)
            .over(by_day().rangeBetween(-lag, -lag))
            .cast("double")
            .alias(f"lag_{lag}")
            for lag in lags
        ),
        F.when(days_seen == width, F.avg(LABEL_COLUMN).over(trailing_window)).alias(
            f"rolling_{width}"
        ),
        days_seen.alias("days_seen"),
    )


def get_latest_rows(
    sales: DataFrame, num_rows: int, order: Sequence[str] = SERIES_ORDER_COLUMNS
) -> DataFrame:
    """Return the latest ``num_rows`` rows of each series, ranked by ``age`` (1 is the most recent)."""
    return top_n_per_group(
        sales, SERIES_KEYS, [F.desc(name) for name in order], num_rows, "age"
    )


def to_feature_entries(df: DataFrame, origin: str, id_col: str) -> DataFrame:
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("row_id"),
        *SERIES_DAY_KEYS,
        LABEL_COLUMN,
    )


def build_entry_features(entries: DataFrame) -> DataFrame:
    return drop_warm_up_rows(with_past(entries, order=ENTRY_ORDER)).drop(LABEL_COLUMN)


def get_rows_to_recompute(
    df: DataFrame, new_rows: DataFrame, order: Sequence[str] = SERIES_ORDER_COLUMNS
) -> DataFrame:
    """Return the rows of ``df`` needed to recompute every feature that ``new_rows`` can affect.

    For each affected series, these are all rows from its earliest new date onwards, plus the preceding warm-up rows.
    """
    affected_df = look_up(
        df,
        new_rows.groupBy(*SERIES_KEYS).agg(F.min("sale_date").alias("since")),
        SERIES_KEYS,
    )
    is_older = F.col("sale_date") < F.col("since")
    warm_up_df = get_latest_rows(affected_df.filter(is_older), WARM_UP_ROWS, order)
    return warm_up_df.select(*df.columns).union(
        affected_df.filter(~is_older).select(*df.columns)
    )
