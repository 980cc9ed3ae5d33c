"""Compute each series' recent level and next lag features from keyed state in Spark's state store.

A row that drops out of a series' latest 14 can never re-enter them, so the state holds only those rows and a count.
State size is bounded, arbitrarily late data is handled, and a batch reads and writes state only for its own series.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.defaults import LABEL_COLUMN, LAGS, ROLLING_WINDOW_SIZE, SERIES_KEYS
from shelfcast.operators.features import WARM_UP_ROWS
from shelfcast.sources.shipping import ship_library
from shelfcast.sources.tables import RECENT_LEVELS

# Number of input rows to buffer for each map-side compaction before the shuffle.
COMPACTION_THRESHOLD_ROWS = 500_000

_ENTRY_COLUMNS = ("day", "id", LABEL_COLUMN)
_STATE_SCHEMA = (
    "sale_rows BIGINT, days ARRAY<INT>, ids ARRAY<BIGINT>, units ARRAY<BIGINT>"
)


def compute_level_updates(sales_df: DataFrame) -> DataFrame:
    """Emit an updated ``RECENT_LEVELS`` row for every series in each micro-batch of a sales stream."""
    ship_library(sales_df.sparkSession)
    row_count_col = F.lit(1).cast("bigint").alias("stands_for")
    entries_df = sales_df.select(
        *SERIES_KEYS,
        F.unix_date("sale_date").alias("day"),
        "id",
        LABEL_COLUMN,
        row_count_col,
    )
    output_schema = RECENT_LEVELS.schema.replace("last_date DATE", "last_date INT")
    return (
        entries_df.mapInPandas(thin_out, entries_df.schema)
        .groupBy(*SERIES_KEYS)
        .applyInPandasWithState(
            _update_series_state,
            output_schema,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("last_date", F.date_from_unix_date("last_date"))
    )


def thin_out(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each series' latest rows to limit shuffle skew. The newest row's ``stands_for`` holds the input row count."""
    buffer = []
    for pdf in frames:
        buffer.append(pdf)
        if sum(map(len, buffer)) >= COMPACTION_THRESHOLD_ROWS:
            yield _keep_latest_rows(buffer)
            buffer = []
    if buffer:
        yield _keep_latest_rows(buffer)


def _keep_latest_rows(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    sorted_pdf = pd.concat(frames, ignore_index=True).sort_values(
        ["day", "id"], ascending=False
    )
    by_series = sorted_pdf.groupby(list(SERIES_KEYS), sort=False)
    recency_rank = by_series.cumcount()
    return sorted_pdf.assign(
        stands_for=by_series["stands_for"].transform("sum") * (recency_rank == 0)
    )[recency_rank < WARM_UP_ROWS]


def _update_series_state(
    series: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    row_count, *state_arrays = state.getOption or (0, (), (), ())
    latest_rows = list(zip(*state_arrays, strict=True))
    for pdf in arrivals:
        row_count += int(pdf["stands_for"].sum())
        new_rows = zip(*(pdf[name].tolist() for name in _ENTRY_COLUMNS), strict=True)
        latest_rows = sorted([*latest_rows, *new_rows], reverse=True)[:WARM_UP_ROWS]
    days, ids, units = map(list, zip(*latest_rows, strict=True))
    state.update((row_count, days, ids, units))

    recent_units = units[:ROLLING_WINDOW_SIZE]
    lags = (units[lag - 1] if lag <= len(units) else None for lag in LAGS)
    row = *series, row_count, days[0], sum(recent_units) / len(recent_units), *lags
    yield pd.DataFrame([row], columns=RECENT_LEVELS.columns, dtype=object)
