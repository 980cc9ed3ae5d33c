"""Tests that full-history jobs keep partition sizes bounded as data grows and minimise shuffles."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.operators import series, sizes
from shelfcast.plans import loading, quality
from shelfcast.sources.tables import SALES, SALES_ENTRIES
from shelfcast.streaming.forecasts import stream_forecast_errors
from tests.compare import to_sorted_tuples
from tests.made_up import day, make_linear_series, upload

STORES = range(1, 61)
DAYS = range(1, 11)
TASK_ROWS = 50
HISTORY = [row for store in STORES for row in make_linear_series(DAYS, store)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizes, "MOST_SORTED_ROWS", TASK_ROWS, raising=False)


@pytest.fixture
def written(monkeypatch):
    """Capture the latest DataFrame written to each published table, keyed by table name."""
    dfs_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        dfs_by_table[path.split("/")[-2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return dfs_by_table


def split_plan_at_shuffles(df):
    """Split the physical plan at each Exchange, returning segments in order from the root to the scans."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange ")


def max_partition_size(df, weight_column):
    return max(
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.sum(weight_column))
        .collect()
    )


def test_series_coverage_uses_bounded_partitions(spark, source, monkeypatch):
    pinned_dfs, original_pin = [], series.pin
    monkeypatch.setattr(
        series, "pin", lambda df: pinned_dfs.append(df) or original_pin(df)
    )
    coverage_df = quality.series_coverage(spark, source(daily_sales=HISTORY))
    assert to_sorted_tuples(coverage_df, "store_id", "sale_rows", "missing_days") == [
        (store, len(DAYS), 0) for store in STORES
    ]
    assert max_partition_size(pinned_dfs[0], "sale_rows") <= 3 * TASK_ROWS


def test_upsert_shuffles_history_once_and_sorts_only_after_shuffle(
    spark, source, written
):
    merged_df = loading.upsert_sales(
        spark,
        source(daily_sales=HISTORY, sales_uploads=[upload(1, 2, 9), upload(2, 11, 4)]),
    )
    changed_rows = to_sorted_tuples(
        merged_df.filter("outcome != 'kept'"), "sale_date", "units_sold", "outcome"
    )
    assert (
        changed_rows == [(day(2), 9, "updated"), (day(11), 4, "inserted")]
        and merged_df.count() == len(HISTORY) + 1
    )
    _, pre_shuffle_plan = split_plan_at_shuffles(written["sales"])
    assert (
        "Sort" not in pre_shuffle_plan
        and max_partition_size(written["sales"], F.lit(1)) <= 2 * TASK_ROWS
    )


def test_upsert_partially_aggregates_hot_key_before_shuffle(
    spark, source, written, as_if_huge
):
    hot_key_rows = [(i, 1, 1, day(1), i, 0) for i in range(200)]
    merged_df = loading.upsert_sales(
        spark, source(daily_sales=[*hot_key_rows, *make_linear_series([2])])
    )
    assert to_sorted_tuples(merged_df, "sale_date", "units_sold") == [
        (day(1), 199),
        (day(2), 2),
    ]
    assert "partial_max" in split_plan_at_shuffles(written["sales"])[-1]


def test_consolidation_computes_lags_in_bounded_partitions(spark, source):
    consolidated_df = loading.consolidate_sales(
        spark, source(daily_sales=[*HISTORY, *make_linear_series(range(11, 16))])
    )
    assert to_sorted_tuples(
        consolidated_df.dropna(), "store_id", "lag_7", "lag_14", "rolling_7"
    ) == [(1, 8, 1, 11)]
    assert (
        max_partition_size(consolidated_df, F.nvl2("lag_7", F.lit(0), F.lit(1)))
        <= 3 * TASK_ROWS
    )


def test_actuals_batch_is_aggregated_only_in_bounded_partitions(spark, source, written):
    input_dir = source(
        daily_sales=[*HISTORY, (10**9, 1, 1, day(3), 8, 0)],
        stores=[(1, "Quay")],
        products=[(1, "Tea", "Drinks", 5)],
        planner_forecasts=[("Quay", "Tea", day(3), 6)],
    )
    assert to_sorted_tuples(
        stream_forecast_errors(spark, input_dir), "forecast_date", "scored_rows", "bias"
    ) == [(day(3), 1, 2)]
    _, pre_shuffle_plan = split_plan_at_shuffles(written["forecast_actuals"])
    assert (
        "Aggregate" not in pre_shuffle_plan
        and f", {len(HISTORY) // TASK_ROWS + 1})" in pre_shuffle_plan.splitlines()[0]
    )
