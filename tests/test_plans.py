"""Tests for the physical plans of the high-volume jobs and for scratch data locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.jobs import JOBS
from shelfcast.operators.features import get_latest_rows
from shelfcast.sources import scratch
from shelfcast.sources.inputs import read
from shelfcast.sources.tables import DAILY_SALES


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "training_features",
        "dated_lag_features",
        "fill_series_gaps",
        "sales_anomalies",
        "suspected_stockouts",
    ],
)
def test_series_jobs_shuffle_once_without_python_udfs(spark, sample, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["future_features", "plan_vs_actual", "fulfilled_units", "even_split"]
)
def test_grid_and_aggregate_jobs_use_only_equi_joins(spark, sample, plan_of, name):
    plan = plan_of(JOBS[name](spark, sample))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, awkward, plan_of):
    assert "GreaterThan(sale_date,2024-02-08)" in plan_of(
        JOBS["stock_cover"](spark, awkward)
    )


def test_dashboard_uses_single_scan_with_column_pruning(spark, sample, plan_of):
    plan = plan_of(JOBS["sales_dashboard"](spark, sample))
    assert plan.count("FileScan") == 1
    assert "struct<sale_date:date,units_sold:bigint>" in plan


def test_get_latest_rows_applies_partial_limit_before_shuffle(spark, sample, plan_of):
    assert "7, Partial" in plan_of(get_latest_rows(read(spark, sample, DAILY_SALES), 7))


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        f"{shared_folder}/shelfcast-" in path
        for path in scratch.pin(spark.range(3)).inputFiles()
    )


def test_temporary_context_cleans_up_only_its_own_files(spark):
    shared_folder = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    pinned_df = scratch.pin(spark.range(3))
    files_before = set(shared_folder.rglob("part-*"))
    with scratch.temporary(spark):
        assert scratch.checkpoint_rows(scratch.pin(pinned_df)).count() == 3
        assert set(shared_folder.rglob("part-*")) - files_before
    assert set(shared_folder.rglob("part-*")) <= files_before and pinned_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
