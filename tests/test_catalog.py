"""Tests for catalog tables: bucketing avoids shuffles in per-series operations, and jobs never read stale tables."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from shelfcast.plans import loading, reports, warehouse
from shelfcast.plans.cataloguing import register_catalog, sync_catalog
from shelfcast.plans.stored import TrackedInputs
from shelfcast.sources import catalog
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import SALES
from tests.compare import to_sorted_tuples
from tests.made_up import day, make_linear_series, upload


@pytest.fixture
def database():
    return f"shop_{uuid4().hex}"


@pytest.fixture
def tables(source):
    history = [
        row for store in range(1, 13) for row in make_linear_series(range(1, 17), store)
    ]
    dimensions = {"stores": [(1, "A")], "products": [(1, "Tea", "", 100)]}
    forecasts = [("A", "Tea", day(17), 34)]
    return source(
        **dimensions,
        daily_sales=history,
        planner_forecasts=forecasts,
        sales_uploads=[upload(1, 17, 50)],
    )


@pytest.mark.parametrize(
    "job", [warehouse.bucketed_training_features, warehouse.forecasts_beside_history]
)
def test_per_series_windows_aggregations_and_joins_avoid_shuffle(
    spark, tables, request, capsys, job
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    job(spark, tables).explain()
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan
        and "Exchange" not in plan
        and ("Window" in plan or "SortMergeJoin" in plan)
    )


def test_writes_one_sorted_file_per_bucket(spark, tables, tmp_path, database):
    loading.create_tables(spark, tables, f"{tmp_path}/it's here", database, buckets=3)
    paths = spark.table(f"{database}.sales").inputFiles()
    bucket_dfs = [
        spark.table(f"{database}.sales").filter(
            f'input_file_name() LIKE "%{Path(path).name}"'
        )
        for path in paths
    ]
    keys = [
        [(row.store_id, row.sale_date) for row in bucket_df.collect()]
        for bucket_df in bucket_dfs
    ]
    assert (
        len(paths) == 3
        and keys == list(map(sorted, keys))
        and sum(map(len, keys)) == 12 * 16
    )
    assert (
        to_sorted_tuples(spark.table(f"{database}.stores")) == [(1, "A")]
        and spark.table(f"{database}.summary").isEmpty()
    )


def test_replace_results_swaps_view_without_affecting_existing_readers(
    spark, source, tables, output, database
):
    reports.replace_results(spark, tables, output, database)
    previous_df = spark.table(f"{database}.forecasts")
    reports.replace_results(
        spark, source(planner_forecasts=[("B", "Bun", day(18), 7)]), output
    )
    assert (
        previous_df.first().predicted_units,
        spark.table(f"{database}.forecasts").first().predicted_units,
    ) == (34, 7)


def test_dropped_tables_are_reregistered_without_copying_data(
    spark, tables, output, database, capsys
):
    expected = to_sorted_tuples(
        warehouse.bucketed_training_features(spark, tables, output, database)
    )
    for table in spark.catalog.listTables(database):
        spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {database}.{table.name}"
        )
    assert sync_catalog(OutputStore(spark, output)) == []
    (
        features_df := warehouse.bucketed_training_features(
            spark, "no longer needed", output
        )
    ).explain()
    assert (
        to_sorted_tuples(features_df) == expected
        and "Exchange" not in capsys.readouterr().out
    )


def test_rejects_sql_injection_in_database_name(spark, output):
    with pytest.raises(ValueError, match="letters, digits"):
        register_catalog(OutputStore(spark, output), "a`; DROP TABLE b")


@pytest.fixture
def three_months(source):
    """Daily sales for two stores from 1 July to 8 September."""
    return source(
        daily_sales=make_linear_series(range(1, 71))
        + make_linear_series(range(1, 71), store=2)
    )


def test_sync_reads_and_copies_only_changed_month_partitions(
    spark, source, three_months, output, database, capsys
):
    def get_partition_files(month):
        return {
            path
            for path in spark.table(f"{database}.sales").inputFiles()
            if f"sale_month={month}" in path
        }

    output_store = OutputStore(spark, output)
    loading.upsert_sales(spark, three_months, output)
    synced_df = warehouse.sync_catalog_tables(
        spark, three_months, output, database, buckets=2
    )
    assert to_sorted_tuples(synced_df, "sale_month", "sale_rows") == [
        ("2024-07", 62),
        ("2024-08", 62),
        ("2024-09", 16),
    ]
    august_files = get_partition_files("2024-08")
    previous_df = spark.table(f"{database}.sales")

    loading.upsert_sales(
        spark, source(sales_uploads=[upload(1, 2, 10), upload(2, 93, 7)]), output
    )
    assert {
        part[:7]
        for part in catalog.get_stale_partitions(output_store.snapshot(), SALES)
    } == {"2024-07", "2024-10"}
    rows_before_sync = to_sorted_tuples(TrackedInputs(output_store.snapshot()).sales())
    synced_df = warehouse.sync_catalog_tables(spark, three_months, output)
    assert to_sorted_tuples(synced_df) == [
        ("2024-07", 2, 62, 2 * sum(range(32)) + 8),
        ("2024-10", 1, 1, 7),
    ]
    assert august_files and get_partition_files("2024-08") == august_files
    assert (
        to_sorted_tuples(spark.table(f"{database}.sales")) == rows_before_sync
        and previous_df.count() == 140
    )
    assert warehouse.sync_catalog_tables(spark, three_months, output).collect() == []

    (
        features_df := warehouse.bucketed_training_features(spark, three_months, output)
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert to_sorted_tuples(
        features_df.filter("store_id = 2"), "sale_date", "lag_14"
    ) == [(day(t), t - 14) for t in range(15, 71)]


def test_reload_drops_removed_month_partitions_from_catalog(
    spark, source, three_months, empty, output, database
):
    loading.create_tables(spark, three_months, output, database)
    boundary_rows = [
        (1, 1, 1, date.min, 5, 0),
        (2, 1, 1, date(1582, 10, 10), 5, 0),
        (3, 1, 1, date.max, 5, 0),
    ]
    loading.create_tables(spark, source(daily_sales=boundary_rows), output)
    assert to_sorted_tuples(spark.table(f"{database}.sales")) == boundary_rows
    assert (
        catalog.get_stale_partitions(OutputStore(spark, output).snapshot(), SALES) == []
    )
    loading.create_tables(spark, empty, output)
    assert spark.table(f"{database}.sales").isEmpty()
