"""Tests for publishing outputs: atomic commits, snapshot isolation and immutable data files."""

from datetime import date
from pathlib import Path

import pytest

from shelfcast.operators.ridge import Ridge
from shelfcast.plans import reports
from shelfcast.plans.forecasting import forecast_next_week
from shelfcast.sources import published
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.published import OutputStore
from shelfcast.sources.tables import BY_SALE_MONTH, Table
from tests.compare import to_sorted_tuples
from tests.made_up import day

NAMES_TABLE = Table("names", "name STRING")
DAYS_TABLE = Table("days", "sale_date DATE, units BIGINT", part=BY_SALE_MONTH)
MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture
def rows(spark):
    return lambda table, *values: create_local_df(spark, values, table.schema)


@pytest.fixture
def outputs(spark, output, rows):
    output_store = OutputStore(spark, output)
    with output_store.publish() as publication:
        publication.replace(NAMES_TABLE, rows(NAMES_TABLE, ("old",)))
        publication.replace(DAYS_TABLE, rows(DAYS_TABLE, (MAY, 1), (JUNE, 2)))
    return output_store


def test_failed_job_publishes_nothing(outputs, rows):
    with pytest.raises(ZeroDivisionError), outputs.publish() as publication:
        publication.replace(NAMES_TABLE, rows(NAMES_TABLE, ("new",)))
        publication.append(DAYS_TABLE, rows(DAYS_TABLE, (JULY, 3)))
        raise ZeroDivisionError
    assert to_sorted_tuples(outputs.read(NAMES_TABLE)) == [("old",)]
    assert to_sorted_tuples(outputs.read(DAYS_TABLE)) == [(MAY, 1), (JUNE, 2)]


def test_readers_get_snapshot_isolation(outputs, rows):
    old_snapshot = outputs.snapshot()
    with outputs.publish() as publication:
        publication.replace(NAMES_TABLE, rows(NAMES_TABLE, ("new",)))
        assert to_sorted_tuples(outputs.read(NAMES_TABLE)) == [("old",)]
    assert (
        to_sorted_tuples(old_snapshot.read(NAMES_TABLE)),
        to_sorted_tuples(outputs.read(NAMES_TABLE)),
    ) == ([("old",)], [("new",)])


def test_second_concurrent_commit_fails(outputs, rows):
    with pytest.raises(FileExistsError), outputs.publish() as slow_writer:
        slow_writer.replace(NAMES_TABLE, rows(NAMES_TABLE, ("slower",)))
        with outputs.publish() as fast_writer:
            fast_writer.replace(NAMES_TABLE, rows(NAMES_TABLE, ("faster",)))
    assert to_sorted_tuples(outputs.read(NAMES_TABLE)) == [("faster",)]


def test_upsert_rewrites_only_affected_partitions(outputs, rows):
    old_snapshot = outputs.snapshot()
    with outputs.publish() as publication:
        publication.upsert(
            DAYS_TABLE, rows(DAYS_TABLE, (JUNE, 20), (JULY, 30)), ["sale_date"]
        )
    assert to_sorted_tuples(outputs.read(DAYS_TABLE)) == [
        (MAY, 1),
        (JUNE, 20),
        (JULY, 30),
    ]
    assert set(old_snapshot.paths("days")) & set(
        outputs.snapshot().paths("days")
    ) == set(old_snapshot.paths("days", [str(MAY)]))


def test_daily_partitions_have_one_file_each_and_support_pruning(
    spark, outputs, rows, capsys
):
    daily_table = Table("by_day", DAYS_TABLE.schema, part="sale_date")
    with outputs.publish() as publication:
        publication.replace(
            daily_table, rows(DAYS_TABLE, *[(MAY, 1), (JUNE, 2)] * 20).repartition(8)
        )
        publication.upsert(daily_table, rows(DAYS_TABLE, (JULY, 3)), ["sale_date"])
    assert len(outputs.read(daily_table).inputFiles()) == 3
    july_df = outputs.read(daily_table).filter(f"sale_date > '{JUNE}'")
    july_df.explain()
    assert (
        to_sorted_tuples(july_df) == [(JULY, 3)]
        and "PartitionFilters: [isnotnull(sale_date" in capsys.readouterr().out
    )


def test_latest_row_per_key_wins_and_compaction_skips_large_base_layer(
    outputs, rows, monkeypatch
):
    monkeypatch.setattr(published, "MOST_LAYERS", 3)
    levels_table = Table("levels", "id BIGINT, level BIGINT", key=("id",))
    expected = {}
    base_layer_paths = set()
    for batch in [
        dict.fromkeys(range(50), 0),
        *({step % 3: step, 60 + step: None} for step in range(1, 7)),
    ]:
        with outputs.publish() as publication:
            publication.put(levels_table, rows(levels_table, *batch.items()))
        expected |= batch
        base_layer_paths.add(publication.paths("levels")[0])
        assert (
            dict(outputs.read(levels_table).collect()) == expected
            and len(publication.paths("levels")) <= 3
        )
    assert len(base_layer_paths) == 1 and outputs.read(levels_table).count() == len(
        expected
    )


def test_rewrite_rejects_rows_outside_target_partitions(outputs, rows):
    with pytest.raises(
        ValueError, match="other parts"
    ), outputs.publish() as publication:
        publication.rewrite(
            DAYS_TABLE, [str(MAY)], lambda _: rows(DAYS_TABLE, (JUNE, 9))
        )


def test_query_parameters_prevent_sql_injection(outputs):
    query = "SELECT * FROM {names} WHERE name = :name"
    assert outputs.snapshot().query(query, [NAMES_TABLE], name="old").count() == 1
    assert (
        outputs.snapshot().query(query, [NAMES_TABLE], name="' OR '1' = '1").count()
        == 0
    )


def test_reading_corrupt_table_raises(outputs):
    # Add a deliberately corrupt Parquet file to the table.
    Path(outputs.snapshot().paths("names")[0], "part-damaged.parquet").write_text(
        "not Parquet at all"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        outputs.read(NAMES_TABLE).collect()


def test_reports_are_empty_until_their_stages_have_run(spark, output):
    empty_snapshot = OutputStore(spark, output).snapshot()
    sections = (
        reports.overview_page(empty_snapshot)
        | reports.forecasts_page(empty_snapshot)
        | reports.allocation_page(empty_snapshot)
    )
    assert {status for _, status in sections.pop("stages").collect()} == {"not_run"}
    assert all(section.collect() == [] for section in sections.values())
    assert reports.sales_dashboard(spark, output).collect() == []
    assert reports.run_scorecard(spark, output).collect() == []
    assert not Path(output).exists()


def test_new_forecast_fully_replaces_previous_outputs(spark, source, awkward, output):
    forecast_next_week(spark, awkward, output, {"ridge_linear": Ridge()})
    assert (
        reports.forecasts_page(OutputStore(spark, output).snapshot())["metrics"].count()
        == 1
    )
    report_df = reports.forecast_report(
        spark, source(planner_forecasts=[("A", "Tea", day(1), 5)]), output
    )
    assert to_sorted_tuples(report_df) == [(1, "A", "Tea", day(1), 5)]
    assert (
        reports.forecasts_page(OutputStore(spark, output).snapshot())["metrics"].count()
        == 0
    )
