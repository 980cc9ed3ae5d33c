"""Tests for the output tables and idempotency of the loading jobs."""

import csv
import re
import sqlite3
from pathlib import Path

import pytest

from shelfcast.operators import constraints
from shelfcast.operators.constraints import ConstraintError
from shelfcast.plans import loading
from shelfcast.sources import stages, tables
from shelfcast.sources.inputs import read
from shelfcast.sources.published import OutputStore
from tests.compare import to_sorted_tuples
from tests.made_up import (
    NOON,
    make_csv_lines,
    day,
    append_input_file,
    make_linear_series,
    upload,
)


@pytest.fixture
def stored(spark, output):
    return lambda table, *columns: to_sorted_tuples(
        OutputStore(spark, output).read(table), *columns
    )


def test_load_sales_tables_is_idempotent(spark, source, output, stored):
    uploads = [
        upload(30, 1, 3),
        upload(10, 1, -1),
        upload(10, 1, -1),
        upload(20, 2, None),
    ]
    input_dir = source(stores=[(1, "A")], sales_uploads=uploads)
    for _ in range(2):
        loading.load_sales_tables(spark, input_dir, output)
        assert stored(tables.SALES, "id", "units_sold") == [(1, -1), (2, 3)]
        assert stored(tables.STORES) == [(1, "A")]
        assert stored(tables.REFUSED_UPLOADS, "upload_id", "reasons") == [
            (20, "no_units")
        ]


def test_load_writes_nothing_on_constraint_violation(spark, source, output):
    with pytest.raises(
        ConstraintError, match="stores.id: 1 x primary_key; stores.name: 1 x not_null"
    ):
        loading.load_sales_tables(spark, source(stores=[(1, "A"), (1, None)]), output)
    assert not Path(output).exists()


def test_duplicate_key_check_scans_only_key_columns(spark, awkward, capsys):
    input_dfs = {
        table: read(spark, awkward, table)
        for table in (tables.STORES, tables.PRODUCTS, tables.DAILY_SALES)
    }
    constraints.find_duplicate_keys(input_dfs).explain()
    assert (
        re.findall("ReadSchema: (.*)", capsys.readouterr().out)
        == ["struct<id:bigint>"] * 3
    )


def test_every_upload_is_either_staged_or_quarantined(spark, awkward, output, stored):
    loading.quarantine_uploads(spark, awkward, output)
    upload_ids = to_sorted_tuples(
        spark.read.parquet(f"{awkward}/sales_uploads.parquet")
        .select("upload_id")
        .distinct()
    )
    assert (
        sorted(
            stored(tables.STAGED_UPLOADS, "upload_id")
            + stored(tables.REFUSED_UPLOADS, "upload_id")
        )
        == upload_ids
    )


def test_append_inserts_each_upload_exactly_once(spark, source, output, stored):
    input_dir = source(
        daily_sales=[(7, 1, 1, day(1), 70, 0)],
        sales_uploads=[upload(5, 1, 50), upload(6, 1, None)],
    )
    for _ in range(2):
        assert to_sorted_tuples(
            loading.append_sales(spark, input_dir, output),
            "id",
            "units_sold",
            "table_rows",
        ) == [(8, 50, 2)]
    append_input_file(
        input_dir, tables.SALES_UPLOADS, [upload(5, 1, 50), upload(2, 2, 20)]
    )
    loading.append_sales(spark, input_dir, output)
    assert stored(tables.SALES, "id", "units_sold") == [(7, 70), (8, 50), (9, 20)]
    assert stored(tables.REFUSED_UPLOADS, "upload_id") == [(6,)]


def test_upsert_is_idempotent_and_ignores_stale_uploads(spark, source, output):
    history = make_linear_series([1, 2, 40])
    newer_dir = source(
        daily_sales=history,
        sales_uploads=[upload(1, 2, 9, hour=5), upload(2, 3, 8, hour=5)],
    )
    older_dir = source(daily_sales=history, sales_uploads=[upload(3, 2, 1, hour=4)])
    for input_dir in (newer_dir, newer_dir, older_dir):
        merged_rows = to_sorted_tuples(
            loading.upsert_sales(spark, input_dir, output),
            "sale_date",
            "units_sold",
            "outcome",
        )
        assert merged_rows == [
            (day(1), 1, "kept"),
            (day(2), 9, "updated"),
            (day(3), 8, "inserted"),
            (day(40), 40, "kept"),
        ]


def test_consolidation_is_independent_of_batch_order(spark, source, tmp_path):
    first_batch = {
        "sales_csv_lines": make_csv_lines("b.csv", {1: 10, 3: 30}),
        "sales_uploads": [upload(1, 4, 44, hour=2)],
    }
    second_batch = {
        "sales_csv_lines": make_csv_lines("a.csv", {1: 11, 2: 21, 4: 41}),
        "sales_uploads": [upload(2, 4, 45)],
    }
    batch_dirs = [
        source(daily_sales=make_linear_series([3, 4]), **batch)
        for batch in (first_batch, second_batch)
    ]
    expected = [
        (day(1), "archive", 10),
        (day(2), "archive", 21),
        (day(3), "history", 3),
        (day(4), "upload", 44),
    ]
    for order in ("01", "101"):
        merged_dfs = [
            loading.consolidate_sales(spark, batch_dirs[int(index)], tmp_path / order)
            for index in order
        ]
        assert (
            to_sorted_tuples(merged_dfs[-1], "sale_date", "origin", "units_sold")
            == expected
        )


def test_store_merge_handles_retries_and_late_arriving_updates(
    spark, source, output, stored
):
    input_dir = source(
        stores=[(1, "A"), (4, "D")],
        store_updates=[(7, 1, "B"), (8, None, "New"), (9, 4, None)],
    )
    expected = [(1, "B", "renamed"), (4, "D", "kept"), (5, "New", "added")]
    assert (
        to_sorted_tuples(loading.merge_store_updates(spark, input_dir, output))
        == expected
    )
    append_input_file(input_dir, tables.STORE_UPDATES, [(3, 1, "Older")])
    assert (
        to_sorted_tuples(loading.merge_store_updates(spark, input_dir, output))
        == expected
    )
    assert stored(tables.REFUSED_STORE_UPDATES) == [(9, 4, None)]


def test_rejected_csv_lines_preserve_raw_text(spark, source, output, stored):
    # Synthetic CSV file with a malformed record.
    lines = ["header", " 1,2,oops\r", "1,2,2024-07-01,5,1"]
    loading.import_sales_csv(
        spark,
        source(sales_csv_lines=[("a.csv", *line) for line in enumerate(lines, 1)]),
        output,
    )
    assert stored(tables.REFUSED_CSV_LINES) == [
        ("a.csv", 2, " 1,2,oops\r", "field_count")
    ]
    columns = [*tables.SALES.columns[1:], "origin", "file_name", "line_no"]
    assert stored(tables.SALES_ENTRIES, *columns) == [
        (1, 2, day(1), 5, 1, "archive", "a.csv", 3)
    ]


def test_csv_line_numbers_are_preserved_across_file_splits(spark, tmp_path, as_if_huge):
    for store in (1, 2):
        lines = [
            "header",
            *(f"{store},1,2024-07-01,{line_no},0" for line_no in range(2, 60)),
        ]
        (tmp_path / f"{store}.csv").write_text("\r\n".join(lines))
    imported_df = loading.import_sales_csv(spark, str(tmp_path), pattern="*.csv")
    assert to_sorted_tuples(imported_df, "store_id", "line_no", "units_sold") == [
        (s, n, n) for s in (1, 2) for n in range(2, 60)
    ]


def test_invalid_till_lines_are_quarantined_once(spark, source, output, stored):
    lines = [(1, NOON, 1, 1, NOON, 2, None), *[(2, NOON, 9, 1, NOON, None, True)] * 2]
    loading.dense_panel(
        spark,
        source(stores=[(1, "A")], products=[(1, "Tea", "", 0)], till_lines=lines),
        output,
    )
    assert stored(tables.SALES_PANEL) == [(1, 1, NOON.date(), 2, 0)]
    assert stored(tables.REFUSED_TILL_LINES, "line_id", "reasons") == [
        (2, "unknown_store,no_quantity")
    ]


def test_export_preserves_row_order_across_files_sorted_by_name(
    spark, sample, awkward, output
):
    loading.export_ordered_sales(spark, sample, output)
    row_count = loading.export_ordered_sales(spark, awkward, output).count()
    (export_dir,) = (
        OutputStore(spark, output).snapshot().paths(tables.SALES_EXPORT.name)
    )
    files = sorted(Path(export_dir).glob("*.csv"))
    exported_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [int(row["row_no"]) for row in exported_rows] == list(
        range(1, row_count + 1)
    )
    assert min(row["sale_date"] for row in exported_rows) == "2023-11-08"
