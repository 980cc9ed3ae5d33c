"""Helpers for comparing a job's output with an independently computed reference result."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``source``."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(source: str, sql: str) -> pd.DataFrame:
    return run_sql(source, sql).to_pandas()


def get_stock_by_product(source: str) -> dict[int, int]:
    """Return the available warehouse stock by product id, treating negative stock as zero."""
    return dict(
        zip(
            *run_sql(source, "SELECT id, greatest(warehouse_stock, 0) FROM products")
            .to_pydict()
            .values()
        )
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    ordered: bool = False,
    rtol: float = 1e-9,
) -> None:
    """Assert that float columns match within tolerance and all other columns match exactly."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [name for name in actual if pd.api.types.is_float_dtype(actual[name])]
    exact_cols = [name for name in actual if name not in float_cols]
    if not ordered:
        actual, expected = (
            pdf.sort_values(exact_cols + float_cols) for pdf in (actual, expected)
        )
    actual, expected = (pdf.reset_index(drop=True) for pdf in (actual, expected))
    pd.testing.assert_frame_equal(
        actual[exact_cols], expected[exact_cols], check_dtype=False, check_exact=True
    )
    pd.testing.assert_frame_equal(
        actual[float_cols].isna(), expected[float_cols].isna()
    )
    pd.testing.assert_frame_equal(
        actual[float_cols].astype(float),
        expected[float_cols].astype(float),
        rtol=rtol,
        atol=rtol,
    )


def assert_matches_sql(
    df: DataFrame, source: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    actual = _flatten_arrays(df.toArrow())
    expected = _flatten_arrays(run_sql(source, sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(table.to_pandas(types_mapper=pd.ArrowDtype) for table in (actual, expected)),
        ordered,
    )


def _flatten_arrays(table: pa.Table) -> pa.Table:
    """Expand each array column into one column per element."""
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_list(column.type):
            elements = zip(*column.to_pylist(), strict=True)
            columns |= {
                f"{name}[{index}]": pa.array(values)
                for index, values in enumerate(elements)
            }
        else:
            columns[name] = column
    return pa.table(columns)
