"""Primary key and not-null constraint checks, which file-based tables do not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import bitmap_bucket, bitmap_distinct_count, total
from shelfcast.sources.tables import Table

_NULL_VIOLATION_MESSAGE = "a required column is null"


class ConstraintError(ValueError):
    """Raised when rows violate a constraint that must hold before they are published."""


def count_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations per table, column and rule, including zero counts. Primary keys must be integers."""
    return reduce(
        DataFrame.unionByName,
        (_count_table_violations(table, df) for table, df in tables.items()),
    )


def require_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise a ``ConstraintError`` listing every violated constraint, if there are any."""
    violations = sorted(
        count_violations(tables).filter(F.col("violations") > 0).collect()
    )
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{r.table_name}.{r.column_name}: {r.violations} x {r.rule}"
                for r in violations
            )
        )


@contextmanager
def enforced(tables: Mapping[Table, DataFrame]) -> Iterator[dict[Table, DataFrame]]:
    """Yield the tables with constraints enforced, so that writes inside the block never persist an invalid row.

    Primary keys are checked up front by scanning only the key columns. Not-null constraints are asserted per row during
    the write, which needs no extra scan. All violations are counted only if a check fails, to raise ``ConstraintError``.
    """
    if not find_duplicate_keys(tables).isEmpty():
        require_constraints(tables)
    try:
        yield {table: _assert_not_null(table, df) for table, df in tables.items()}
    except (PySparkException, Py4JJavaError) as error:
        if _NULL_VIOLATION_MESSAGE in str(error):
            require_constraints(tables)
        raise


def find_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per table and 64-key bitmap bucket that contains a duplicate primary key."""
    key_dfs = (
        df.select(F.lit(table.name), table.primary_key) for table, df in tables.items()
    )
    buckets = (
        reduce(DataFrame.union, key_dfs)
        .toDF("table_name", "key")
        .groupBy("table_name", bitmap_bucket(F.col("key")))
    )
    return buckets.agg(
        (F.count("key") - bitmap_distinct_count(F.col("key"))).alias("repeats")
    ).filter(F.col("repeats") > 0)


def _assert_not_null(table: Table, df: DataFrame) -> DataFrame:
    has_required_values = reduce(and_, map(F.isnotnull, table.required))
    return df.filter(
        F.isnull(
            F.assert_true(
                has_required_values, f"{table.name}: {_NULL_VIOLATION_MESSAGE}"
            )
        )
    )


def _count_table_violations(table: Table, df: DataFrame) -> DataFrame:
    def build_rule_result(column: str, rule_name: str, violations: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule_name).alias("rule"),
            violations.alias("violations"),
        )

    primary_key = table.primary_key
    bucket_counts = df.groupBy(bitmap_bucket(F.col(primary_key))).agg(
        F.count("*").alias("_rows"),
        bitmap_distinct_count(F.col(primary_key)).alias("_keys"),
        *(F.count(column).alias(column) for column in table.required),
    )
    rule_results = [
        build_rule_result(column, "not_null", total("_rows") - total(column))
        for column in table.required
    ]
    rule_results.append(
        build_rule_result(
            primary_key, "primary_key", total(primary_key) - total("_keys")
        )
    )
    summary_df = bucket_counts.agg(
        F.array(*rule_results).alias("rules"), total("_rows").alias("checked_rows")
    )
    return summary_df.select(
        F.lit(table.name).alias("table_name"), F.inline("rules"), "checked_rows"
    )
