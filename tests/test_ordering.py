"""Tests that order-dependent operators return the same rows with and without splitting skewed groups."""

import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import joins, ordering, sizes
from shelfcast.operators.groups import MAX, Grouping
from shelfcast.sources.inputs import create_local_df
from tests.compare import to_sorted_tuples

# Skewed data: one hot key holds most of the rows.
GROUPS = {
    key: random.Random(key).choices(range(-9, 50), k=size)
    for key, size in enumerate([1, 2, 150, 3, 20])
}


@pytest.fixture(params=["plain", "sliced"])
def rows(spark, request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")
    records = [
        (key, position, value)
        for key, values in GROUPS.items()
        for position, value in enumerate(values)
    ]
    df = create_local_df(
        spark,
        random.Random(1).sample(records, len(records)),
        "key INT, place INT, value BIGINT",
    )
    assert sizes.has_hot_key(df, ["key"]) == (request.param == "sliced")
    return df


def collect_ordered_column(df, column_name):
    return [row[-1] for row in to_sorted_tuples(df, "key", "place", column_name)]


def test_totals_aggregate_over_entire_group(rows):
    totals_df = Grouping.of(rows, ["key"]).with_totals(rows, total=F.sum("value"))
    assert collect_ordered_column(totals_df, "total") == [
        sum(values) for values in GROUPS.values() for _ in values
    ]


def test_running_sum_excludes_current_row(rows):
    running_sum_df = Grouping.of(rows, ["key"]).with_running(
        rows, ["place"], before=F.col("value")
    )
    expected = [
        sum(values[:position])
        for values in GROUPS.values()
        for position in range(len(values))
    ]
    assert collect_ordered_column(running_sum_df, "before") == expected


def test_running_max_is_null_for_first_row(rows):
    running_max_df = Grouping.of(rows, ["key"]).with_running(
        rows, ["place"], MAX, before=F.col("value")
    )
    expected = [
        value
        for values in GROUPS.values()
        for value in [None, *accumulate(values[:-1], max)]
    ]
    assert collect_ordered_column(running_max_df, "before") == expected


def test_rank_supports_descending_order(rows):
    ranked_df = Grouping.of(rows, ["key"]).with_rank(rows, [F.desc("place")], "rank")
    assert collect_ordered_column(ranked_df, "rank") == [
        rank for values in GROUPS.values() for rank in range(len(values), 0, -1)
    ]


def test_lookback_window_crosses_blocks_but_not_groups(rows):
    def add_lag(df, window):
        return df.withColumn("lag", F.lag("value", 5).over(window))

    lagged_df = ordering.with_lookback_window(rows, ["key"], ["place"], 5, add_lag)
    expected = [
        value
        for values in GROUPS.values()
        for value in ([None] * 5 + values)[: len(values)]
    ]
    assert collect_ordered_column(lagged_df, "lag") == expected


def test_global_row_numbers_are_consecutive_and_output_is_sorted(rows):
    numbered_rows = ordering.with_global_row_number(
        rows, ["key", "place"], start=10, count_name="count"
    ).collect()
    assert numbered_rows == sorted(numbered_rows)
    assert [(row.row_no, row["count"]) for row in numbered_rows] == [
        (row_no, 176) for row_no in range(10, 186)
    ]


def test_duplicates_get_consecutive_row_numbers(rows):
    keys = [key for key, values in GROUPS.items() for _ in values]
    assert to_sorted_tuples(
        ordering.number_rows_with_duplicates(rows.select("key"))
    ) == list(enumerate(keys, 1))


def test_left_lookup_join_preserves_each_row_exactly_once(spark, rows):
    lookup_df = create_local_df(
        spark, [(0, 10), (2, 12), (9, 19)], "key INT, figure INT"
    )
    expected = [
        {0: 10, 2: 12}.get(key) for key, values in GROUPS.items() for _ in values
    ]
    joined_df = joins.look_up(rows, lookup_df, ["key"], "left")
    assert (joined_df.columns, collect_ordered_column(joined_df, "figure")) == (
        [*rows.columns, "figure"],
        expected,
    )


@pytest.mark.parametrize("axis_rows", [0, 2, 23])
def test_expand_grid_returns_full_cross_join_for_large_axis(
    spark, as_if_huge, monkeypatch, axis_rows
):
    monkeypatch.setattr(joins, "GRID_BLOCK_ROWS", 4)
    grid_df = joins.expand_grid(
        spark.range(5).toDF("row"), spark.range(axis_rows).toDF("column")
    )
    assert to_sorted_tuples(grid_df) == list(product(range(5), range(axis_rows)))
