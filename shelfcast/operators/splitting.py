"""Chronological train, validation and test splits that prevent leakage of future data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.defaults import SERIES_KEYS, SPLIT_POINTS
from shelfcast.functions.rows import each_of
from shelfcast.operators.groups import Grouping
from shelfcast.operators.joins import with_global_stats
from shelfcast.operators.ordering import with_global_row_number
from shelfcast.operators.sizes import get_max_group_rows
from shelfcast.sources.scratch import pin

# A split boundary may fall within a day, so tiebreakers are needed for a total ordering.
TIEBREAK_COLUMNS = (*SERIES_KEYS, "id")
TIME_ORDER = ("sale_date", *TIEBREAK_COLUMNS)


@dataclass(frozen=True)
class Split:
    """Materialised examples and their two split boundaries, as predicates that can be pushed down to the scan."""

    examples: DataFrame
    in_train: Column
    before_test: Column
    train_rows: int
    validation_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(self.in_train)

    @property
    def validation(self) -> DataFrame:
        return self.examples.filter(self.before_test & ~self.in_train)

    @property
    def train_and_validation(self) -> DataFrame:
        return self.examples.filter(self.before_test)

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(~self.before_test)

    @property
    def labelled(self) -> DataFrame:
        return self.examples.withColumn(
            "split_name", _split_name_column(self.in_train, self.before_test)
        )


def split_by_time(
    examples: DataFrame, split_points: Sequence[float] = SPLIT_POINTS
) -> Split:
    """Split the ``n`` examples chronologically after ``int(n * point)`` rows for each split point, without a global sort.

    Daily row counts locate the two boundary dates, and only rows on those dates are ranked. Each materialised
    file is sorted by date, so that date filters skip most of its pages.
    """
    examples = pin(examples.sortWithinPartitions("sale_date"))
    daily_counts = sorted(examples.groupBy("sale_date").count().collect())
    total_rows = sum(row_count for _, row_count in daily_counts)
    train_end, validation_end = (int(total_rows * point) for point in split_points)
    boundary_keys = _get_sort_keys_at(
        examples, daily_counts, {train_end, validation_end} - {0}
    )
    in_train = _at_or_before(boundary_keys.get(train_end))
    before_test = _at_or_before(boundary_keys.get(validation_end))
    return Split(
        examples,
        in_train,
        before_test,
        train_end,
        validation_end - train_end,
        total_rows - validation_end,
    )


def assign_time_splits(
    examples: DataFrame, split_points: Sequence[float] = SPLIT_POINTS
) -> DataFrame:
    """Add each example's chronological ``row_no`` and ``split_name``, using the same boundaries as ``split_by_time``."""
    in_train, before_test = (
        F.col("row_no") <= F.floor(F.col("examples") * float(point))
        for point in split_points
    )
    numbered = with_global_row_number(examples, TIME_ORDER, count_name="examples")
    return numbered.withColumn(
        "split_name", _split_name_column(in_train, before_test)
    ).drop("examples")


def find_split_dates(
    sales: DataFrame, split_points: Sequence[float] = SPLIT_POINTS
) -> DataFrame:
    """Find the first date on which the cumulative share of rows reaches each split point. Windows see one row per day."""
    boundaries = dict(
        zip(("train_end", "validation_end"), map(F.lit, split_points), strict=True)
    )
    boundary_window = Window.partitionBy("boundary")
    target_rows = F.col("total_rows") * F.col("share")
    return (
        sales.groupBy("sale_date")
        .count()
        .select("*", each_of(boundaries, "boundary", "share"))
        .withColumn(
            "rows_through", F.sum("count").over(boundary_window.orderBy("sale_date"))
        )
        .withColumn("total_rows", F.sum("count").over(boundary_window))
        .filter(
            (F.col("rows_through") - F.col("count") < target_rows)
            & (target_rows <= F.col("rows_through"))
        )
        .select(
            "boundary",
            F.col("sale_date").alias("cut_date"),
            "rows_through",
            "total_rows",
        )
    )


def compute_drift(split: Split, measures: Sequence[str]) -> DataFrame:
    """Compute summary statistics per split and measure, and count the values outside the training set's range."""
    value = F.col("value")
    ranges = F.array(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in measures)
    )
    train_min, train_max = (F.col("ranges")[F.col("place")][i] for i in (0, 1))
    return (
        with_global_stats(split.labelled, split.train.agg(ranges.alias("ranges")))
        .select(
            "*",
            F.posexplode(F.array(*measures).cast("array<double>")).alias(
                "place", "value"
            ),
        )
        .groupBy(
            "split_name", F.get(F.lit(list(measures)), F.col("place")).alias("measure")
        )
        .agg(
            F.count("*").alias("examples"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum((~value.between(train_min, train_max)).cast("int")).alias(
                "outside_train"
            ),
        )
    )


def _split_name_column(in_train: Column, before_test: Column) -> Column:
    return F.when(in_train, "train").when(before_test, "validation").otherwise("test")


def _get_sort_keys_at(
    examples: DataFrame, daily_counts: Sequence[Row], positions: set[int]
) -> dict[int, Row]:
    """Return the sort keys of the examples at the 1-based ``positions`` in time order, given the row count per day."""
    day_offsets = [0, *accumulate(row_count for _, row_count in daily_counts)]
    positions_by_day_rank, max_day_rows = {}, 0
    for position in positions:
        index = bisect_left(day_offsets, position) - 1
        day, row_count = daily_counts[index]
        positions_by_day_rank[day, position - day_offsets[index]] = position
        max_day_rows = max(max_day_rows, row_count)
    if not positions_by_day_rank:
        return {}
    boundary_days = examples.filter(
        F.col("sale_date").isin([day for day, _ in positions_by_day_rank])
    ).select(*TIME_ORDER)
    ranked = Grouping(
        ["sale_date"], hot=max_day_rows > get_max_group_rows(examples)
    ).with_rank(boundary_days, TIEBREAK_COLUMNS)
    is_boundary = reduce(
        or_,
        (
            (F.col("sale_date") == day) & (F.col("place") == rank)
            for day, rank in positions_by_day_rank
        ),
    )
    return {
        positions_by_day_rank[key.sale_date, key.place]: key
        for key in ranked.filter(is_boundary).collect()
    }


def _at_or_before(sort_key: Row | None) -> Column:
    """Build a predicate for rows at or before ``sort_key``, from simple comparisons that push down to Parquet."""
    if sort_key is None:
        return F.lit(False)
    predicate = F.lit(True)
    for name in reversed(TIME_ORDER):
        predicate = (F.col(name) < sort_key[name]) | (
            (F.col(name) == sort_key[name]) & predicate
        )
    return predicate
