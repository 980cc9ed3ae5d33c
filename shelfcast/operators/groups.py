"""Skew-tolerant totals, running totals and ranks within groups.

A window function processes each group in a single task, so it is used only when every group is known to
be small. Otherwise totals are aggregated and joined back, and running totals are computed per range
partition and combined with a carry-over from the preceding partitions. Both strategies return the same
rows, provided that the keys are not null and the sort order has no ties within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import look_up
from shelfcast.operators.sizes import (
    broadcast_if_small,
    has_hot_key,
    get_shuffle_partitions,
)
from shelfcast.sources.scratch import checkpoint_rows

Order = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate function, its identity value, and a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    empty: int | None
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, 0, lambda left, right: left + right)
MAX = MergeableAggregate(F.max, None, F.greatest)


@dataclass(frozen=True)
class Grouping:
    """A grouping by ``keys``. ``hot`` indicates that a group may be too large for a single task."""

    keys: Sequence[str]
    hot: bool = True

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Grouping:
        """Create a grouping by checking ``rows`` for hot keys. It is valid for any DataFrame with the same rows."""
        return cls(keys, has_hot_key(rows, keys))

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed over each row's entire group."""
        if self.hot:
            totals = rows.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return look_up(rows, totals, self.keys).select(*rows.columns, *aggregates)
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def with_running(
        self,
        rows: DataFrame,
        order: Order,
        aggregator: MergeableAggregate = SUM,
        **values: Column,
    ) -> DataFrame:
        """Add a running aggregate of each value over the preceding rows of the group, excluding the current row."""
        identity = F.lit(aggregator.empty)

        def aggregate_preceding(
            keys: Sequence[str], order_by: Order, columns: dict[str, Column]
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {
                name: F.coalesce(aggregator.aggregate(expr).over(window), identity)
                for name, expr in columns.items()
            }

        if not self.hot:
            return rows.withColumns(aggregate_preceding(self.keys, order, values))

        partition_keys = [*self.keys, "_slice"]
        partitioned_df = checkpoint_rows(
            rows.repartitionByRange(*self.keys, *order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        # Only a partition's first group can start in an earlier one, so there is at most one carry-over per partition.
        carry_df = (
            partitioned_df.groupBy(*partition_keys)
            .agg(
                *(
                    aggregator.aggregate(expr).alias(name)
                    for name, expr in values.items()
                )
            )
            .withColumns(
                aggregate_preceding(
                    self.keys, ["_slice"], {name: F.col(name) for name in values}
                )
            )
            .withColumn(
                "_place",
                F.row_number().over(Window.partitionBy(*self.keys).orderBy("_slice")),
            )
            .filter(F.col("_place") > 1)
            .select(*partition_keys, F.struct(*values).alias("_carry"))
        )
        running_cols = {
            name: aggregator.combine(
                partial_result, F.coalesce(F.col("_carry")[name], identity)
            )
            for name, partial_result in aggregate_preceding(
                partition_keys, order, values
            ).items()
        }
        joined_df = partitioned_df.join(
            broadcast_if_small(carry_df, get_shuffle_partitions(rows)),
            partition_keys,
            "left",
        )
        return joined_df.withColumns(running_cols).select(*rows.columns, *values)

    def with_rank(
        self, rows: DataFrame, order: Order, output_col: str = "place"
    ) -> DataFrame:
        """Add each row's 1-based rank within its group."""
        return self.with_running(rows, order, **{output_col: F.lit(1)}).withColumn(
            output_col, F.col(output_col) + 1
        )
