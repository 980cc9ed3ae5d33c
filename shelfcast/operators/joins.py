"""Join helpers that explicitly bound the cost of skewed joins and cross joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import total
from shelfcast.operators.sizes import (
    broadcast_if_small,
    broadcast_rows,
    get_max_group_rows,
    get_shuffle_partitions,
)
from shelfcast.sources.scratch import pin

GRID_BLOCK_ROWS = 1_000


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery that any other DataFrame can use."""
    return rows.agg(aggregate).scalar()


def with_global_stats(rows: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``stats_df`` to every row."""
    stats_struct = stats_df.select(F.struct(*stats_df.columns)).scalar()
    return rows.withColumn("_figures", stats_struct).select(*rows.columns, "_figures.*")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a DataFrame that may be skewed.

    Adaptive query execution splits a skewed partition only when both join sides come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one narrow row per key, handling any key skew.

    The lookup table is counted and broadcast if it is small enough. Otherwise each hot key that would
    overload a partition is salted across all partitions, and its lookup row is replicated for each salt.
    """
    keys = list(keys)
    num_partitions = get_shuffle_partitions(rows)
    lookup_df = pin(lookup_df)
    if lookup_df.count() <= broadcast_rows(rows):
        return rows.join(F.broadcast(lookup_df), keys, how)

    key_counts = pin(rows.groupBy(*keys).count())
    (row_count,) = key_counts.agg(total("count")).first()
    # A hot key exceeds the average partition size, so there are fewer than ``num_partitions`` of them.
    is_hot = F.col("count") > max(get_max_group_rows(rows), row_count / num_partitions)
    hot_keys = broadcast_if_small(
        key_counts.filter(is_hot).select(*keys, F.lit(num_partitions).alias("_salts")),
        num_partitions,
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salts", "_salt")


def expand_grid(rows: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the keys in ``axis``, for results that are a full grid by definition.

    The axis is hashed into blocks of bounded size, and each row is joined to every block by block id. No task
    has to hold the whole axis, and the rows are spread across all partitions before they are expanded.
    """
    axis_row_count = axis.count()
    num_blocks = max(1, math.ceil(axis_row_count / GRID_BLOCK_ROWS))
    block_id = F.pmod(F.hash(*axis.columns), F.lit(num_blocks)).alias("_block")
    axis_blocks = axis.groupBy(block_id).agg(
        F.collect_list(F.struct(*axis.columns)).alias("_keys")
    )
    return (
        rows.withColumn(
            "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .repartition(get_shuffle_partitions(rows), *rows.columns, "_block")
        .join(broadcast_if_small(axis_blocks, axis_row_count), "_block")
        .select(*rows.columns, F.inline("_keys"))
    )
