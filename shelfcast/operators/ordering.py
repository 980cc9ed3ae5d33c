"""Row numbering, lookback windows and top-N selection that avoid sending a whole table or hot key to one task.

Results are deterministic provided that ``order`` has no ties.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.numbers import floor_divide
from shelfcast.operators.groups import Grouping, Order
from shelfcast.operators.sizes import (
    get_max_group_rows,
    has_hot_key,
    get_shuffle_partitions,
)
from shelfcast.sources.scratch import checkpoint_rows

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame,
    order: Order,
    output_col: str = "row_no",
    *,
    start: int = 1,
    count_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers by ``order`` and return the rows in that order.

    If ``count_name`` is set, also add the total row count as a column with that name.
    """
    partitioned_df = (
        df.repartitionByRange(partitions, *order)
        if partitions
        else df.repartitionByRange(*order)
    )
    return with_sequential_index(
        partitioned_df.sortWithinPartitions(*order), output_col, start, count_name
    )


def with_sequential_index(
    df: DataFrame, output_col: str, start: int = 1, count_name: str | None = None
) -> DataFrame:
    """Checkpoint the DataFrame and add a consecutive index in its existing row order.

    A row's index is its offset within its partition plus the sizes of all preceding partitions. Only the partition
    sizes are collected to the driver.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    checkpointed_df = checkpoint_rows(df.withColumns(position_cols))
    sizes = dict(checkpointed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    indexed_df = checkpointed_df.select(
        *df.columns, (partition_offset + F.col("_place")).alias(output_col)
    )
    return (
        indexed_df.withColumn(count_name, F.lit(sum(sizes.values())).cast("bigint"))
        if count_name
        else indexed_df
    )


def number_rows_with_duplicates(df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add row numbers from 1, ordered by all columns, to a DataFrame that may contain duplicate rows.

    Duplicates are collapsed to a count before the sort and expanded afterwards in chunks of bounded size.
    """
    chunk_size = get_max_group_rows(df)
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    cumulative_df = Grouping([]).with_running(
        distinct_df, df.columns, _before=F.col("_copies")
    )
    last_row_no = F.col("_before") + F.col("_copies")
    return (
        cumulative_df.withColumn(
            "_from",
            F.explode(F.sequence(F.col("_before") + 1, last_row_no, F.lit(chunk_size))),
        )
        .repartition(get_shuffle_partitions(df), "_from")
        .select(
            F.explode(
                F.sequence(
                    "_from", F.least(F.col("_from") + (chunk_size - 1), last_row_no)
                )
            ).alias(output_col),
            *df.columns,
        )
    )


def with_lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_rows: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``add_columns`` with a per-group window. It must read at most ``lookback_rows`` preceding rows.

    If there is a hot key, rows are split into blocks, each overlapping the end of the previous block.
    """
    if not has_hot_key(df, keys):
        return add_columns(df, Window.partitionBy(*keys).orderBy(*order))

    block_size = max(get_max_group_rows(df), lookback_rows)
    block_id = floor_divide(F.col("_at"), block_size)
    is_overlap = F.col("_at") % block_size >= block_size - lookback_rows
    blocks_df = with_global_row_number(df, [*keys, *order], "_at", start=0).withColumn(
        "_block", F.explode(F.sequence(block_id, block_id + is_overlap.cast("int")))
    )
    windowed_df = add_columns(
        blocks_df, Window.partitionBy(*keys, "_block").orderBy("_at")
    )
    return windowed_df.filter(F.col("_block") == block_id).drop("_at", "_block")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
