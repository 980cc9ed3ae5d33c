"""Size thresholds for choosing between a standard query plan and a skew-aware one that splits hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum rows per key that a single window or join task may process.
GROUP_ROWS_SETTING = "spark.shelfcast.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Maximum rows to broadcast, assuming narrow rows of a few numeric columns.
BROADCAST_ROWS_SETTING = "spark.shelfcast.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

FEWEST_PARTITION_ROWS = 10_000
MOST_PARTITION_ROWS = 2_000_000
# Maximum sales rows that one task can sort and group in memory.
MOST_SORTED_ROWS = 750_000
KEY_BUCKETS = 4096


def get_max_group_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def broadcast_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(row_count: int) -> int:
    """Return a partition count for data scanned by many short jobs, based only on size so results are reproducible.

    Partition count and partition size grow together until the size reaches ``MOST_PARTITION_ROWS``.
    """
    return max(
        2,
        math.isqrt(row_count // FEWEST_PARTITION_ROWS),
        math.ceil(row_count / MOST_PARTITION_ROWS),
    )


def num_sort_partitions(rows: DataFrame, row_count: int) -> int:
    """Return a partition count that keeps the cores busy and lets each partition sort in memory, for any ``row_count``."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // FEWEST_PARTITION_ROWS,
    )
    return max(1, parallelism, math.ceil(row_count / MOST_SORTED_ROWS))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` into bounded partitions, so later windows and aggregations by key need no shuffle."""
    return rows.repartition(num_sort_partitions(rows, rows.count()), *keys)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Reads only the key columns."""
    (max_key_rows,) = rows.groupBy(*keys).count().agg(F.max("count")).first()
    return (max_key_rows or 0) > get_max_group_rows(rows)


def count_and_detect_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and whether any key may have too many rows for one task.

    Intended for nearly unique keys. Rows are counted per hash bucket, so a hot key shows up as an oversized bucket.
    """
    bucket_counts = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))).count()
    row_count, max_bucket_rows = (
        value or 0
        for value in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    return row_count, max_bucket_rows - row_count // KEY_BUCKETS > get_max_group_rows(
        rows
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the known ``row_count`` is within the broadcast limit. Otherwise the join shuffles."""
    return F.broadcast(rows) if row_count <= broadcast_rows(rows) else rows
