"""Test that shards are complete, balanced and deterministic."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shelfcast.llm.sharding import assign_shards, write_shards
from tests.compare import to_sorted_tuples
from tests.llm.made_up import sort_rows


def assert_contiguous_slots(assignments):
    row_counts = Counter(row.shard for row in assignments)
    assert sorted((row.shard, row.slot) for row in assignments) == sorted(
        (s, n) for s in row_counts for n in range(row_counts[s])
    )


def test_splits_hot_groups_and_duplicate_rows_but_not_small_groups(spark):
    """A third of the rows are identical, a third share one group key, and the rest are in groups of two."""
    id_col = F.col("id")
    records_df = spark.range(9_000).select(
        F.when(id_col >= 3_000, id_col).alias("doc_id"),
        F.when(id_col >= 6_000, F.floor(id_col / 2))
        .when(id_col >= 3_000, -1)
        .alias("text_hash"),
        F.when(id_col >= 3_000, 1 + id_col % 19).otherwise(10).alias("size"),
    )
    assignments, repartitioned_assignments = (
        assign_shards(df, 7, F.col("size"), F.col("text_hash")).collect()
        for df in (records_df, records_df.repartition(5))
    )
    assert sort_rows(assignments) == sort_rows(repartitioned_assignments)
    assert_contiguous_slots(assignments)
    shard_sizes = Counter()
    shards_by_group = defaultdict(set)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        shards_by_group[row.text_hash].add(row.shard)
    assert len(shard_sizes) == 7 and all(
        abs(size - shard_sizes.total() / 7) <= 38 for size in shard_sizes.values()
    )
    assert {group for group, shards in shards_by_group.items() if len(shards) > 1} == {
        None,
        -1,
    }


def test_shards_and_slots_match_sort_and_prefix_sum(spark):
    """Each record is assigned to the shard that contains its midpoint."""
    id_col = F.col("id")
    records_df = spark.range(5_000).select(
        id_col.alias("doc_id"), (1 + id_col * id_col % 997).alias("size")
    )
    records_df = records_df.withColumn("order", F.xxhash64("doc_id"))
    sorted_rows = to_sorted_tuples(records_df, "order", "doc_id", "size")
    total_size = sum(size for *_, size in sorted_rows)
    offset = 0
    next_slot = Counter()
    expected = []
    for _, doc_id, size in sorted_rows:
        shard = (2 * offset + size) * 24 // (2 * total_size)
        expected.append((doc_id, shard, next_slot[shard]))
        offset, next_slot[shard] = offset + size, next_slot[shard] + 1
    sharded_df = assign_shards(records_df, 24, F.col("size"), F.col("doc_id"))
    assert to_sorted_tuples(sharded_df, "doc_id", "shard", "slot") == sorted(expected)


def test_write_shards_preserves_all_rows_and_columns(spark, docs, rows, output):
    write_shards(docs, output, 3)
    written_df = spark.read.parquet(output)
    assert to_sorted_tuples(written_df, "doc_id", "text", "size", "`a.b`") == sort_rows(
        (*row, "extra", "extra") for row in rows
    )
    assert_contiguous_slots(written_df.select("shard", "slot").collect())
