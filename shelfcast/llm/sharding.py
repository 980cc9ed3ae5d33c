"""Range-partition records into shards of nearly equal size, using sampled splitters and only DataFrame functions.

Records are ordered by a sort key: the hash of their group, their id, and a tiebreaker for duplicate rows.
Quantiles of a size-weighted sample of the keys split that order into ranges, whose exact sizes are then
computed. Oversized ranges are resampled and split again, until every range fits in one task and one shard.
Only the samples and one row per range are collected to the driver.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import store

RECORD_OVERHEAD_BYTES = 8
RANGES_PER_SHARD = 32
MAX_RANGE_BYTES = 4 << 30
SAMPLES_PER_SPLITTER = 8
MIN_SUBRANGES = 32

_KEY_TYPE = "struct<group:bigint,id:bigint,copy:bigint>"
_MIN_LONG = -(1 << 63)

SortKey = tuple[int, int, int]


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the records between two splitters. ``before`` is the total size of all preceding ranges."""

    number: int
    size: int
    records: int
    one_group: bool
    before: int


@dataclass(frozen=True)
class _ShardLayout:
    """A division of ``total`` bytes into equally sized shards."""

    total: int
    shards: int
    group_slack: float

    @property
    def range_bytes(self) -> float:
        return min(self.total / (self.shards * RANGES_PER_SHARD), MAX_RANGE_BYTES)

    def shard_of(self, key_range: _KeyRange) -> int:
        """Return the shard that contains the midpoint of the range."""
        return (2 * key_range.before + key_range.size) * self.shards // (2 * self.total)

    def is_overfull(self, key_range: _KeyRange, is_whole_group: bool) -> bool:
        """Return whether a splittable range is too large for one task or crosses a shard boundary."""
        max_group_bytes = min(
            self.group_slack * self.total / self.shards, 2 * MAX_RANGE_BYTES
        )
        if key_range.records == 1 or (
            is_whole_group and key_range.size <= max_group_bytes
        ):
            return False
        shard_end = (key_range.before * self.shards // self.total + 1) * self.total
        return (
            key_range.size > 2 * self.range_bytes
            or (key_range.before + key_range.size) * self.shards > shard_end
        )


def record_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text, if any, plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    group_slack: float = 0.01,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the record's zero-based, gapless position within its shard.

    Records with the same ``group`` are adjacent, and stay in one shard unless their total size exceeds the
    fraction ``group_slack`` of a shard. Each shard boundary is within half a record, or half such a group, of
    its ideal position.

    Every row gets a slot, even if its ``doc_id`` or group is null, duplicated or skewed. Sizes that are null or
    below 1 count as 1. A record larger than a shard is not split, which can leave shards empty, as can a
    small or empty input. Columns named ``shard`` or ``slot`` are replaced, and all others pass through.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = store(
        df.select(
            F.struct("*").alias("record"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.shiftright(F.xxhash64(group), 1).alias("group"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_LONG)).alias("id"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    splitters: list[SortKey] = []
    for iteration in count():
        ranged_df = keyed_df.withColumn("range", _range_index(splitters))
        ranges = _compute_range_sizes(ranged_df)
        layout = _ShardLayout(
            sum(key_range.size for key_range in ranges), num_shards, group_slack
        )
        oversized = [
            key_range
            for key_range in ranges
            if layout.is_overfull(key_range, _is_whole_group(key_range, splitters))
        ]
        if not oversized:
            break
        splitters = sorted(
            {*splitters, *_sample_splitters(ranged_df, oversized, layout, iteration)}
        )

    assignments = {}
    for shard, shard_ranges in groupby(ranges, layout.shard_of):
        first_slot = 0
        for key_range in shard_ranges:
            assignments[key_range.number] = {"shard": shard, "first_slot": first_slot}
            first_slot += key_range.records
    assignment = _lookup_by_range(assignments, "struct<shard:int,first_slot:bigint>")
    rank = F.row_number().over(
        Window.partitionBy("range").orderBy("group", "id", "copy")
    )
    input_cols = [
        F.col("record")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return ranged_df.select(
        *input_cols,
        assignment["shard"].alias("shard"),
        (assignment["first_slot"] + rank - 1).alias("slot"),
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write documents as Parquet under ``output_dir/shard=N``, colocating identical texts and sorting files by slot."""
    sharded_df = assign_shards(docs, num_shards, record_size(), F.col("text"))
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single JSON literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _lookup_by_range(values: dict[int, object], value_type: str) -> Column:
    """Look up the value for the row's range, or null if there is none."""
    dense_values = [
        values.get(range_id) for range_id in range(max(values, default=0) + 1)
    ]
    return F.get(_array_literal(dense_values, value_type), F.col("range"))


def _range_index(splitters: Sequence[SortKey]) -> Column:
    """Count the splitters less than or equal to a record's key, using binary search."""
    splitter_array = _array_literal(
        [dict(zip(("group", "id", "copy"), key, strict=True)) for key in splitters],
        _KEY_TYPE,
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )
    key = F.struct("group", "id", "copy")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _compute_range_sizes(ranged_df: DataFrame) -> list[_KeyRange]:
    stats = sorted(
        ranged_df.groupBy("range")
        .agg(F.sum("size"), F.count("*"), F.min("group") == F.max("group"))
        .collect()
    )
    offsets = accumulate((size for _, size, _, _ in stats), initial=0)
    return [
        _KeyRange(*row, offset) for row, offset in zip(stats, offsets, strict=False)
    ]


def _is_whole_group(key_range: _KeyRange, splitters: Sequence[SortKey]) -> bool:
    """Return whether a range contains exactly one group and no splitter falls inside that group."""
    bounds = splitters[max(key_range.number - 1, 0) : key_range.number + 1]
    return key_range.one_group and all(copy == _MIN_LONG for _, _, copy in bounds)


def _sample_splitters(
    ranged_df: DataFrame,
    oversized: Sequence[_KeyRange],
    layout: _ShardLayout,
    seed: int,
) -> list[SortKey]:
    """Take a size-weighted sample of each oversized range and return splitters at the sample's quantiles."""
    num_subranges = {
        r.number: max(MIN_SUBRANGES, math.ceil(r.size / layout.range_bytes))
        for r in oversized
    }
    bytes_per_sample = {
        r.number: r.size / (num_subranges[r.number] * SAMPLES_PER_SPLITTER)
        for r in oversized
    }
    uniform = F.shiftrightunsigned(
        F.xxhash64("group", "id", "copy", F.lit(seed)), 11
    ) / float(1 << 53)
    sample_df = (
        ranged_df.withColumn("stride", _lookup_by_range(bytes_per_sample, "double"))
        .filter(uniform * F.col("stride") < F.col("size"))
        .select(
            "range", "group", "id", "copy", F.greatest("size", "stride").alias("weight")
        )
    )
    single_group_ranges = {r.number for r in oversized if r.one_group}
    splitters = []
    for range_id, sampled_rows in groupby(
        sorted(sample_df.collect()), lambda row: row.range
    ):
        for row in _weighted_quantiles(list(sampled_rows), num_subranges[range_id]):
            # Splitting on both sides isolates a large group or record, so every sample makes progress.
            if range_id in single_group_ranges:
                splitters += [
                    (row.group, row.id, row.copy),
                    (row.group, row.id, row.copy + 1),
                ]
            else:
                splitters += [
                    (row.group, _MIN_LONG, _MIN_LONG),
                    (row.group + 1, _MIN_LONG, _MIN_LONG),
                ]
    return splitters


def _weighted_quantiles(sample: Sequence[Row], num_buckets: int) -> list[Row]:
    cum_weights = list(accumulate(row.weight for row in sample))
    return [
        sample[bisect_left(cum_weights, cum_weights[-1] * i / num_buckets)]
        for i in range(1, num_buckets)
    ]
