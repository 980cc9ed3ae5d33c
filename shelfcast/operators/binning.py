"""Training data for boosting: examples are binned, packed into blocks and materialised once for reuse across fits.

Each period has an expanding-window training set of all examples up to and including that period. Each training set
has its own bins, to avoid leakage from later examples. They all share one stored copy, binned on the union of their
thresholds and sorted by period within each block. A training set is therefore a prefix of every block, read through
a lookup table that maps the shared bins to its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS
from shelfcast.operators.features import feature_array
from shelfcast.operators.ordering import with_sequential_index
from shelfcast.operators.trees import VALUE_STEP, Bins
from shelfcast.sources.shipping import ship_library

MAX_BINS_PER_FEATURE = 255
# Quantiles are approximated from a log-scale histogram with this many buckets per factor of e.
QUANTIZATION_STEPS = 1024
BLOCK_ROWS = 100_000

Batches = Iterator[pa.RecordBatch]


def as_bytes(values: np.ndarray) -> bytes:
    """Serialise labels or residuals as int32 multiples of ``VALUE_STEP``, or as float64 if that would be lossy."""
    scaled = values * (1 / VALUE_STEP)
    with np.errstate(invalid="ignore"):
        quantized = scaled.astype(np.int32)
    return (quantized if np.array_equal(quantized, scaled) else values).tobytes()


def from_bytes(encoded: pa.BinaryScalar, count: int) -> np.ndarray:
    """Deserialise ``count`` values written by ``as_bytes``."""
    buffer = encoded.as_buffer()
    return (
        np.frombuffer(buffer, np.int32) * VALUE_STEP
        if len(buffer) == 4 * count
        else np.frombuffer(buffer)
    )


class BlockPrefix(NamedTuple):
    """Reads a training set from a stored block, up to and including ``period``.

    Blocks index each feature's bins from 0, so an index usually fits in one byte. ``firsts`` holds the per-feature
    offsets that restore the global indices, and ``own_bins`` maps each stored bin to the training set's own bin.
    """

    period: int
    firsts: np.ndarray
    own_bins: np.ndarray | None

    def binned(self, block: pa.StructScalar) -> np.ndarray:
        """Return the examples' bin indices, one row per feature. Only features with finer stored bins need a lookup."""
        stored_bins = _decode_bins(block, self.period)
        if self.own_bins is None:
            return stored_bins + self.firsts
        binned = np.empty(stored_bins.shape, self.own_bins.dtype)
        for row, stored_row, bin_map in zip(
            binned,
            stored_bins,
            np.split(self.own_bins, self.firsts[1:, 0]),
            strict=True,
        ):
            if bin_map[-1] - bin_map[0] == len(bin_map) - 1:
                np.add(stored_row, bin_map[0], out=row)
            else:
                bin_map.take(stored_row.astype(np.intp), out=row, mode="clip")
        return binned

    def labels(self, block: pa.StructScalar) -> np.ndarray:
        return _decode_labels(block, self.period)


@dataclass(frozen=True)
class BinnedTrainSet:
    """A training set stored as a ``prefix`` of the shared ``blocks``, with its own ``bins`` and row count."""

    blocks: DataFrame
    prefix: BlockPrefix
    bins: Bins
    rows: int


def cast_to_double(column_names: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in column_names]


def to_feature_matrix(table: pa.Table) -> np.ndarray:
    """Convert a ``feature_array`` column to a matrix with one row per feature, with nulls as NaN.

    Spark recomputes the size of every column for each row it sends to Python, so one array column is faster than
    many scalar columns.
    """
    return pc.list_flatten(table.column(0)).to_numpy().reshape(len(table), -1).T


def lay_out(
    examples: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
) -> BinnedTrainSet:
    """Bin and materialise examples as a single training set, dropping rows with a null feature or label."""
    if not (
        train_sets := build_expanding_train_sets(
            examples.withColumn("period", F.lit(0)), "period", inputs
        )
    ):
        raise ValueError("there are no complete examples to fit")
    return train_sets[0]


def build_expanding_train_sets(
    examples: DataFrame, period_col: str, inputs: Sequence[str] = FEATURE_COLUMNS
) -> dict[Any, BinnedTrainSet]:
    """Build an expanding-window training set for each calendar period that has examples, in chronological order."""
    ship_library(examples.sparkSession)
    numeric_df = examples.select(
        *cast_to_double([*inputs, LABEL_COLUMN]), F.col(period_col).alias("period")
    ).dropna()
    cumulative_bins = list(_compute_cumulative_bins(numeric_df, inputs))
    if not cumulative_bins:
        return {}
    periods, period_bins, _ = zip(*cumulative_bins, strict=True)
    shared_bins = Bins(
        reduce(np.union1d, thresholds)
        for thresholds in zip(*(bins.thresholds for bins in period_bins), strict=True)
    )
    bin_offsets = shared_bins.of(np.full((len(inputs), 1), -np.inf))
    bin_dtype = np.min_scalar_type(max(map(len, shared_bins.thresholds)))

    def pack_blocks(batches: Batches) -> Batches:
        for table in coalesce_batches(batches):
            matrix = to_feature_matrix(table)
            *features, labels, period_indices = matrix[
                :, matrix[-1].argsort(kind="stable")
            ]
            binned = (shared_bins.of(features) - bin_offsets).astype(bin_dtype)
            end_offsets = np.bincount(
                period_indices.astype(np.intp), minlength=len(periods)
            ).cumsum()
            block = {
                "binned": binned.tobytes(),
                "bin_type": bin_dtype.str,
                "labels": labels.tobytes(),
                "ends": end_offsets,
            }
            yield pa.RecordBatch.from_pylist([block])

    indexed_df = numeric_df.withColumn(
        "period", F.array_position(F.lit(list(periods)), F.col("period")) - 1
    )
    arrays_df = indexed_df.select(feature_array(indexed_df.columns).alias("example"))
    packed_df = arrays_df.mapInArrow(
        pack_blocks, "binned BINARY, bin_type STRING, labels BINARY, ends ARRAY<BIGINT>"
    )
    blocks = with_sequential_index(packed_df, "block").withColumn(
        "block", F.col("block").cast("int")
    )
    bin_maps = (
        bins.holding(shared_bins) if len(bins) < len(shared_bins) else None
        for bins in period_bins
    )
    prefixes = (
        BlockPrefix(period_index, bin_offsets, bin_map)
        for period_index, bin_map in enumerate(bin_maps)
    )
    return {
        period: BinnedTrainSet(blocks, prefix, *rest)
        for (period, *rest), prefix in zip(cumulative_bins, prefixes, strict=True)
    }


def truncate_blocks(blocks: DataFrame, max_period: int) -> DataFrame:
    """Drop examples after ``max_period`` from the blocks, so that fits do not have to skip them on every pass."""

    def truncate(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_struct_array():
                if len(labels := _decode_labels(block, max_period)):
                    truncated = block.as_py() | {
                        "binned": _decode_bins(block, max_period).tobytes(),
                        "labels": as_bytes(labels),
                    }
                    del truncated["ends"][max_period + 1 :]
                    yield pa.RecordBatch.from_pylist([truncated], batch.schema)

    return blocks.mapInArrow(truncate, blocks.schema)


def _decode_bins(block: pa.StructScalar, max_period: int) -> np.ndarray:
    end_offsets = block["ends"].as_py()
    stored_bins = np.frombuffer(block["binned"].as_buffer(), block["bin_type"].as_py())
    return stored_bins.reshape(-1, end_offsets[-1])[:, : end_offsets[max_period]]


def _decode_labels(block: pa.StructScalar, max_period: int) -> np.ndarray:
    end_offsets = block["ends"].as_py()
    return from_bytes(block["labels"], end_offsets[-1])[: end_offsets[max_period]]


def _compute_cumulative_bins(
    numeric_df: DataFrame, inputs: Sequence[str]
) -> Iterator[tuple[Any, Bins, int]]:
    """Yield each period with its cumulative bins and row count. Only histograms are collected to the driver."""
    value = F.col("value")
    bucket = F.signum(value) * F.ceil(F.log1p(F.abs(value)) * QUANTIZATION_STEPS)
    bucket_counts = (
        numeric_df.select(
            "period", F.posexplode(F.array(*inputs)).alias("input", "value")
        )
        .groupBy("period", "input", bucket.alias("step"))
        .agg(F.max(value).alias("end"), F.count("*").alias("rows"))
        .toArrow()
        .to_pandas()
    )
    cumulative_counts = None
    for period, period_counts in bucket_counts.groupby("period"):
        cumulative_counts = (
            pd.concat([cumulative_counts, period_counts])
            .groupby(["input", "step"])
            .agg({"end": "max", "rows": "sum"})
            .reset_index()
        )
        bins = Bins(
            _quantile_thresholds(histogram)
            for _, histogram in cumulative_counts.groupby("input")
        )
        yield period, bins, int(cumulative_counts.rows.sum()) // len(inputs)


def _quantile_thresholds(histogram: pd.DataFrame) -> np.ndarray:
    """Return the thresholds of approximately equal-frequency bins."""
    if len(histogram) > MAX_BINS_PER_FEATURE:
        ranks = np.linspace(0, histogram.rows.sum(), MAX_BINS_PER_FEATURE + 1)[1:]
        histogram = histogram.iloc[
            np.unique(np.searchsorted(histogram.rows.cumsum(), ranks))
        ]
    return histogram.end.to_numpy()[:-1]


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into blocks to amortise the fixed cost of tree traversal, which dominates for one batch."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
