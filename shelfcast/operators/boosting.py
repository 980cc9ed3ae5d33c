"""Histogram-based gradient-boosted trees with squared-error loss, trained in one pass over the data per tree.

Each pass aggregates residuals by leaf and bin. The resulting histograms, whose size is independent of the row count,
determine the next level of a tree. The binned examples are immutable, so they are written once and cached. Only the
residuals are checkpointed again, with the same partitioning, and a lost cache is rebuilt from these two datasets.

Growing trees sequentially, as MLlib does, would take one pass per level. Here the trees are staggered: each pass
starts a new tree and adds a level to every unfinished one, and each tree is fitted against the current state of its
predecessors. Those are complete by the time its final splits and leaf values are chosen, so the training error never
increases. There is no sampling, and the model is independent of partitioning and of which other fits share its passes.

A fit may be at most one task's share of the work, either because it is small or because it is one of many, as in a
backtest. It then has no histograms to exchange, and runs all its passes in a single task, in parallel with other fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from copy import deepcopy
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from shelfcast.defaults import LABEL_COLUMN, FEATURE_COLUMNS
from shelfcast.operators.binning import (
    BLOCK_ROWS,
    Batches,
    BlockPrefix,
    BinnedTrainSet,
    as_bytes,
    cast_to_double,
    truncate_blocks,
    to_feature_matrix,
    from_bytes,
    coalesce_batches,
    lay_out,
)
from shelfcast.operators.features import feature_array
from shelfcast.operators.sizes import MOST_PARTITION_ROWS
from shelfcast.operators.trees import (
    Bins,
    HistogramAccumulator,
    Tree,
    update_accumulator,
    create_accumulator,
    build_histograms,
    iter_leaf_indices,
    predicted,
)
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.scratch import (
    CheckpointedIterationState,
    pin,
    temporary,
    with_session_conf,
)
from shelfcast.sources.shipping import settle_worker, ship_library
from shelfcast.sources.tables import FOREST_COLUMNS

# Below this many rows, task startup overhead far exceeds the time spent building histograms.
FEWEST_TASK_ROWS = 150_000
# A pass streams one block at a time, so its partitions can be this many times larger than those held fully in memory.
STREAMED_SHARES = 4
# Every pass has to reapply the trees finished since the last residual checkpoint.
TREES_PER_CHECKPOINT = 10
# Maximum fan-in when merging partition histograms (1-2 MB per fit), and maximum number of fits that share a pass.
MERGE_WIDTH = 32
MOST_FITS_TOGETHER = 8
# Adaptive query execution would cache the residuals in a separate job, on different executors from their blocks.
# Use one block per batch, so that Python processes one block while the next is being transferred.
PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
}

_FORESTS = f"fit BIGINT, {FOREST_COLUMNS}"
_RESIDUALS = (
    StructType().add("block", IntegerType()).add("residuals", ArrayType(BinaryType()))
)
_TOTALS = StructType().add("place", LongType()).add("totals", BinaryType())


class BoostedModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted tree ensemble. Scores rows in blocks, supports streaming, and predicts null if any feature is null."""

    thresholds = Param(Params._dummy(), "thresholds", "the ends of each input's bins")
    forest = Param(Params._dummy(), "forest", "each tree's cuts and leaf values")

    def __init__(
        self,
        inputs: Sequence = (),
        thresholds: Sequence = (),
        cuts: Sequence = (),
        leaves: Sequence = (),
    ):
        """Create a model from the ``FOREST_COLUMNS`` values of a model row."""
        super().__init__()
        forest = [list(tree) for tree in zip(cuts, leaves, strict=True)]
        self._set(inputCols=list(inputs), thresholds=list(thresholds), forest=forest)

    def bins(self) -> Bins:
        return Bins(self.getOrDefault(self.thresholds))

    def trees(self) -> list[Tree]:
        return [
            Tree.of(cuts, values) for cuts, values in self.getOrDefault(self.forest)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(dataset.sparkSession)
        bins, trees = self.bins(), self.trees()

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in coalesce_batches(
                pa.record_batch({"inputs": batch}) for batch in batches
            ):
                features = to_feature_matrix(block)
                yield pa.array(
                    predicted(trees, bins, bins.of(features)),
                    mask=np.isnan(features).any(axis=0),
                )

        return dataset.withColumn(
            "prediction", predict(feature_array(self.getInputCols()))
        )


class BoostedTrees(Estimator):
    """Fits exactly ``trees`` trees on all examples, with units sold as the label.

    The first tree has full weight and the rest are scaled by ``learning_rate``. If ``staggered`` is false, each tree
    starts only once the previous one is complete, which takes ``depth`` times as many passes.
    """

    def __init__(
        self,
        trees: int = 100,
        depth: int = 5,
        learning_rate: float = 0.1,
        leaf_rows: int = 20,
        staggered: bool = True,
        inputs: Sequence[str] = FEATURE_COLUMNS,
    ):
        super().__init__()
        if min(trees, depth, leaf_rows) < 1 or not 0 < learning_rate <= 1:
            raise ValueError(
                "trees, depth and leaf_rows must be positive, and the learning rate in (0, 1]"
            )
        self.trees = trees
        self.depth = depth
        self.learning_rate = learning_rate
        self.leaf_rows = leaf_rows
        self.staggered = staggered
        self.inputs = tuple(inputs)

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        with temporary(dataset.sparkSession):
            return fit_together([(self, lay_out(dataset, self.inputs))])[0]


def fit_together(
    wanted: Sequence[tuple[BoostedTrees, BinnedTrainSet]],
) -> list[BoostedModel]:
    """Fit each estimator on its training set and collect the models to the driver."""
    rows = (
        fit_ensembles(wanted).toArrow().sort_by("fit").drop_columns("fit").to_pylist()
        if wanted
        else []
    )
    return [BoostedModel(**row) for row in rows]


def fit_ensembles(wanted: Sequence[tuple[BoostedTrees, BinnedTrainSet]]) -> DataFrame:
    """Fit each estimator on its training set and return one row per model, with its index in ``wanted`` as ``fit``."""
    spark = wanted[0][1].blocks.sparkSession
    rows_per_task = _rows_per_task(
        spark, sum(train_set.rows for _, train_set in wanted)
    )
    fits_by_blocks = {}
    model_dfs = []
    for fit_id, (estimator, train_set) in enumerate(wanted):
        fit = _FitState(
            fit_id,
            estimator,
            train_set.rows,
            _FitSnapshot(train_set.prefix, train_set.bins),
        )
        fits_by_blocks.setdefault(train_set.blocks, []).append(fit)
    for blocks, fits in fits_by_blocks.items():
        fits.sort(
            key=lambda fit: fit.rows * fit.settings.trees * fit.settings.depth,
            reverse=True,
        )
        if small_fits := [fit for fit in fits if fit.rows <= rows_per_task]:
            model_dfs.append(_fit_task_parallel(blocks, small_fits))
        large_fits = [fit for fit in fits if fit.rows > rows_per_task]
        for start in range(0, len(large_fits), MOST_FITS_TOGETHER):
            model_dfs.append(
                _fit_data_parallel(
                    blocks, large_fits[start : start + MOST_FITS_TOGETHER]
                )
            )
    return reduce(DataFrame.union, model_dfs)


@dataclass
class _FitSnapshot:
    """The fit state a pass needs: trees ``finished`` since the last residual checkpoint and trees still ``growing``."""

    prefix: BlockPrefix
    bins: Bins
    finished: list[Tree] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=lambda: [Tree.seedling()])

    def current(self, binned: np.ndarray, stored_residuals: np.ndarray) -> np.ndarray:
        return stored_residuals - predicted(self.finished, self.bins, binned)

    def by_leaf(self, accumulator: HistogramAccumulator) -> np.ndarray:
        """Build histograms from ``accumulator``, with one row per leaf of the growing trees."""
        return np.concatenate(build_histograms(accumulator, self.growing))


@dataclass
class _FitState:
    """The training state of a single model."""

    number: int
    settings: BoostedTrees
    rows: int
    front: _FitSnapshot
    trees: list[Tree] = field(default_factory=list)

    def advance(self, totals: np.ndarray) -> None:
        """Add a level to each growing tree from the histograms of one pass, and start the next tree if it is due."""
        estimator = self.settings
        snapshot = self.front
        growing = self.front.growing
        end_offsets = np.cumsum([len(tree.values) for tree in growing])
        for tree_index, histogram in enumerate(
            np.split(totals.reshape(-1, len(snapshot.bins)), end_offsets[:-1])
        ):
            learning_rate = estimator.learning_rate if self.trees or tree_index else 1.0
            growing[tree_index] = growing[tree_index].deepened(
                snapshot.bins, histogram, estimator.leaf_rows, learning_rate
            )
        if growing[0].depth == estimator.depth:
            self.trees.append(growing.pop(0))
            snapshot.finished.append(self.trees[-1])
        if len(self.trees) + len(growing) < estimator.trees and (
            estimator.staggered or not growing
        ):
            growing.append(Tree.seedling())

    def as_row(self) -> tuple[Any, ...]:
        cuts = [tree.cuts.tolist() for tree in self.trees]
        leaves = [tree.values for tree in self.trees]
        return (
            self.number,
            self.settings.inputs,
            self.front.bins.thresholds,
            cuts,
            leaves,
        )


def _rows_per_task(spark: SparkSession, rows: int) -> int:
    """Return the number of ``rows`` per core, clamped to the minimum and maximum task size."""
    return min(
        max(math.ceil(rows / spark.sparkContext.defaultParallelism), FEWEST_TASK_ROWS),
        MOST_PARTITION_ROWS,
    )


def _num_pass_partitions(spark: SparkSession, rows: Sequence[int]) -> int:
    """Return the partition count for fits with the given row counts.

    Every pass waits for its last task, so the count is chosen to fill whole task waves.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(max(rows) / (cores * STREAMED_SHARES * MOST_PARTITION_ROWS))
    return min(math.ceil(sum(rows) / _rows_per_task(spark, sum(rows))), cores * waves)


def underutilizes_cores(spark: SparkSession, rows: int) -> bool:
    """Return whether a pass over ``rows`` rows is a single task wave, so cores idle on stragglers and between passes."""
    return _num_pass_partitions(spark, [rows]) <= spark.sparkContext.defaultParallelism


def _fit_task_parallel(blocks: DataFrame, fits: Sequence[_FitState]) -> DataFrame:
    """Shuffle each fit's examples to its own task and train it there, writing the models directly to a table."""
    broadcast_fits = blocks.sparkSession.sparkContext.broadcast(fits)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FORESTS))

    def emit_examples_per_fit(batches: Batches) -> Batches:
        for block in _iter_rows(batches):
            for fit_index, fit in enumerate(broadcast_fits.value):
                prefix = fit.front.prefix
                yield _serialize_row(
                    place=fit_index,
                    examples=prefix.binned(block).T,
                    labels=prefix.labels(block),
                )

    def fit_partition(batches: Batches) -> Batches:
        partition_data = pa.Table.from_batches(batches).to_pydict()
        fit = deepcopy(broadcast_fits.value[partition_data["place"][0]])
        snapshot = fit.front
        num_chunks = math.ceil(fit.rows / BLOCK_ROWS)
        examples = np.frombuffer(
            b"".join(partition_data["examples"]), np.uint16
        ).reshape(fit.rows, -1)
        binned = [chunk.T.copy() for chunk in np.array_split(examples, num_chunks)]
        residuals = np.array_split(
            np.frombuffer(b"".join(partition_data["labels"])), num_chunks
        )
        while snapshot.growing:
            residuals = list(map(snapshot.current, binned, residuals))
            snapshot.finished.clear()
            accumulator = create_accumulator(snapshot.growing, snapshot.bins, fit.rows)
            for chunk in zip(binned, residuals, strict=True):
                update_accumulator(accumulator, snapshot.growing, snapshot.bins, *chunk)
            fit.advance(snapshot.by_leaf(accumulator))
        yield pa.record_batch([[value] for value in fit.as_row()], arrow_schema)

    examples_df = blocks.mapInArrow(
        emit_examples_per_fit, "place BIGINT, examples BINARY, labels BINARY"
    )
    return pin(
        examples_df.repartitionById(len(fits), F.col("place").cast("int")).mapInArrow(
            fit_partition, _FORESTS
        )
    )


def _fit_data_parallel(blocks: DataFrame, fits: Sequence[_FitState]) -> DataFrame:
    """Train all fits in shared distributed passes, so together they need no more passes than the longest fit."""
    spark = blocks.sparkSession
    snapshots = [fit.front for fit in fits]
    total_rows = sum(fit.rows for fit in fits)
    truncated_blocks = truncate_blocks(
        blocks, max(snapshot.prefix.period for snapshot in snapshots)
    )
    num_partitions = _num_pass_partitions(spark, [fit.rows for fit in fits])
    with temporary(spark), closing(
        _TrainingCache(truncated_blocks, total_rows // len(fits), num_partitions)
    ) as cache:
        while any(snapshot.growing for snapshot in snapshots):
            if any(
                snapshot.growing and len(snapshot.finished) >= TREES_PER_CHECKPOINT
                for snapshot in snapshots
            ):
                cache.store_residuals(snapshots)
            for fit_index, totals in cache.count(snapshots).items():
                fits[fit_index].advance(totals)
    return pin(create_local_df(spark, [fit.as_row() for fit in fits], _FORESTS))


class _TrainingCache:
    """Caches blocks and their residuals separately, co-partitioned and sorted so that they join without a shuffle."""

    def __init__(self, blocks: DataFrame, rows: int, partitions: int):
        self._partitions = partitions
        self._partition_rows = rows // partitions
        self._stored = CheckpointedIterationState(blocks)
        self.caches = [self._cached(with_session_conf(blocks, PASS_SETTINGS))]
        self.joined = self.caches[0]

    def count(self, snapshots: Sequence[_FitSnapshot]) -> dict[int, np.ndarray]:
        """Run one pass and return each active fit's histograms by fit index, tree-aggregating adjacent partitions."""
        active_fits = {
            fit_index: snapshot
            for fit_index, snapshot in enumerate(snapshots)
            if snapshot.growing
        }
        partition_rows = self._partition_rows

        def aggregate_partition(batches: Batches) -> Batches:
            settle_worker()
            accumulators = {
                fit_index: create_accumulator(
                    snapshot.growing, snapshot.bins, partition_rows
                )
                for fit_index, snapshot in active_fits.items()
            }
            for block in _iter_rows(batches):
                for fit_index, snapshot in active_fits.items():
                    update_accumulator(
                        accumulators[fit_index],
                        snapshot.growing,
                        snapshot.bins,
                        *_get_bins_and_residuals(block, fit_index, snapshot),
                    )
            return _serialize_totals(
                {
                    fit_index: snapshot.by_leaf(accumulators[fit_index])
                    for fit_index, snapshot in active_fits.items()
                }
            )

        partials_df = self.joined.mapInArrow(aggregate_partition, _TOTALS)
        num_partitions = self._partitions
        while num_partitions > MERGE_WIDTH:
            num_partitions = math.ceil(num_partitions / MERGE_WIDTH)
            keyed_df = partials_df.withColumn(
                "target", (F.spark_partition_id() / MERGE_WIDTH).cast("int")
            )
            repartitioned_df = keyed_df.repartitionById(num_partitions, "target")
            partials_df = repartitioned_df.mapInArrow(
                lambda batches: _serialize_totals(_sum_totals(batches)), _TOTALS
            )
        return _sum_totals(partials_df.toArrow().to_batches())

    def store_residuals(self, snapshots: Sequence[_FitSnapshot]) -> None:
        """Checkpoint the residuals of the finished trees, so that later passes need not reapply those trees."""

        def update_residuals(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                encoded_residuals = [
                    (
                        as_bytes(_get_bins_and_residuals(block, fit_index, snapshot)[1])
                        if snapshot.growing
                        else b""
                    )
                    for fit_index, snapshot in enumerate(snapshots)
                ]
                yield _serialize_row(block=block["block"], residuals=encoded_residuals)

        self._stored.replace(self.joined.mapInArrow(update_residuals, _RESIDUALS))
        for snapshot in snapshots:
            snapshot.finished.clear()
        blocks, *stale_caches = self.caches
        for residuals_df in stale_caches:
            residuals_df.unpersist()
        self.caches = [blocks, self._cached(self._stored.rows)]
        self.joined = blocks.drop("labels").join(self.caches[1].hint("merge"), "block")

    def close(self) -> None:
        for cache in self.caches:
            cache.unpersist()

    def _cached(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionById(self._partitions, "block")
            .sortWithinPartitions("block")
            .persist()
        )


def _get_bins_and_residuals(
    block: pa.StructScalar, place: int, snapshot: _FitSnapshot
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's bin indices and current residuals for the fit at index ``place``.

    Until the first checkpoint, residuals are computed from the labels.
    """
    binned = snapshot.prefix.binned(block)
    has_residuals = block.type.get_field_index("residuals") >= 0
    stored_residuals = (
        from_bytes(block["residuals"][place], binned.shape[1])
        if has_residuals
        else snapshot.prefix.labels(block)
    )
    return binned, snapshot.current(binned, stored_residuals)


def compute_learning_curve(
    model: BoostedModel, train_df: DataFrame, validation_df: DataFrame
) -> list[tuple[float, float]]:
    """Return the training RMSE and validation MAE after each tree, using one pass over each dataset."""
    train_mse = _mean_errors_by_tree(model, train_df, power=2)
    validation_mae = _mean_errors_by_tree(model, validation_df, power=1)
    return list(zip(map(math.sqrt, train_mse), validation_mae, strict=True))


def _mean_errors_by_tree(
    model: BoostedModel, examples: DataFrame, power: int
) -> list[float]:
    ship_library(examples.sparkSession)
    bins, trees = model.bins(), model.trees()

    def sum_errors(batches: Batches) -> Batches:
        for batch in batches:
            *features, residuals = (column.to_numpy() for column in batch.columns)
            binned, errors = bins.of(features), []
            for tree, leaf_indices in zip(
                trees, iter_leaf_indices(trees, bins, binned), strict=True
            ):
                residuals = residuals - tree.values.take(leaf_indices)
                errors.append((np.abs(residuals) ** power).sum())
            yield pa.record_batch(
                {
                    "tree": range(len(trees)),
                    "error": errors,
                    "rows": [len(batch)] * len(trees),
                }
            )

    numeric_df = examples.select(
        cast_to_double([*model.getInputCols(), LABEL_COLUMN])
    ).dropna()
    partials_df = numeric_df.mapInArrow(
        sum_errors, "tree BIGINT, error DOUBLE, rows BIGINT"
    )
    return [
        mean
        for _, mean in sorted(
            partials_df.groupBy("tree").agg(F.sum("error") / F.sum("rows")).collect()
        )
    ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _serialize_row(**values: Any) -> pa.RecordBatch:
    """Build a single-row record batch, serialising NumPy arrays to bytes."""
    row = {
        name: value.tobytes() if isinstance(value, np.ndarray) else value
        for name, value in values.items()
    }
    return pa.RecordBatch.from_pylist([row])


def _serialize_totals(totals: Mapping[int, np.ndarray]) -> Batches:
    return (
        _serialize_row(place=fit_index, totals=histograms)
        for fit_index, histograms in totals.items()
    )


def _sum_totals(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for row in _iter_rows(batches):
        fit_index = row["place"].as_py()
        totals[fit_index] = totals.get(fit_index, 0) + np.frombuffer(
            row["totals"].as_buffer(), np.complex128
        )
    return totals
