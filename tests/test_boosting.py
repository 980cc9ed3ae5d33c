"""Tests for boosted trees: correctness against an exhaustive search, training cost and resource cleanup."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import binning, boosting
from shelfcast.operators.binning import lay_out, build_expanding_train_sets
from shelfcast.operators.boosting import BoostedTrees, fit_together
from shelfcast.operators.trees import (
    Bins,
    Tree,
    update_accumulator,
    create_accumulator,
    build_histograms,
)
from shelfcast.sources import scratch
from shelfcast.sources.inputs import create_local_df
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.published import OutputStore
from tests.compare import to_sorted_tuples

FEATURE_COLUMNS = ["dayofweek", "promo", "lag_7"]
SCHEMA = "id BIGINT, dayofweek INT, promo INT, lag_7 BIGINT, units_sold BIGINT"
MIN_LEAF_ROWS = 20


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    weekday, promo, lag = (
        rng.integers(low, high, 600) for low, high in [(0, 7), (0, 2), (-5, 40)]
    )
    units = lag * (10 + 6 * promo) + 80 * (weekday > 4) + rng.integers(0, 100, 600)
    return np.column_stack([np.arange(600), weekday, promo, lag, units])


@pytest.fixture
def examples(spark, table):
    return create_local_df(spark, map(tuple, table.tolist()), SCHEMA)


@pytest.fixture
def over_many_tasks(monkeypatch):
    """Force multiple partitions, multi-level aggregation and frequent residual checkpoints, even on small data."""
    for setting, value in {
        "MOST_PARTITION_ROWS": 140,
        "MERGE_WIDTH": 3,
        "TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, setting, value)


def collect_predictions(model, df):
    return [
        prediction
        for _, prediction in sorted(
            to_sorted_tuples(model.transform(df), "id", "prediction")
        )
    ]


def find_best_split(features, residuals, leaf):
    """Return the split of ``leaf`` with the lowest squared error, trying every value of every feature."""
    splits = [
        [leaf[column <= value], leaf[column > value]]
        for column in features[leaf].T
        for value in np.unique(column)
    ]
    valid_splits = [split for split in splits if min(map(len, split)) >= MIN_LEAF_ROWS]
    return min(
        [[leaf], *valid_splits],
        key=lambda parts: sum(len(part) * residuals[part].var() for part in parts),
    )


def reference_boosting(features, labels, num_trees, depth, head_start):
    """Return the fitted values when each tree starts ``head_start`` passes after the previous one."""
    leaves = [[np.arange(len(labels))]] * num_trees
    fitted = np.zeros((num_trees, len(labels)))
    for step in range(head_start * (num_trees - 1) + depth):
        for tree in reversed(range(num_trees)):
            if 0 <= step - head_start * tree < depth:
                residuals = labels - fitted[:tree].sum(axis=0)
                leaves[tree] = [
                    part
                    for leaf in leaves[tree]
                    for part in find_best_split(features, residuals, leaf)
                ]
                for leaf in leaves[tree]:
                    fitted[tree, leaf] = residuals[leaf].mean() * (0.1 if tree else 1)
    return fitted.sum(axis=0)


@pytest.mark.parametrize(("staggered", "head_start"), [(True, 1), (False, 3)])
@pytest.mark.parametrize("spread", [False, True])
def test_fit_matches_exhaustive_search(
    examples, table, request, spread, staggered, head_start
):
    if spread:
        request.getfixturevalue("over_many_tasks")
    model = BoostedTrees(
        trees=5, depth=3, staggered=staggered, inputs=FEATURE_COLUMNS
    ).fit(examples)
    expected = reference_boosting(table[:, 1:-1], table[:, -1], 5, 3, head_start)
    assert collect_predictions(model, examples) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 8, 9])
def test_leaf_assignment_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = Bins([range(1), range(6), range(254)])
    binned = bins.of([rng.integers(0, high, 300) for high in (2, 7, 255)])
    tree = Tree(
        rng.integers(0, len(bins), 2**depth - 1).astype(np.uint16), np.zeros(2**depth)
    )

    def traverse(example):
        node = 0
        while node < len(tree.cuts):
            split_bin = tree.cuts[node]
            node = 2 * node + (
                2 if example[bins.input_of[split_bin]] > split_bin else 1
            )
        return node - len(tree.cuts)

    assert tree.leaves(bins, binned).tolist() == [
        traverse(example) for example in binned.T
    ]


def test_histogram_subtraction_matches_direct_aggregation():
    rng = np.random.default_rng(0)
    bins = Bins([range(1), range(6), range(40)])
    binned = bins.of([rng.integers(0, high, 500) for high in (2, 7, 41)])
    residuals = rng.integers(-9, 9, 500)
    trees = [
        Tree.of(rng.integers(0, len(bins), n - 1), rng.integers(-99, 99, n) / 16)
        for n in (16, 8, 4, 2)
    ]
    trees = [*(tree._replace(fullest=1) for tree in trees), Tree.seedling()]
    accumulator = create_accumulator(trees, bins)
    update_accumulator(accumulator, trees, bins, binned, residuals)
    for tree, histogram in zip(
        trees, build_histograms(accumulator, trees), strict=True
    ):
        expected = np.zeros_like(histogram)
        leaves = tree.leaves(bins, binned)
        for leaf, example, residual in zip(leaves, binned.T, residuals, strict=True):
            expected[leaf, example] += residual + 1j
        assert (histogram == expected).all()
        residuals = residuals - tree.values[leaves]


@pytest.mark.parametrize("spread", [False, True])
def test_expanding_windows_over_shared_blocks_match_separate_fits(
    examples, request, spread
):
    """The last feature has more distinct values than bins, so each window has different bin thresholds."""
    estimators = [
        BoostedTrees(1, 2, inputs=[*FEATURE_COLUMNS, "id"]),
        BoostedTrees(3, 3, inputs=[*FEATURE_COLUMNS, "id"]),
    ]
    weekly_df = examples.withColumn("week", F.floor(F.col("id") / 200))
    expected = [
        estimator.fit(weekly_df.filter(F.col("week") <= week))
        for week in range(3)
        for estimator in estimators
    ]
    if spread:
        request.getfixturevalue("over_many_tasks")
    train_sets = build_expanding_train_sets(weekly_df, "week", [*FEATURE_COLUMNS, "id"])
    actual = fit_together(
        [
            (estimator, train)
            for train in train_sets.values()
            for estimator in estimators
        ]
    )
    assert len({id(train.blocks) for train in train_sets.values()}) == 1
    assert [[*model.extractParamMap().values()] for model in actual] == [
        [*m.extractParamMap().values()] for m in expected
    ]


def test_fit_takes_one_pass_per_tree_checkpoints_bins_once_and_cleans_up(
    spark, examples, over_many_tasks, monkeypatch
):
    scratch_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    before = set(scratch_dir.glob("**/rdd-*"))
    count = boosting._TrainingCache.count
    checkpoint = type(examples).checkpoint
    checkpoint_counts = []
    written_columns = []
    caches = []

    def spy_count(training_cache, frontiers):
        checkpoint_counts.append(len(set(scratch_dir.glob("**/rdd-*")) - before))
        caches.extend(training_cache.caches)
        return count(training_cache, frontiers)

    monkeypatch.setattr(boosting._TrainingCache, "count", spy_count)
    monkeypatch.setattr(
        type(examples),
        "checkpoint",
        lambda df: written_columns.append(df.columns) or checkpoint(df),
    )
    BoostedTrees(trees=8, depth=4, inputs=FEATURE_COLUMNS).fit(examples)
    assert (len(checkpoint_counts), max(checkpoint_counts)) == (8 + 3, 2)
    assert (
        "binned" in written_columns[0]
        and written_columns[1:] == [["block", "residuals"]] * 3
    )
    assert set(scratch_dir.glob("**/rdd-*")) <= before and not any(
        cache.storageLevel.useMemory for cache in caches
    )


def test_bins_and_residuals_join_without_shuffle_and_survive_cache_eviction(
    examples, request, monkeypatch
):
    estimator = BoostedTrees(trees=5, depth=2, inputs=FEATURE_COLUMNS)
    count = boosting._TrainingCache.count
    shuffles = []
    expected = collect_predictions(estimator.fit(examples), examples)

    def count_and_evict_caches(training_cache, frontiers):
        totals = count(training_cache, frontiers)
        joined_df = training_cache.joined.select("*")
        joined_df.collect()
        shuffles.append(
            "ENSURE_REQUIREMENTS"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        for (
            cached_rdd
        ) in examples.sparkSession.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return totals

    request.getfixturevalue("over_many_tasks")
    monkeypatch.setattr(boosting._TrainingCache, "count", count_and_evict_caches)
    assert collect_predictions(estimator.fit(examples), examples) == expected
    assert shuffles == [False] * 6


def test_high_cardinality_feature_gets_equal_frequency_bins(spark):
    df = spark.range(25_500).select(
        (F.col("id") ** 2 / 7).alias("rolling_7"), F.lit(1).alias("units_sold")
    )
    bins = lay_out(df, ["rolling_7"]).bins
    counts = np.bincount(bins.of([np.arange(25_500) ** 2 / 7])[0])
    assert len(counts) == 255 and 85 <= counts.min() <= counts.max() <= 115


def test_fit_skips_rows_with_nulls_and_null_features_predict_null(spark):
    df = create_local_df(
        spark,
        [(0, 1, 0, 5, 4), (1, 1, 0, 5, 8), (2, 1, None, 5, 900), (3, 1, 0, 5, None)],
        SCHEMA,
    )
    assert collect_predictions(
        BoostedTrees(trees=2, depth=2, inputs=FEATURE_COLUMNS).fit(df), df
    ) == [6, 6, None, 6]
    with pytest.raises(ValueError, match="no complete examples"):
        BoostedTrees(inputs=FEATURE_COLUMNS).fit(df.filter("id > 1"))


def test_save_and_load_preserves_predictions(spark, examples, output):
    model = BoostedTrees(trees=2, depth=2, inputs=FEATURE_COLUMNS).fit(examples)
    with OutputStore(spark, output).publish() as publication:
        save_model(publication, "trees", model)
    assert collect_predictions(
        load_model(publication, "trees"), examples
    ) == collect_predictions(model, examples)


@pytest.mark.parametrize(
    "settings", [{"trees": 0}, {"depth": 0}, {"leaf_rows": 0}, {"learning_rate": 2.5}]
)
def test_invalid_hyperparameters_raise(settings):
    with pytest.raises(ValueError, match="must be positive"):
        BoostedTrees(**settings)


def test_pass_reads_one_byte_per_feature_and_four_per_residual(
    examples, over_many_tasks, monkeypatch
):
    count, sizes = boosting._TrainingCache.count, []

    def spy_count(training_cache, frontiers):
        blocks = [block.asDict() for block in training_cache.joined.collect()]
        buffers = (
            buf
            for block in blocks
            for buf in [
                block["binned"],
                block.get("labels", b""),
                *block.get("residuals", []),
            ]
        )
        sizes.append(sum(map(len, buffers)))
        return count(training_cache, frontiers)

    monkeypatch.setattr(boosting._TrainingCache, "count", spy_count)
    BoostedTrees(trees=3, depth=1, inputs=FEATURE_COLUMNS).fit(examples)
    assert sizes == [600 * (len(FEATURE_COLUMNS) + 4)] * 3


@pytest.mark.parametrize(
    "values",
    [[], [0, -3.5, 2.0**-16], [1, 0.1], [32_768], [-32_769, 1], [9e18], [np.inf]],
)
def test_residual_serialisation_is_lossless(values):
    serialised = pa.scalar(binning.as_bytes(np.array(values, np.float64)))
    assert binning.from_bytes(serialised, len(values)).tolist() == values


def test_pass_runs_one_job_with_sort_merge_join_and_preserves_session_config(
    spark, examples, over_many_tasks, monkeypatch
):
    count = boosting._TrainingCache.count
    sc = spark.sparkContext
    job_counts = []
    plans = []

    def spy_count(training_cache, frontiers):
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        sc.setLocalProperty("spark.jobGroup.id", f"pass {len(job_counts)}")
        totals = count(training_cache, frontiers)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"pass {len(job_counts)}"))
        )
        plans.append(
            training_cache.joined._jdf.queryExecution().executedPlan().toString()
        )
        return totals

    monkeypatch.setattr(boosting._TrainingCache, "count", spy_count)
    BoostedTrees(trees=3, depth=1, inputs=FEATURE_COLUMNS).fit(examples)
    assert (
        job_counts == [1] * 3
        and "SortMergeJoin" in plans[-1]
        and "HashJoin" not in plans[-1]
    )


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [([400_000], 3), ([84_000_000] * 2, 12), ([500_000_000], 72)],
)
def test_large_fits_use_bounded_partitions_in_multiples_of_parallelism(
    rows, partitions
):
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert boosting._num_pass_partitions(fake_spark, rows) == partitions


def test_small_batches_are_scored_as_one_block(spark, monkeypatch):
    monkeypatch.setattr(
        boosting,
        "predicted",
        lambda trees, bins, binned: np.ones(binned.shape[1]).cumsum(),
    )
    df = spark.range(25_000, numPartitions=1).withColumn(
        "lag_7", F.nullif("id", F.lit(12_000))
    )
    predictions = collect_predictions(boosting.BoostedModel(["lag_7"], [[0.5]]), df)
    assert predictions == [*range(1, 12_001), None, *range(12_002, 25_001)]


def test_binning_udf_receives_single_array_column(examples, monkeypatch):
    input_dfs = []
    map_in_arrow = type(examples).mapInArrow
    monkeypatch.setattr(
        type(examples),
        "mapInArrow",
        lambda df, *args: input_dfs.append(df) or map_in_arrow(df, *args),
    )
    assert lay_out(examples, FEATURE_COLUMNS).rows == 600
    assert [dtype for _, dtype in input_dfs[0].dtypes] == ["array<double>"]


def test_scoring_udf_receives_single_array_column(spark):
    df = create_local_df(
        spark,
        [(0, 1, 0, 5, 0), (1, 1, 0, 6, 0), (2, 1, None, 6, 0), (3, 1, 9, 5, 0)],
        SCHEMA,
    )
    model = boosting.BoostedModel(
        ["promo", "lag_7"], [[], [5.0]], [[1]], [[10.0, 20.0]]
    )
    assert collect_predictions(model, df.coalesce(1)) == [10, 20, None, 10]
    assert (
        "prediction(array("
        in model.transform(df)._jdf.queryExecution().analyzed().toString()
    )


def test_expanding_window_remaps_only_features_whose_bins_differ_from_stored_bins(
    examples, table
):
    lookup_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    weekly_df = examples.withColumn("week", F.floor(F.col("id") / 200)).coalesce(1)
    train = build_expanding_train_sets(weekly_df, "week", ["dayofweek", "id", "promo"])[
        0
    ]
    (block,) = train.blocks.toArrow().to_struct_array()
    binned = train.prefix._replace(
        own_bins=train.prefix.own_bins.view(SpyArray)
    ).binned(block)
    assert binned.tolist() == train.bins.of(
        table[:200, [1, 0, 2]].T
    ).tolist() and lookup_sizes == [200]
