"""Test histogram-based tree growth against MLlib trees trained on the same data and seed."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from cardsignal.models import ensembles, histograms
from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.ensembles import Tree, TreeGrower
from cardsignal.models.histograms import TreeLimits
from cardsignal.models.running_scores import balanced_partition_count
from cardsignal.models.validation import TrainingSet
from cardsignal.session import MAX_BATCH_BYTES_KEY
from cardsignal.sources.scratch import checkpoint

FEATURE_NAMES = ["wave", "mirrored", "gaps", "rare", "constant", "noise", "flag"]


@pytest.fixture(scope="module")
def cards(spark):
    """Return binned rows with tied features, empty bins and labels with exact float sums."""
    feature_exprs = "id % 16, 15 - id % 16, id % 3 * 7, int(id % 97 = 0), 4, abs(hash(id)) % 16, id % 7 div 6"
    df = spark.range(0, 6_000, 1, 3).selectExpr(
        "string(id) AS card_id",
        f"CAST(array({feature_exprs}) AS array<tinyint>) AS inputs",
        "rint(9 * sin(id % 16) + 4 * (id % 3) + if(id % 16 < 4, 0, 9 * sin(id * id))) AS label",
        "(1 + id % 5) / 4 AS weight",
    )
    return checkpoint(df)


def assert_tree_matches_mllib(
    cards, max_depth: int, feature_fraction: float, min_node_weight: float | None
) -> None:
    is_weighted = min_node_weight is not None
    select_exprs = ["inputs", "label AS step_1", "weight AS weight_1"]
    packed_df = ensembles.with_packed_inputs(cards).selectExpr(
        *select_exprs[: 2 + is_weighted]
    )
    grower = TreeGrower(
        TreeLimits(len(FEATURE_NAMES), 16, 3, min_node_weight or 0.0),
        max_depth,
        feature_fraction,
    )
    nodes = grower.grow_together(packed_df, {1: 131})[1]
    forest = RandomForestRegressor(numTrees=1, bootstrap=False, maxBins=1_000, seed=131)
    forest.setParams(maxDepth=max_depth, minInstancesPerNode=3)
    forest.setFeatureSubsetStrategy(ensembles.input_share(feature_fraction))
    if is_weighted:
        forest.setParams(
            weightCol="weight", minWeightFractionPerNode=min_node_weight / 4_500
        )
    (expected_tree,) = ensembles.extract_trees(
        forest.fit(ensembles.with_feature_vector(cards))
    )
    assert len(nodes) > 2 * max_depth
    assert np.array_equal(nodes, expected_tree.nodes)


@pytest.mark.parametrize("depth, share", [(0, 1.0), (4, 1.0), (7, 0.5665)])
def test_trees_match_mllib_node_by_node(cards, depth, share):
    assert_tree_matches_mllib(cards, depth, share, None)


def test_spark_job_count_is_independent_of_fold_count(spark, cards):
    def count_jobs(num_folds: int) -> int:
        training_set = TrainingSet.deal(cards, FEATURE_NAMES, num_folds)
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", f"{num_folds} folds")
        BoostedTrees(max_iterations=1, max_depth=2, colsample_bytree=1.0).fit_folds(
            training_set
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{num_folds} folds"))

    assert 0 < count_jobs(11) == count_jobs(2)


def test_saved_trees_round_trip_and_match_mllib_predictions(spark, cards, tmp_path):
    packed_df = ensembles.with_packed_inputs(cards).selectExpr(
        "inputs", "label AS step_1"
    )
    nodes = TreeGrower(TreeLimits(len(FEATURE_NAMES), 16, 1, 0.0), 3).grow_together(
        packed_df, {1: 0}
    )[1]
    ensembles.save_trees(
        spark, [Tree(nodes, 0.5), Tree(nodes, 2.0)], f"{tmp_path}/a [model]"
    )
    trees = ensembles.load_trees(spark, f"{tmp_path}/a [model]")
    assert [tree.weight for tree in trees] == [0.5, 2.0]
    assert all(np.array_equal(tree.nodes, nodes) for tree in trees)
    scored_df = ensembles.with_feature_vector(
        ensembles.with_ensemble_sums(cards, [trees, []])
    )
    for row in ensembles.build_gbt_model(trees).transform(scored_df).collect():
        assert row.sums == [pytest.approx(row.prediction, rel=1e-12), 0]


@pytest.mark.parametrize("least_weight", [0.0, 40.0])
def test_weighted_trees_match_mllib_node_by_node(cards, least_weight):
    assert_tree_matches_mllib(cards, 6, 0.4, least_weight)


def test_deep_trees_match_mllib_and_emit_only_non_empty_bins(cards):
    assert_tree_matches_mllib(cards, 12, 0.93, None)
    packed_df = (
        ensembles.with_packed_inputs(cards)
        .selectExpr("inputs", "label AS step_1")
        .limit(1)
    )
    bundles = histograms.bundle_partition(packed_df.toArrow().to_batches())
    root = np.array([(-1, -1, -1, 0, -1, 0, [1, 1, 0, 0])], histograms.NODE_DTYPE)
    levels = {1: histograms.Level(root, {0: np.arange(len(FEATURE_NAMES))})}
    (stats_batch,) = histograms.count_partition(
        bundles, levels, TreeLimits(len(FEATURE_NAMES), 16, 1, 0.0)
    )
    assert len(stats_batch["totals"][0].as_py()) == len(FEATURE_NAMES) * 3 * 8


@pytest.fixture
def levels(monkeypatch):
    """Record every Level that the ensembles module creates during the test."""
    recorded_levels = []

    def record_level(*args):
        recorded_levels.append(histograms.Level(*args))
        return recorded_levels[-1]

    monkeypatch.setattr(ensembles, "Level", record_level)
    return recorded_levels


@pytest.mark.parametrize("least_weight, room", [(None, 1_000), (40.0, 3)])
def test_larger_child_nodes_use_histogram_subtraction(
    cards, levels, monkeypatch, least_weight, room
):
    monkeypatch.setattr(ensembles, "KEPT_CARDS_PER_BIN", 1)
    monkeypatch.setattr(ensembles, "KEPT_BYTES", room * len(FEATURE_NAMES) * 16 * 32)
    assert_tree_matches_mllib(cards, 6, 0.5665, least_weight)
    assert max(len(level.kept) for level in levels) <= room
    skipped_row_counts = [
        level.nodes["totals"][list(level.siblings.values()), 0].sum()
        for level in levels
    ]
    assert skipped_row_counts[1] >= 3_000 and skipped_row_counts[2] >= 1_500


def test_small_node_payload_is_smaller_than_its_histogram(cards, monkeypatch):
    packed_df = (
        ensembles.with_packed_inputs(cards)
        .selectExpr("inputs", "label AS step_1")
        .limit(12)
    )
    bundles = list(histograms.bundle_partition(packed_df.toArrow().to_batches()))
    leaf = -1, -1, -1, 0, -1, 0, [1, 1, 0, 0]
    nodes = np.array([(0, 1, 2, 15, *leaf[4:]), leaf, leaf], histograms.NODE_DTYPE)
    level_args = {
        1: histograms.Level(nodes, {1: np.arange(len(FEATURE_NAMES))})
    }, TreeLimits(len(FEATURE_NAMES), 16, 1, 0.0)

    def compute_size_and_split():
        (stats_batch,) = histograms.count_partition(bundles, *level_args)
        (split_batch,) = histograms.split_partition([stats_batch], *level_args, {})
        return stats_batch.nbytes, split_batch.to_pylist()

    row_list_result = compute_size_and_split()
    monkeypatch.setattr(histograms, "LISTED_PER_BIN", 0)
    histogram_result = compute_size_and_split()
    assert (
        2 * row_list_result[0] < histogram_result[0]
        and row_list_result[1] == histogram_result[1]
    )


@pytest.mark.parametrize(
    "fewest, cores, parts", [(2, 8, 2), (3, 8, 4), (15, 12, 24), (2, 97, 2)]
)
def test_partition_count_is_balanced_across_cores(fewest, cores, parts):
    assert balanced_partition_count(fewest, cores) == parts


def test_boosting_round_persists_residuals_and_weights_only_once(cards, monkeypatch):
    training_set = TrainingSet.deal(cards, FEATURE_NAMES, 2)
    original_persist = type(cards).persist
    persisted_dfs = []
    monkeypatch.setattr(
        type(cards),
        "persist",
        lambda df: persisted_dfs.append(df) or original_persist(df),
    )
    BoostedTrees("quartic", max_iterations=1, max_depth=1).fit_folds(training_set)
    assert [df.columns for df in persisted_dfs[1:]] == [["cards"]]


def test_task_receives_bundles_in_multiple_arrow_batches(spark, monkeypatch):
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        "array(tinyint(id % 4)) inputs", "1D step_1"
    )
    batch_count = spark.sparkContext.accumulator(0)
    original_count_partition = histograms.count_partition

    def count_partition_spy(batches, **kwargs):
        batches = list(batches)
        batch_count.add(len(batches))
        return original_count_partition(batches, **kwargs)

    monkeypatch.setattr(histograms, "count_partition", count_partition_spy)
    TreeGrower(TreeLimits(1, 4, 1, 0.0), 0).grow_together(
        ensembles.with_packed_inputs(df), {1: 0}
    )
    assert batch_count.value >= 3 and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
