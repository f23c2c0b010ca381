"""Training, scoring, persistence and feature importance for regression trees on binned features.

Multiple trees are grown together, with one pass per level. Tasks build partial histograms, a
shuffle merges them by node, and each node's best split is collected to the driver (Panda et al.,
2009). Histograms of the few largest nodes are also collected, so that histogram subtraction can
save most of the next pass's work. The trees match those MLlib would grow and use its file format.
"""

import json
import math
import sys
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cardsignal.models import histograms
from cardsignal.models.histograms import NODE_DTYPE, Level, TreeLimits, variance
from cardsignal.models.input_draws import sample_input_indices, generate_node_seeds
from cardsignal.session import (
    row_limited_arrow_batches,
    small_arrow_batches,
    create_small_df,
)
from cardsignal.sources import files
from cardsignal.sources.scratch import cached, temporary_folder

# Maximum total size of the histograms cached between passes, regardless of the number of cards.
KEPT_BYTES = 48 * 2**20
# Below this many cards per bin, building the child histograms is faster than transferring the
# parent's.
KEPT_CARDS_PER_BIN = 512

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SAVE_EXPR = """
    struct(
        int(id) AS id, prediction, impurity, slice(totals, 2, 3) AS impurityStats,
        bigint(totals[0]) AS rawCount, gain, `left` AS leftChild, `right` AS rightChild,
        struct(
            input AS featureIndex,
            if(input < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
            -1 AS numCategories
        ) AS split
    ) AS nodeData
"""
_NODE_LOAD_EXPRS = (
    "split.featureIndex AS input",
    "leftChild AS `left`",
    "rightChild AS `right`",
    "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    "gain",
    "prediction",
    "concat(array(double(rawCount)), impurityStats) AS totals",
)

# Yields the partial tree and a seed per open node, receives their splits, returns the final tree.
TreeGrowthGenerator = Generator[
    tuple[np.ndarray, dict[int, int]], dict[int, dict], np.ndarray
]


class Tree(NamedTuple):
    """A tree's nodes, with parents before their children, and its weight in the ensemble."""

    nodes: np.ndarray
    weight: float = 1.0

    @property
    def model(self) -> JavaObject:
        """The equivalent MLlib JVM tree, for inspection."""
        return build_gbt_model([self])._java_obj.trees()[0]


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees, sampling a fraction ``input_share`` of the features at each split."""

    limits: TreeLimits
    max_depth: int
    input_share: float = 1.0

    def __post_init__(self):
        if self.max_depth < 0 or self.limits.min_cards < 1:
            raise ValueError(
                "the depth must not be negative, and a leaf needs at least one card"
            )

    def grow_together(
        self, cards: DataFrame, seeds: Mapping[int, int]
    ) -> dict[int, np.ndarray]:
        """Grow one tree per entry in ``seeds`` and return the node arrays by tree ID.

        ``cards`` must have packed ``inputs``. Tree k is fitted to the non-null values of
        ``step_k``, weighted by ``weight_k`` if present. Sums over these columns must be exact.
        """
        growers = {tree_id: self.grow(seed) for tree_id, seed in seeds.items()}
        finished = {}
        pending = {tree_id: next(grower) for tree_id, grower in growers.items()}
        bundled_df = cards.mapInArrow(
            histograms.bundle_partition, histograms.BUNDLE_SCHEMA
        )
        splits_by_tree = {tree_id: {} for tree_id in pending}
        with row_limited_arrow_batches(cards.sparkSession), cached(bundled_df):
            bundled_df.count()
            while pending:
                splits_by_tree = self._best_splits(bundled_df, pending, splits_by_tree)
                for tree_id, splits in splits_by_tree.items():
                    try:
                        pending[tree_id] = growers[tree_id].send(splits)
                    except StopIteration as stop:
                        finished[tree_id] = stop.value
                        del pending[tree_id]
        return finished

    def grow(self, seed: int) -> TreeGrowthGenerator:
        """Return a generator that grows one tree level by level."""
        seeds, open_nodes = generate_node_seeds(seed), [0]
        splits = yield np.array([_make_leaf([1, 1, 0, 0])], NODE_DTYPE), {
            0: next(seeds)
        }
        if not splits:
            raise ValueError("a tree needs at least one training card")
        nodes = [_make_leaf(np.add(splits[0]["left"], splits[0]["right"]))]
        nonempty_bins = splits[0]["filled"]
        num_bins = self.limits.bins
        for depth in range(1, self.max_depth + 1):
            first_child = len(nodes)
            for node in open_nodes:
                if (split := splits[node])["gain"] > 0:
                    # Split midway to the next non-empty bin, so empty bins go to the nearer side.
                    offset = split["input"] * num_bins
                    next_bin = (
                        nonempty_bins.index(True, offset + split["bin"] + 1) - offset
                    )
                    threshold = (split["bin"] + next_bin) / 2
                    split_fields = (
                        split["input"],
                        len(nodes),
                        len(nodes) + 1,
                        threshold,
                        split["gain"],
                    )
                    nodes[node] = split_fields + nodes[node][len(split_fields) :]
                    nodes += _make_leaf(split["left"]), _make_leaf(split["right"])
            children = reversed(range(first_child, len(nodes)))
            open_nodes = [
                i
                for i in children
                if abs(variance(nodes[i][-1])) >= sys.float_info.epsilon
            ]
            if not open_nodes or depth == self.max_depth:
                break
            splits = yield np.array(nodes, NODE_DTYPE), {
                node: next(seeds) for node in open_nodes
            }
        return np.array(_flatten_subtree(nodes), NODE_DTYPE)

    def _best_splits(
        self,
        cards: DataFrame,
        pending: Mapping[int, tuple],
        parent_splits: Mapping[int, dict],
    ) -> dict[int, dict]:
        """Find the best split by tree and open node in one pass, reusing parent histograms."""
        width = self.limits.width
        levels = {}
        parent_histograms = {}
        all_seeds = [
            seed for _nodes, seeds in pending.values() for seed in seeds.values()
        ]
        feature_subsets = iter(
            sample_input_indices(all_seeds, width, math.ceil(self.input_share * width))
        )
        for tree_id, (nodes, seeds) in pending.items():
            sizes, siblings = nodes["totals"][:, 0], {}
            candidates = {node: next(feature_subsets) for node in seeds}
            for parent, split in parent_splits[tree_id].items():
                children = nodes[["left", "right"]][parent].tolist()
                if split["histogram"]["filled"] and all(
                    child in candidates for child in children
                ):
                    smaller, larger = sorted(children, key=sizes.take)
                    if sizes[smaller] < self.input_share * sizes[parent]:
                        siblings[smaller], parent_histograms[tree_id, smaller] = (
                            larger,
                            split["histogram"],
                        )
            nodes_to_cache = self._worth_keeping(sizes, siblings, len(pending))
            levels[tree_id] = Level(nodes, candidates, siblings, nodes_to_cache)
        common_kwargs = {"levels": levels, "limits": self.limits}
        build_histograms = partial(histograms.count_partition, **common_kwargs)
        find_splits = partial(
            histograms.split_partition, **common_kwargs, parents=parent_histograms
        )
        splits_df = (
            cards.mapInArrow(build_histograms, histograms.HISTOGRAM_SCHEMA)
            .repartition("tree", "node")
            .sortWithinPartitions("tree", "node")
            .mapInArrow(find_splits, histograms.SPLIT_SCHEMA)
        )
        splits = {tree_id: {} for tree_id in pending}
        with small_arrow_batches(cards.sparkSession):
            for split in splits_df.collect():
                splits[split.tree][split.node] = split.asDict(recursive=True)
        return splits

    def _worth_keeping(
        self, sizes: np.ndarray, siblings: dict[int, int], trees: int
    ) -> set[int]:
        """Select the histograms to cache within the budget: the root or large ``siblings``."""
        # Each histogram cell is four doubles. At most ``max_nodes`` nodes per level can each hold
        # 1 / ``max_nodes`` of the cards, so the size threshold enforces the budget.
        max_nodes = KEPT_BYTES // (trees * self.limits.width * self.limits.bins * 32)
        if not max_nodes:
            return set()
        if len(sizes) == 1:
            return {0}
        min_size = max(KEPT_CARDS_PER_BIN * self.limits.bins, sizes[0] / max_nodes)
        return {
            node
            for pair in siblings.items()
            for node in pair
            if sizes[node] >= min_size
        }


class SplitImportance(NamedTuple):
    """A feature's split count and the total reduction in squared error from those splits."""

    feature: str
    splits: int
    gain: float


def with_feature_vector(rows: DataFrame, width: int | None = None) -> DataFrame:
    """Replace the ``inputs`` array with an MLlib ``features`` vector.

    Passing ``width`` saves MLlib from running a job on every fit to infer the vector size.
    """
    vector = array_to_vector(expr("CAST(inputs AS array<double>)"))
    metadata = {"ml_attr": {"num_attrs": width}} if width else {}
    features_col = vector.alias("features", metadata=metadata)
    return rows.select("*", features_col).drop("inputs")


def with_packed_inputs(rows: DataFrame) -> DataFrame:
    """Pack the ``inputs`` array of bin indices into a binary column for faster repeated reads."""
    if dict(rows.dtypes)["inputs"] not in ("array<tinyint>", "array<smallint>"):
        raise ValueError("trees need binned inputs")
    return rows.withColumn("inputs", arrow_udf(histograms.pack, "binary")("inputs"))


def input_share(share: float) -> str:
    """Convert a feature sampling fraction to an MLlib ``featureSubsetStrategy`` value."""
    return "all" if share == 1 else repr(float(share))


def with_ensemble_sums(
    rows: DataFrame,
    ensembles: Sequence[Sequence[Tree]],
    packed_width: int | None = None,
) -> DataFrame:
    """Add a ``sums`` array with each ensemble's summed tree outputs for the binned ``inputs``.

    If ``inputs`` is packed, ``packed_width`` is the number of features.
    """
    tree_tuples = [list(map(tuple, trees)) for trees in ensembles]
    score_batch = partial(
        histograms.ensemble_sums, ensembles=tree_tuples, width=packed_width
    )

    def compute_sums(inputs: pa.Array) -> pa.Array:
        return score_batch(inputs)

    return rows.withColumn("sums", arrow_udf(compute_sums, "array<double>")("inputs"))


def save_trees(spark: SparkSession, trees: Sequence[Tree], folder: str) -> None:
    """Write ``trees`` to a new folder that MLlib can load as a ``GBTRegressionModel``."""

    def build_metadata(class_name: str, **extra: int) -> str:
        params = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}, **extra}
        header = {"uid": class_name, "timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            {"class": f"org.apache.spark.ml.regression.{class_name}"} | header | params
        )

    nodes = np.concatenate([tree.nodes for tree in trees])
    sizes = [len(t.nodes) for t in trees]
    columns = {name: nodes[name] for name in NODE_DTYPE.names} | {
        "totals": nodes["totals"].tolist()
    }
    columns["impurity"] = variance(nodes["totals"].T)
    columns["id"] = np.concatenate(list(map(np.arange, sizes)))
    columns["treeID"] = np.arange(len(trees), dtype=np.int32).repeat(sizes)
    nodes_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "treeID", _NODE_SAVE_EXPR
    )
    nodes_df.coalesce(1).write.parquet(f"{folder}/data")
    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    tree_rows = [
        (tree_id, tree_metadata, tree.weight) for tree_id, tree in enumerate(trees)
    ]
    create_small_df(spark, tree_rows, _TREES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/treesMetadata"
    )
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=-1, numTrees=len(trees)
    )
    files.write_bytes(spark, f"{folder}/metadata/part-00000", model_metadata.encode())


def load_trees(spark: SparkSession, folder: str) -> list[Tree]:
    """Load the trees written to ``folder`` by ``save_trees`` or an MLlib ensemble."""
    metadata_df = spark.read.schema(_TREES_SCHEMA).parquet(
        files.escape_glob(f"{folder}/treesMetadata")
    )
    weights = [
        row.weights for row in sorted(metadata_df.select("treeID", "weights").collect())
    ]
    nodes_df = spark.read.parquet(files.escape_glob(f"{folder}/data")).select(
        "treeID", "nodeData.*"
    )
    table = nodes_df.selectExpr("treeID", "id", *_NODE_LOAD_EXPRS).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = np.empty(len(table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = table[name].to_numpy().tolist()
    root_indices = np.flatnonzero(table["id"].to_numpy() == 0)
    return list(map(Tree, np.split(nodes, root_indices[1:]), weights))


def extract_trees(
    ensemble: GBTRegressionModel | RandomForestRegressionModel,
) -> list[Tree]:
    """Extract the trees from an MLlib ensemble."""
    spark = SparkSession.active()
    with temporary_folder(spark, "trees") as folder:
        ensemble.save(folder)
        return load_trees(spark, folder)


def build_gbt_model(trees: Sequence[Tree]) -> GBTRegressionModel:
    """Build an MLlib model that predicts the weighted sum of ``trees``."""
    spark = SparkSession.active()
    with temporary_folder(spark, "trees") as folder:
        save_trees(spark, trees, folder)
        return GBTRegressionModel.load(files.escape_glob(folder))


def compute_split_importances(
    _spark: SparkSession, ensembles: Sequence[Sequence[Tree]], names: Sequence[str]
) -> list[list[SplitImportance]]:
    """Compute the unnormalized importance of every feature for each ensemble.

    MLlib's ``featureImportances`` is unsuitable: it has no split counts and is normalized to 1.
    """

    def compute_importances(trees: Sequence[Tree]) -> list[SplitImportance]:
        nodes = np.concatenate(
            [np.empty(0, NODE_DTYPE), *(tree.nodes for tree in trees)]
        )
        splits = nodes[nodes["left"] >= 0]
        split_counts = np.bincount(splits["input"], minlength=len(names))
        # Gain is stored per unit of weight, so scale it by the node's total weight.
        gains = np.bincount(
            splits["input"], splits["gain"] * splits["totals"][:, 1], len(names)
        )
        return list(
            map(SplitImportance, names, split_counts.tolist(), map(float, gains))
        )

    return list(map(compute_importances, ensembles))


def _make_leaf(totals: Sequence[float]) -> tuple:
    return -1, -1, -1, 0.0, -1.0, totals[2] / totals[1], totals


def _flatten_subtree(
    nodes: Sequence[tuple], node: int = 0, offset: int = 0
) -> list[tuple]:
    """Return the subtree rooted at ``node`` in preorder, renumbered from ``offset``.

    Sibling leaves with the same prediction are merged into one leaf.
    """
    feature_index, left, right, *rest = nodes[node]
    if left < 0:
        return [nodes[node]]
    left_nodes = _flatten_subtree(nodes, left, offset + 1)
    right_nodes = _flatten_subtree(nodes, right, offset + 1 + len(left_nodes))
    if (
        len(left_nodes) == len(right_nodes) == 1
        and left_nodes[0][-2] == right_nodes[0][-2]
    ):
        return [(*left_nodes[0][:-1], rest[-1])]
    return [
        (feature_index, offset + 1, offset + 1 + len(left_nodes), *rest),
        *left_nodes,
        *right_nodes,
    ]
