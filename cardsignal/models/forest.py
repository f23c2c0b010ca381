"""Random forest used to compute split-based feature importances."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from cardsignal.models.binning import MAX_BINS
from cardsignal.models.ensembles import (
    SplitImportance,
    input_share,
    compute_split_importances,
    extract_trees,
    with_feature_vector,
)
from cardsignal.models.validation import (
    repartition_into_shards,
    join_and_shard,
    resolve_shard_count,
)
from cardsignal.operators.importance import ACTUAL_RUN
from cardsignal.operators.metrics import metric
from cardsignal.operators.sampling import PERMUTATION_SEED, permute_repeatedly
from cardsignal.session import row_limited_arrow_batches
from cardsignal.sources.scratch import cached, checkpoint


class ForestDataset(NamedTuple):
    """Training data shared across fits: ``features``, true ``label`` and ``shuffled`` labels."""

    rows: DataFrame
    names: Sequence[str]
    control_runs: Sequence[int]
    shards: int

    def of_run(self, run: int) -> DataFrame:
        """Return the cards with the true or permuted ``label`` used by ``run``."""
        label_sql = (
            "label"
            if run == ACTUAL_RUN
            else f"shuffled[{self.control_runs.index(run)}]"
        )
        return self.rows.selectExpr("card_id", "features", f"{label_sql} AS label")


class ForestFit(NamedTuple):
    """A fitted forest's unnormalized feature importances and training RMSE."""

    importances: list[SplitImportance]
    train_rmse: float


@dataclass(frozen=True)
class Forest:
    """A random forest regressor.

    Attributes:
        trees: Number of trees.
        max_depth: Maximum tree depth.
        min_data_in_leaf: Minimum number of cards in a leaf.
        subsample: Fraction of cards sampled for each tree, without replacement.
        input_share: Fraction of features considered at each split.
        seed: Random seed for sampling and for the label permutations in control runs.
        max_bins: Maximum number of bins per feature.
    """

    trees: int = 600
    max_depth: int = 8
    min_data_in_leaf: int = 20
    subsample: float = 0.623
    input_share: float = 0.7
    seed: int = PERMUTATION_SEED
    max_bins: int = MAX_BINS

    @contextmanager
    def prepare(
        self,
        cards: DataFrame,
        names: Sequence[str],
        runs: Iterable[int],
        shards: int | None = None,
    ) -> Iterator[ForestDataset]:
        """Yield a dataset of the labelled cards for ``runs``, cached until the context exits.

        ``cards`` must already be binned to ``max_bins``. Run 0 uses the true labels. Labels for the
        other runs are permuted using only the keys, so the wide rows are shuffled, checkpointed
        and cached once regardless of the number of runs.
        """
        labelled_df = cards.filter("label IS NOT NULL").select(
            "card_id", "label", "inputs"
        )
        control_runs = sorted(set(runs) - {ACTUAL_RUN})
        shards = resolve_shard_count(labelled_df.count(), shards)
        if control_runs:
            permuted_df = permute_repeatedly(
                labelled_df, "card_id", "label", control_runs, self.seed
            )
            sharded_df = join_and_shard(labelled_df, permuted_df, shards)
        else:
            sharded_df = repartition_into_shards(labelled_df, shards)
        with row_limited_arrow_batches(cards.sparkSession):
            checkpointed_df = checkpoint(sharded_df)
        with cached(with_feature_vector(checkpointed_df, len(names))) as features_df:
            yield ForestDataset(features_df, names, control_runs, shards)

    def measure(self, cards: ForestDataset, run: int = ACTUAL_RUN) -> ForestFit:
        """Fit a forest to the labels of ``run``. Each run resamples its cards and features."""
        estimator = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_data_in_leaf,
            bootstrap=False,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=input_share(self.input_share),
            seed=self.seed + run,
        )
        train_df = cards.of_run(run)
        model = estimator.fit(train_df)
        train_rmse = model.transform(train_df).agg(metric("rmse")).first().rmse
        (importances,) = compute_split_importances(
            train_df.sparkSession, [extract_trees(model)], cards.names
        )
        return ForestFit(importances, train_rmse)
