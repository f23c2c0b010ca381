"""Shared types and helpers for cross-validated learners.

A learner takes cards with ``card_id``, ``label`` and ``fold``; cards to be scored have a null label
and fold. It trains one model per fold on the remaining folds. Labelled cards get an out-of-fold
prediction, and unlabelled cards get the mean prediction of all models. There is no final refit.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, count, expr, first, lit

from cardsignal.functions.literals import array_literal_sql
from cardsignal.functions.names import quoted
from cardsignal.models.ensembles import Tree
from cardsignal.operators.predictions import split_from_label
from cardsignal.operators.sampling import FOLD_SEED, FOLDS, assign_folds
from cardsignal.session import (
    SHUFFLE_PARTITIONS_KEY,
    row_limited_arrow_batches,
    run_concurrently,
)
from cardsignal.sources.scratch import checkpoint

# Default number of labelled cards per training task, and the maximum that fits in its memory.
SHARD_CARDS = 50_000
MAX_SHARD_CARDS = 500_000
MIN_SHARDS = 2

# Order-independent checksum of the card IDs, labels and inputs.
CARDS_DIGEST_EXPR = "bit_xor(xxhash64(card_id, label, inputs))"


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed cards with ``label``, ``fold`` and an ``inputs`` array ordered like ``names``.

    ``rows`` is partitioned to use the session's full parallelism and is scored without a shuffle.
    For training, the labelled rows are split across ``shards`` tasks.
    """

    rows: DataFrame
    names: Sequence[str]
    folds: Sequence[int]
    shards: int

    @classmethod
    def deal(
        cls,
        cards: DataFrame,
        names: Sequence[str],
        folds: int = FOLDS,
        stratify_by: str | None = None,
        shards: int | None = None,
    ) -> "TrainingSet":
        """Assign folds to encoded cards and checkpoint them for reuse across fits.

        Folds are assigned on the keys alone, so the wide rows are shuffled only once.
        """
        spark = cards.sparkSession
        observation = Observation()
        keys_df = cards.drop("inputs").filter("label IS NOT NULL")
        assigned_df = assign_folds(keys_df, "card_id", folds, stratify_by=stratify_by)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        )
        inputs_df = cards.select("card_id", "label", "inputs")
        folds_df = assigned_df.select("card_id", "fold")
        with row_limited_arrow_batches(spark):
            rows = checkpoint(
                join_and_shard(inputs_df, folds_df, num_partitions).observe(
                    observation, count("label")
                )
            )
        return cls(
            rows,
            list(names),
            range(1, folds + 1),
            resolve_shard_count(*observation.get.values(), shards),
        )

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter("label IS NOT NULL")

    @property
    def validations_at_once(self) -> int:
        """Number of concurrent cross-validations to keep cores busy while some wait on the driver."""
        return min(max(max_concurrent_fits(self.rows.sparkSession, self.shards), 2), 6)

    def only(self, names: Sequence[str]) -> "TrainingSet":
        """Return a copy with the same cards and folds, restricted to the features in ``names``."""
        positions = array_literal_sql((self.names.index(name) for name in names), "int")
        inputs = expr(f"transform({positions}, position -> inputs[position])")
        return replace(
            self, rows=self.rows.withColumn("inputs", inputs), names=list(names)
        )


@dataclass
class LossCurve:
    """Per-iteration training and validation loss of one fold's model."""

    max_iterations: int
    patience: int
    train: list[float] = field(default_factory=list)
    valid: list[float] = field(default_factory=list)
    best_iteration: int = 0

    def record(self, train_loss: float, valid_loss: float) -> bool:
        """Record an iteration and return whether it is the new best. A tie is not an improvement."""
        is_best = not self.valid or valid_loss < self.best_loss
        self.train.append(train_loss)
        self.valid.append(valid_loss)
        if is_best:
            self.best_iteration = len(self.valid)
        return is_best

    @property
    def best_loss(self) -> float:
        return self.valid[self.best_iteration - 1]

    @property
    def iterations_due(self) -> int:
        """Number of iterations remaining if the validation loss does not improve again."""
        stop_iteration = min(
            self.max_iterations, max(self.best_iteration, 1) + self.patience
        )
        return stop_iteration - len(self.valid)

    @property
    def has_stopped(self) -> bool:
        return self.iterations_due <= 0


class FoldModel(NamedTuple):
    """A tree ensemble trained with one fold held out. Raw scores are ``start`` plus the tree outputs.

    ``reused`` is the number of rounds restored from an earlier attempt instead of being trained.
    """

    trees: list[Tree]
    start: float
    curve: LossCurve | None = None
    reused: int = 0

    def at_its_best(self) -> "FoldModel":
        return self._replace(trees=self.trees[: self.curve.best_iteration])


class CrossValidation(NamedTuple):
    """Predictions for all cards, with per-fold loss curves and, for tree learners, models."""

    predictions: DataFrame
    curves: dict[int, LossCurve]
    models: dict[int, FoldModel]

    @property
    def ensembles(self) -> dict[int, list[Tree]]:
        return {fold: model.trees for fold, model in self.models.items()}


class Learner(Protocol):
    """A model type and its hyperparameters."""

    def encode(self, cards: DataFrame, names: Sequence[str]) -> DataFrame:
        """Replace the columns in ``names`` with the ``inputs`` array that the learner reads."""

    def cross_validate(self, training: TrainingSet) -> CrossValidation:
        """Train one model per fold and generate predictions for every card."""


def get_loss_curves(models: Mapping[int, FoldModel]) -> dict[int, LossCurve]:
    return {fold: model.curve for fold, model in models.items()}


def count_completed_rounds(curves: Mapping[int, LossCurve]) -> int:
    """Return the maximum number of iterations completed by any fold."""
    return max(len(curve.valid) for curve in curves.values())


def input_array(names: Sequence[str]) -> Column:
    """Combine the columns in ``names`` into an array of doubles, converting NaN to null."""
    values = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in names)
    return expr(f"array({values})")


def assemble_inputs(cards: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the columns in ``names`` with an ``inputs`` column built by ``input_array``."""
    return cards.withColumn("inputs", input_array(names)).drop(*names)


def with_folds(
    cards: DataFrame,
    folds: int = FOLDS,
    seed: int = FOLD_SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Assign labelled cards to folds; unlabelled cards get a null ``fold``."""
    return assign_folds(
        cards, "card_id", folds, seed, stratify_by, only_where="label IS NOT NULL"
    )


def select_prediction_columns(cards: DataFrame) -> DataFrame:
    """Select the output columns common to all learners."""
    return cards.select(
        "card_id",
        split_from_label("label").alias("split"),
        "fold",
        "label",
        "prediction",
    )


def cross_val_predict(estimator: Estimator, cards: DataFrame) -> DataFrame:
    """Cross-validate any MLlib estimator or pipeline whose model adds a ``prediction`` column.

    Labelled cards without a fold are dropped. With fewer than two folds nothing can be held
    out, so every prediction is null.
    """
    cards = checkpoint(cards.filter("fold IS NOT NULL OR label IS NULL"))
    folds = sorted(
        row.fold for row in cards.select("fold").dropna().distinct().collect()
    )
    if len(folds) < 2:
        return select_prediction_columns(
            cards.withColumn("prediction", lit(None).cast("double"))
        )

    def fit_and_predict(fold: int) -> DataFrame:
        model = estimator.fit(cards.filter(f"fold != {fold}"))
        predictions = model.transform(cards.filter(f"fold = {fold} OR fold IS NULL"))
        return predictions.select("card_id", "fold", "label", "prediction")

    fold_predictions = reduce(
        DataFrame.union, run_concurrently(cards.sparkSession, fit_and_predict, folds)
    )
    grouped = fold_predictions.groupBy("card_id", "fold", "label")
    return select_prediction_columns(grouped.agg(avg("prediction").alias("prediction")))


def repartition_into_shards(cards: DataFrame, shards: int) -> DataFrame:
    """Repartition and sort by ``card_id``, so the layout depends only on the cards and ``shards``.

    Random forests sample rows by position and neural networks train per shard, so a deterministic
    layout makes their models reproducible on any cluster.
    """
    return cards.repartition(shards, "card_id").sortWithinPartitions("card_id")


def join_and_shard(cards: DataFrame, other_df: DataFrame, shards: int) -> DataFrame:
    """Join ``other_df`` to ``cards`` on ``card_id``, in the ``repartition_into_shards`` layout."""
    # A join would reshuffle both sides to the session's partition count; union + groupBy does not.
    unioned_df = cards.unionByName(other_df, allowMissingColumns=True).repartition(
        shards, "card_id"
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned_df.drop("card_id").columns
    ]
    return unioned_df.groupBy("card_id").agg(*agg_exprs).sortWithinPartitions("card_id")


def resolve_shard_count(cards: int, shards: int | None = None) -> int:
    """Validate and return ``shards``, or derive a default from the number of ``cards``."""
    if shards is None:
        return max(math.ceil(cards / SHARD_CARDS), MIN_SHARDS)
    if shards < (required_shards := max(math.ceil(cards / MAX_SHARD_CARDS), 1)):
        raise ValueError(
            f"set shards (--shards) to at least {required_shards} for {cards} cards"
        )
    return shards


def max_concurrent_fits(spark: SparkSession, shards: int) -> int:
    """Return the number of concurrent fits needed to keep all cores busy."""
    return math.ceil(4 * spark.sparkContext.defaultParallelism / shards)
