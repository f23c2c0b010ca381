"""A cross-validated dense network, trained by parameter averaging (McDonald et al., 2010).

MLlib has no neural network regressor. Each epoch runs as one Spark job: every shard trains a
replica of each fold's network on its local rows, and the replicas are averaged. Only weights are
transferred. Row order within a shard depends on the card id and the epoch, so the same data, seed
and shard count reproduce the same networks in any session.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from cardsignal.models import perceptron
from cardsignal.models.fit_saves import Arrays, Curves, FitSaves
from cardsignal.models.perceptron import Perceptron, Spread
from cardsignal.models.validation import (
    CARDS_DIGEST_EXPR,
    CrossValidation,
    LossCurve,
    TrainingSet,
    select_prediction_columns,
    assemble_inputs,
    repartition_into_shards,
    count_completed_rounds,
)
from cardsignal.operators.ranking import seeded_hash
from cardsignal.operators.scaling import FLOAT_LIMIT
from cardsignal.sources.scratch import cached

MERGE_FAN_IN = 32


class _Networks(NamedTuple):
    """Each fold's latest network, which the next epoch evaluates and trains, and its best one."""

    latest: dict[int, Perceptron]
    best: dict[int, Perceptron]

    def as_arrays(self) -> Arrays:
        """Return the state needed to resume training: input scaling, weights and RMSprop state."""
        return {
            "folds": np.array(list(self.latest)),
            "widths": np.array([network.widths for network in self.latest.values()]),
            "inputs": np.array(
                [astuple(network.inputs) for network in self.latest.values()]
            ),
            "latest": np.array([network.state for network in self.latest.values()]),
            "best": np.array([self.best[fold].state for fold in self.latest]),
        }

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> "_Networks":
        latest, best = {}, {}
        for i, fold in enumerate(arrays["folds"].tolist()):
            widths = arrays["widths"][i].tolist()
            input_stats = Spread(*arrays["inputs"][i])
            latest[fold] = Perceptron(widths, input_stats, arrays["latest"][i])
            best[fold] = Perceptron(widths, input_stats, arrays["best"][i])
        return cls(latest, best)


@dataclass(frozen=True)
class DenseNetwork:
    """A network that minimises mean absolute error with RMSprop.

    Each fold's network min-max scales its inputs and imputes missing values with the mean, using
    statistics from its own training rows.

    Attributes:
        hidden_units: The width of each hidden layer.
        learning_rate: RMSprop's step size.
        batch_size: The number of rows per mini-batch.
        max_iterations: The maximum number of epochs.
        patience: The number of epochs without validation improvement before early stopping. The
            weights from the best epoch are kept.
        seed: The seed for weight initialisation and row shuffling.
    """

    hidden_units: Sequence[int] = (64, 64)
    learning_rate: float = 0.001
    batch_size: int = 256
    max_iterations: int = 1_000
    patience: int = 20
    seed: int = 0

    def encode(self, cards: DataFrame, names: Sequence[str]) -> DataFrame:
        clip_sql = f"x -> if(abs(x) > {FLOAT_LIMIT}D, signum(x) * {FLOAT_LIMIT}D, x)"
        clipped_inputs = expr(f"transform(inputs, {clip_sql})")
        return assemble_inputs(cards, names).withColumn("inputs", clipped_inputs)

    def cross_validate(
        self, training: TrainingSet, checkpoints: FitSaves | None = None
    ) -> CrossValidation:
        """Train one network per fold and generate predictions.

        With ``checkpoints``, resume an earlier fit with the same data, settings and shard count.
        """
        curves = {
            fold: LossCurve(self.max_iterations, self.patience)
            for fold in training.folds
        }
        with cached(
            repartition_into_shards(training.labelled, training.shards)
        ) as sharded_df:
            networks = self._fit(
                replace(training, rows=sharded_df), curves, checkpoints
            )
        schema = training.rows.drop("inputs").schema.add("prediction", "double")
        predict_fn = partial(perceptron.predict_partition, networks=networks.best)
        predictions_df = training.rows.mapInArrow(predict_fn, schema)
        return CrossValidation(
            select_prediction_columns(predictions_df), curves, models={}
        )

    def _fit(
        self, cards: TrainingSet, curves: Curves, checkpoints: FitSaves | None
    ) -> _Networks:
        """Train on labelled, already sharded ``cards`` until every fold has stopped."""
        if checkpoints is None:
            networks = self._after_first_epoch(cards)
            self._train_to(self.max_iterations, cards, networks, curves)
            return networks
        checkpoints = checkpoints.of(
            [self, list(cards.names), cards.shards, _compute_fold_digests(cards.rows)]
        )
        restored = checkpoints.restore_arrays(curves)
        networks = (
            _Networks.from_arrays(restored)
            if restored
            else self._after_first_epoch(cards)
        )
        for saved_epochs, last_epoch in checkpoints.stretches(curves):
            self._train_to(last_epoch, cards, networks, curves)
            checkpoints.add_arrays(networks.as_arrays(), curves, saved_epochs)
        return networks

    def _after_first_epoch(self, cards: TrainingSet) -> _Networks:
        untrained = self._untrained(cards.rows, cards.folds)
        trained = {
            fold: untrained[fold].with_state(totals[4:] / totals[0])
            for fold, totals in sorted(self._run_epoch(cards, untrained, 0).items())
        }
        return _Networks(trained, dict(trained))

    def _untrained(
        self, cards: DataFrame, folds: Sequence[int]
    ) -> dict[int, Perceptron]:
        """Initialise each fold's network with the other folds' input statistics, in one pass."""
        fold_stats = (
            cards.selectExpr("fold", "posexplode(inputs) AS (position, value)")
            .groupBy("fold", "position")
            .agg(
                *(
                    expr(f"{name}(value) AS {name}")
                    for name in ("min", "max", "sum", "count")
                )
            )
            .toArrow()
            .to_pandas()
        )
        networks = {}
        for fold in folds:
            train_stats = fold_stats[fold_stats["fold"] != fold].groupby("position")
            mean = train_stats["sum"].sum() / train_stats["count"].sum()
            input_stats = Spread(
                *np.array([train_stats["min"].min(), train_stats["max"].max(), mean])
            )
            networks[fold] = Perceptron.untrained(
                self.hidden_units, input_stats, self.seed + fold
            )
        return networks

    def _train_to(
        self, last_epoch: int, cards: TrainingSet, networks: _Networks, curves: Curves
    ) -> None:
        """Train through ``last_epoch``. Each pass also evaluates the previous epoch's networks."""
        latest, best = networks
        for epoch in range(count_completed_rounds(curves) + 1, last_epoch + 1):
            active_networks = {
                fold: network
                for fold, network in latest.items()
                if not curves[fold].has_stopped
            }
            if not active_networks:
                return
            for fold, totals in self._run_epoch(cards, active_networks, epoch).items():
                train_count, train_error, valid_count, valid_error = totals[:4].tolist()
                if curves[fold].record(
                    train_error / train_count, valid_error / valid_count
                ):
                    best[fold] = latest[fold]
                latest[fold] = latest[fold].with_state(totals[4:] / train_count)

    def _run_epoch(
        self, cards: TrainingSet, networks: dict[int, Perceptron], epoch: int
    ) -> dict[int, np.ndarray]:
        train_fn = partial(
            perceptron.train_partition,
            networks=networks,
            learning_rate=self.learning_rate,
            batch_size=self.batch_size,
        )
        sort_keys = seeded_hash("card_id", f"{self.seed}:epoch {epoch}"), "card_id"
        shuffled_df = cards.rows.sortWithinPartitions(*sort_keys).drop("card_id")
        totals_df = shuffled_df.mapInArrow(train_fn, perceptron.TOTALS_SCHEMA)
        num_partitions = cards.shards
        # Use tree aggregation so that no process receives more than a few dozen replicas.
        while num_partitions > MERGE_FAN_IN:
            num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
            repartitioned_df = totals_df.repartition(num_partitions)
            totals_df = repartitioned_df.mapInArrow(
                perceptron.merge_partition, perceptron.TOTALS_SCHEMA
            )
        # The final stage sums in a deterministic order and sends the driver one row per fold.
        by_fold_df = totals_df.withColumn("part", spark_partition_id()).repartition(
            "fold"
        )
        sorted_df = by_fold_df.sortWithinPartitions("fold", "part")
        merged_df = sorted_df.mapInArrow(
            perceptron.merge_partition, perceptron.TOTALS_SCHEMA
        )
        return perceptron.sum_totals_by_fold(merged_df.toArrow().to_batches())


def _compute_fold_digests(cards: DataFrame) -> list[int]:
    """Return one digest per fold. Null inputs are replaced with NaN because hashing skips nulls."""
    filled_df = cards.withColumn(
        "inputs", expr("transform(inputs, x -> nvl(x, double('NaN')))")
    )
    return [
        row[1]
        for row in sorted(
            filled_df.groupBy("fold").agg(expr(CARDS_DIGEST_EXPR)).collect()
        )
    ]
