"""The cached training table and running scores shared by the boosted models of all folds."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsignal.functions.literals import array_literal_sql
from cardsignal.models.ensembles import Tree, with_packed_inputs, with_ensemble_sums
from cardsignal.models.validation import (
    MAX_SHARD_CARDS,
    MIN_SHARDS,
    SHARD_CARDS,
    FoldModel,
    TrainingSet,
)
from cardsignal.sources.scratch import cached, temporary_table

ROUNDS_BETWEEN_STORES = 10

_UPDATED_SCORES_EXPR = "zip_with(scores, sums, (score, sum) -> score + sum)"


def balanced_partition_count(min_partitions: int, num_cores: int) -> int:
    """Return the smallest partition count that divides or is a multiple of ``num_cores``.

    This avoids idle cores during a pass. The search runs from ``min_partitions`` to just below
    twice that, and falls back to ``min_partitions``.
    """
    candidates = (
        n
        for n in range(min_partitions, 2 * min_partitions)
        if n % num_cores == 0 or num_cores % n == 0
    )
    return next(candidates, min_partitions)


class RunningScores:
    """The labelled rows with ``scores``, an array of the current raw score from each fold's model.

    Recent trees are applied on the fly. Every few rounds the table is checkpointed to shared
    storage with updated scores, which bounds the cost of a round and means a lost executor only
    requires a reread.

    Every partition emits a histogram for every node, so partitions are few and large. Cores that
    would otherwise be idle process the same partitions for other folds.
    """

    def __init__(
        self, training: TrainingSet, models: Mapping[int, FoldModel], size: int
    ):
        self._resources = ExitStack()
        self._folds = list(models)
        self._width = len(training.names)
        shards_per_fold = math.ceil(training.shards / len(models))
        num_cores = training.rows.sparkSession.sparkContext.defaultParallelism
        self._parts = balanced_partition_count(
            max(shards_per_fold, math.ceil(size / MAX_SHARD_CARDS), MIN_SHARDS),
            num_cores,
        )
        self._teams = max(
            min(num_cores, size * len(models) // SHARD_CARDS) // self._parts, 1
        )
        self._starts = array_literal_sql(
            (model.start for model in models.values()), "double"
        )
        packed_df = self._spread(with_packed_inputs(training.labelled))
        initial_df = packed_df.withColumn("scores", F.expr(self._starts))
        self._hold(
            self._advanced(initial_df, [model.trees for model in models.values()])
        )

    def make_room(self) -> int:
        """Checkpoint the table if due, and return how many rounds may run before the next call."""
        if max(map(len, self._recent.values())) >= ROUNDS_BETWEEN_STORES:
            # The previous table is released only once the new one has been written from it.
            with self._resources.pop_all():
                updated_df = self._advanced(self._table, list(self._recent.values()))
                checkpoint_df = self._resources.enter_context(
                    temporary_table(updated_df)
                )
            self._hold(self._spread(checkpoint_df))
        return ROUNDS_BETWEEN_STORES - max(map(len, self._recent.values()))

    def teams(self, folds: Sequence[int]) -> list[Sequence[int]]:
        """Split ``folds`` round-robin into groups, each processed by its own tasks."""
        return [
            folds[offset :: self._teams]
            for offset in range(min(self._teams, len(folds)))
        ]

    def scored_by(self, folds: Sequence[int]) -> DataFrame:
        """Return all rows with packed ``inputs`` and a ``score_<fold>`` column per given fold."""
        df = self._table
        recent_trees = [self._recent[fold] for fold in folds]
        score_exprs = {fold: f"scores[{self._folds.index(fold)}]" for fold in folds}
        if any(recent_trees):
            df = with_ensemble_sums(df, recent_trees, self._width)
            score_exprs = {
                fold: f"{score_exprs[fold]} + sums[{i}]" for i, fold in enumerate(folds)
            }
        aliased_exprs = (
            f"{expr} AS score_{fold}" for fold, expr in score_exprs.items()
        )
        return df.selectExpr("card_id", "fold", "inputs", "label", *aliased_exprs)

    def add(self, fold: int, tree: Tree) -> None:
        self._recent[fold].append(tree)

    def at_start(self, *aggregates: Column) -> dict[int, tuple]:
        """Aggregate ``label`` and the initial ``score`` over each fold's training rows."""
        initial_df = self._table.selectExpr(
            "fold", "label", f"posexplode({self._starts}) (at, score)"
        )
        train_df = initial_df.filter(
            f"fold != {array_literal_sql(self._folds, 'int')}[at]"
        )
        totals = train_df.groupBy("at").agg(*aggregates).collect()
        return {self._folds[row.at]: row[1:] for row in totals}

    def measure(
        self, loss: Callable[[Column, Column], Column]
    ) -> Iterator[tuple[int, float, float]]:
        """Return (fold, training loss, validation loss) for each tree added since the last call.

        All trees are evaluated in one pass. ``loss`` aggregates labels and scores, and must ignore
        null labels.
        """
        pending = [
            (fold, trees[: tree_idx + 1])
            for fold, trees in self._recent.items()
            for tree_idx in range(self._measured[fold], len(trees))
        ]
        self._measured = {fold: len(trees) for fold, trees in self._recent.items()}
        folds, ensembles = zip(*pending, strict=True)
        valid_fold_sql = f"{array_literal_sql(folds, 'int')}[step]"
        score = F.expr(
            f"scores[{array_literal_sql(map(self._folds.index, folds), 'int')}[step]] + sum"
        )
        masked_labels = (
            F.expr(f"if(fold {op} {valid_fold_sql}, label, NULL)") for op in ("!=", "=")
        )
        losses_df = (
            with_ensemble_sums(self._table, ensembles, self._width)
            .selectExpr("fold", "label", "scores", "posexplode(sums) AS (step, sum)")
            .groupBy("step")
            .agg(*(loss(label, score) for label in masked_labels))
        )
        return (
            (folds[step], train_loss, valid_loss)
            for step, train_loss, valid_loss in sorted(losses_df.collect())
        )

    def close(self) -> None:
        self._resources.close()

    def _spread(self, cards: DataFrame) -> DataFrame:
        """Resize to the target partition count. Any layout works, so coalesce to skip a shuffle."""
        can_coalesce = cards.rdd.getNumPartitions() >= self._parts
        return (
            cards.coalesce(self._parts)
            if can_coalesce
            else cards.repartition(self._parts)
        )

    def _hold(self, table: DataFrame) -> None:
        # Tag the plan with a unique id. Otherwise fits on the same data would share a cache entry,
        # and the first to finish would unpersist it.
        tagged_df = table.withColumn("fit", lit(uuid.uuid4().int >> 65))
        self._table = self._resources.enter_context(cached(tagged_df))
        self._recent: dict[int, list[Tree]] = {fold: [] for fold in self._folds}
        self._measured = dict.fromkeys(self._folds, 0)

    def _advanced(self, table: DataFrame, trees: list[list[Tree]]) -> DataFrame:
        if not any(trees):
            return table
        summed_df = with_ensemble_sums(table, trees, self._width)
        return summed_df.withColumn("scores", F.expr(_UPDATED_SCORES_EXPR)).drop("sums")
