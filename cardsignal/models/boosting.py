"""Cross-validated gradient-boosted trees with early stopping.

MLlib's boosting loop is not used because it does not apply the learning rate to the first tree,
cannot resume training and cannot weight rows by their Hessian. MLlib's decision trees are not used
either, because each one would rescan the data for split thresholds and bin it again.

All fold models are trained together on one DataFrame. Results are independent of partitioning:
sampling is keyed on the card ID, every bin is a split candidate, and all sums are exact.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, when

from cardsignal.functions.literals import literal_sql
from cardsignal.models.binning import MAX_BINS, bin_inputs
from cardsignal.models.ensembles import Tree, TreeGrower, with_ensemble_sums
from cardsignal.models.fit_saves import FitSaves
from cardsignal.models.histograms import TreeLimits
from cardsignal.models.objectives import OBJECTIVES, Objective
from cardsignal.models.running_scores import RunningScores
from cardsignal.models.validation import (
    CARDS_DIGEST_EXPR,
    CrossValidation,
    FoldModel,
    LossCurve,
    TrainingSet,
    select_prediction_columns,
    get_loss_curves,
)
from cardsignal.operators.metrics import metric
from cardsignal.operators.sampling import (
    GradientRates,
    GradientSampleSpec,
    gradient_weights,
    is_sampled,
)
from cardsignal.session import run_concurrently
from cardsignal.sources.scratch import cached

# A double has a 53-bit significand. The spare bits are headroom for later trees, whose sums may
# exceed those of the first.
SUM_BITS = 48


class Units(NamedTuple):
    """Power-of-two quantization units for each card's weight and Newton step.

    The units are as small as possible while keeping a tree's sums exact in double precision: for
    10,000 equally weighted cards, less than 1e-5 of a typical step. Without quantization, ties
    between splits would depend on summation order, and therefore on partitioning.
    """

    weight: float
    step: float

    @classmethod
    def of(
        cls, num_cards: int, weight_sum: float | None, sum_squares: float
    ) -> "Units":
        """Derive units from the weight sum (None if unweighted) and weighted squared step sum."""
        # Each card's bit budget is shared between its weight and its step, which counts twice.
        precision = (num_cards / 2**SUM_BITS) ** (1 / 3)
        weight = (
            1.0
            if weight_sum is None
            else _next_power_of_two(precision * weight_sum / num_cards)
        )
        return cls(
            weight, _next_power_of_two(math.sqrt(sum_squares / weight / 2**SUM_BITS))
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree learner with defaults tuned for the loyalty score.

    Attributes:
        objective: ``squared``, ``logistic`` or ``quartic``. Early stopping monitors this loss.
        learning_rate: Shrinkage factor applied to each tree's output.
        max_iterations: Maximum number of trees per model.
        patience: Number of iterations without a validation improvement before training stops.
            The model is then truncated to its best iteration.
        max_depth: Maximum tree depth.
        min_data_in_leaf: Minimum number of training cards in a leaf.
        min_child_weight: Minimum Hessian sum in a leaf. For squared error, each Hessian is 1.
        subsample: Fraction of training cards sampled for each tree, keyed on the card ID.
        colsample_bytree: Fraction of features considered at each split.
        gradient_rates: If set, use gradient-based sampling for every tree after the first.
        seed: Random seed. Defaults to 2^(k - 1) for the model of fold k.
        max_bins: Maximum number of bins per feature.
    """

    objective: str = "squared"
    learning_rate: float = 0.01
    max_iterations: int = 10_000
    patience: int = 200
    max_depth: int = 7
    min_data_in_leaf: int = 42
    min_child_weight: float = 0.0
    subsample: float = 1.0
    colsample_bytree: float = 0.5665
    gradient_rates: GradientRates | None = None
    seed: int | None = None
    max_bins: int = MAX_BINS

    def __post_init__(self):
        if self.objective not in OBJECTIVES:
            raise ValueError(f"the objective must be one of {', '.join(OBJECTIVES)}")
        if min(self.max_iterations, self.patience) < 1:
            raise ValueError("max_iterations and patience must be at least 1")
        if not all(
            0 < s <= 1
            for s in (self.learning_rate, self.subsample, self.colsample_bytree)
        ):
            raise ValueError(
                "the learning rate and sampling shares must be above 0 and at most 1"
            )

    def encode(self, cards: DataFrame, feature_names: Sequence[str]) -> DataFrame:
        return bin_inputs(cards, feature_names, self.max_bins)

    def cross_validate(self, training: TrainingSet) -> CrossValidation:
        return self.validation_of(training, self.fit_folds(training))

    def fit_folds(
        self, training: TrainingSet, checkpoints: FitSaves | None = None
    ) -> dict[int, FoldModel]:
        """Train one model per fold without generating predictions.

        If ``checkpoints`` is given, resume from the latest one with the same data and settings.
        """
        aggs = (
            F.count("*"),
            F.sum("label"),
            expr(CARDS_DIGEST_EXPR),
            F.max(array_max("inputs")),
        )
        fold_stats = sorted(training.labelled.groupBy("fold").agg(*aggs).collect())
        models = {}
        for fold in training.folds:
            counts, label_sums = zip(
                *(row[1:3] for row in fold_stats if row.fold != fold), strict=True
            )
            curve = LossCurve(self.max_iterations, self.patience)
            models[fold] = FoldModel(
                [], self.loss.start(sum(label_sums) / sum(counts)), curve
            )
        if checkpoints is not None:
            checkpoints = checkpoints.of(
                [self, list(training.names), [row[3] for row in fold_stats]]
            )
            models = checkpoints.restore_trees(models)
        if _active_folds(models):
            num_cards = sum(row[1] for row in fold_stats)
            bins = max(row[4] for row in fold_stats) + 1
            with closing(RunningScores(training, models, num_cards)) as scores:
                _BoostingTrainer(self, training, models, scores, bins).run(checkpoints)
        return {fold: model.at_its_best() for fold, model in models.items()}

    def validation_of(
        self, training: TrainingSet, models: dict[int, FoldModel]
    ) -> CrossValidation:
        """Build the cross-validation result by applying the fitted ``models`` to ``training``."""
        predictions_df = select_prediction_columns(
            self.predict(training.rows, list(models.values()))
        )
        return CrossValidation(predictions_df, get_loss_curves(models), models)

    def predict(self, cards: DataFrame, models: Sequence[FoldModel]) -> DataFrame:
        """Apply ``models``, ordered by fold starting at 1, in one pass over the encoded cards.

        Adds ``model_predictions`` with every model's output, and ``prediction`` with the
        out-of-fold output. Cards without a ``fold`` get the mean of all models.
        """
        sums_df = with_ensemble_sums(cards, [model.trees for model in models])
        prediction_cols = [
            self.loss.to_prediction(expr(f"{literal_sql(model.start)} + sums[{index}]"))
            for index, model in enumerate(models)
        ]
        mean_sql = f"aggregate(model_predictions, 0D, (total, one) -> total + one) / {len(models)}"
        return sums_df.select(
            *cards.drop("inputs").columns,
            array(*prediction_cols).alias("model_predictions"),
        ).withColumn(
            "prediction",
            expr(f"coalesce(get(model_predictions, fold - 1), {mean_sql})"),
        )

    @property
    def loss(self) -> Objective:
        return OBJECTIVES[self.objective]


class _BoostingTrainer:
    """Trains the ``models`` of all folds together with Newton boosting, one round at a time."""

    def __init__(
        self,
        settings: BoostedTrees,
        training: TrainingSet,
        models: dict[int, FoldModel],
        scores: RunningScores,
        bins: int,
    ):
        self._settings = settings
        self._training = training
        self._models, self._scores = models, scores
        self._is_weighted = (
            settings.objective != "squared" or settings.gradient_rates is not None
        )
        derivatives = partial(settings.loss.derivatives, col("label"))
        self._derivatives = {fold: derivatives(col(f"score_{fold}")) for fold in models}
        gradient, hessian = derivatives(col("score")).values()
        initial_stats = scores.at_start(
            F.count("*"), F.sum(hessian), F.sum(gradient**2 / hessian)
        )
        self._sizes, self._units = {}, {}
        for fold, (count, weight_sum, sum_squares) in initial_stats.items():
            self._sizes[fold] = count
            self._units[fold] = Units.of(
                count, weight_sum if self._is_weighted else None, sum_squares
            )
        min_cards_for_weight = (
            0 if self._is_weighted else math.ceil(settings.min_child_weight)
        )
        min_cards = max(settings.min_data_in_leaf, min_cards_for_weight)
        min_weight = settings.min_child_weight if self._is_weighted else 0.0
        limits = TreeLimits(len(training.names), bins, min_cards, min_weight)
        self._grower = TreeGrower(limits, settings.max_depth, settings.colsample_bytree)

    def run(self, checkpoints: FitSaves | None) -> None:
        """Train until every model has stopped or ``checkpoints`` raises ``FitPaused``."""
        if checkpoints is None:
            return self._train_to(self._settings.max_iterations)
        for saved_rounds, end_round in checkpoints.stretches(
            get_loss_curves(self._models)
        ):
            self._train_to(end_round)
            checkpoints.add_trees(self._models, saved_rounds)

    @property
    def _rounds(self) -> int:
        return max(len(model.trees) for model in self._models.values())

    def _train_to(self, end_round: int) -> None:
        """Train up to ``end_round``, batch-evaluating rounds that early stopping cannot skip."""
        objective = self._settings.loss

        def compute_loss(label: Column, score: Column) -> Column:
            return metric(objective.metric, label, objective.to_prediction(score))

        while (folds := _active_folds(self._models)) and self._rounds < end_round:
            required_rounds = (
                self._models[fold].curve.iterations_due for fold in folds
            )
            batch_rounds = min(
                self._scores.make_room(), end_round - self._rounds, *required_rounds
            )
            for _round in range(batch_rounds):
                self._grow(folds)
            for fold, train_loss, valid_loss in self._scores.measure(compute_loss):
                self._models[fold].curve.record(train_loss, valid_loss)

    def _grow(self, folds: Sequence[int]) -> None:
        """Add one tree to the model of each fold in ``folds``."""
        settings = self._settings
        spark = self._training.rows.sparkSession
        seeds = {}
        for fold in folds:
            base_seed = (
                pow(2, fold - 1, 2**61 - 1) if settings.seed is None else settings.seed
            )
            seeds[fold] = base_seed + len(self._models[fold].trees)
        with ExitStack() as stack:
            fold_groups, sample_weights = self._scores.teams(folds), {}
            scored_dfs = run_concurrently(spark, self._scores.scored_by, fold_groups)
            if settings.gradient_rates is not None and self._rounds:
                scored_dfs = [stack.enter_context(cached(df)) for df in scored_dfs]
                sample_weights = self._shares(_union_fold_groups(scored_dfs), seeds)
            jobs = zip(fold_groups, scored_dfs, strict=True)
            step_dfs = run_concurrently(
                spark, lambda job: self._steps(*job, seeds, sample_weights), jobs
            )
            nodes_by_fold = self._grower.grow_together(
                _union_fold_groups(step_dfs), seeds
            )
        for fold in folds:
            self._models[fold].trees.append(
                tree := Tree(nodes_by_fold[fold], settings.learning_rate)
            )
            self._scores.add(fold, tree)

    def _steps(
        self,
        folds: Sequence[int],
        df: DataFrame,
        seeds: dict[int, int],
        sample_weights: dict[int, Column],
    ) -> DataFrame:
        """Compute -gradient / Hessian, weighted by the Hessian so that each leaf is a Newton step.

        Each fold gets its own columns. The step is null for cards excluded from that fold's tree.
        """
        settings, output_cols = self._settings, []
        for fold in folds:
            df = df.withColumns(self._derivatives[fold])
            scale_sql = "1D"
            if sample_weights:
                df = df.withColumn("share", sample_weights[fold])
                scale_sql = "share"
            is_included = expr(f"fold != {fold} AND {scale_sql} > 0")
            if settings.subsample < 1:
                is_included &= is_sampled(
                    "card_id", settings.subsample, f"{seeds[fold]}:tree"
                )
            weight_unit, step_unit = map(literal_sql, self._units[fold])
            weight_sql = f"greatest(rint({scale_sql} * hessian / {weight_unit}), 1) * {weight_unit}"
            step_sql = f"rint(-{scale_sql} * gradient / ({weight_sql}) / {step_unit}) * {step_unit}"
            fold_cols = {f"step_{fold}": when(is_included, expr(step_sql))}
            if self._is_weighted:
                fold_cols[f"weight_{fold}"] = expr(weight_sql)
            df = df.withColumns(fold_cols)
            output_cols = [*output_cols, *fold_cols]
        return df.selectExpr("inputs", *output_cols)

    def _shares(self, df: DataFrame, seeds: dict[int, int]) -> dict[int, Column]:
        """Return each fold's sample weight column for gradient-based sampling."""
        specs = []
        for fold, seed in seeds.items():
            is_training_row = expr(f"fold != {fold} AND score_{fold} IS NOT NULL")
            gradient = self._derivatives[fold]["gradient"]
            specs.append(
                GradientSampleSpec(is_training_row, gradient, self._sizes[fold], seed)
            )
        weights = gradient_weights(df, "card_id", specs, self._settings.gradient_rates)
        return dict(zip(seeds, weights, strict=True))


def _union_fold_groups(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the fold groups' DataFrames by name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, True), dfs)


def _active_folds(models: dict[int, FoldModel]) -> list[int]:
    return [fold for fold, model in models.items() if not model.curve.has_stopped]


def _next_power_of_two(value: float) -> float:
    # The margin keeps rounding error from changing the result when the value is a power of two.
    return math.ldexp(1.0, math.frexp(value * 1.001)[1])
