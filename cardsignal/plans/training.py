"""Training job that reads the source tables and writes a run directory.

``<output>/runs/<run>_<score>`` contains ``oof.csv`` and ``submission.csv``, the recipe in
``params.json``, the scores in ``scores.json``, the loss per iteration in ``curves.json`` and, for
tree models, the ranked features in ``importance.csv``. Boosted trees and networks are checkpointed
under ``<output>/fits/<run>`` during training, and a restarted job resumes from those checkpoints.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features.cards import drop_outliers
from cardsignal.features.table import get_model_input_columns
from cardsignal.functions.names import quoted
from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.ensembles import Tree, compute_split_importances
from cardsignal.models.fit_saves import CHECKPOINT_INTERVAL, FitSaves
from cardsignal.models.network import DenseNetwork
from cardsignal.models.validation import CrossValidation, LossCurve, TrainingSet
from cardsignal.operators import metrics
from cardsignal.operators.predictions import SPLITS, attach_prediction
from cardsignal.plans.recipes import Recipe
from cardsignal.plans.workspace import Workspace
from cardsignal.session import run_concurrently, create_small_df
from cardsignal.sources import files
from cardsignal.sources.importance_reports import write_importance_report
from cardsignal.sources.runs import publishing, format_scored_name, write_predictions
from cardsignal.sources.scratch import checkpoint, temporary_table

FIRST_STAGE_INPUT = "outlier_prob"

logger = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """A finished run's directory (relative to the runs root), pooled score and CV result."""

    folder: str
    score: float
    result: CrossValidation

    @property
    def predictions(self) -> DataFrame:
        return self.result.predictions


def train_run(
    workspace: Workspace,
    name: str,
    recipe: Recipe,
    dropped: Iterable[str] = (),
    outlier_scores: DataFrame | None = None,
    pause_after: int | None = None,
) -> RunResult:
    """Cross-validate ``recipe`` on all features except ``dropped`` and write the run directory.

    ``outlier_scores`` are classifier predictions to add as an extra feature. With ``pause_after``,
    boosted trees and networks train for at most that many additional rounds and then raise
    ``FitPaused``, so a long fit can be split across several job executions.
    """
    training = prepare_training(workspace, recipe, dropped, outlier_scores)
    return fit_run(workspace, name, recipe, training, pause_after=pause_after)


def fit_run(
    workspace: Workspace,
    name: str,
    recipe: Recipe,
    training: TrainingSet,
    with_importances: bool = True,
    pause_after: int | None = None,
) -> RunResult:
    """Like ``train_run``, but take a prepared training set that can be reused across runs."""
    learner = recipe.learner
    if isinstance(learner, BoostedTrees):
        models = learner.fit_folds(
            training, get_checkpoint_store(workspace, name, recipe, pause_after)
        )
        result = learner.validation_of(training, models)
    elif isinstance(learner, DenseNetwork):
        result = learner.cross_validate(
            training, get_checkpoint_store(workspace, name, recipe, pause_after)
        )
    elif pause_after is None:
        result = learner.cross_validate(training)
    else:
        raise ValueError("only boosted trees and networks can be paused")
    resolved_recipe = replace(recipe, shards=training.shards)
    feature_names = training.names if with_importances else ()
    return publish_run(result, resolved_recipe, workspace.runs_dir, name, feature_names)


def get_checkpoint_store(
    workspace: Workspace, name: str, recipe: Recipe, pause_after: int | None = None
) -> FitSaves | None:
    """Return the checkpoint store for ``name``, or None if checkpointing and pausing are off."""
    if recipe.save_every is None and pause_after is None:
        return None
    interval = CHECKPOINT_INTERVAL if recipe.save_every is None else recipe.save_every
    return FitSaves(
        workspace.spark,
        files.safe_join(workspace.fits_dir, name),
        interval,
        pause_after,
    )


def prepare_training(
    workspace: Workspace,
    recipe: Recipe,
    dropped: Iterable[str] = (),
    outlier_scores: DataFrame | None = None,
) -> TrainingSet:
    """Select the recipe's cards and features, encode them for its learner and assign folds."""
    cards, names = select_inputs(workspace.features(), recipe, dropped, outlier_scores)
    # Encoding scans the cards several times, so materialize the scores join to avoid repeating it.
    with (
        nullcontext(cards) if outlier_scores is None else temporary_table(cards)
    ) as joined:
        return build_training_set(recipe, recipe.learner.encode(joined, names), names)


def select_inputs(
    cards: DataFrame,
    recipe: Recipe,
    dropped: Iterable[str] = (),
    outlier_scores: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the recipe's subset of the feature table, with ``label``, and the feature names."""
    names = get_model_input_columns(cards.columns, dropped, recipe.dropped_prefixes)
    if not names:
        raise ValueError("no feature is left to train on")
    if outlier_scores is not None:
        cards = attach_prediction(cards, outlier_scores, FIRST_STAGE_INPUT)
        names.append(FIRST_STAGE_INPUT)
    if recipe.without_outliers:
        cards = drop_outliers(cards)
    label = f"double({recipe.label}) AS label"
    return cards.selectExpr("card_id", "outliers", label, *map(quoted, names)), names


def build_training_set(
    recipe: Recipe, encoded: DataFrame, names: Sequence[str]
) -> TrainingSet:
    """Assign the encoded cards to the recipe's folds and shards."""
    strata = "outliers" if recipe.stratified else None
    return TrainingSet.deal(encoded, names, recipe.folds, strata, recipe.shards)


def publish_run(
    result: CrossValidation,
    recipe: Recipe,
    root: str,
    name: str,
    feature_names: Sequence[str] = (),
) -> RunResult:
    """Score the out-of-fold predictions and write the run directory, replacing any earlier one.

    If ``feature_names`` is given, also write a feature importance report for tree models.
    """
    predictions = checkpoint(result.predictions)
    spark = predictions.sparkSession
    scores = score_folds(predictions, recipe.metrics)
    log_scores(name, scores)
    score = scores[0][recipe.metrics[0]]
    run = RunResult(
        format_scored_name(name, score), score, result._replace(predictions=predictions)
    )

    run_dir = files.safe_join(root, run.folder)
    documents = {
        "params": {"kind": type(recipe.learner).__name__, **asdict(recipe)},
        "scores": scores,
        "curves": {fold: asdict(curve) for fold, curve in result.curves.items()},
    }

    def write_split(split: str) -> None:
        write_predictions(
            predictions.filter(predictions.split == split), f"{run_dir}/{split}.csv"
        )

    def write_importances() -> None:
        importances = fold_importances(
            spark, result.ensembles, feature_names, recipe.relative_importance
        )
        write_importance_report(importances, run_dir)

    writers = [partial(write_split, split) for split in SPLITS]
    if feature_names and result.ensembles:
        writers.append(write_importances)
    with publishing(spark, root, {name: run.folder}):
        for stem, document in documents.items():
            files.write_json(spark, f"{run_dir}/{stem}.json", document)
        run_concurrently(spark, lambda write: write(), writers)
    return run


def score_folds(predictions: DataFrame, metric_names: Sequence[str]) -> list[dict]:
    """Return one record of the given metrics per fold, starting with the pooled fold 0."""
    held_out = predictions.filter("label IS NOT NULL")
    scores = metrics.fold_scores(
        held_out, [name for name in metric_names if name != "auc"]
    )
    if "auc" in metric_names:
        auc_scores = metrics.roc_auc(metrics.with_pooled_fold(held_out), by=["fold"])
        scores = scores.join(auc_scores.select("fold", "auc"), "fold")
    return [row.asDict() for row in sorted(scores.collect())]


def log_scores(name: str, scores: Iterable[dict]) -> None:
    for record in scores:
        fold = (
            "pooled"
            if record["fold"] == metrics.POOLED_FOLD
            else f"fold {record['fold']}"
        )
        values = ", ".join(
            f"{key} {value}" for key, value in record.items() if key != "fold"
        )
        logger.info("%s, %s: %s", name, fold, values)


def fold_importances(
    spark: SparkSession,
    ensembles: Mapping[int, Sequence[Tree]],
    feature_names: Sequence[str],
    relative: bool = False,
) -> DataFrame:
    """Return ``splits``, ``gain`` and ``importance`` = ln(1 + gain) per fold and feature.

    If ``relative``, importance is computed from the feature's fraction of the model's total gain.
    """
    rows = []
    per_fold = compute_split_importances(spark, list(ensembles.values()), feature_names)
    for fold, totals in zip(ensembles, per_fold, strict=True):
        normalizer = (sum(total.gain for total in totals) or 1.0) if relative else 1.0
        rows += [
            (fold, *total, math.log1p(total.gain / normalizer)) for total in totals
        ]
    schema = "fold int, feature string, splits bigint, gain double, importance double"
    return create_small_df(spark, rows, schema)


def curve_table(spark: SparkSession, curves: dict[int, LossCurve]) -> DataFrame:
    """Return the training and validation loss per fold and iteration, flagging each fold's best."""
    rows = [
        (fold, iteration, *losses, iteration == curve.best_iteration)
        for fold, curve in curves.items()
        for iteration, losses in enumerate(
            zip(curve.train, curve.valid, strict=True), start=1
        )
    ]
    schema = (
        "fold int, iteration int, train_loss double, valid_loss double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)
