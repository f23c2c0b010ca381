"""Stacking jobs that blend the predictions of stored runs into the final submission.

Each job writes ``oof_<score>.csv``, ``submission_<score>.csv`` and ``members_<score>.json`` to
the output directory, where the score is the blend's pooled out-of-fold RMSE.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsignal.features.table import split_labeled
from cardsignal.models.blending import DEFAULT_BLEND, fit_blend, select_members
from cardsignal.models.validation import select_prediction_columns, with_folds
from cardsignal.operators.predictions import (
    SPLITS,
    filter_fully_covered,
    align_predictions,
    require_runs,
    splits_per_run,
)
from cardsignal.operators.sampling import assign_folds
from cardsignal.plans.training import log_scores
from cardsignal.session import run_concurrently
from cardsignal.sources import files
from cardsignal.sources.runs import scan_runs, format_scored_name, write_predictions
from cardsignal.sources.scratch import checkpoint

logger = logging.getLogger(__name__)


class StackResult(NamedTuple):
    """The members, pooled out-of-fold RMSE and predictions of a saved blend."""

    members: list[str]
    score: float
    predictions: DataFrame


class SelectedRun(NamedTuple):
    """A run added by forward selection, with the blend's card count and score at that step."""

    run: str
    cards: int
    score: float


def stack_selected(
    cards: DataFrame,
    predictions: DataFrame,
    members: Sequence[str],
    output_dir: str,
    kind: str = DEFAULT_BLEND,
) -> StackResult:
    """Blend the given runs for the ``cards`` that have a prediction from every run."""
    require_runs(predictions, members)
    return _fit_and_write_stack(cards, predictions, list(members), output_dir, kind)


def stack_discovered(
    cards: DataFrame, runs_dir: str, output_dir: str, kind: str = DEFAULT_BLEND
) -> StackResult:
    """Blend all finished, well-formed runs found recursively under ``runs_dir``."""
    predictions = scan_runs(cards.sparkSession, runs_dir)
    return _fit_and_write_stack(
        cards, predictions, list_finished_runs(predictions), output_dir, kind
    )


def stack_greedy(
    cards: DataFrame, predictions: DataFrame, output_dir: str, kind: str = DEFAULT_BLEND
) -> tuple[StackResult, list[SelectedRun]]:
    """Choose members from the finished runs by forward selection, then blend them.

    Candidates are always evaluated with the Bayesian blend; ``kind`` only sets the final blend.
    """
    candidates = list_finished_runs(predictions)
    train, _test = split_labeled(cards.select("card_id", "target"))
    aligned = align_predictions(assign_folds(train, "card_id"), predictions, candidates)
    checkpointed = checkpoint(
        aligned.selectExpr("fold", "target AS label", "predictions")
    )
    selections = [
        SelectedRun(candidates[step.slot], step.cards, step.score)
        for step in select_members(checkpointed, len(candidates))
    ]
    if not selections:
        raise ValueError("no run covers enough training cards to be scored")
    for selection in selections:
        logger.info("adding %s leaves %d cards and gives an RMSE of %.6f", *selection)
    members = [selection.run for selection in selections]
    return (
        _fit_and_write_stack(cards, predictions, members, output_dir, kind),
        selections,
    )


def list_finished_runs(predictions: DataFrame) -> list[str]:
    """Return the runs that have rows in both splits, or raise ``ValueError`` if there are none."""
    run_splits = splits_per_run(predictions)
    finished = [run for run, splits in run_splits.items() if splits >= set(SPLITS)]
    if skipped := sorted(set(run_splits) - set(finished)):
        logger.warning(
            "skipping runs without rows in both splits: %s", ", ".join(skipped)
        )
    if not finished:
        raise ValueError("there is no finished run to stack")
    return finished


def _fit_and_write_stack(
    cards: DataFrame,
    predictions: DataFrame,
    members: list[str],
    output_dir: str,
    kind: str,
) -> StackResult:
    spark = cards.sparkSession
    aligned = align_predictions(cards.select("card_id", "target"), predictions, members)
    covered = checkpoint(
        filter_fully_covered(aligned).withColumnRenamed("target", "label")
    )
    cv_df = checkpoint(with_folds(covered))
    blend = fit_blend(cv_df, len(members), kind)
    stacked = select_prediction_columns(blend.predict(cv_df))

    def write_split(split: str) -> None:
        path = f"{output_dir}/{format_scored_name(split, blend.score)}.csv"
        write_predictions(stacked.filter(stacked.split == split), path)

    run_concurrently(spark, write_split, SPLITS)
    summary = {"members": members, "blend": kind, "scores": blend.fold_scores()}
    files.write_json(
        spark,
        f"{output_dir}/{format_scored_name('members', blend.score)}.json",
        summary,
    )
    log_scores("stack", summary["scores"])
    return StackResult(members, blend.score, stacked)
