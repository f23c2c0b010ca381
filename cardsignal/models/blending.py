"""Cross-validation and forward selection of linear blends using per-fold moments.

Each fold's model is fitted from the other folds' moments and evaluated on its own, so a full
cross-validation takes a single pass over the data.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsignal.functions.literals import array_literal_sql
from cardsignal.models.linear import SOLVERS, LinearModel, huber
from cardsignal.operators.metrics import POOLED_FOLD
from cardsignal.operators.moments import Moments, InsufficientRowsError, moments_by
from cardsignal.session import run_concurrently

DEFAULT_BLEND = "bayesian_ridge"
BLENDS = (*SOLVERS, "huber")

# Maximum number of values that forward selection holds in memory to avoid one pass per step.
MOMENT_CELLS_LIMIT = 2_000_000
# Scores are rounded to this many decimals so that ties do not depend on summation order.
SCORE_DECIMALS = 12

FoldMoments = Mapping[int, Moments]


class Blend(NamedTuple):
    """One linear model per fold, with the moments of each fold's held-out cards."""

    models: Mapping[int, LinearModel]
    held_out: FoldMoments

    @property
    def cards(self) -> int:
        return sum(moments.count for moments in self.held_out.values())

    @property
    def score(self) -> float:
        """The pooled out-of-fold RMSE."""
        errors = (
            model.squared_error(self.held_out[fold])
            for fold, model in self.models.items()
        )
        return math.sqrt(sum(errors) / self.cards)

    def fold_scores(self) -> list[dict]:
        """Return the pooled RMSE (reported as fold 0), followed by the RMSE of each fold."""
        return [{"fold": POOLED_FOLD, "cards": self.cards, "rmse": self.score}] + [
            {
                "fold": fold,
                "cards": moments.count,
                "rmse": self.models[fold].rmse(moments),
            }
            for fold, moments in self.held_out.items()
        ]

    def predict(self, cards: DataFrame) -> DataFrame:
        """Add the out-of-fold ``prediction``. Cards without a fold get the mean of all models."""
        coefs = {
            fold: np.append(m.weights, m.intercept) for fold, m in self.models.items()
        }
        mean_coefs = np.mean(list(coefs.values()), axis=0)
        coef_matrix = [
            coefs.get(fold, mean_coefs).tolist() for fold in range(max(coefs) + 1)
        ]
        num_members = len(mean_coefs) - 1
        dot_product_sql = " + ".join(
            f"_terms[{i}] * predictions[{i}]" for i in range(num_members)
        )
        coefs_col = expr(
            f"{array_literal_sql(coef_matrix, 'array<double>')}[zeroifnull(fold)]"
        )
        prediction = expr(f"{dot_product_sql} + _terms[{num_members}]")
        coefs_df = cards.withColumn("_terms", coefs_col)
        return coefs_df.withColumn("prediction", prediction).drop("_terms")


class SelectionStep(NamedTuple):
    """A forward selection step: the added member and the resulting blend's card count and score."""

    slot: int
    cards: int
    score: float


def fit_blend(cards: DataFrame, members: int, kind: str = DEFAULT_BLEND) -> Blend:
    """Cross-validate a blend.

    ``cards`` must be materialized, with ``fold``, ``label`` and ``predictions`` without nulls.
    """
    if kind not in BLENDS:
        raise ValueError(f"the blend must be one of {', '.join(BLENDS)}")
    labelled_df = cards.filter("fold IS NOT NULL")
    vectors_df = labelled_df.selectExpr(
        "fold", "array_append(predictions, label) AS vector"
    )
    group_moments = moments_by(vectors_df, "vector", members + 1, ["fold"])
    held_out = {fold: moments for (fold,), moments in group_moments.items()}
    if kind in SOLVERS:
        return _solve_folds(held_out, SOLVERS[kind])

    def fit_fold(fold: int) -> LinearModel:
        return huber(
            labelled_df.filter(f"fold != {fold}"),
            "predictions",
            _pool_other_folds(held_out, fold),
        )

    models = run_concurrently(cards.sparkSession, fit_fold, held_out)
    return Blend(dict(zip(held_out, models, strict=True)), held_out)


def select_members(cards: DataFrame, num_candidates: int) -> list[SelectionStep]:
    """Select blend members by greedy forward selection, breaking ties by the lowest slot.

    ``cards`` must be materialized and labelled; ``predictions`` may contain nulls. Each set of
    members is scored on the cards for which all of them have a prediction.
    """
    moments_fn = _make_single_pass_moments_fn(
        cards, num_candidates
    ) or _make_per_step_moments_fn(cards)
    steps: list[SelectionStep] = []
    while len(steps) < num_candidates:
        selected = [step.slot for step in steps]
        remaining = [slot for slot in range(num_candidates) if slot not in selected]
        trials = [
            _try_step(slot, folds)
            for slot, folds in moments_fn(selected, remaining).items()
        ]
        best = min(
            filter(None, trials), key=lambda step: (step.score, step.slot), default=None
        )
        if best is None or (steps and best.score >= steps[-1].score):
            break
        steps.append(best)
    return steps


def _pool_other_folds(held_out: FoldMoments, fold: int) -> Moments:
    return Moments.pooled(
        moments for other, moments in held_out.items() if other != fold
    )


def _solve_folds(
    held_out: FoldMoments, solver: Callable[[Moments], LinearModel]
) -> Blend:
    return Blend(
        {fold: solver(_pool_other_folds(held_out, fold)) for fold in held_out}, held_out
    )


def _try_step(slot: int, held_out: FoldMoments) -> SelectionStep | None:
    """Score the step that adds ``slot``. Return None if the members share too few cards to fit."""
    try:
        blend = _solve_folds(held_out, SOLVERS[DEFAULT_BLEND])
    except InsufficientRowsError:
        return None
    return SelectionStep(slot, blend.cards, round(blend.score, SCORE_DECIMALS))


CandidateMomentsFn = Callable[[Sequence[int], Sequence[int]], dict[int, FoldMoments]]


def _make_single_pass_moments_fn(
    cards: DataFrame, num_candidates: int
) -> CandidateMomentsFn | None:
    """Build a function that serves every selection step from moments aggregated in one pass.

    Cards are grouped by fold and by which predictions are non-null. Returns None if the groups'
    moments would exceed ``MOMENT_CELLS_LIMIT``.
    """
    coverage_df = cards.selectExpr(
        "fold",
        "array_join(transform(predictions, p -> if(p IS NULL, '0', '1')), '') AS coverage",
        "array_append(transform(predictions, p -> coalesce(p, 0)), label) AS vector",
    )
    max_groups = MOMENT_CELLS_LIMIT // (num_candidates + 1) ** 2
    if (
        len(coverage_df.select("fold", "coverage").distinct().take(max_groups + 1))
        > max_groups
    ):
        return None
    group_moments = moments_by(
        coverage_df, "vector", num_candidates + 1, ["fold", "coverage"]
    )

    def pool_moments(slots: list[int]) -> FoldMoments:
        by_fold = defaultdict(list)
        for (fold, coverage), moments in group_moments.items():
            if all(coverage[slot] == "1" for slot in slots):
                by_fold[fold].append(moments)
        return {
            fold: Moments.pooled(parts).of([*slots, num_candidates])
            for fold, parts in by_fold.items()
        }

    def compute_moments(
        selected: Sequence[int], remaining: Sequence[int]
    ) -> dict[int, FoldMoments]:
        return {
            slot: folds
            for slot in remaining
            if (folds := pool_moments([*selected, slot]))
        }

    return compute_moments


def _make_per_step_moments_fn(cards: DataFrame) -> CandidateMomentsFn:
    """Build a function that computes the moments for all remaining candidates in one pass per step.

    Each candidate's moments cover that candidate together with the selected members.
    """

    def compute_moments(
        selected: Sequence[int], remaining: Sequence[int]
    ) -> dict[int, FoldMoments]:
        predictions_sql = "".join(
            f"predictions[{slot}], " for slot in [*selected, "slot"]
        )
        vectors_df = (
            cards.withColumn(
                "slot", expr(f"explode({array_literal_sql(remaining, 'int')})")
            )
            .selectExpr("slot", "fold", f"array({predictions_sql}label) AS vector")
            .filter("size(array_compact(vector)) = size(vector)")
        )
        moments_by_slot = defaultdict(dict)
        group_moments = moments_by(
            vectors_df, "vector", len(selected) + 2, ["slot", "fold"]
        )
        for (slot, fold), moments in group_moments.items():
            moments_by_slot[slot][fold] = moments
        return moments_by_slot

    return compute_moments
