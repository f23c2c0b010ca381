"""Resumable random search over boosting hyperparameters (Bergstra and Bengio, 2012).

Trials are independent, so they can run concurrently and in any order. Each trial writes a run
directory, which makes it a candidate for stacking. After an interruption, completed trials are
reused and the rest resume from their checkpointed trees.
"""

import json
import logging
import random
from collections.abc import Iterable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql.functions import col, count, count_if

from cardsignal.operators.metrics import metric
from cardsignal.operators.sampling import GradientRates
from cardsignal.plans.recipes import Recipe
from cardsignal.plans.training import fit_run, prepare_training
from cardsignal.plans.workspace import Workspace
from cardsignal.session import create_small_df
from cardsignal.sources import files
from cardsignal.sources.history import save_records

logger = logging.getLogger(__name__)


class ParamRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` in increments of ``step``."""

    low: float
    high: float
    step: float

    def draw(self, rng: random.Random) -> float:
        num_steps = round((self.high - self.low) / self.step)
        return round(self.low + self.step * rng.randint(0, num_steps), 10)


# Range and step size of each tuned hyperparameter.
SEARCH_SPACE = {
    "learning_rate": ParamRange(0.01, 0.02, 0.001),
    "subsample": ParamRange(0.1, 1.0, 0.01),
    "colsample_bytree": ParamRange(0.01, 1.0, 0.01),
    "max_depth": ParamRange(4, 12, 1),
    "min_data_in_leaf": ParamRange(1, 100, 1),
    "min_child_weight": ParamRange(1.0, 100.0, 0.1),
}

# Gradient-based sampling replaces random subsampling. other_rate is derived as 1 - top_rate.
GRADIENT_SAMPLING_SPACE = {
    "top_rate": ParamRange(0.01, 0.99, 0.01),
    **{name: bounds for name, bounds in SEARCH_SPACE.items() if name != "subsample"},
}


class TrialResult(NamedTuple):
    """A completed trial's hyperparameters, pooled score, run directory and per-fold metrics."""

    number: int
    settings: dict[str, float]
    loss: float
    folder: str
    fold_cards: list[int]
    fold_outliers: list[int]
    fold_rmses: list[float]


def sample_hyperparameters(
    space: Mapping[str, ParamRange], seed: int, trial: int
) -> dict[str, float]:
    """Sample hyperparameters deterministically from the search space, seed and trial number."""
    rng = random.Random(f"{seed}:{trial}")
    params = {name: bounds.draw(rng) for name, bounds in space.items()}
    if "top_rate" in params:
        params["other_rate"] = round(1 - params["top_rate"], 10)
    return params


def get_search_space(recipe: Recipe) -> Mapping[str, ParamRange]:
    """Return the hyperparameter search space for a boosted-tree recipe."""
    return GRADIENT_SAMPLING_SPACE if recipe.learner.gradient_rates else SEARCH_SPACE


def apply_hyperparameters(recipe: Recipe, params: Mapping[str, float]) -> Recipe:
    """Return a copy of the recipe with the given hyperparameters applied."""
    overrides = dict(params)
    if "top_rate" in overrides:
        rates = overrides.pop("top_rate"), overrides.pop("other_rate")
        overrides["gradient_rates"] = GradientRates(*rates)
    return recipe.with_settings(**overrides)


def get_best_trial(trials: Iterable[TrialResult]) -> TrialResult:
    """Return the trial with the lowest loss, breaking ties by lowest trial number."""
    return min(trials, key=lambda trial: (trial.loss, trial.number))


def search(
    workspace: Workspace,
    recipe: Recipe,
    num_trials: int,
    drop_list: Iterable[str] = (),
    name: str = "search",
    seed: int = 0,
    space: Mapping[str, ParamRange] | None = None,
) -> list[TrialResult]:
    """Evaluate ``num_trials`` variants of ``recipe`` on the same folds, reusing completed trials.

    For example, trial 7 writes to ``<output>/runs/<name>/0007_<score>``. All trials are recorded
    in a separate history for this search, ``<output>/history/<name>``.
    """
    drop_list, space = sorted(drop_list), space or get_search_space(recipe)
    get_train_data = cache(lambda: prepare_training(workspace, recipe, drop_list))

    def run_trial(config: tuple[int, dict]) -> TrialResult:
        number, params = config
        trial_recipe = apply_hyperparameters(recipe, params)
        run_name = f"{name}/{number:04d}"
        run = fit_run(
            workspace, run_name, trial_recipe, get_train_data(), with_importances=False
        )
        is_outlier = col("label") < workspace.settings.outlier_below
        folds = run.predictions.filter("fold IS NOT NULL").groupBy("fold")
        per_fold = sorted(
            folds.agg(count("*"), count_if(is_outlier), metric("rmse")).collect()
        )
        _fold_ids, *fold_metrics = map(list, zip(*per_fold, strict=True))
        return TrialResult(number, params, run.score, run.folder, *fold_metrics)

    configs = [
        (number, sample_hyperparameters(space, seed, number))
        for number in range(1, num_trials + 1)
    ]
    dependencies = [workspace.features_origin(), recipe, drop_list, name]
    records = workspace.stages.each(
        "trial",
        dependencies,
        configs,
        run_trial,
        lambda: get_train_data().validations_at_once,
    )
    results = [TrialResult(*record) for record in records]

    history = [
        (f"{name}/{t.number:04d}", json.dumps(t.settings), t.loss) for t in results
    ]
    history_df = create_small_df(
        workspace.spark, history, "run string, params string, loss double"
    )
    save_records(history_df, files.safe_join(workspace.history_dir, name))
    best = get_best_trial(results)
    logger.info("the best trial is %s, with %s", best.folder, best.settings)
    return results
