"""Experiment job: measure how each optional feature group affects the cross-validation score.

Each experiment varies the inputs of the same base model and writes a run folder, making it a
candidate for stacking. All experiments share one encoded table and the same folds.
"""

from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardsignal.features.profiles import ProfileSpec
from cardsignal.features.table import (
    CARD_CATEGORY_PREFIX,
    OPTIONAL_FEATURES,
    get_model_input_columns,
)
from cardsignal.plans.recipes import Recipe
from cardsignal.plans.training import select_inputs, build_training_set, fit_run
from cardsignal.plans.workspace import Workspace
from cardsignal.sources.scratch import temporary_table
from cardsignal.sources.tables import LOG_TABLES

BASE = "base"
MODES = "modes"
NO_CARD_CODES = "no_card_codes"

# Experiments that derive columns from the feature table, mapped to ``OPTIONAL_FEATURES`` keys.
EXPERIMENT_FEATURE_GROUPS = {
    "sum_product": ("outlier_rate_combinations",),
    "tenure": ("activation_calendar", "tenure_interactions"),
    "lifetime": ("lifetime_combinations",),
}
EXPERIMENTS = (BASE, *EXPERIMENT_FEATURE_GROUPS, MODES, NO_CARD_CODES)

# Purchase columns whose per-card mode in each log table is added by the ``modes`` experiment.
MODE_COLUMNS = (
    *("month", "day", "hour", "weekofyear", "weekday"),
    *("category_1", "category_2", "category_3"),
)


class ExperimentResult(NamedTuple):
    """An experiment's feature and card counts, per-fold validation loss, score and run folder."""

    name: str
    n_features: int
    cards: int
    fold_losses: list[float]
    score: float
    folder: str


def run_experiments(
    workspace: Workspace,
    recipe: Recipe,
    dropped: Iterable[str] = (),
    names: Sequence[str] = EXPERIMENTS,
) -> list[ExperimentResult]:
    """Run the named experiments, reusing the results of any already completed.

    ``dropped`` applies only to the base inputs, so added feature groups are always complete.
    """
    if unknown := sorted(set(names) - set(EXPERIMENTS)):
        raise ValueError(f"no such experiments: {', '.join(unknown)}")
    features = workspace.features()
    base_cols = get_model_input_columns(
        features.columns, dropped, recipe.dropped_prefixes
    )
    inputs_by_experiment = {}
    for name in names:
        features, added_cols = _add_feature_group(workspace, features, name)
        excluded_prefixes = [CARD_CATEGORY_PREFIX] if name == NO_CARD_CODES else []
        inputs_by_experiment[name] = [
            *get_model_input_columns(base_cols, dropped_prefixes=excluded_prefixes),
            *added_cols,
        ]

    @cache
    def get_training_set():
        unused_cols = set(features.columns).difference(*inputs_by_experiment.values())
        cards, all_inputs = select_inputs(features, recipe, unused_cols)
        # Encoding scans the cards several times, so materialize them to join the modes only once.
        with temporary_table(cards) if MODES in names else nullcontext(cards) as joined:
            return build_training_set(
                recipe, recipe.learner.encode(joined, all_inputs), all_inputs
            )

    def run_experiment(experiment: tuple[str, list[str]]) -> ExperimentResult:
        name, input_cols = experiment
        fitted_run = fit_run(
            workspace, name, recipe, get_training_set().only(input_cols)
        )
        fold_losses = [curve.best_loss for curve in fitted_run.result.curves.values()]
        num_cards = get_training_set().labelled.count()
        return ExperimentResult(
            name,
            len(input_cols),
            num_cards,
            fold_losses,
            fitted_run.score,
            fitted_run.folder,
        )

    lineage = [workspace.features_origin(), recipe]
    records = workspace.stages.each(
        "experiment",
        lineage,
        list(inputs_by_experiment.items()),
        run_experiment,
        lambda: get_training_set().validations_at_once,
    )
    return [ExperimentResult(*record) for record in records]


def _add_feature_group(
    workspace: Workspace, features: DataFrame, experiment_name: str
) -> tuple[DataFrame, list[str]]:
    """Add an experiment's features, returning the enriched table and the new column names."""
    enriched = features
    for feature_group in EXPERIMENT_FEATURE_GROUPS.get(experiment_name, ()):
        enriched = enriched.withColumns(
            OPTIONAL_FEATURES[feature_group](workspace.settings)
        )
    for prefix in LOG_TABLES if experiment_name == MODES else ():
        modes = workspace.profile(
            ProfileSpec(prefix, dict.fromkeys(MODE_COLUMNS, ("mode",)))
        )
        enriched = enriched.join(modes.rows, "card_id", "left")
    return enriched, [
        column for column in enriched.columns if column not in features.columns
    ]
