"""End-to-end pipeline from the four source tables to a submission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardsignal.plans.recipes import FULL_BUDGET, Budget, Recipe
from cardsignal.plans.selection import FeatureSelection
from cardsignal.plans.stacking import stack_selected
from cardsignal.plans.training import train_run
from cardsignal.plans.tuning import search
from cardsignal.plans.workspace import Workspace
from cardsignal.sources.runs import scan_runs
from cardsignal.sources.tables import read_cards


def build_submission(workspace: Workspace, budget: Budget = FULL_BUDGET) -> DataFrame:
    """Select features, classify outliers, regress, tune and stack; return the stacked predictions.

    Each job reads the persisted output of upstream jobs and is marked complete when it finishes.
    When rerun with the same output directory, the pipeline resumes at the first unfinished job.
    """
    spark = workspace.spark
    FeatureSelection(workspace, budget).run()
    dropped = workspace.drop_list()

    classifier = _train_if_missing(
        workspace, "outliers", budget.recipe("outlier_classifier"), dropped
    )
    regression = _train_if_missing(
        workspace, "two_stage", budget.recipe("trees"), dropped, classifier
    )
    trials = search(workspace, budget.recipe("trees"), budget.trials, dropped)
    members = [regression, *(trial.folder for trial in trials)]

    def blend_runs() -> DataFrame:
        cards = read_cards(spark, workspace.data_dir)
        predictions = scan_runs(spark, workspace.runs_dir, members)
        stack = stack_selected(cards, predictions, members, workspace.stack_dir)
        stacked = stack.predictions.withColumnRenamed("label", "target")
        return stacked.withColumn("score", lit(stack.score))

    cache_key = [workspace.features_origin(), budget, members]
    return workspace.stages.table("submission", cache_key, blend_runs).rows


def _train_if_missing(
    workspace: Workspace,
    name: str,
    recipe: Recipe,
    dropped: Sequence[str],
    classifier_dir: str | None = None,
) -> str:
    """Return the run's directory, training if needed. ``classifier_dir`` is the first-stage run."""

    def train() -> str:
        scores = None
        if classifier_dir is not None:
            scores = scan_runs(workspace.spark, workspace.runs_dir, [classifier_dir])
        return train_run(workspace, name, recipe, dropped, scores).folder

    cache_key = [workspace.features_origin(), recipe, dropped, classifier_dir]
    return workspace.stages.once(name, cache_key, train)
