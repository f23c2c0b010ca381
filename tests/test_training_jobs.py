"""End-to-end tests of the training, feature selection and tuning jobs on the sample tables."""

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cardsignal.features.table import get_model_input_columns
from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.forest import Forest
from cardsignal.plans import training, tuning
from cardsignal.plans.recipes import QUICK_BUDGET
from cardsignal.plans.workspace import Workspace
from cardsignal.queries import models
from cardsignal.queries.features import load_stored_drop_list, load_outlier_scores
from cardsignal.sources.history import load_records
from cardsignal.sources.runs import find_runs, scan_runs
from tests.comparing import to_sorted_tuples


@pytest.fixture(scope="module")
def dropped(spark, data_dir):
    return load_stored_drop_list(spark, data_dir)


def forbid_training(monkeypatch) -> None:
    def fail_if_called(*_args):
        raise AssertionError("a finished fit was started again")

    monkeypatch.setattr(BoostedTrees, "encode", fail_if_called)
    monkeypatch.setattr(Forest, "prepare", fail_if_called)
    monkeypatch.setattr(Forest, "measure", fail_if_called)


def held_out_rows(run: training.RunResult, folds: int) -> pd.DataFrame:
    predictions = run.predictions.toPandas()
    assert predictions.card_id.is_unique
    assert np.isfinite(predictions.prediction).all()
    assert (predictions.split == "oof").equals(predictions.fold.notna())
    assert (predictions.split == "oof").equals(predictions.label.notna())
    fold_sizes = predictions.fold.value_counts()
    assert sorted(fold_sizes.index) == list(range(1, folds + 1))
    return predictions[predictions.split == "oof"]


def rmse(predictions: pd.DataFrame) -> float:
    return math.sqrt(((predictions.label - predictions.prediction) ** 2).mean())


def read_report(workspace: Workspace, run: training.RunResult) -> pd.DataFrame:
    (report_path,) = Path(workspace.runs_dir, run.folder, "importance.csv").glob(
        "*.csv"
    )
    return pd.read_csv(report_path)


def test_two_stage_run_beats_baseline_and_writes_artifacts(spark, workspace, dropped):
    outlier_scores = load_outlier_scores(spark, workspace.data_dir)
    run = training.train_run(
        workspace, "two stage", QUICK_BUDGET.recipe("trees"), dropped, outlier_scores
    )
    oof_pdf = held_out_rows(run, folds=11)
    assert run.predictions.count() == workspace.features().count()
    assert 0.8 * oof_pdf.label.std() > run.score == pytest.approx(rmse(oof_pdf))

    assert run.folder == f"two stage_{run.score:.5f}"
    written_df = scan_runs(spark, workspace.runs_dir, [run.folder]).drop("run")
    assert to_sorted_tuples(written_df) == to_sorted_tuples(
        run.predictions.select(written_df.columns)
    )
    metrics = json.loads(
        Path(workspace.runs_dir, run.folder, "scores.json").read_text()
    )
    fold_rmses = [rmse(fold_pdf) for _fold, fold_pdf in oof_pdf.groupby("fold")]
    assert [record["rmse"] for record in metrics] == pytest.approx(
        [run.score, *fold_rmses]
    )

    report = read_report(workspace, run)
    assert report.importance.is_monotonic_decreasing
    assert "outlier_prob" in set(report.feature[:3])
    assert not set(report.feature) & set(dropped)


@pytest.mark.parametrize(
    "name, power",
    [
        ("subsampled_trees", 2),
        ("trees_without_outliers", 2),
        ("gradient_sampled_trees", 2),
        ("quartic_trees", 4),
    ],
)
def test_tree_recipe_variants_beat_mean_baseline(workspace, dropped, name, power):
    oof_pdf = held_out_rows(
        training.train_run(workspace, name, QUICK_BUDGET.recipe(name), dropped),
        folds=11,
    )
    estimates = oof_pdf.prediction, oof_pdf.label.mean()
    loss, baseline_loss = (
        ((oof_pdf.label - estimate) ** power).mean() for estimate in estimates
    )
    assert loss < baseline_loss


def test_outlier_classifier_beats_class_prior_baseline(workspace, dropped):
    run = training.train_run(
        workspace, "outliers", QUICK_BUDGET.recipe("outlier_classifier"), dropped
    )
    oof_pdf = held_out_rows(run, folds=5)
    prior = oof_pdf.label.mean()
    outliers_per_fold = oof_pdf.groupby("fold").label.sum()
    assert oof_pdf.prediction.between(0, 1).all()
    assert outliers_per_fold.max() - outliers_per_fold.min() <= 1
    assert run.score < -0.6 * (
        prior * math.log(prior) + (1 - prior) * math.log(1 - prior)
    )
    metrics = json.loads(
        Path(workspace.runs_dir, run.folder, "scores.json").read_text()
    )
    assert all(record["auc"] > 0.8 for record in metrics)
    assert not read_report(workspace, run).feature.str.startswith("feature_").any()


def test_neural_network_beats_median_baseline(workspace, dropped):
    run = training.train_run(
        workspace, "network", QUICK_BUDGET.recipe("dense_net"), dropped
    )
    oof_pdf = held_out_rows(run, folds=11)
    baseline_mae = (oof_pdf.label - oof_pdf.label.median()).abs().mean()
    assert (oof_pdf.label - oof_pdf.prediction).abs().mean() < baseline_mae
    curves = json.loads(Path(workspace.runs_dir, run.folder, "curves.json").read_text())
    assert all(curve["train"][-1] < curve["train"][0] for curve in curves.values())


def test_training_without_features_raises(workspace):
    with pytest.raises(ValueError, match="no feature is left"):
        training.train_run(
            workspace,
            "empty",
            QUICK_BUDGET.recipe("trees"),
            workspace.features().columns,
        )


def test_hyperparameter_sampling_is_seeded_and_covers_grid():
    samples = [
        tuning.sample_hyperparameters(tuning.SEARCH_SPACE, 0, trial)
        for trial in range(300)
    ]
    assert samples[7] == tuning.sample_hyperparameters(tuning.SEARCH_SPACE, 0, 7)
    assert samples[7] != tuning.sample_hyperparameters(tuning.SEARCH_SPACE, 1, 7)
    assert {params["max_depth"] for params in samples} == set(range(4, 13))
    assert {params["learning_rate"] for params in samples} == {
        rate / 1000 for rate in range(10, 21)
    }


def test_extended_search_reuses_completed_trials(spark, workspace, dropped):
    recipe = replace(QUICK_BUDGET.recipe("trees"), folds=2)
    (first_trial,) = tuning.search(workspace, recipe, 1, dropped)
    params_path = Path(workspace.runs_dir, first_trial.folder, "params.json")
    original_mtime = params_path.stat().st_mtime_ns
    trials = tuning.search(workspace, recipe, 2, dropped)

    assert trials[0] == first_trial
    assert params_path.stat().st_mtime_ns == original_mtime
    assert (
        first_trial.settings.items()
        <= json.loads(params_path.read_text())["learner"].items()
    )
    assert trials[1].folder == f"search/0002_{trials[1].loss:.5f}"
    history_df = load_records(spark, f"{workspace.history_dir}/search").select(
        "run", "loss"
    )
    assert to_sorted_tuples(history_df) == [
        (f"search/000{trial.number}", trial.loss) for trial in trials
    ]

    (reseeded_trial,) = tuning.search(workspace, recipe, 1, dropped, seed=1)
    matching_runs = [
        run for run in find_runs(spark, workspace.runs_dir).finished if "0001" in run
    ]
    assert matching_runs == [reseeded_trial.folder] != [first_trial.folder]
    history_df = load_records(spark, f"{workspace.history_dir}/search").select(
        "run", "loss"
    )
    assert to_sorted_tuples(history_df) == [
        ("search/0001", reseeded_trial.loss),
        ("search/0002", trials[1].loss),
    ]


@pytest.mark.parametrize(
    "query, score",
    [
        (models.tune_model, "min(loss)"),
        (models.tune_gradient_sampling, "min(loss)"),
        (models.feature_group_experiments, "max(score)"),
    ],
)
def test_searches_and_experiments_score_below_target_stddev(workspace, query, score):
    target_stddev = workspace.features().selectExpr("stddev_pop(target)").first()[0]
    assert (
        query(workspace.spark, workspace.data_dir).selectExpr(score).first()[0]
        < target_stddev
    )
