"""Test that an interrupted fit resumes from its checkpoints and produces the same model."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from cardsignal.models import fit_saves
from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.ensembles import TreeGrower, compute_split_importances
from cardsignal.models.fit_saves import FitPaused, FitSaves
from cardsignal.models.network import DenseNetwork
from cardsignal.models.validation import TrainingSet
from cardsignal.plans.recipes import QUICK_BUDGET, Recipe
from cardsignal.plans.saved_models import train_and_save
from cardsignal.plans.training import fit_run
from tests.comparing import to_sorted_tuples

FEATURE_NAMES = ["wave", "ripple"]
LEARNER = BoostedTrees(
    learning_rate=0.7,
    max_iterations=9,
    patience=2,
    max_depth=2,
    min_data_in_leaf=3,
    subsample=0.8,
)
NETWORK = DenseNetwork(
    (8, 4), learning_rate=0.1, batch_size=16, max_iterations=12, patience=2
)


@pytest.fixture(scope="module")
def training(spark):
    cards_df = spark.range(260).selectExpr(
        "string(id) AS card_id",
        "sin(id) AS wave",
        "cos(3 * id) AS ripple",
        "if(id < 240, 2 * wave + ripple + 2 * sin(id * id), NULL) AS label",
    )
    return TrainingSet.deal(
        LEARNER.encode(cards_df, FEATURE_NAMES), FEATURE_NAMES, folds=3
    )


@pytest.fixture
def grown(monkeypatch):
    """Return a function that starts recording ``TreeGrower.grow`` calls, raising on call ``fail_at``."""
    original_grow = TreeGrower.grow

    def start_recording(fail_at: int | None = None) -> list[int]:
        counter, calls = count(1), []

        def grow_spy(*args):
            calls.append(call_number := next(counter))
            if call_number == fail_at:
                raise RuntimeError("stopped for the test")
            return original_grow(*args)

        monkeypatch.setattr(TreeGrower, "grow", grow_spy)
        return calls

    return start_recording


def test_resumed_boosting_matches_uninterrupted_fit(
    spark, training, tmp_path, grown, monkeypatch
):
    checkpoints = FitSaves(spark, str(tmp_path / "a [fit]"), every=2)
    baseline = LEARNER.fit_folds(training)
    round_counts = [len(model.curve.valid) for model in baseline.values()]
    assert 3 < min(round_counts) < max(round_counts)

    grown(fail_at=8)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        LEARNER.fit_folds(training, checkpoints)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fit_saves.files, "commit_json", lambda *_args: 1 / 0)
        LEARNER.fit_folds(training, checkpoints)
    with pytest.raises(FitPaused, match="after round 3"):
        LEARNER.fit_folds(training, replace(checkpoints, pause_after=1))

    grow_calls = grown()
    resumed = LEARNER.fit_folds(replace(training, shards=5), checkpoints)
    assert len(grow_calls) == sum(round_counts) - 9
    assert [model.reused for model in resumed.values()] == [3, 3, 3]
    grow_calls = grown()
    restored = LEARNER.fit_folds(training, checkpoints)
    assert (
        not grow_calls and [model.reused for model in restored.values()] == round_counts
    )

    def collect_outputs(models):
        result = LEARNER.validation_of(training, models)
        fold_importances = compute_split_importances(
            spark, list(result.ensembles.values()), FEATURE_NAMES
        )
        losses = [
            loss
            for curve in result.curves.values()
            for loss in curve.train + curve.valid
        ]
        gains = [
            importance.gain
            for importances in fold_importances
            for importance in importances
        ]
        return [
            *losses,
            *gains,
            *(row[-1] for row in to_sorted_tuples(result.predictions)),
        ]

    expected = pytest.approx(collect_outputs(baseline), rel=1e-12)
    assert (
        collect_outputs(resumed) == expected and collect_outputs(restored) == expected
    )


def test_checkpoint_is_not_reused_when_data_or_params_change(spark, training, tmp_path):
    checkpoints = FitSaves(spark, str(tmp_path))
    learner = replace(LEARNER, max_iterations=1)
    perturbed_df = training.rows.withColumn(
        "label", expr("if(card_id = '7', label + 1e-9, label)")
    )
    runs = [
        (learner, training),
        (replace(learner, max_depth=1), training),
        (learner, replace(training, rows=perturbed_df)),
        (learner, training),
    ]
    assert [
        estimator.fit_folds(dataset, checkpoints)[1].reused
        for estimator, dataset in runs
    ] == [0, 0, 0, 1]


@pytest.fixture
def epochs(monkeypatch):
    """Return a list that records the number of each epoch run during the test."""
    original_run_epoch = DenseNetwork._run_epoch
    epoch_numbers = []

    def run_epoch_spy(learner, cards, networks, epoch):
        epoch_numbers.append(epoch)
        return original_run_epoch(learner, cards, networks, epoch)

    monkeypatch.setattr(DenseNetwork, "_run_epoch", run_epoch_spy)
    return epoch_numbers


def test_resumed_network_matches_uninterrupted_predictions(
    workspace, training, tmp_path, epochs, monkeypatch
):
    baseline = NETWORK.cross_validate(training)
    epoch_counts = [len(curve.valid) for curve in baseline.curves.values()]
    assert 2 < min(epoch_counts) < max(epoch_counts)

    def run_fit(pause_after=None):
        epochs.clear()
        tmp_workspace = replace(workspace, output_dir=str(tmp_path))
        recipe = Recipe(NETWORK, folds=3, save_every=2)
        return fit_run(
            tmp_workspace, "net", recipe, training, pause_after=pause_after
        ).result

    with pytest.raises(FitPaused, match=f"after round {max(epoch_counts) - 1},"):
        run_fit(pause_after=max(epoch_counts) - 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fit_saves.files, "commit_json", lambda *_args: 1 / 0)
        run_fit()
    for remaining_epochs in ([max(epoch_counts)], []):
        result = run_fit()
        assert epochs == remaining_epochs
        assert result.curves == baseline.curves
        assert to_sorted_tuples(result.predictions) == to_sorted_tuples(
            baseline.predictions
        )


def test_network_resumed_after_every_epoch_has_same_loss_curves(
    spark, training, tmp_path
):
    learner = replace(NETWORK, max_iterations=3)
    checkpoints = FitSaves(spark, str(tmp_path / "a [fit]"), pause_after=1)
    for _epoch in range(2):
        with pytest.raises(FitPaused):
            learner.cross_validate(training, checkpoints)
    assert (
        learner.cross_validate(training, checkpoints).curves
        == learner.cross_validate(training).curves
    )


def test_network_retrains_when_shards_or_inputs_change(
    spark, training, tmp_path, epochs
):
    checkpoints = FitSaves(spark, str(tmp_path))
    learner = replace(NETWORK, max_iterations=1)

    def triggers_training(inputs_sql: str, shards: int) -> bool:
        epochs.clear()
        df = training.rows.withColumn(
            "inputs", expr(f"if(card_id = '7', {inputs_sql}, inputs)")
        )
        learner.cross_validate(replace(training, rows=df, shards=shards), checkpoints)
        return bool(epochs)

    assert triggers_training("array(1D, NULL)", 2) and not triggers_training(
        "array(1D, NULL)", 2
    )
    assert triggers_training("array(NULL, 1D)", 2) and triggers_training(
        "array(1D, NULL)", 3
    )


def test_train_and_save_resumes_after_second_stage_failure(workspace, tmp_path, grown):
    budget = replace(
        QUICK_BUDGET, boosting={"max_iterations": 2, "max_depth": 1}, save_every=1
    )
    recipes = [
        replace(budget.recipe(name), folds=2)
        for name in ("outlier_classifier", "trees")
    ]
    dropped_columns = set(workspace.features().columns) - {"hist_purchase_date_uptonow"}
    grown(fail_at=7)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        train_and_save(workspace, str(tmp_path), *recipes, dropped_columns)
    grow_calls = grown()
    train_and_save(workspace, str(tmp_path), *recipes, dropped_columns)
    assert len(grow_calls) == 2 and (tmp_path / "model.json").exists()
