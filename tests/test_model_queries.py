"""Test that every training query learns a synthetic signal from data with edge cases."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cardsignal.models.boosting import BoostedTrees
from cardsignal.plans.workspace import Workspace
from cardsignal.queries import models
from cardsignal.queries.features import ATTACH_PREDICTION_SQL
from cardsignal.sources.history import load_records
from tests.awkward_data import write_learnable_tables
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("learnable")
    write_learnable_tables(input_dir)
    return Workspace(spark, str(input_dir), str(input_dir / "output"))


@pytest.fixture
def answer(planted, monkeypatch):
    """Return a query runner. Queries share one output directory so stages are built only once."""
    monkeypatch.setattr(Workspace, "fresh", lambda _spark, _data_dir: planted)
    return lambda query: query(planted.spark, planted.data_dir).toPandas()


@pytest.fixture(scope="module")
def cards(planted):
    return (
        run_sql(ATTACH_PREDICTION_SQL, planted.data_dir)
        .to_pandas()
        .set_index("card_id")
    )


def assert_beats_mean_baseline(
    pdf: pd.DataFrame, cards: pd.DataFrame, power: int = 2
) -> None:
    """Assert one finite prediction per card, balanced folds and a loss well below the baseline.

    The baseline predicts the mean target, or the median when `power` is 1.
    """
    pdf = pdf.set_index("card_id", verify_integrity=True).sort_index()
    shared_cols = [name for name in ("split", "target", "outlier_prob") if name in pdf]
    assert pdf[shared_cols].equals(cards[shared_cols].sort_index())
    assert np.isfinite(pdf.prediction).all()
    fold_sizes = pdf.fold.value_counts()
    assert len(fold_sizes) == 11 and fold_sizes.max() - fold_sizes.min() <= 1
    baseline = pdf.target.median() if power == 1 else pdf.target.mean()
    loss, baseline_loss = (
        ((pdf.target - p).abs() ** power).mean() for p in (pdf.prediction, baseline)
    )
    assert loss < 0.8 * baseline_loss


@pytest.mark.parametrize(
    "query, power",
    [
        (models.gbt_regression, 2),
        (models.two_stage_regression, 2),
        (models.gradient_sampled_regression, 2),
        (models.quartic_gbt_regression, 4),
        (models.dense_net_regression, 1),
    ],
)
def test_regressions_beat_baseline(answer, cards, query, power):
    assert_beats_mean_baseline(answer(query), cards, power)


def test_subsampled_trees_report_normalized_importance(answer, cards, planted):
    assert_beats_mean_baseline(answer(models.subsampled_gbt_regression), cards)
    (report_path,) = Path(planted.runs_dir).glob(
        "subsampled_trees_*/importance.csv/*.csv"
    )
    assert math.log(2) <= pd.read_csv(report_path).importance.sum() < 1


def test_outlier_filter_keeps_boundary_value(answer, cards):
    result = answer(models.regression_without_outliers)
    assert result.target.min() == -30
    assert_beats_mean_baseline(result, cards[~(cards.target < -30)])


def test_classifier_detects_outliers(answer, cards):
    result = answer(models.outlier_classifier)
    assert len(result) == len(cards)
    assert result.outliers.sum() == (cards.target < -30).sum()
    inlier_prob, outlier_prob = result.groupby("outliers").probability.mean()
    assert inlier_prob < 0.2 and outlier_prob > 0.5


def test_training_curves_end_at_early_stopping_or_max_rounds(answer):
    for _fold, curve in answer(models.training_curves).groupby("fold"):
        best = curve.loc[curve.valid_loss.idxmin()]
        last_iteration = min(best.max_rounds, best.iteration + best.patience)
        assert curve.iteration.tolist() == list(range(1, last_iteration + 1))
        assert curve.iteration[curve.is_best].tolist() == [best.iteration]
        assert curve.train_loss.is_monotonic_decreasing


def test_resumed_training_reports_rounds_per_fold(answer, cards):
    result = answer(models.resumable_training)
    assert_beats_mean_baseline(result, cards)
    assert (
        result[result.fold.isna()][["best_round", "valid_loss", "last_round"]]
        .isna()
        .all(axis=None)
    )
    for _fold, fold_pdf in result.groupby("fold"):
        fold_stats = fold_pdf.iloc[0]
        errors = fold_pdf.target - fold_pdf.prediction
        assert fold_stats.valid_loss == pytest.approx(math.sqrt((errors**2).mean()))
        assert fold_stats.last_round == min(
            fold_stats.max_rounds, fold_stats.best_round + fold_stats.patience
        )
        assert 3 == fold_stats.reused_rounds < fold_stats.last_round


def test_importance_covers_every_feature_and_fold(answer):
    result = answer(models.tree_importance)
    assert result.groupby("fold").feature.nunique().tolist() == [196] * 11
    assert (result.splits > 0).equals(result.gain > 0)
    assert result.importance.tolist() == pytest.approx(np.log1p(result.gain).tolist())
    assert result.groupby("fold").gain.max().min() > 0


def test_actual_target_fits_better_than_permuted_targets(answer, cards):
    actual = answer(models.forest_importance)
    permuted = answer(models.null_importance_runs)
    assert permuted.groupby("run").size().to_dict() == dict.fromkeys(
        (1, 2, 3), len(actual)
    )
    assert actual.trn_score[0] < permuted.trn_score.min() < cards.target.std()
    assert actual.importance_gain.max() > permuted.importance_gain.max()


def test_threshold_sweep_rmse_increases_when_useful_feature_is_dropped(answer):
    result = answer(models.threshold_sweep).set_index(["metric", "threshold"])
    assert result.n_features["split"].tolist() == [3] + [2] * 5 + [1] * 6
    assert result.rmse_mean["split", 50] < result.rmse_mean["split", 60]
    assert result.rmse_mean["split", 0] == result.rmse_mean["gain", 0]
    assert result.rmse_mean["gain"].isna().tolist() == [False] + [True] * 11


def test_hyperparameter_search_flags_best_trial(answer, cards):
    trials = answer(models.tune_model)
    assert trials.trial.tolist() == [1, 2, 3]
    assert trials.loss[trials.is_best].item() == trials.loss.min() < cards.target.std()
    assert trials[list(models.UNSUPPORTED_SETTINGS)].isna().all(axis=None)


def test_sampling_rates_are_tuned_on_stratified_folds(answer, cards, planted):
    trials = answer(models.tune_gradient_sampling)
    assert trials.top_rate.is_unique and np.allclose(
        trials.top_rate + trials.other_rate, 1
    )
    for trial in trials.itertuples():
        assert sum(trial.fold_cards) == cards.target.count()
        assert sum(trial.fold_outliers) == (cards.target < -30).sum()
        assert np.ptp(trial.fold_outliers) <= 1
        pooled_mse = np.average(np.square(trial.fold_rmses), weights=trial.fold_cards)
        assert trial.loss == pytest.approx(math.sqrt(pooled_mse))
    assert trials.loss[trials.is_best].item() < cards.target.std()
    assert (
        load_records(planted.spark, f"{planted.history_dir}/gradient_search").count()
        == 3
    )


def test_each_experiment_adds_or_removes_its_feature_group(answer, cards):
    result = answer(models.feature_group_experiments).set_index("experiment")
    feature_deltas = {
        "sum_product": 12,
        "tenure": 11,
        "modes": 16,
        "lifetime": 2,
        "no_card_codes": -16,
    }
    assert (result.n_features - 196).to_dict() == {"base": 0, **feature_deltas}
    assert set(result.cards) == {cards.target.count()}
    assert result.score[result.is_best].item() == result.score.min()
    assert result.score.max() < cards.target.std()
    baseline = answer(models.gbt_regression).eval("error = (target - prediction) ** 2")
    fold_rmses = np.sqrt(baseline.groupby("fold").error.mean())
    assert result.fold_rmses["base"] == pytest.approx(fold_rmses.tolist())
    assert np.allclose(
        result.score - result.score_change, math.sqrt(baseline.error.mean())
    )


def test_end_to_end_pipeline_reuses_cached_stages_on_rerun(
    answer, cards, planted, monkeypatch
):
    result = answer(models.end_to_end_submission)
    assert_beats_mean_baseline(result, cards[cards.is_listed])
    assert np.allclose(
        result.score, math.sqrt(((result.target - result.prediction) ** 2).mean())
    )
    summary_path = Path(planted.stack_dir, f"members_{result.score[0]:.5f}.json")
    members = [
        name.rsplit("_", 1)[0]
        for name in json.loads(summary_path.read_text())["members"]
    ]
    assert members == ["two_stage", "search/0001", "search/0002", "search/0003"]

    monkeypatch.delattr(BoostedTrees, "encode")
    assert answer(models.end_to_end_submission).equals(result)
    features = answer(models.null_importance_selection)
    assert sorted(features.feature[~features.kept]) == planted.drop_list()
