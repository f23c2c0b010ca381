"""Test that joins with other tables are materialized once, so encoding never recomputes them."""

import pytest

from cardsignal.models.boosting import BoostedTrees
from cardsignal.plans import experiments, training
from cardsignal.plans.recipes import QUICK_BUDGET
from cardsignal.queries.features import load_outlier_scores


@pytest.fixture
def plan_to_encode(monkeypatch, capsys):
    """Return a function that runs a job up to ``encode`` and returns that input's physical plan."""

    def explain_and_abort(_learner, cards_df, _feature_names):
        cards_df.explain()
        raise InterruptedError

    def capture_plan(job, *args, **kwargs) -> str:
        with pytest.raises(InterruptedError):
            job(*args, **kwargs)
        return capsys.readouterr().out

    monkeypatch.setattr(BoostedTrees, "encode", explain_and_abort)
    return capture_plan


def test_mode_features_join_is_materialized_before_encoding(workspace, plan_to_encode):
    recipe = QUICK_BUDGET.recipe("trees").with_settings(seed=7)
    plan = plan_to_encode(
        experiments.run_experiments, workspace, recipe, names=["modes"]
    )
    assert "FileScan" in plan and "Join" not in plan


def test_first_stage_scores_join_is_materialized_before_encoding(
    spark, workspace, plan_to_encode
):
    scores_df = load_outlier_scores(spark, workspace.data_dir)
    plan = plan_to_encode(
        training.prepare_training,
        workspace,
        QUICK_BUDGET.recipe("trees"),
        (),
        scores_df,
    )
    assert "FileScan" in plan and "Join" not in plan
