"""Test that a saved model reproduces training predictions from only its files and the raw tables."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsignal.plans import saved_models
from cardsignal.plans.recipes import QUICK_BUDGET
from cardsignal.plans.saved_models import (
    CLASSIFIER,
    REGRESSION,
    score_cards,
    train_and_save,
)
from cardsignal.queries.features import load_stored_drop_list
from cardsignal.sources import tables
from cardsignal.sources.runs import scan_runs


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def trained(workspace, model_dir):
    """Train and save the model, and return each stage's training-time predictions."""
    recipes = QUICK_BUDGET.recipe("outlier_classifier"), QUICK_BUDGET.recipe("trees")
    drop_list = load_stored_drop_list(workspace.spark, workspace.data_dir)
    runs = train_and_save(workspace, model_dir, *recipes, drop_list)
    return {
        stage: run.predictions.toPandas().set_index("card_id")
        for stage, run in runs.items()
    }


def copy_tables(workspace, output_dir, **transforms) -> str:
    for name in tables.SOURCE_TABLES:
        df = tables.read_table(workspace.spark, workspace.data_dir, name)
        output_df = transforms[name](df) if name in transforms else df
        output_df.write.parquet(tables.table_path(str(output_dir), name))
    return str(output_dir)


def test_scoring_matches_training_without_targets_and_with_unseen_card(
    spark, workspace, trained, model_dir, tmp_path
):
    def add_unseen_card(df):
        unseen_card_df = spark.sql("SELECT 'new', '2018-01', 99, NULL, 0")
        return df.union(unseen_card_df)

    input_dir = copy_tables(
        workspace,
        tmp_path,
        train_cards=lambda df: df.drop("target"),
        test_cards=add_unseen_card,
        hist_transactions=lambda df: df.union(
            df.limit(5_000).withColumns(
                {"card_id": lit("new"), "purchase_amount": lit(0.7)}
            )
        ).repartition(3),
    )
    scored_df = score_cards(spark, input_dir, model_dir, f"{tmp_path}/out/run")
    result = scored_df.toPandas().set_index("card_id")
    assert (
        scan_runs(spark, f"{tmp_path}/out").count()
        == len(result)
        == len(trained[REGRESSION]) + 1
    )
    assert result.split["new"] == "submission"
    for row in result.itertuples():
        fold_predictions = row.model_predictions
        expected = (
            fold_predictions
            if np.isnan(row.fold)
            else fold_predictions[int(row.fold) - 1]
        )
        assert len(row.model_predictions) == 11 and row.prediction == pytest.approx(
            np.mean(expected)
        )

    known_cards = result.loc[trained[REGRESSION].index]
    assert known_cards[["split", "fold"]].equals(trained[REGRESSION][["split", "fold"]])
    assert np.allclose(
        known_cards.prediction, trained[REGRESSION].prediction, rtol=0, atol=1e-9
    )
    probabilities = trained[CLASSIFIER].prediction[known_cards.index]
    assert np.allclose(known_cards.outlier_prob, probabilities, rtol=0, atol=1e-9)


def test_rejects_incomplete_model_overwrite_and_missing_column(
    spark, workspace, trained, model_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no finished model"):
        score_cards(
            spark, workspace.data_dir, f"{model_dir}/{CLASSIFIER}", str(tmp_path)
        )
    with pytest.raises(FileExistsError):
        train_and_save(
            workspace,
            model_dir,
            *map(QUICK_BUDGET.recipe, ("outlier_classifier", "trees")),
        )
    input_dir = copy_tables(
        workspace, tmp_path, test_cards=lambda df: df.drop("feature_2")
    )
    with pytest.raises(ValueError, match="feature_2 should be int but is missing"):
        score_cards(spark, input_dir, model_dir, f"{tmp_path}/out")


def test_scoring_checkpoints_only_final_result(
    spark, data_dir, trained, model_dir, tmp_path, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = saved_models.checkpoint
    monkeypatch.setattr(
        saved_models,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    scored_df = score_cards(spark, data_dir, model_dir, str(tmp_path))
    assert [df.columns for df in checkpointed_dfs] == [scored_df.columns]
