"""Queries that train models on all cards, using the ``QUICK_BUDGET`` limits."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from cardsignal.models import validation
from cardsignal.models.baseline import GroupMean
from cardsignal.models.fit_saves import FitPaused
from cardsignal.models.validation import FoldModel
from cardsignal.operators.importance import ACTUAL_RUN, threshold_feature_lists
from cardsignal.operators.predictions import attach_prediction
from cardsignal.plans import experiments, saved_models, training, tuning
from cardsignal.plans.recipes import QUICK_BUDGET, Recipe
from cardsignal.plans.selection import FeatureSelection
from cardsignal.plans.submission import build_submission
from cardsignal.plans.workspace import Workspace
from cardsignal.queries.cards import with_stored_folds
from cardsignal.queries.features import load_stored_drop_list, load_outlier_scores
from cardsignal.queries.importance import importance_exceedance
from cardsignal.session import create_small_df
from cardsignal.sources.scratch import new_scratch_path

# Hyperparameters from other boosting libraries that MLlib lacks. They are null in trial reports.
UNSUPPORTED_SETTINGS = ("num_leaves", "reg_alpha", "reg_lambda", "min_split_gain")

_TREE_PARAMS_SCHEMA = (
    "colsample_bytree double, max_depth int, min_data_in_leaf int, num_leaves int, "
    "min_child_weight double, reg_alpha double, reg_lambda double, min_split_gain double"
)


def _train_and_predict(
    spark: SparkSession,
    data_dir: str,
    name: str,
    outlier_scores_df: DataFrame | None = None,
) -> DataFrame:
    recipe = QUICK_BUDGET.recipe(name)
    drop_list = load_stored_drop_list(spark, data_dir)
    workspace = Workspace.fresh(spark, data_dir)
    run = training.train_run(workspace, name, recipe, drop_list, outlier_scores_df)
    return run.predictions.withColumnRenamed("label", recipe.label)


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's target with cross-validated gradient-boosted trees."""
    return _train_and_predict(spark, data_dir, "trees")


def subsampled_gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with boosted trees, each fitted to a new random subsample of rows."""
    return _train_and_predict(spark, data_dir, "subsampled_trees")


def regression_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target for non-outlier cards with trees trained without outliers."""
    return _train_and_predict(spark, data_dir, "trees_without_outliers")


def gradient_sampled_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with trees fitted to high-error rows and a weighted sample of the rest."""
    return _train_and_predict(spark, data_dir, "gradient_sampled_trees")


def quartic_gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with trees boosted on quartic loss to heavily penalize large errors."""
    return _train_and_predict(spark, data_dir, "quartic_trees")


def dense_net_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with a small dense network, whose errors complement the tree models'."""
    return _train_and_predict(spark, data_dir, "dense_net")


def outlier_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's probability of having an outlier target."""
    return _train_and_predict(spark, data_dir, "outlier_classifier").selectExpr(
        "card_id",
        "split",
        "fold",
        "int(outliers) AS outliers",
        "prediction AS probability",
    )


def two_stage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with boosted trees, adding the stored outlier probability as a feature."""
    scores_df = load_outlier_scores(spark, data_dir)
    predictions_df = _train_and_predict(spark, data_dir, "trees", scores_df)
    return attach_prediction(
        predictions_df, scores_df, training.FIRST_STAGE_INPUT
    ).select(
        "card_id", "split", "fold", "target", training.FIRST_STAGE_INPUT, "prediction"
    )


def resumable_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target with a fit that is paused after three rounds and resumed by a second job.

    The jobs share only their output directory. Labelled cards also include their fold model's best
    and last round, its validation RMSE and the number of rounds restored from the checkpoint.
    """
    recipe = replace(QUICK_BUDGET.recipe("trees"), save_every=3)
    recipe = recipe.with_settings(learning_rate=0.3, max_iterations=12, patience=3)
    workspace = Workspace.fresh(spark, data_dir)
    drop_list = load_stored_drop_list(spark, data_dir)
    with suppress(FitPaused):
        training.train_run(workspace, "resumed", recipe, drop_list, pause_after=3)
    resumed_workspace = Workspace(spark, data_dir, workspace.output_dir)
    run = training.train_run(resumed_workspace, "resumed", recipe, drop_list)

    fold_stats = [
        (fold, curve.best_iteration, curve.best_loss, len(curve.valid), reused_rounds)
        for fold, (_trees, _start, curve, reused_rounds) in run.result.models.items()
    ]
    schema = (
        "fold int, best_round int, valid_loss double, last_round int, reused_rounds int"
    )
    fold_stats_df = create_small_df(spark, fold_stats, schema)
    return run.predictions.join(broadcast(fold_stats_df), "fold", "left").select(
        *("card_id", "split", "fold", col("label").alias("target"), "prediction"),
        *fold_stats_df.columns[1:],
        lit(recipe.learner.learning_rate).alias("step_size"),
        lit(recipe.learner.max_iterations).alias("max_rounds"),
        lit(recipe.learner.patience).alias("patience"),
    )


def _fit_fold_models(
    spark: SparkSession, data_dir: str
) -> tuple[dict[int, FoldModel], list[str]]:
    recipe = QUICK_BUDGET.recipe("trees")
    drop_list = load_stored_drop_list(spark, data_dir)
    train_data = training.prepare_training(
        Workspace.fresh(spark, data_dir), recipe, drop_list
    )
    return recipe.learner.fit_folds(train_data), train_data.names


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training and validation RMSE per boosting round, up to early stopping."""
    models, _feature_names = _fit_fold_models(spark, data_dir)
    learner = QUICK_BUDGET.recipe("trees").learner
    limits = {
        "max_rounds": lit(learner.max_iterations),
        "patience": lit(learner.patience),
    }
    curves = {fold: model.curve for fold, model in models.items()}
    return training.curve_table(spark, curves).withColumns(limits)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's split count and gain in each fold's boosted trees."""
    models, feature_names = _fit_fold_models(spark, data_dir)
    ensembles = {fold: model.trees for fold, model in models.items()}
    return training.fold_importances(spark, ensembles, feature_names)


def cross_val_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a group-mean baseline (by two card categories) on the stored folds."""
    cards_df = with_stored_folds(spark, data_dir).withColumnRenamed("target", "label")
    predictions_df = validation.cross_val_predict(
        GroupMean(["feature_1", "feature_2"]), cards_df
    )
    return predictions_df.withColumnRenamed("label", "target")


GROUP_MEAN_BASELINE_SQL = """
    WITH train AS (
        SELECT t.*, s.fold FROM train_cards AS t JOIN outlier_scores AS s USING (card_id)
        WHERE s.split = 'oof' AND s.fold IS NOT NULL
    ),
    asked AS (
        SELECT *, 'oof' AS split, fold AS model FROM train
        UNION ALL BY NAME
        SELECT *, 'submission' AS split, unnest((SELECT list(DISTINCT fold) FROM train)) AS model
        FROM test_cards
    )
    SELECT card_id, split, fold, target, avg(coalesce(
        (SELECT avg(peer.target) FROM train AS peer
         WHERE peer.fold <> asked.model AND peer.feature_1 IS NOT DISTINCT FROM asked.feature_1
           AND peer.feature_2 IS NOT DISTINCT FROM asked.feature_2),
        (SELECT avg(peer.target) FROM train AS peer WHERE peer.fold <> asked.model)
    )) AS prediction
    FROM asked GROUP BY card_id, split, fold, target
"""


def _build_feature_selection(spark: SparkSession, data_dir: str) -> FeatureSelection:
    return FeatureSelection(Workspace.fresh(spark, data_dir), QUICK_BUDGET)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest to the true target and return each feature's raw gain and split count."""
    actual_df = _build_feature_selection(spark, data_dir).importances([ACTUAL_RUN])
    num_trees = lit(QUICK_BUDGET.forest.trees).alias("trees")
    return actual_df.select(
        "feature", num_trees, "importance_gain", "importance_split", "trn_score"
    )


def null_importance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null importances by fitting the same forest to permuted targets."""
    return _build_feature_selection(spark, data_dir).importances(
        range(1, QUICK_BUDGET.null_runs + 1)
    )


def null_importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate feature against its null importances and flag whether to keep it."""
    return _build_feature_selection(spark, data_dir).run()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE after dropping features at each importance threshold."""
    feature_lists = threshold_feature_lists(importance_exceedance(spark, data_dir))
    return _build_feature_selection(spark, data_dir).sweep(feature_lists)


def _run_search_trials(
    spark: SparkSession, data_dir: str, recipe: Recipe, name: str, columns_ddl: str
) -> DataFrame:
    """Run a search and return each trial's hyperparameters and fold metrics in ``columns_ddl``."""
    workspace = Workspace.fresh(spark, data_dir)
    drop_list = load_stored_drop_list(spark, data_dir)
    trials = tuning.search(workspace, recipe, QUICK_BUDGET.trials, drop_list, name)
    names = [column.split()[0] for column in columns_ddl.split(",")]
    best = tuning.get_best_trial(trials)
    rows = [
        (
            trial.number,
            *map((trial._asdict() | trial.settings).get, names),
            trial.loss,
            trial is best,
        )
        for trial in trials
    ]
    return create_small_df(
        spark, rows, f"trial int, {columns_ddl}, loss double, is_best boolean"
    )


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search trial's hyperparameters and out-of-fold RMSE, flagging the best trial."""
    columns_ddl = f"learning_rate double, subsample double, {_TREE_PARAMS_SCHEMA}"
    return _run_search_trials(
        spark, data_dir, QUICK_BUDGET.recipe("trees"), "search", columns_ddl
    )


def tune_gradient_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient-sampled trees, including their sampling rates, on stratified folds."""
    recipe = replace(QUICK_BUDGET.recipe("gradient_sampled_trees"), stratified=True)
    columns_ddl = (
        f"top_rate double, other_rate double, learning_rate double, {_TREE_PARAMS_SCHEMA}, "
        "fold_cards array<bigint>, fold_outliers array<bigint>, fold_rmses array<double>"
    )
    return _run_search_trials(spark, data_dir, recipe, "gradient_search", columns_ddl)


def feature_group_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in validation RMSE from adding or removing each optional feature group."""
    workspace = Workspace.fresh(spark, data_dir)
    drop_list = load_stored_drop_list(spark, data_dir)
    results = experiments.run_experiments(
        workspace, QUICK_BUDGET.recipe("trees"), drop_list
    )
    baseline = results[0]
    best = min(results, key=lambda result: (result.score, result.name))
    rows = [
        (*result[:-1], result.score - baseline.score, result is best)
        for result in results
    ]
    schema = (
        "experiment string, n_features int, cards bigint, fold_rmses array<double>, score double, "
        "score_change double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a two-stage model, then reload it and score every card."""
    model_dir, output_dir = (
        new_scratch_path(spark, prefix) for prefix in ("model", "scores")
    )
    recipes = QUICK_BUDGET.recipe("outlier_classifier"), QUICK_BUDGET.recipe("trees")
    workspace = Workspace.fresh(spark, data_dir)
    drop_list = load_stored_drop_list(spark, data_dir)
    saved_models.train_and_save(workspace, model_dir, *recipes, drop_list)
    return saved_models.score_cards(spark, data_dir, model_dir, output_dir)


def end_to_end_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked predictions for every listed card using only the four source tables."""
    return build_submission(Workspace.fresh(spark, data_dir), QUICK_BUDGET)
