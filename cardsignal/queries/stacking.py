"""Queries that blend the predictions of stored runs."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsignal.models import linear
from cardsignal.operators import predictions
from cardsignal.operators.moments import Moments, moments_by
from cardsignal.plans import stacking
from cardsignal.queries.cards import ALL_CARDS_SQL
from cardsignal.session import create_small_df
from cardsignal.sources.scratch import checkpoint, new_scratch_path
from cardsignal.sources.tables import read_cards, read_table

BASE_MODELS = (
    "trees_v1.0",
    "stratified",
    "depthwise",
    "dense_net",
    "search/0002",
    "search/0004",
)
BASE_MODEL_COLUMNS = {run: re.sub(r"[./]", "_", run) for run in BASE_MODELS}


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction column per base model, for cards scored by every base model."""
    predictions_df = read_table(spark, data_dir, "run_predictions")
    return predictions.prediction_matrix(
        read_cards(spark, data_dir), predictions_df, BASE_MODEL_COLUMNS
    )


_BASE_MODEL_JOINS_SQL = " ".join(f"""JOIN (
        SELECT card_id, split, prediction AS {column} FROM run_predictions
        WHERE run = '{run}' AND prediction IS NOT NULL
    ) USING (card_id, split)""" for run, column in BASE_MODEL_COLUMNS.items())

PREDICTION_MATRIX_SQL = f"""
    SELECT *
    FROM (
        SELECT card_id, if(target IS NULL, 'submission', 'oof') AS split, target
        FROM ({ALL_CARDS_SQL})
    )
    {_BASE_MODEL_JOINS_SQL}
"""


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "run_predictions")
    predictions.require_runs(predictions_df, BASE_MODELS)
    train_df = read_table(spark, data_dir, "train_cards").select("card_id", "target")
    aligned_df = predictions.align_predictions(
        train_df, predictions_df.filter(col("split") == predictions.OOF), BASE_MODELS
    )
    return predictions.filter_fully_covered(aligned_df).selectExpr(
        "predictions", "target AS label"
    )


def _compute_moments(train_df: DataFrame) -> Moments:
    vectors_df = train_df.selectExpr("array_append(predictions, label) AS vector")
    return Moments.pooled(
        moments_by(vectors_df, "vector", len(BASE_MODELS) + 1).values()
    )


def _get_coefficients(model: linear.LinearModel) -> list[tuple[str, float]]:
    weights = zip(BASE_MODEL_COLUMNS.values(), model.weights.tolist(), strict=True)
    return [*weights, ("intercept", model.intercept)]


def _compare_blends(
    spark: SparkSession, data_dir: str, solvers: Sequence[str]
) -> DataFrame:
    moments = _compute_moments(_load_training_rows(spark, data_dir))
    models = {solver: linear.SOLVERS[solver](moments) for solver in solvers}
    rows = [
        (solver, *term, model.rmse(moments))
        for solver, model in models.items()
        for term in _get_coefficients(model)
    ]
    return create_small_df(
        spark, rows, "kind string, term string, coefficient double, rmse double"
    )


def bayesian_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a Bayesian ridge blend, whose penalty is learned from the data."""
    model = linear.bayesian_ridge(
        _compute_moments(_load_training_rows(spark, data_dir))
    )
    rows = [
        (*term, model.noise_precision, model.weight_precision)
        for term in _get_coefficients(model)
    ]
    schema = "term string, coefficient double, noise_precision double, weight_precision double"
    return create_small_df(spark, rows, schema)


def linear_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a least-squares blend and two fixed-penalty ridge blends."""
    return _compare_blends(spark, data_dir, ["least_squares", "ridge", "sgd"])


def sparse_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of lasso and elastic-net blends, which can zero out base models."""
    return _compare_blends(spark, data_dir, ["lasso", "elastic_net"])


def huber_meta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a Huber regression blend, which is robust to outlier targets."""
    train_df = checkpoint(_load_training_rows(spark, data_dir))
    model = linear.huber(train_df, "predictions", _compute_moments(train_df))
    rows = [(*term, model.scale, model.objective) for term in _get_coefficients(model)]
    schema = "term string, coefficient double, scale double, objective double"
    return create_small_df(spark, rows, schema)


def stack_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base models' cross-validated Bayesian blend, and write it as a submission."""
    cards_df = read_cards(spark, data_dir)
    predictions_df = read_table(spark, data_dir, "run_predictions")
    stack = stacking.stack_selected(
        cards_df, predictions_df, BASE_MODELS, new_scratch_path(spark, "stack")
    )
    stacked_df = stack.predictions.withColumnRenamed("label", "target")
    return stacked_df.withColumn("score", lit(stack.score))


def stack_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run added at each forward selection step, and write the blend as a submission."""
    cards_df = read_cards(spark, data_dir)
    predictions_df = read_table(spark, data_dir, "run_predictions")
    _stack, selections = stacking.stack_greedy(
        cards_df, predictions_df, new_scratch_path(spark, "stack")
    )
    rows = [(step, *selection) for step, selection in enumerate(selections, start=1)]
    return create_small_df(
        spark, rows, "step int, run string, cards bigint, score double"
    )
