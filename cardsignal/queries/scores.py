"""Queries that score and combine the predictions of stored runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, struct, when

from cardsignal.features.settings import DEFAULT_SETTINGS
from cardsignal.functions import losses
from cardsignal.functions.cleaning import flag_below
from cardsignal.operators import early_stopping, metrics, predictions, sampling
from cardsignal.operators.aggregate import add_group_statistics
from cardsignal.queries.features import load_outlier_scores
from cardsignal.sources.scratch import checkpoint
from cardsignal.sources.tables import read_table

PATIENCE_VALUES = (20, 200)
TRIAL_PREFIX = "search/"

SCORED_RUNS_SQL = """
    SELECT run, card_id, fold, target, prediction
    FROM run_predictions JOIN train_cards USING (card_id)
    WHERE split = 'oof' AND prediction IS NOT NULL
"""

_CLASSIFIER_SCORES_SQL = """
    WITH scored AS (
        SELECT fold, (target < -30)::INT AS label, probability
        FROM outlier_scores JOIN train_cards USING (card_id) WHERE split = 'oof'
    )
    FROM scored WHERE fold IS NOT NULL UNION ALL SELECT * REPLACE (0 AS fold) FROM scored
"""


def load_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the out-of-fold predictions of all stored runs, with each card's target as ``label``."""
    predictions_df = read_table(spark, data_dir, "run_predictions")
    return predictions.label_oof_predictions(
        predictions_df, read_table(spark, data_dir, "train_cards")
    )


def _with_outlier_label(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "label", flag_below("label", DEFAULT_SETTINGS.outlier_below)
    )


def _load_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, "train_cards")
    scored_df = predictions.label_oof_predictions(
        load_outlier_scores(spark, data_dir), train_df
    )
    return metrics.with_pooled_fold(_with_outlier_label(scored_df))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's root mean squared error per fold, with the pooled score as fold 0."""
    return metrics.fold_scores(load_scored_runs(spark, data_dir), ["rmse"], by=["run"])


RMSE_SQL = f"""
    WITH scored AS ({SCORED_RUNS_SQL})
    SELECT run, fold, count(*) AS cards, sqrt(avg((target - prediction) ** 2)) AS rmse
    FROM (FROM scored WHERE fold IS NOT NULL UNION ALL SELECT * REPLACE (0 AS fold) FROM scored)
    GROUP BY run, fold
"""


def mean_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean absolute error for all cards, outliers and non-outliers."""
    segment = when(col("label") < DEFAULT_SETTINGS.outlier_below, "outlier").otherwise(
        "ordinary"
    )
    return (
        load_scored_runs(spark, data_dir)
        .withColumn("segment", explode(array(lit("all"), segment)))
        .groupBy("run", "segment")
        .agg(count("*").alias("cards"), metrics.metric("mae"))
    )


MEAN_ABS_ERROR_SQL = f"""
    SELECT run, segment, count(*) AS cards, avg(abs(target - prediction)) AS mae
    FROM (
        SELECT *, unnest(['all', if(target < -30, 'outlier', 'ordinary')]) AS segment
        FROM ({SCORED_RUNS_SQL})
    )
    GROUP BY run, segment
"""


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's per-fold RMSE."""
    return metrics.fold_score_summary(load_scored_runs(spark, data_dir), by=["run"])


FOLD_SCORE_SUMMARY_SQL = f"""
    SELECT run, count(*) AS folds, avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std
    FROM ({RMSE_SQL}) WHERE fold > 0 GROUP BY run
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier classifier's log loss per fold, with the pooled score as fold 0."""
    counts = count("*").alias("cards"), F.sum("label").alias("outliers")
    return (
        _load_classifier_scores(spark, data_dir)
        .groupBy("fold")
        .agg(*counts, metrics.metric("log_loss"))
    )


LOG_LOSS_SQL = f"""
    SELECT fold, count(*) AS cards, sum(label)::BIGINT AS outliers,
           -avg(ln(if(label = 1, p, 1 - p))) AS log_loss
    FROM (SELECT *, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM ({_CLASSIFIER_SCORES_SQL}))
    GROUP BY fold
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier classifier's exact ROC AUC per fold, with the pooled score as fold 0."""
    return metrics.roc_auc(_load_classifier_scores(spark, data_dir), by=["fold"])


ROC_AUC_SQL = f"""
    SELECT fold, sum(label)::BIGINT AS positives, count(*) - positives AS negatives,
           (sum(label * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY fold ORDER BY probability)
                  + (count(*) OVER (PARTITION BY fold, probability) - 1) / 2 AS mid_rank
        FROM ({_CLASSIFIER_SCORES_SQL})
    )
    GROUP BY fold
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.005, using negated predictions as outlier scores."""
    scored_df = _with_outlier_label(load_scored_runs(spark, data_dir))
    return metrics.approx_roc_auc(
        scored_df.withColumn("prediction", -col("prediction")), ["run"]
    )


def quartic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's quartic loss, with the gradient and Hessian for every scored card."""
    label = col("label")
    prediction = col("prediction")
    loss_terms_df = load_scored_runs(spark, data_dir).select(
        "run",
        "card_id",
        (label - prediction).alias("residual"),
        losses.quartic_gradient(label, prediction).alias("gradient"),
        losses.quartic_hessian(label, prediction).alias("hessian"),
        losses.quartic_error(label, prediction).alias("error"),
    )
    return add_group_statistics(
        loss_terms_df, ["run"], {"loss": ("mean", "error")}
    ).drop("error")


QUARTIC_LOSS_SQL = f"""
    SELECT run, card_id, residual, -4 * residual ** 3 AS gradient, 12 * residual ** 2 AS hessian,
           avg(residual ** 4) OVER (PARTITION BY run) AS run_loss
    FROM (SELECT *, target - prediction AS residual FROM ({SCORED_RUNS_SQL}))
"""


def gradient_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that keep each run's largest-gradient cards and randomly sample the rest."""
    scored_df = load_scored_runs(spark, data_dir)
    gradients_df = scored_df.selectExpr(
        "run", "card_id", "prediction - label AS gradient"
    )
    return sampling.sample_by_gradient(gradients_df, "card_id", by=["run"])


def average_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fold models' predictions into one submission value per card."""
    return predictions.average_fold_predictions(
        read_table(spark, data_dir, "fold_predictions")
    )


AVERAGE_FOLD_PREDICTIONS_SQL = """
    SELECT card_id, avg(prediction) AS prediction, count(prediction) AS folds,
           folds = (SELECT count(DISTINCT fold) FROM fold_predictions) AS is_complete
    FROM fold_predictions GROUP BY card_id
"""


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each stored loss curve with patience values of 20 and 200."""
    curves_df = read_table(spark, data_dir, "loss_curves")
    return early_stopping.best_iteration(curves_df, ["run", "fold"], PATIENCE_VALUES)


BEST_ITERATION_SQL = """
    WITH curves AS (FROM loss_curves WHERE valid_loss IS NOT NULL),
    gains AS (
        FROM curves QUALIFY valid_loss < coalesce(min(valid_loss) OVER (
            PARTITION BY run, fold ORDER BY iteration
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 'inf'::DOUBLE)
    ),
    steps AS (
        SELECT c.run, c.fold, unnest([20, 200]) AS patience, g.iteration AS best_iteration,
               c.iteration AS stop_iteration, g.train_loss, g.valid_loss
        FROM curves AS c ASOF JOIN gains AS g
            ON c.run = g.run AND c.fold = g.fold AND c.iteration >= g.iteration
    )
    SELECT run, fold, patience, best_iteration, stop_iteration,
           stop_iteration - best_iteration >= patience AS stopped_early, train_loss, valid_loss
    FROM steps
    QUALIFY row_number() OVER (
        PARTITION BY run, fold, patience
        ORDER BY stopped_early DESC, if(stopped_early, stop_iteration, -stop_iteration)
    ) = 1
"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored search trial with its loss and parameters, flagging the best one."""
    trials_df = checkpoint(
        load_scored_runs(spark, data_dir)
        .filter(col("run").startswith(TRIAL_PREFIX))
        .groupBy("run")
        .agg(count("*").alias("cards"), metrics.metric("rmse").alias("loss"))
    )
    best_run = trials_df.select(
        min_by("run", struct(F.round("loss", 9), "run"))
    ).scalar()
    flagged_df = trials_df.withColumn("is_best", col("run") == best_run)
    return flagged_df.join(read_table(spark, data_dir, "trial_params"), "run", "left")


BEST_TRIAL_SQL = f"""
    SELECT run, cards, rmse AS loss,
           row_number() OVER (ORDER BY round(rmse, 9), run) = 1 AS is_best, params
    FROM ({RMSE_SQL}) LEFT JOIN trial_params USING (run)
    WHERE fold = 0 AND starts_with(run, 'search/')
"""
