"""Queries that write stored runs to files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from cardsignal.operators.metrics import metric
from cardsignal.queries.scores import RMSE_SQL, load_scored_runs
from cardsignal.sources import history, runs
from cardsignal.sources.scratch import new_scratch_path
from cardsignal.sources.tables import read_table

_RUN_LOSSES_SQL = f"SELECT run, rmse AS loss FROM ({RMSE_SQL}) WHERE fold = 0"


def sink_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's predictions to a directory named by run and score, and read them back."""
    root = new_scratch_path(spark, "runs")
    predictions_df = read_table(spark, data_dir, "run_predictions")
    run_dirs = runs.publish_runs(
        predictions_df, read_table(spark, data_dir, "train_cards"), root
    )
    return runs.read_run_files(spark, root, run_dirs.values()).select(
        regexp_replace("run", r"_[^_]*\z", "").alias("run"),
        "split",
        "card_id",
        col("run").alias("folder"),
        col("prediction").alias("target"),
    )


PUBLISHED_PREDICTIONS_SQL = f"""
    SELECT run, split, card_id, printf('%s_%.5f', run, loss) AS folder, prediction AS target
    FROM run_predictions JOIN ({_RUN_LOSSES_SQL}) USING (run)
"""


def sink_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trial's settings and loss as JSON, and read them back as one row per setting."""
    losses_df = (
        load_scored_runs(spark, data_dir)
        .groupBy("run")
        .agg(metric("rmse").alias("loss"))
    )
    trials_df = read_table(spark, data_dir, "trial_params").join(
        losses_df, "run", "left"
    )
    history_path = new_scratch_path(spark, "history")
    history.save_records(trials_df, history_path)
    return history.explode_settings(history.load_records(spark, history_path))


TRIAL_SETTINGS_SQL = f"""
    WITH readable AS (
        SELECT run, if(json_valid(params) AND ltrim(params) LIKE '{{%', params, '{{}}') AS params
        FROM trial_params
    )
    SELECT run, entry.key AS setting,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN entry.value::DOUBLE END
               AS number_value,
           CASE WHEN entry.type = 'VARCHAR' THEN entry.value ->> '$' END AS text_value, loss
    FROM readable LEFT JOIN ({_RUN_LOSSES_SQL}) USING (run), json_each(params) AS entry
    QUALIFY row_number() OVER (PARTITION BY run, entry.key ORDER BY entry.id DESC) = 1
"""
