"""Feature importance reports: one sorted CSV file per run."""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.operators.importance import (
    importance_sort_order,
    mean_importance,
    rank_importance,
)
from cardsignal.sources import files
from cardsignal.sources.csv_files import csv_reader, csv_writer

REPORT_SCHEMA = "feature string, importance double, folds bigint, position int"


def write_importance_report(fold_importances_df: DataFrame, output_dir: str) -> None:
    """Write one run's mean importances, highest first, to ``<folder>/importance.csv``."""
    report_df = (
        mean_importance(fold_importances_df)
        .coalesce(1)
        .sortWithinPartitions(*importance_sort_order())
    )
    csv_writer(report_df).save(f"{output_dir}/importance.csv", mode="overwrite")


def write_importance_reports(fold_importances_df: DataFrame, root: str) -> None:
    """Write one report per run to ``<root>/run=<run>``, overwriting only matching partitions."""
    ranked_df = rank_importance(fold_importances_df).repartition("run")
    writer = csv_writer(ranked_df.sortWithinPartitions("run", "position")).partitionBy(
        "run"
    )
    writer.option("partitionOverwriteMode", "dynamic").save(root, mode="overwrite")


def read_importance_reports(spark: SparkSession, root: str) -> DataFrame:
    reader = csv_reader(spark, f"{REPORT_SCHEMA}, run string")
    reports_df = reader.csv(files.escape_glob(root), multiLine=True)
    return reports_df.select("run", "feature", "importance", "folds", "position")
