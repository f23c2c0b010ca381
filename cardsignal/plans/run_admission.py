"""Ingest valid run directories into a table for stacking and quarantine malformed records.

The run directories are never modified. Three tables are written to the output directory:

- ``run_predictions``: all rows of the accepted runs;
- ``quarantine``: each malformed record, with its run, split, file and problem;
- ``admission_report``: one row per run and split that has a file. It is written last.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from cardsignal.session import create_small_df
from cardsignal.sources import files
from cardsignal.sources.runs import (
    PREDICTION_COLUMNS,
    find_runs,
    read_run_records,
    find_split_files,
)
from cardsignal.sources.scratch import temporary_table
from cardsignal.sources.tables import table_path

ACCEPTED = "accepted"
DAMAGED = "damaged"
UNFINISHED = "unfinished"
LANDED = "run_predictions"
QUARANTINE = "quarantine"
REPORT = "admission_report"

logger = logging.getLogger(__name__)


def ingest_runs(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Validate all runs under ``root``, write the tables to a new directory and return the report.

    A run's ``status`` is damaged if either file has a malformed record, otherwise unfinished if the
    run is incomplete, otherwise accepted. For each file, the report also has the total, malformed
    and ingested counts (``records``, ``malformed``, ``landed``) and the ``prediction_sum`` of the
    ingested records.
    """

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}.parquet")
        return spark.read.schema(df.schema).parquet(table_path(output_dir, name))

    finished, unfinished = find_runs(spark, root)
    runs = finished + unfinished
    with temporary_table(read_run_records(spark, root, runs)) as records:
        file_counts = records.groupBy("run", "split").agg(count("*"), count("_problem"))
        counts = {row[:2]: row[2:] for row in file_counts.collect()}
        damaged = sorted(
            {run for (run, _split), (_total, malformed) in counts.items() if malformed}
        )
        status = dict.fromkeys(finished, ACCEPTED) | dict.fromkeys(
            unfinished, UNFINISHED
        )
        status |= dict.fromkeys(damaged, DAMAGED)

        is_accepted = col("run").isin([run for run in runs if status[run] == ACCEPTED])
        ingested = write_and_reload(
            records.filter(is_accepted).select(*PREDICTION_COLUMNS), LANDED
        )
        error_columns = (f"_{name} AS {name}" for name in ("file", "problem", "record"))
        write_and_reload(
            records.dropna(subset="_problem").selectExpr(
                "run", "split", *error_columns
            ),
            QUARANTINE,
        )
    if damaged:
        logger.warning("keeping out damaged runs: %s", ", ".join(damaged))

    run_splits = find_split_files(spark, root, runs)
    rows = [
        (run, split, *counts.get((run, split), (0, 0)), status[run])
        for run, split in run_splits
    ]
    schema = "run string, split string, records bigint, malformed bigint, status string"
    totals = ingested.groupBy("run", "split").agg(
        count("*").alias("landed"), F.sum("prediction").alias("prediction_sum")
    )
    report = create_small_df(spark, rows, schema).join(totals, ["run", "split"], "left")
    zero_filled = {name: zeroifnull(name) for name in ("landed", "prediction_sum")}
    return write_and_reload(report.withColumns(zero_filled), REPORT)


def load_ingested_predictions(
    spark: SparkSession, output_dir: str, runs: Sequence[str] | None = None
) -> DataFrame:
    """Read the predictions of a completed ``ingest_runs`` job, optionally filtered to ``runs``."""
    if not files.is_finished(spark, f"{output_dir}/{REPORT}.parquet"):
        raise FileNotFoundError(f"{output_dir} holds no finished admission")
    ingested = spark.read.parquet(table_path(output_dir, LANDED))
    return ingested if runs is None else ingested.filter(col("run").isin(list(runs)))
