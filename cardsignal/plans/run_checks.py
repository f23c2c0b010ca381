"""Validate run coverage against the card tables to find cards a blend would silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from cardsignal.operators.predictions import SPLITS, split_from_label
from cardsignal.session import create_small_df
from cardsignal.sources import files
from cardsignal.sources.runs import find_runs, read_run_files
from cardsignal.sources.scratch import temporary_table


def validate_runs(cards: DataFrame, root: str, report_path: str) -> DataFrame:
    """Write and return a coverage report per split for every run under ``root``, finished or not.

    The report counts each file's total records and records for unknown cards, and the expected
    cards that are missing, have a null prediction or are usable. For a finished run, ``lost_alone``
    counts the cards that a blend of all finished runs would drop solely because of that run.
    """
    spark = cards.sparkSession
    finished, unfinished = find_runs(spark, root)
    # Assign finished runs IDs starting at 1. If exactly one run lacks a card, its ID is the sum of
    # all run IDs minus the sum of the IDs of the runs that cover the card.
    run_ids = {run: run_id for run_id, run in enumerate(finished, start=1)}
    run_splits = [
        (run, split, run_ids.get(run))
        for run in finished + unfinished
        for split in SPLITS
    ]
    run_id = array_position(lit(finished).cast("array<string>"), col("run"))

    expected = cards.select(
        "card_id", split_from_label("target").alias("split"), expr("true AS known")
    )
    records = (
        read_run_files(spark, root, finished + unfinished)
        .groupBy("run", "split", "card_id")
        .agg(expr("count(*) AS records"), expr("count(prediction) > 0 AS usable"))
    )
    with temporary_table(
        records.join(expected, ["card_id", "split"], "full")
    ) as joined:
        file_counts = joined.groupBy("run", "split").agg(
            expr("sum(records) AS data_rows"),
            expr("sum(records) FILTER (WHERE known IS NULL) AS unknown_cards"),
            expr("count_if(known AND NOT usable) AS null_predictions"),
            expr("count_if(known AND usable) AS usable_cards"),
        )
        usable_run_id = when(col("usable") & (run_id > 0), run_id)
        dropped_counts = (
            joined.filter("known")
            .groupBy("split", "card_id")
            .agg(
                count(usable_run_id).alias("runs"),
                zeroifnull(F.sum(usable_run_id)).alias("numbers"),
            )
            .filter(col("runs") == len(finished) - 1)
            .groupBy("split", (sum(run_ids.values()) - col("numbers")).alias("number"))
            .agg(count("*").alias("lost"))
        )
        expected_counts = expected.groupBy("split").agg(count("*").alias("expected"))
        report = (
            create_small_df(
                spark, run_splits, "run string, split string, number bigint"
            )
            .join(file_counts, ["run", "split"], "left")
            .join(dropped_counts, ["split", "number"], "left")
            .join(expected_counts, "split", "left")
            .fillna(0)
            .selectExpr(
                "run",
                "split",
                "number > 0 AS is_finished",
                "data_rows",
                "unknown_cards",
                "expected - null_predictions - usable_cards AS missing_cards",
                "null_predictions",
                "usable_cards",
                "if(number > 0, lost, NULL) AS lost_alone",
            )
        )
        report.write.parquet(report_path)
    return spark.read.schema(report.schema).parquet(files.escape_glob(report_path))
