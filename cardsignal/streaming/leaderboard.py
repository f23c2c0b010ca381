"""A live leaderboard of model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from cardsignal.operators.metrics import metric
from cardsignal.operators.predictions import OOF, SPLITS
from cardsignal.session import SHUFFLE_PARTITIONS_KEY
from cardsignal.sources.keyed_table import KeyedTable
from cardsignal.sources.tables import SCHEMAS
from cardsignal.streaming.arrivals import Arrivals


def leaderboard_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["run"])


def maintain_leaderboard(
    source: Arrivals, table_dir: str, train_cards: DataFrame
) -> StreamingQuery:
    """Start a query that upserts each run's row counts and out-of-fold RMSE as predictions arrive."""
    labels = train_cards.selectExpr("card_id", f"'{OOF}' AS split", "target AS label")
    # Cache the labels partitioned by the join keys, so micro-batches don't reread or reshuffle them.
    num_partitions = source.partitions or int(
        source.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    labels = labels.repartition(num_partitions, "card_id", "split").persist()
    predictions = source.read(SCHEMAS["run_predictions"])
    run_metrics = (
        predictions.join(labels, ["card_id", "split"], "left")
        .groupBy("run")
        .agg(
            *(
                count_if(col("split") == split).alias(f"{split}_rows")
                for split in SPLITS
            ),
            expr("count(label, prediction) AS scored"),
            metric("rmse"),
        )
    )
    return source.keep_current(run_metrics, leaderboard_table(source.spark, table_dir))
