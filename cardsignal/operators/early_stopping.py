"""Simulate early stopping on stored loss curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when


def best_iteration(
    curves: DataFrame, by: Sequence[str], patiences: Sequence[int]
) -> DataFrame:
    """Return the stopping iteration and the best iteration for each curve and patience.

    ``curves`` has ``iteration``, ``train_loss`` and ``valid_loss``. Training stops at the first
    logged iteration at least ``patience`` after the best so far; a tie is not an improvement.
    A curve has at most one row per iteration, so its window stays small regardless of data size.
    """
    if min(patiences) < 1:
        raise ValueError("a patience must be at least 1")
    curve_window = Window.partitionBy(*by).orderBy("iteration")
    running_window = curve_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_best_df = curves.filter("valid_loss IS NOT NULL").withColumn(
        "best",
        F.min(struct("valid_loss", "iteration", "train_loss")).over(running_window),
    )

    iteration_state = struct("iteration", "best")
    should_stop = col("iteration") - col("best.iteration") >= col("patience")
    first_stop = F.min(when(should_stop, iteration_state))
    stops_df = (
        running_best_df.withColumn("patience", explode(lit(list(patiences))))
        .groupBy(*by, "patience")
        .agg(
            coalesce(first_stop, F.max(iteration_state)).alias("stop"),
            first_stop.isNotNull().alias("stopped_early"),
        )
    )
    return stops_df.select(
        *by,
        "patience",
        col("stop.best.iteration").alias("best_iteration"),
        col("stop.iteration").alias("stop_iteration"),
        "stopped_early",
        "stop.best.train_loss",
        "stop.best.valid_loss",
    )
