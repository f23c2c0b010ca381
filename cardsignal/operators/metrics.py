"""Evaluation metrics. Every function expects ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
)

from cardsignal.functions import losses
from cardsignal.functions.literals import array_literal_sql
from cardsignal.operators.ranking import running_total

POOLED_FOLD = 0

_ROW_LOSSES = {
    "rmse": losses.squared_error,
    "mae": losses.absolute_error,
    "log_loss": losses.cross_entropy,
    "quartic_loss": losses.quartic_error,
}


def metric(
    name: str, label: Column | None = None, prediction: Column | None = None
) -> Column:
    """Build the ``rmse``, ``mae``, ``log_loss`` or ``quartic_loss`` aggregate, ignoring nulls."""
    label = col("label") if label is None else label
    prediction = col("prediction") if prediction is None else prediction
    mean_loss = avg(_ROW_LOSSES[name](label, prediction))
    return (sqrt(mean_loss) if name == "rmse" else mean_loss).alias(name)


def with_pooled_fold(scored: DataFrame) -> DataFrame:
    """Emit each row once for its own ``fold``, if not null, and once for the pooled fold 0."""
    folds = array_compact(array("fold", lit(POOLED_FOLD)))
    return scored.withColumn("fold", explode(folds))


def fold_scores(
    scored: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``cards`` count and each metric per fold, with overall results as fold 0."""
    return (
        with_pooled_fold(scored)
        .groupBy(*by, "fold")
        .agg(count("*").alias("cards"), *map(metric, metrics))
    )


def fold_score_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of the per-fold RMSE."""
    fold_rmse = (
        scored.filter("fold IS NOT NULL").groupBy(*by, "fold").agg(metric("rmse"))
    )
    return fold_rmse.groupBy(*by).agg(
        count("*").alias("folds"),
        avg("rmse").alias("rmse_mean"),
        stddev_pop("rmse").alias("rmse_std"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative.

    Ties count as half. Running totals per distinct prediction avoid materializing the pairs.
    """
    class_counts = scored.groupBy(*by, "prediction").agg(*_class_counts())
    cumulative_counts = running_total(
        class_counts, col("negatives"), [col("prediction")], by
    )
    return cumulative_counts.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _auc_expr(),
    )


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance`` in a single pass, without sorting the input.

    Each class is summarized by k evenly spaced quantiles from a sketch with rank error 1 / (4k).
    This bounds the error of its CDF by 1 / k, and the error of the AUC by 2 / k.
    """
    num_quantiles = int(2 / tolerance) + 1
    probabilities = array_literal_sql(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )

    def class_quantiles(label: int) -> Column:
        values_sql = f"if(label = {label}, prediction, NULL)"
        return expr(
            f"percentile_approx({values_sql}, {probabilities}, {4 * num_quantiles})"
        )

    sketches = scored.groupBy(*by).agg(
        struct(*_class_counts()).alias("sizes"),
        array(class_quantiles(0), class_quantiles(1)).alias("classes"),
    )
    quantile_rows = sketches.select(
        *by, "sizes", posexplode("classes").alias("label", "quantiles")
    ).withColumn("prediction", explode("quantiles"))
    class_counts = quantile_rows.groupBy(*by, "sizes", "prediction").agg(
        *_class_counts()
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("prediction")
    )
    return (
        class_counts.withColumn("running_total", cumulative_negatives)
        .groupBy(*by, "sizes")
        .agg(_auc_expr())
        .select(*by, "sizes.*", "auc")
    )


def _class_counts() -> list[Column]:
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _auc_expr() -> Column:
    return expr(
        "try_divide(sum(positives * (running_total - negatives / 2)), "
        "double(sum(positives)) * sum(negatives)) AS auc"
    )
