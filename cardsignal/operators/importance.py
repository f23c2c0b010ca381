"""Rank features and score them against null importances (Altmann et al., 2010).

Null importances come from fits on shuffled targets. The tables here have one row per feature and
fit, so they do not grow with the number of cards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

ACTUAL_RUN = 0
METRICS = ("gain", "split")
THRESHOLDS = (*range(0, 100, 10), 95, 99)
TOP_FEATURES = 40


def mean_importance(importances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each feature's mean ``importance`` and the number of ``folds`` it appears in."""
    return importances.groupBy(*by, "feature").agg(
        avg("importance").alias("importance"), count("*").alias("folds")
    )


def importance_sort_order() -> list[Column]:
    """Return the sort order for reports: descending importance, then feature name.

    Importance is rounded to nine decimals so that summation order does not affect ties.
    """
    return [F.round("importance", 9).desc(), col("feature")]


def rank_importance(importances: DataFrame, by: Sequence[str] = ("run",)) -> DataFrame:
    """Return ``mean_importance`` with each feature's rank as ``position`` (1 is the highest)."""
    position = row_number().over(
        Window.partitionBy(*by).orderBy(*importance_sort_order())
    )
    return mean_importance(importances, by).withColumn("position", position)


def top_feature_rows(
    importances: DataFrame, top_n: int = TOP_FEATURES, by: Sequence[str] = ("run",)
) -> DataFrame:
    """Return the per-fold rows of the top features, with ``mean_importance`` and ``position``."""
    top_features_df = (
        rank_importance(importances, by)
        .filter(col("position") <= top_n)
        .select(*by, "feature", col("importance").alias("mean_importance"), "position")
    )
    return importances.join(top_features_df, [*by, "feature"])


def importance_log_ratio(importances: DataFrame) -> DataFrame:
    """Score each feature as log(actual importance / (1 + 75th percentile of null importances))."""
    summary_df = _aggregate_per_feature(
        importances,
        *(f"percentile(null_{metric}, 0.75) AS {metric}_p75" for metric in METRICS),
    )
    return summary_df.selectExpr(
        "* EXCEPT (actual)",
        *(
            f"ln(1e-10 + actual.{metric} / (1 + {metric}_p75)) AS {metric}_score"
            for metric in METRICS
        ),
    )


def importance_exceedance(importances: DataFrame) -> DataFrame:
    """Score each feature as the percentage of null importances strictly below its actual one."""
    score_template = "try_divide(100 * count_if(null_{0} < actual.{0}), count(null_{0})) AS {0}_score"
    return _aggregate_per_feature(
        importances, *map(score_template.format, METRICS)
    ).drop("actual")


def threshold_feature_lists(
    scores: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Split features into ``dropped`` (scoring below) and ``kept`` for each metric and threshold.

    Features with a null score are in neither list.
    """
    entries = sort_array(
        collect_list(struct("feature", *(f"{m}_score" for m in METRICS)))
    )
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN entry.{metric}_score" for metric in METRICS
    )
    feature_lists_df = (
        scores.agg(entries.alias("entries"))
        .withColumn("metric", explode(lit(list(METRICS))))
        .withColumn("threshold", explode(lit(list(thresholds))))
        .selectExpr(
            "metric",
            "threshold",
            f"filter(entries, entry -> CASE metric {when_clauses} END < threshold).feature AS dropped",
            f"filter(entries, entry -> CASE metric {when_clauses} END >= threshold).feature AS kept",
        )
    )
    return feature_lists_df.withColumns(
        {"n_dropped": size("dropped"), "n_kept": size("kept")}
    )


def _aggregate_per_feature(importances: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate ``null_<metric>`` against ``actual.<metric>`` for features with an actual fit."""
    is_actual = col("run") == ACTUAL_RUN
    metric_columns = {metric: col(f"importance_{metric}") for metric in METRICS}
    actual = when(
        is_actual,
        struct(*(column.alias(metric) for metric, column in metric_columns.items())),
    )
    comparison_df = importances.select(
        "feature",
        "run",
        F.max(actual).over(Window.partitionBy("feature")).alias("actual"),
        *(
            when(~is_actual, column).alias(f"null_{metric}")
            for metric, column in metric_columns.items()
        ),
    )
    return (
        comparison_df.filter("actual IS NOT NULL")
        .groupBy("feature", "actual")
        .agg(count_if(~is_actual).alias("null_runs"), *map(expr, agg_exprs))
    )
