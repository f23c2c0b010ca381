"""Whole-table summaries in which every task produces a large partial result.

The table is scanned in parallel. With many partitions, partial results are merged by a two-level
tree aggregation, limiting each task's fan-in to about the square root of the partition count.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
    zeroifnull,
)

# Maximum number of partial results to merge without an intermediate stage.
MERGE_FAN_IN = 200

# KLL sketch size (Karnin, Lang and Liberty, 2016) that keeps the rank error under 0.01%.
SKETCH_SIZE = 40_000


def first_rows(rows: DataFrame, count: int, sort_col: str) -> DataFrame:
    """Return the first ``count`` rows by ``sort_col`` and then all other columns, nulls last."""
    columns = [sort_col, *(column for column in rows.columns if column != sort_col)]
    order = [asc_nulls_last(column) for column in columns]
    if (num_merge_tasks := _merge_task_count(rows)) > 1:
        # The low 33 bits of this id are the row's index within its partition.
        row_index = monotonically_increasing_id() % (1 << 33)
        indexed = rows.sortWithinPartitions(order).withColumn("_place", row_index)
        rows = (
            indexed.filter(col("_place") < count)
            .drop("_place")
            .repartition(num_merge_tasks)
        )
    return rows.orderBy(order).limit(count)


def approx_quantiles(
    rows: DataFrame, column: str, per_mille: Sequence[int], counts: Mapping[str, Column]
) -> DataFrame:
    """Return one ``quantile`` of ``column`` per ``per_mille`` level, within 0.02% rank error.

    The rows matching each predicate in ``counts`` are counted in the same pass.
    """
    merge_key = (spark_partition_id() % _merge_task_count(rows)).alias("_merger")
    partials = (
        rows.select("*", merge_key)
        .groupBy("_merger")
        .agg(
            *(count_if(condition).alias(name) for name, condition in counts.items()),
            kll_sketch_agg_double(column, SKETCH_SIZE).alias("_sketch"),
        )
    )
    summary = partials.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts),
        kll_merge_agg_double("_sketch", SKETCH_SIZE).alias("_sketch"),
    )
    probabilities = lit([level / 1000 for level in per_mille])
    quantiles = when(
        kll_sketch_get_n_double("_sketch") > 0,
        kll_sketch_get_quantile_double("_sketch", probabilities),
    )
    return (
        summary.select(*counts, quantiles.alias("_quantiles"))
        .select(posexplode(lit(list(per_mille))).alias("_at", "per_mille"), "*")
        .select("per_mille", *counts, expr("_quantiles[_at] AS quantile"))
    )


def _merge_task_count(rows: DataFrame) -> int:
    num_partitions = rows.rdd.getNumPartitions()
    return math.isqrt(num_partitions) if num_partitions > MERGE_FAN_IN else 1
