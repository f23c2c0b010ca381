"""Exact ranks and running totals over groups of any size.

A window over a whole group would sort it in a single task. Instead, each group is split into
ordered buckets that are accumulated independently, then offset by the totals of the preceding
buckets. Only those totals, one row per bucket, are ever shuffled to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from cardsignal.functions.literals import array_literal_sql
from cardsignal.operators.lookup import Lookup
from cardsignal.session import SHUFFLE_PARTITIONS_KEY
from cardsignal.sources.scratch import checkpoint

BUCKETS_PER_PARTITION = 8
TOP_ROWS_LIMIT = 50_000
QUANTILE_ACCURACY = 10_000


def seeded_hash(key: str, seed: int | str | Column) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on ``seed`` and the ``key`` column."""
    return xxhash64(seed if isinstance(seed, Column) else lit(str(seed)), key)


def shuffled_rank(
    rows: DataFrame, key: str, seed: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a random 1-based ``rank`` within each group, along with ``group_size``.

    The order depends only on ``seed`` and the unique ``key``, not on partitioning or row order.
    """
    key_hash = seeded_hash(key, seed)
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    bucket_bits = (BUCKETS_PER_PARTITION * num_partitions).bit_length()
    bucketed = _with_bucket(rows, by, shiftright(key_hash, 64 - bucket_bits))
    ranked = _add_running_total(bucketed, lit(1), [key_hash, col(key)])
    return ranked.withColumnsRenamed(
        {"running_total": "rank", "group_total": "group_size"}
    )


def ordered_rank(
    rows: DataFrame, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` and ``group_size``. ``order`` must have no ties within a group."""
    sorted_rows = _assign_range_buckets(rows, order, by).sortWithinPartitions(
        *by, *order
    )
    indexed = checkpoint(sorted_rows.withColumn("_id", monotonically_increasing_id()))
    bucket_stats = indexed.groupBy("_bucket").agg(
        expr("count(*) _total"), expr("min(_id) _first_id")
    )
    return (
        Lookup.of(_compute_bucket_offsets(bucket_stats))
        .attach_to(indexed, ["_bucket"])
        .withColumn("rank", expr("_before + _id - _first_id + 1"))
        .withColumnRenamed("group_total", "group_size")
        .drop("_bucket", "_before", "_id", "_first_id")
    )


def row_at(
    rows: DataFrame, value: Column, tiebreaker: Column, rank: int, size: int
) -> Row:
    """Return the row at 1-based ``rank`` of ``size`` rows, by numeric ``value``, ``tiebreaker``.

    For large ranks, a quantile sketch first bounds the value so that only that range is sorted.
    """
    if rank > TOP_ROWS_LIMIT:
        # The sketch stores doubles. Casting preserves order, so the range filter uses doubles too.
        double_value = value.cast("double")
        margin = 3 / QUANTILE_ACCURACY + 1 / size
        probabilities = [max(rank / size - margin, 0.0), min(rank / size + margin, 1.0)]
        low, high = rows.agg(
            percentile_approx(double_value, probabilities, QUANTILE_ACCURACY)
        ).first()[0]
        rank -= rows.filter(double_value < low).count()
        rows = rows.filter(double_value.between(low, high))
    if rank <= TOP_ROWS_LIMIT:
        return rows.orderBy(value, tiebreaker).limit(rank).offset(rank - 1).collect()[0]
    ranked = ordered_rank(rows, [value, tiebreaker])
    return ranked.filter(col("rank") == rank).drop("rank", "group_size").first()


def find_rows_at_ranks(
    rows: DataFrame,
    value: Column,
    bucket: Column,
    tiebreaker: Column,
    ranks: Mapping[int, int],
) -> dict[int, Row]:
    """Return the ``row_at`` result for each 0-based ``group`` that has an entry in ``ranks``.

    All groups share two passes. The first counts rows per ``bucket``, a coarse integer that must be
    non-decreasing in ``value``. The second sorts only the bucket containing the target rank.
    """

    def lookup_by_group(values_by_group: Mapping[int, int]) -> Column:
        return expr(
            f"get({array_literal_sql(map(values_by_group.get, range(max(ranks) + 1)), 'bigint')}, group)"
        )

    if not ranks:
        return {}
    bucketed = rows.withColumn("_bucket", bucket)
    bucket_offset = expr(
        "sum(count) OVER (PARTITION BY group ORDER BY _bucket) - count"
    )
    target_buckets = (
        bucketed.groupBy("group", "_bucket")
        .count()
        .withColumn("rank", lookup_by_group(ranks) - bucket_offset)
        .filter("rank BETWEEN 1 AND count")
    )
    rows_by_group = {}
    bucket_ids = {}
    local_ranks = {}
    for group, bucket_id, size, rank in target_buckets.collect():
        if size > TOP_ROWS_LIMIT:
            oversized_bucket = rows.filter(
                (col("group") == group) & (bucket == bucket_id)
            )
            rows_by_group[group] = row_at(
                oversized_bucket, value, tiebreaker, rank, size
            )
        else:
            bucket_ids[group], local_ranks[group] = bucket_id, rank
    if bucket_ids:
        row_number = F.row_number().over(
            Window.partitionBy("group").orderBy(value, tiebreaker)
        )
        ranked = bucketed.filter(
            col("_bucket") == lookup_by_group(bucket_ids)
        ).withColumn("_place", row_number)
        matched = ranked.filter(col("_place") == lookup_by_group(local_ranks)).drop(
            "_bucket", "_place"
        )
        rows_by_group |= {row.group: row for row in matched.collect()}
    return rows_by_group


def running_total(
    rows: DataFrame, value: Column, order: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value``, and ``group_total``.

    ``order`` must have no ties within a group and ``value`` must not be null.
    """
    return _add_running_total(
        checkpoint(_assign_range_buckets(rows, order, by)), value, order
    )


def _assign_range_buckets(
    rows: DataFrame, order: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Range-partition into even buckets. Bounds are sampled, so the caller must checkpoint."""
    return _with_bucket(rows.repartitionByRange(*by, *order), by, spark_partition_id())


def _with_bucket(rows: DataFrame, by: Sequence[str], bucket_id: Column) -> DataFrame:
    # Wrapping the group keys in a struct makes joins on them null-safe.
    group = struct(*by) if by else lit(0)
    return rows.withColumn(
        "_bucket", struct(group.alias("group"), bucket_id.alias("number"))
    )


def _compute_bucket_offsets(totals: DataFrame) -> DataFrame:
    """Replace each bucket's ``_total`` with its offset, ``_before``, and its ``group_total``."""
    return totals.selectExpr(
        "* EXCEPT (_total)",
        "sum(_total) OVER (PARTITION BY _bucket.group ORDER BY _bucket.number) - _total AS _before",
        "sum(_total) OVER (PARTITION BY _bucket.group) AS group_total",
    )


def _add_running_total(
    bucketed: DataFrame, value: Column, order: Sequence[Column]
) -> DataFrame:
    totals = bucketed.groupBy("_bucket").agg(F.sum(value).alias("_total"))
    window = (
        Window.partitionBy("_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("running_total", F.sum(value).over(window))
        .join(_compute_bucket_offsets(totals), "_bucket")
        .withColumn("running_total", expr("_before + running_total"))
        .drop("_bucket", "_before")
    )
