"""Aggregate rows by key from a declarative spec of statistics."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, rand, when
from pyspark.sql.pandas.types import to_arrow_schema

from cardsignal.functions.literals import literal_sql
from cardsignal.functions.names import quoted_col, quoted
from cardsignal.functions.statistics import (
    SET_AGGREGATE_SQL,
    AGGREGATE_SQL,
    bitmask_count_distinct,
    statistic,
)
from cardsignal.operators import sorted_groups
from cardsignal.operators.bundles import cluster_by_key
from cardsignal.operators.lookup import MAX_BROADCAST_ROWS, Lookup
from cardsignal.sources.scratch import checkpoint

AggregateFn = str | Callable[[Column], Column]
AggregationSpec = Mapping[str, Sequence[AggregateFn]]

HOT_KEY_MIN_ROWS = 100_000
# Expected sample hits at the hot key threshold. A key twice that size is missed 1 in 10^14 times.
HOT_KEY_SAMPLE_HITS = 100
# Maximum number of hot keys to inline in an IN filter; beyond this, a join is used.
LISTED_KEYS = 1_000
# Each task sorts its rows by key. This many rows take less than 100 MB.
ROWS_PER_TASK = 300_000

GroupStatisticsSpec = Mapping[str, tuple[str, str]]


class Overview(NamedTuple):
    """Statistics collected in one scan of a few columns before aggregating a large table."""

    group_statistics: Lookup
    busy_keys: Lookup
    size: int


class _Output(NamedTuple):
    column: str
    statistic: AggregateFn
    name: str

    def aggregate(self, codes: Collection[str]) -> Column:
        if callable(self.statistic):
            return self.statistic(quoted_col(self.column)).alias(self.name)
        if self.statistic == "nunique" and self.column in codes:
            return bitmask_count_distinct(self.column, self.name)
        return statistic(self.statistic, self.column, self.name)


def aggregate_by_spec(
    rows: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    prefix: str | None = None,
    codes: Collection[str] = (),
) -> DataFrame:
    """Return one row per non-null key, with a ``<prefix>_<column>_<statistic>`` per spec entry.

    A statistic is either a name from ``functions.statistics`` or a callable that aggregates a
    column, in which case its ``__name__`` is used. All statistics ignore nulls.

    Every named statistic is safe under key skew: ``nunique`` and ``mode`` group by key and value
    first, so no task ever holds all distinct values of a key. That extra stage is skipped for the
    low-cardinality columns listed in ``codes``.
    """
    keys = list(keys)
    outputs = _resolve_output_columns(rows, spec, prefix)
    two_stage_outputs = [
        o for o in outputs if o.statistic in SET_AGGREGATE_SQL and o.column not in codes
    ]
    single_stage_aggs = [
        output.aggregate(codes) for output in outputs if output not in two_stage_outputs
    ]
    nunique_outputs = [
        output for output in two_stage_outputs if output.statistic == "nunique"
    ]
    mode_outputs = [
        output for output in two_stage_outputs if output.statistic == "mode"
    ]

    rows = rows.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    grouped = rows.groupBy(*map(quoted, keys))
    aggregated_dfs = [grouped.agg(*single_stage_aggs)] if single_stage_aggs else []
    if nunique_outputs:
        # Aggregate separately, or every (key, value) row would carry the other aggregation buffers.
        distinct_counts = [
            count_distinct(quoted_col(column)).alias(name)
            for column, _, name in nunique_outputs
        ]
        aggregated_dfs.append(grouped.agg(*distinct_counts))
    if mode_outputs:
        aggregated_dfs.append(_compute_modes(rows, keys, mode_outputs))
    joined_df = reduce(
        lambda left, right: left.join(right, keys, "left"), aggregated_dfs
    )
    return joined_df.selectExpr(
        *map(quoted, [*keys, *(output.name for output in outputs)])
    )


def profile_table(
    rows: DataFrame,
    key: str,
    categories: Sequence[str] = (),
    statistics: GroupStatisticsSpec | None = None,
    busy_key_rows: int | None = None,
) -> Overview:
    """Compute ``group_statistics`` for ``categories`` and detect hot keys.

    A key is hot if it has roughly ``busy_key_rows`` rows or more. Hot keys are detected by
    sampling, which affects only how they are aggregated, never the result. The reported ``size``
    may undercount the table by up to the number of sampled rows.
    """
    is_sampled = rand(seed=0) < HOT_KEY_SAMPLE_HITS / (
        busy_key_rows or HOT_KEY_MIN_ROWS
    )
    sampled_df = rows.withColumn(key, when(is_sampled, quoted_col(key)))
    count_spec = {"_hits": ("count", key), "_rows": ("size", key)}
    stats_df = _aggregate_grouping_sets(
        sampled_df, [*categories, key], {**(statistics or {}), **count_spec}
    )
    lookup = Lookup.of(
        stats_df.where(quoted_col(key).isNull() | (col("_hits") >= HOT_KEY_SAMPLE_HITS))
    )
    return Overview(
        replace(
            lookup,
            table=lookup.table.where(quoted_col(key).isNull()).drop(key, *count_spec),
        ),
        replace(
            lookup,
            table=lookup.table.where(quoted_col(key).isNotNull()).select(
                quoted(key), "_hits"
            ),
        ),
        lookup.table.agg(F.max("_rows")).first()[0] or 0,
    )


def aggregate_unclustered(
    rows: DataFrame,
    key: str,
    hot_keys: Lookup,
    derive_columns: Callable[[DataFrame], DataFrame],
    spec: AggregationSpec,
    prefix: str | None = None,
    codes: Collection[str] = (),
    size: int = 0,
) -> DataFrame:
    """Compute ``aggregate_by_spec`` of ``derive_columns(rows)`` for data not clustered by key.

    Partial aggregation helps only if a task sees a key repeatedly. In a large log stored in arrival
    order, a task sees most keys only once, so every row would be shuffled as a wide aggregation
    buffer. Instead, the narrow rows of regular keys are shuffled once, then widened by the row-wise
    ``derive_columns`` and aggregated. Rows of the ``hot_keys`` from ``profile_table`` are read once,
    checkpointed, and partially aggregated before their shuffle. Both paths are exact.

    If ``size`` gives the row count, the shuffle uses enough partitions for each to fit in memory.
    """
    rows = rows.where(f"{quoted(key)} IS NOT NULL")
    hot_key_values = [row[key] for row in hot_keys.table.take(LISTED_KEYS + 1)]
    if len(hot_key_values) > LISTED_KEYS:
        rows = hot_keys.attach_to(rows, [key])
        is_hot = "_hits IS NOT NULL"
    else:
        is_hot = (
            f"{quoted(key)} IN ({', '.join(map(literal_sql, hot_key_values))})"
            if hot_key_values
            else "false"
        )

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(size / ROWS_PER_TASK / num_cores)
    regular_df = derive_columns(
        cluster_by_key(rows.where(f"NOT ({is_hot})"), key, num_partitions)
    )
    aggregated_df = _aggregate_sorted(
        regular_df, key, _resolve_output_columns(regular_df, spec, prefix), codes
    )
    if not hot_key_values:
        return aggregated_df
    hot_df = derive_columns(checkpoint(rows.where(is_hot)))
    return aggregated_df.unionByName(
        aggregate_by_spec(hot_df, [key], spec, prefix, codes)
    )


def group_statistics(
    rows: DataFrame,
    categories: Sequence[str],
    statistics: GroupStatisticsSpec,
    within: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Lookup:
    """Compute per-group statistics for each column in ``categories`` in a single scan.

    ``statistics`` maps a suffix to ``(statistic, column)``. The ``within`` columns are added to
    every grouping set.
    """
    return Lookup.of(
        _aggregate_grouping_sets(rows, categories, statistics, within),
        max_broadcast_rows,
    )


def add_group_statistics(
    rows: DataFrame,
    categories: Sequence[str],
    statistics: GroupStatisticsSpec,
    within: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``group_statistics`` to each row as ``<category>_<suffix>``; unmatched rows get nulls."""
    lookup = group_statistics(rows, categories, statistics, within, max_broadcast_rows)
    return lookup.attach_groupings(rows, categories, within)


def _aggregate_sorted(
    rows: DataFrame, key: str, outputs: list[_Output], codes: Collection[str]
) -> DataFrame:
    """Aggregate rows already clustered by ``key``, using Arrow batches where supported."""
    native_agg_df = rows.groupBy(quoted(key)).agg(
        *(output.aggregate(codes) for output in outputs)
    )
    dtypes = dict(rows.dtypes)
    is_supported = (
        dtypes[o.column] in sorted_groups.VALUE_TYPES.get(o.statistic, ())
        for o in outputs
    )
    if dtypes[key] not in sorted_groups.KEY_TYPES or not all(is_supported):
        return native_agg_df
    input_columns = list(dict.fromkeys([key, *(output.column for output in outputs)]))
    output_specs = [
        (input_columns.index(output.column), output.statistic) for output in outputs
    ]
    aggregate_batches = partial(
        sorted_groups.roll_up,
        outputs=output_specs,
        schema=to_arrow_schema(native_agg_df.schema),
    )
    select_exprs = (
        f"{quoted(name)} AS column_{index}" for index, name in enumerate(input_columns)
    )
    return rows.selectExpr(*select_exprs).mapInArrow(
        aggregate_batches, native_agg_df.schema
    )


def _aggregate_grouping_sets(
    rows: DataFrame,
    categories: Sequence[str],
    statistics: GroupStatisticsSpec,
    within: Sequence[str] = (),
) -> DataFrame:
    grouping_sets = [
        [*map(quoted, within), quoted(category)] for category in categories
    ]
    return rows.groupingSets(grouping_sets, *map(quoted, [*within, *categories])).agg(
        *(
            statistic(name, column, suffix)
            for suffix, (name, column) in statistics.items()
        )
    )


def _resolve_output_columns(
    rows: DataFrame, spec: AggregationSpec, prefix: str | None
) -> list[_Output]:
    unknown_columns = sorted(set(spec) - set(rows.columns))
    if unknown_columns:
        raise ValueError(
            f"the spec names unknown columns: {', '.join(unknown_columns)}"
        )
    outputs = []
    for column, agg_fns in spec.items():
        for agg_fn in agg_fns:
            if not (
                callable(agg_fn)
                or agg_fn in AGGREGATE_SQL
                or agg_fn in SET_AGGREGATE_SQL
            ):
                raise ValueError(
                    f"the spec names an unknown statistic of {column}: {agg_fn}"
                )
            suffix = agg_fn.__name__ if callable(agg_fn) else agg_fn
            outputs.append(
                _Output(
                    column, agg_fn, "_".join(filter(None, (prefix, column, suffix)))
                )
            )
    if not outputs:
        raise ValueError("the spec names no statistic")
    return outputs


def _compute_modes(
    rows: DataFrame, keys: list[str], outputs: list[_Output]
) -> DataFrame:
    """Return each column's most frequent value per key, breaking ties by the smallest value."""
    key_columns = [quoted(key) for key in keys]
    output_names = [quoted(output.name) for output in outputs]
    values_df = rows.selectExpr(
        *key_columns, *(f"{quoted(o.column)} AS {quoted(o.name)}" for o in outputs)
    )
    counts_df = values_df.groupingSets(
        [[*key_columns, name] for name in output_names], *key_columns, *output_names
    ).agg(count(lit(1)).alias("_rows"))
    return counts_df.groupBy(*key_columns).agg(
        *(
            expr(
                f"min(if({name} IS NULL, NULL, struct(-_rows, {name}))).{name} AS {name}"
            )
            for name in output_names
        )
    )
