"""Exact quantiles and distribution distances for many numeric columns, without a global sort.

Sampled pivots split each column into buckets (``cell``). The first pass counts the values per
bucket to find the few candidate buckets that can contain a result. The second pass sorts only the
distinct values within each candidate bucket (Floyd and Rivest, 1975). Sampling affects performance
but never the result. Values are compared exactly.

Columns are passed in ``inputs``, an array of doubles, and identified by their ``position`` in it.
Nulls are ignored.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cardsignal.functions.names import quoted
from cardsignal.sources.scratch import checkpoint

# Per-column limit. Bounds the sample and all broadcast data, regardless of the row count.
MAX_PIVOTS = 4096

_CELL_KEYS = ["position", "cell"]
_CELL_ORDER_WINDOW = "OVER (PARTITION BY position ORDER BY cell)"
_VALUE_ORDER_WINDOW = "OVER (PARTITION BY position, cell ORDER BY value)"
_POSITION_WINDOW = "OVER (PARTITION BY position)"
_COUNTS_SCHEMA = "position int, cell bigint, count bigint"
_SIDE_COUNTS_SCHEMA = "position int, cell bigint, ones bigint, others bigint"
_CELL_RANGES_SCHEMA = f"{_SIDE_COUNTS_SCHEMA}, low double, high double"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exact_quantiles(
    df: DataFrame, num_bins: int, names: Sequence[str] = ()
) -> DataFrame:
    """Return the ``value`` at each 1-based ``cut`` dividing a column into equal-frequency bins.

    The value has ascending rank ``ceil(cut * filled / num_bins)``, where ``filled`` is the column's
    non-null count. All-null columns produce no rows. If ``names`` is given, those columns are read
    instead of ``inputs``, which is much cheaper than building the array, and NaN counts as missing.
    """
    first_cut = f"before * {num_bins} div filled + 1"
    last_cut = f"least((before + count) * {num_bins} div filled, {num_bins - 1})"
    input_exprs = [
        f"double({quoted(name)}) AS input_{position}"
        for position, name in enumerate(names)
    ]
    inputs_df = df.selectExpr(input_exprs or ["inputs"])
    total_count = F.sum("count").alias("count")
    pivots = _sample_pivots(inputs_df, num_bins)
    candidate_cells = checkpoint(
        inputs_df.mapInArrow(partial(_count_cells, pivots=pivots), _COUNTS_SCHEMA)
        .groupBy(_CELL_KEYS)
        .agg(total_count)
        .selectExpr(
            "*",
            f"sum(count) {_CELL_ORDER_WINDOW} - count AS before",
            f"sum(count) {_POSITION_WINDOW} filled",
        )
        .filter(f"{first_cut} <= {last_cut}")
    )
    count_values = partial(
        _count_values,
        pivots=pivots,
        is_wanted=_build_cell_masks(candidate_cells, pivots),
    )
    return (
        inputs_df.mapInArrow(count_values, f"{_COUNTS_SCHEMA}, value double")
        .join(broadcast(candidate_cells.drop("count")), _CELL_KEYS)
        .groupBy(*_CELL_KEYS, "before", "filled", "value")
        .agg(total_count)
        .withColumn(
            "before", expr(f"before + sum(count) {_VALUE_ORDER_WINDOW} - count")
        )
        .filter(f"{first_cut} <= {last_cut}")
        .withColumn(
            "cut", expr(f"explode(sequence(int({first_cut}), int({last_cut})))")
        )
        .select("position", "cut", "filled", "value")
    )


def ks_distances(df: DataFrame, side: str, tolerance: float = 0.0) -> DataFrame:
    """Return each column's Kolmogorov-Smirnov ``distance`` between the two samples split by ``side``.

    The distance is the maximum absolute difference between the empirical CDFs of the rows where
    ``side`` is true and where it is false. Adjacent values less than ``tolerance`` apart are treated
    as ties. A column with no values on one side produces no row.
    """

    def cdf_gap(ones: str, others: str) -> str:
        return f"abs((ones_before + {ones}) / all_ones - (others_before + {others}) / all_others)"

    def zero_if_tied(value: str, next_value: str, distance: str) -> str:
        return f"if({next_value} - {value} < {tolerance!r}D, 0D, {distance})"

    sides_df = df.selectExpr(f"boolean({side}) AS side", "inputs")
    pivots = _sample_pivots(sides_df.select("inputs"), MAX_PIVOTS)
    count_aggs = F.sum("ones").alias("ones"), F.sum("others").alias("others")
    cell_end_gap = zero_if_tied("high", "following", cdf_gap("ones", "others"))
    candidate_cells = checkpoint(
        sides_df.mapInArrow(
            partial(_count_cells_by_side, pivots=pivots), _CELL_RANGES_SCHEMA
        )
        .groupBy(_CELL_KEYS)
        .agg(*count_aggs, F.min("low").alias("low"), F.max("high").alias("high"))
        .selectExpr(
            "*",
            *(
                f"sum({name}) {_CELL_ORDER_WINDOW} - {name} AS {name}_before"
                for name in ("ones", "others")
            ),
            *(
                f"nullif(sum({name}) {_POSITION_WINDOW}, 0) AS all_{name}"
                for name in ("ones", "others")
            ),
            f"lead(low) {_CELL_ORDER_WINDOW} AS following",
        )
        .withColumn("reached", expr(f"max({cell_end_gap}) {_POSITION_WINDOW}"))
        .filter(
            f"greatest({cdf_gap('ones', '0')}, {cdf_gap('0', 'others')}) >= reached"
        )
        .drop("ones", "others", "low", "high", "reached")
    )
    running_gap = cdf_gap(
        f"sum(ones) {_VALUE_ORDER_WINDOW}", f"sum(others) {_VALUE_ORDER_WINDOW}"
    )
    distance = zero_if_tied(
        "value", f"coalesce(lead(value) {_VALUE_ORDER_WINDOW}, following)", running_gap
    )
    count_values = partial(
        _count_values_by_side,
        pivots=pivots,
        is_wanted=_build_cell_masks(candidate_cells, pivots),
    )
    return (
        sides_df.mapInArrow(count_values, f"{_SIDE_COUNTS_SCHEMA}, value double")
        .repartition(*_CELL_KEYS)
        .groupBy(*_CELL_KEYS, "value")
        .agg(*count_aggs)
        .join(broadcast(candidate_cells), _CELL_KEYS)
        .selectExpr("position", f"{distance} AS distance")
        .groupBy("position")
        .agg(F.max("distance").alias("distance"))
    )


def _sample_pivots(inputs_df: DataFrame, num_results: int) -> list[np.ndarray]:
    """Return each column's sorted distinct values from a bounded sample.

    More pivots mean more buckets to count but fewer values to sort for each of a column's
    ``num_results`` results; the sample size balances the two costs.
    """
    num_rows = inputs_df.count()
    num_pivots = min(math.isqrt(num_rows * num_results), num_rows, MAX_PIVOTS)
    sample = (
        inputs_df.sample(num_pivots / max(num_rows, 1), seed=0).toArrow()
        or inputs_df.limit(1).toArrow()
    )
    if "inputs" in inputs_df.columns:
        sampled_columns = np.array(sample["inputs"][:num_pivots].to_numpy().tolist()).T
    else:
        sampled_columns = [column[:num_pivots].to_numpy() for column in sample.columns]
    return [np.unique(column[~np.isnan(column)]) for column in sampled_columns]


def _build_cell_masks(
    cells_df: DataFrame, pivots: list[np.ndarray]
) -> list[np.ndarray]:
    """Return a boolean mask per column that marks the buckets listed in ``cells_df``."""
    masks = [np.zeros(len(column_pivots) + 1, bool) for column_pivots in pivots]
    for position, cell in cells_df.select(_CELL_KEYS).collect():
        masks[position][cell] = True
    return masks


def _bucketize_columns(
    batch: pa.RecordBatch, pivots: list[np.ndarray]
) -> Iterator[tuple]:
    """Yield the sorted values and per-bucket counts of each column in a batch."""
    if "inputs" in batch.column_names:
        values = batch["inputs"].flatten()
        shape = (len(batch), len(pivots))
        valid_counts = (
            values.is_valid().to_numpy(zero_copy_only=False).reshape(shape).sum(axis=0)
        )
        columns = values.to_numpy(zero_copy_only=False).reshape(shape).T
    else:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_counts = [np.count_nonzero(~np.isnan(column)) for column in columns]
    for column, num_valid, column_pivots in zip(
        columns, valid_counts, pivots, strict=True
    ):
        sorted_values = np.sort(column)[:num_valid]
        yield sorted_values, np.diff(
            sorted_values.searchsorted(column_pivots, "right"),
            prepend=0,
            append=num_valid,
        )


def _count_cells(
    batches: Iterator[pa.RecordBatch], pivots: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    totals = [np.zeros(len(column_pivots) + 1, np.int64) for column_pivots in pivots]
    for batch in batches:
        for total, (_values, cell_sizes) in zip(
            totals, _bucketize_columns(batch, pivots), strict=True
        ):
            total += cell_sizes
    if totals:
        yield _to_position_batch(
            [
                {"cell": counts.nonzero()[0], "count": counts[counts > 0]}
                for counts in totals
            ]
        )


def _count_values(
    batches: Iterator[pa.RecordBatch],
    pivots: list[np.ndarray],
    is_wanted: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = []
        for position, (values, cell_sizes) in enumerate(
            _bucketize_columns(batch, pivots)
        ):
            distinct_values, counts = np.unique(
                values[is_wanted[position].repeat(cell_sizes)], return_counts=True
            )
            cells = pivots[position].searchsorted(distinct_values)
            columns.append({"cell": cells, "count": counts, "value": distinct_values})
        yield _to_position_batch(columns)


def _bucketize_by_side(
    batch: pa.RecordBatch, pivots: list[np.ndarray]
) -> Iterator[tuple]:
    """Apply ``_bucketize_columns`` separately to the rows where ``side`` is true, false and null.

    Each result is prefixed with the side index (0, 1 or 2) and the column position.
    """
    side = batch["side"]
    for side_index, mask in enumerate((side, pc.invert(side), side.is_null())):
        if len(side_batch := batch.filter(mask)):
            for position, bucketized in enumerate(
                _bucketize_columns(side_batch, pivots)
            ):
                yield side_index, position, *bucketized


def _count_cells_by_side(
    batches: Iterator[pa.RecordBatch], pivots: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's per-side counts and its min and max value within a partition."""
    totals = [
        np.zeros((3, len(column_pivots) + 1), np.int64) for column_pivots in pivots
    ]
    value_ranges = [
        np.tile([[np.nan], [-np.inf]], len(column_pivots) + 1)
        for column_pivots in pivots
    ]
    for batch in batches:
        for side_index, position, values, cell_sizes in _bucketize_by_side(
            batch, pivots
        ):
            totals[position][side_index] += cell_sizes
            cells, (low, high) = np.flatnonzero(cell_sizes), value_ranges[position]
            end_offsets = cell_sizes[cells].cumsum()
            low[cells] = np.fmin(low[cells], values[end_offsets - cell_sizes[cells]])
            high[cells] = np.maximum(high[cells], values[end_offsets - 1])
    columns = []
    for total, (low, high) in zip(totals, value_ranges, strict=True):
        cells = np.flatnonzero(total.any(axis=0))
        side_counts = {"ones": total[0, cells], "others": total[1, cells]}
        columns.append(
            {"cell": cells, **side_counts, "low": low[cells], "high": high[cells]}
        )
    if columns:
        yield _to_position_batch(columns)


def _count_values_by_side(
    batches: Iterator[pa.RecordBatch],
    pivots: list[np.ndarray],
    is_wanted: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = []
        for side_index, position, values, cell_sizes in _bucketize_by_side(
            batch, pivots
        ):
            distinct_values, counts = np.unique(
                values[is_wanted[position].repeat(cell_sizes)], return_counts=True
            )
            side_counts = {
                "ones": counts * (side_index == 0),
                "others": counts * (side_index == 1),
            }
            columns.append(
                {
                    "cell": pivots[position].searchsorted(distinct_values),
                    **side_counts,
                    "value": distinct_values,
                }
            )
            if len(columns) == len(pivots):
                yield _to_position_batch(columns)
                columns = []


def _to_position_batch(columns: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    positions = np.arange(len(columns), dtype=np.int32).repeat(
        [len(c["cell"]) for c in columns]
    )
    concatenated = {
        name: np.concatenate([column[name] for column in columns])
        for name in columns[0]
    }
    return pa.record_batch({"position": positions, **concatenated})
