"""Vectorized group-by aggregation over partitions that are sorted by key.

Spark skips code generation for aggregates with over a hundred buffer fields or set-valued state.
This module implements the statistics in ``functions.statistics`` with the same null and NaN rules.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

CHUNK_ROWS = 40_000

KEY_TYPES = ("string", "int", "bigint")
# Sums of bigint can overflow, so they are left to Spark, which reports the overflow.
_SUMMABLE_TYPES = ("tinyint", "smallint", "int", "double")
_NUMERIC_TYPES = (*_SUMMABLE_TYPES, "bigint")

# Supported input types for each statistic.
VALUE_TYPES = {
    **dict.fromkeys(("size", "count"), (*_NUMERIC_TYPES, "string", "timestamp_ntz")),
    **dict.fromkeys(("min", "max"), (*_NUMERIC_TYPES, "timestamp_ntz")),
    **dict.fromkeys(("mean", "var", "skew", "mode"), _NUMERIC_TYPES),
    "sum": _SUMMABLE_TYPES,
    "nunique": (*KEY_TYPES, "timestamp_ntz"),
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def roll_up(
    batches: Iterator[pa.RecordBatch],
    outputs: Sequence[tuple[int, str]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Aggregate by the first column. ``outputs`` lists (column index, statistic name) pairs."""
    for chunk in _rechunk_on_key_boundaries(batches):
        key_runs = pc.run_end_encode(chunk[0].combine_chunks())
        sizes = np.diff(key_runs.run_ends.to_numpy(), prepend=0)
        group_ids = np.arange(len(sizes)).repeat(sizes)
        columns = [
            _GroupedValues(column.combine_chunks(), group_ids, sizes)
            for column in chunk.columns
        ]
        with np.errstate(all="ignore"):
            aggregates = [
                getattr(columns[index], statistic)() for index, statistic in outputs
            ]
        yield pa.record_batch([key_runs.values, *aggregates], schema=schema)


def _rechunk_on_key_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into chunks so that no key is split across chunks."""
    buffered, num_rows = [], 0
    for batch in filter(len, batches):
        num_rows += len(batch)
        if (
            num_rows >= CHUNK_ROWS
            and buffered
            and buffered[-1][0][-1] != (last_key := batch[0][-1])
        ):
            split_index = batch[0].index(last_key).as_py()
            yield pa.Table.from_batches([*buffered, batch[:split_index]])
            buffered = []
            num_rows = len(batch) - split_index
            batch = batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


class _GroupedValues:
    """One column's values grouped by key. ``group_ids`` holds each row's group index."""

    def __init__(self, column: pa.Array, group_ids: np.ndarray, sizes: np.ndarray):
        self._column = column
        self._owners = group_ids
        self._sizes = sizes
        self._counts = sizes
        if column.null_count:
            self._column = column.drop_null()
            self._owners = group_ids[column.is_valid().to_numpy(zero_copy_only=False)]
            self._counts = np.bincount(self._owners, minlength=len(sizes))
        self._filled = np.flatnonzero(self._counts)
        self._starts = (self._counts.cumsum() - self._counts)[self._filled]

    def size(self) -> pa.Array:
        return pa.array(self._sizes)

    def count(self) -> pa.Array:
        return pa.array(self._counts)

    def sum(self) -> pa.Array:
        return pa.array(self._reduce(np.add, self._values))

    def mean(self) -> pa.Array:
        return self._from(1, self._reduce(np.add, self._doubles) / self._counts)

    def min(self) -> pa.Array:
        return self._from(1, self._reduce(np.fmin, self._values))

    def max(self) -> pa.Array:
        return self._from(1, self._reduce(np.maximum, self._values))

    def var(self) -> pa.Array:
        return self._from(
            2, self._reduce(np.add, self._deviations() ** 2) / (self._counts - 1)
        )

    def skew(self) -> pa.Array:
        counts = self._counts
        deviations = self._deviations()
        squares = deviations**2
        m2 = self._reduce(np.add, squares)
        m3 = self._reduce(np.add, squares * deviations)
        skewness = m3 / np.sqrt(m2**3) * counts * np.sqrt(counts - 1) / (counts - 2)
        low = self._reduce(np.fmin, self._values)
        high = self._reduce(np.maximum, self._values)
        is_constant = (low == high) | np.isnan(low)
        is_null = (counts < 3) | (m2 == 0) & ~is_constant
        return pa.array(np.where(is_constant, 0.0, skewness), mask=is_null)

    def nunique(self) -> pa.Array:
        group_ids, _values, _frequencies = self._distinct()
        return pa.array(np.bincount(group_ids, minlength=len(self._sizes)))

    def mode(self) -> pa.Array:
        group_ids, values, frequencies = self._distinct()
        max_frequencies = np.zeros(len(self._sizes), frequencies.dtype)
        np.maximum.at(max_frequencies, group_ids, frequencies)
        is_mode = frequencies == max_frequencies[group_ids]
        modes = values.dictionary_decode().to_numpy()[is_mode]
        offsets = group_ids[is_mode].searchsorted(self._filled)
        return self._from(1, self._reduce(np.fmin, modes, offsets))

    @property
    def _values(self) -> np.ndarray:
        return self._column.to_numpy()

    @property
    def _doubles(self) -> np.ndarray:
        return self._values.astype(float, copy=False)

    def _deviations(self) -> np.ndarray:
        """Centre each group on its mean. Shifting by its first value makes constants exactly 0."""
        values = self._doubles
        shifted = values - values[self._starts].repeat(self._counts[self._filled])
        return shifted - (self._reduce(np.add, shifted) / self._counts)[self._owners]

    def _distinct(self) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        """Return the distinct (group, value) pairs and their frequencies, ordered by group."""
        encoded = self._column.dictionary_encode()
        packed_pairs = self._owners << 32 | encoded.indices.to_numpy()
        distinct_pairs, frequencies = np.unique(packed_pairs, return_counts=True)
        values = pa.DictionaryArray.from_arrays(
            distinct_pairs.astype(np.int32), encoded.dictionary
        )
        return distinct_pairs >> 32, values, frequencies

    def _reduce(
        self, ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Reduce each group's ``values`` with ``ufunc``, returning 0 for empty groups."""
        reduced = ufunc.reduceat(values, self._starts if offsets is None else offsets)
        per_group = np.zeros(len(self._sizes), reduced.dtype)
        per_group[self._filled] = reduced
        return per_group

    def _from(self, min_count: int, per_group: np.ndarray) -> pa.Array:
        """Convert to Arrow, with null for groups that have under ``min_count`` non-null values."""
        return pa.array(per_group, mask=self._counts < min_count)
