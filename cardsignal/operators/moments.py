"""Means and scatter matrices of a vector column: sufficient statistics for least squares."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MERGE_FAN_IN = 32

_MOMENT_SCHEMA = "_count bigint, _mean array<double>, _scatter array<double>"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InsufficientRowsError(ValueError):
    """Raised when there is not enough data to fit a model."""


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sums of centred cross-products) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def measured(cls, vectors: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one vector per row."""
        # Shift by the first row so that a constant column has an exact mean and zero scatter.
        mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
        centred = vectors - mean
        return cls(len(vectors), mean, centred.T @ centred)

    @classmethod
    def pooled(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge partial moments using the parallel algorithm of Chan et al. (1979)."""
        partials = list(partials)
        if not partials:
            raise InsufficientRowsError("there are no rows to fit a model to")
        counts = np.array([partial.count for partial in partials])
        means = np.array([partial.mean for partial in partials])
        mean = means[0] + np.average(means - means[0], axis=0, weights=counts)
        weighted_deltas = np.sqrt(counts)[:, None] * (means - mean)
        between_scatter = weighted_deltas.T @ weighted_deltas
        return cls(
            int(counts.sum()),
            mean,
            sum(partial.scatter for partial in partials) + between_scatter,
        )

    def of(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the vector components at ``indices``."""
        indices = list(indices)
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )


GroupMoments = tuple[tuple, Moments]


def moments_by(
    df: DataFrame, vector_col: str, width: int, by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute per-group moments of the array column ``vector_col`` in one pre-aggregated pass.

    The result holds ``width`` squared values per group, so group cardinality must be low. Each
    batch costs one matrix product per group, and partial results are merged by tree aggregation.
    """
    key_schema = df.select(*by).schema
    projected = df.select(*by, vector_col)
    schema = StructType([*key_schema, *StructType.fromDDL(_MOMENT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def merge_to_batches(partials: Iterable[GroupMoments]) -> Iterator[pa.RecordBatch]:
        for group, moments in _merge_moments_by_group(partials).items():
            values = (*group, moments.count, moments.mean, moments.scatter.ravel())
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    merged = projected.mapInArrow(
        lambda batches: merge_to_batches(_measured(batches, width)), schema
    )
    num_partitions = projected.rdd.getNumPartitions()
    while num_partitions > MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        merged = merged.repartition(num_partitions).mapInArrow(
            lambda batches: merge_to_batches(_deserialize_moments(batches)), schema
        )
    return dict(
        sorted(
            _merge_moments_by_group(
                _deserialize_moments(merged.toArrow().to_batches())
            ).items()
        )
    )


def _measured(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[GroupMoments]:
    """Yield the moments of each group in each batch. The last column must hold the vectors."""
    for batch in batches:
        *by, vector_col = batch.schema.names
        vectors = batch[vector_col].flatten().to_numpy().reshape(-1, width)
        if not by:
            yield (), Moments.measured(vectors)
            continue
        for group, group_rows in batch.select(by).to_pandas().groupby(by):
            yield group, Moments.measured(vectors[group_rows.index])


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[GroupMoments]:
    for batch in batches:
        for *group, count, mean, scatter in zip(*batch.columns, strict=True):
            scatter_matrix = scatter.values.to_numpy().reshape(len(mean), -1)
            moments = Moments(count.as_py(), mean.values.to_numpy(), scatter_matrix)
            yield tuple(value.as_py() for value in group), moments


def _merge_moments_by_group(partials: Iterable[GroupMoments]) -> dict[tuple, Moments]:
    merged: dict[tuple, Moments] = {}
    for group, moments in partials:
        merged[group] = (
            Moments.pooled([merged[group], moments]) if group in merged else moments
        )
    return merged
