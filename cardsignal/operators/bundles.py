"""Cluster rows by key by shuffling compressed columnar batches instead of individual rows.

A row-based shuffle uses at least eight bytes per value and writes, reads and sorts each row
separately. Here, rows with the same target partition are shuffled as one Arrow batch (a bundle).
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cardsignal.functions.names import quoted
from cardsignal.operators.sorted_groups import KEY_TYPES

# Number of rows a task buffers before splitting them into bundles.
DEALT_ROWS = 300_000
# Below this many rows per bundle, the header overhead outweighs the savings.
MIN_BUNDLE_ROWS = 100
BATCH_ROWS = 10_000

_PRIMITIVE_TYPES = {
    *KEY_TYPES,
    "boolean",
    "tinyint",
    "smallint",
    "double",
    "date",
    "timestamp_ntz",
}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cluster_by_key(
    rows: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition ``rows`` so that rows with the same ``key`` are contiguous in one partition.

    If ``num_partitions`` is given, each partition must fit in memory.
    """
    dtypes = dict(rows.dtypes)
    quoted_key = quoted(key)
    has_supported_types = (
        dtypes[key] in KEY_TYPES and set(dtypes.values()) <= _PRIMITIVE_TYPES
    )
    if not (
        num_partitions
        and has_supported_types
        and num_partitions * MIN_BUNDLE_ROWS <= DEALT_ROWS
    ):
        return rows.repartition(
            *filter(None, [num_partitions]), quoted_key
        ).sortWithinPartitions(quoted_key)
    bundle_kwargs = {"key": key, "schema": to_arrow_schema(rows.schema)}
    return (
        rows.selectExpr("*", f"pmod(hash({quoted_key}), {num_partitions}) AS _task")
        .mapInArrow(
            partial(_pack_bundles, **bundle_kwargs),
            f"key {dtypes[key]}, size bigint, rows binary",
        )
        .repartition(num_partitions, "key")
        .mapInArrow(partial(_unpack_bundles, **bundle_kwargs), rows.schema)
    )


def _pack_bundles(
    batches: Iterator[pa.RecordBatch], key: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress each chunk into one bundle per target partition (``_task``).

    All keys in a bundle hash to the same partition, so the first one serves as its shuffle key.
    """
    codec = pa.Codec("zstd", 1)
    for chunk in _chunks(batches):
        sorted_chunk = chunk.take(pc.sort_indices(chunk["_task"]))
        starts = np.flatnonzero(np.diff(sorted_chunk["_task"].to_numpy(), prepend=-1))
        rows, bounds = sorted_chunk.select(schema.names).cast(schema), [
            *starts.tolist(),
            len(sorted_chunk),
        ]
        serialized = [rows[start:end].serialize() for start, end in pairwise(bounds)]
        compressed = [
            codec.compress(_transpose_bytes(bundle, (-1, 8)), asbytes=True)
            for bundle in serialized
        ]
        sizes = list(map(len, serialized))
        yield pa.record_batch(
            {"key": sorted_chunk[key].take(starts), "size": sizes, "rows": compressed}
        )


def _unpack_bundles(
    batches: Iterator[pa.RecordBatch], key: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    decompressed = (
        codec.decompress(bundle.as_buffer(), size.as_py())
        for batch in batches
        for size, bundle in zip(batch["size"], batch["rows"], strict=True)
    )
    decoded_batches = [
        pa.ipc.read_record_batch(_transpose_bytes(buffer, (8, -1)), schema)
        for buffer in decompressed
    ]
    if not decoded_batches:
        return
    rows = pa.concat_batches(decoded_batches)
    decoded_batches.clear()
    sorted_indices = pc.sort_indices(rows[key].dictionary_encode().indices)
    for start in range(0, len(rows), BATCH_ROWS):
        yield rows.take(sorted_indices[start : start + BATCH_ROWS])


def _transpose_bytes(data: pa.Buffer, shape: tuple[int, int]) -> pa.Buffer:
    """Apply or undo a byte shuffle: 8-byte words compress better when grouped by byte position."""
    return pa.py_buffer(np.frombuffer(data, np.uint8).reshape(shape).T.ravel())


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (num_rows := num_rows + len(batch)) >= DEALT_ROWS:
            chunk = pa.concat_batches(buffered)
            buffered = []
            num_rows = 0
            yield chunk
    if num_rows:
        yield pa.concat_batches(buffered)
