"""Arrow and NumPy conversions and vectorized helpers, so that tasks avoid per-row loops."""

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target batch size per task, and the estimated size of a row excluding its text.
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 32


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where ``column`` reaches ``batch_bytes``."""
    buffered, remaining_bytes = [], batch_bytes
    for batch_index, batch in enumerate(batches):
        if batch_index == 0:
            # Vectorized code rarely triggers GC, so a previous job's data may still be in memory.
            gc.collect()
            release_memory()
        offsets = sizes_to_bounds(
            pc.binary_length(batch[column]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], batch_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, and NumPy cannot use Arrow's pools."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary or string column and the value offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``bounds``."""
    values = np.ascontiguousarray(values)
    offsets = (
        np.asarray(bounds, np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ids of the elements at ``positions``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the sorted keys.

    ``sort`` is several times faster than ``argsort``. Hashes usually differ in their high bits, so
    the fast path packs each index into the low bits and sorts the packed values.
    """
    if keys.dtype == np.uint64:
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        order = (packed & index_mask).view(np.int64)
        sorted_keys = keys[order]
        if (sorted_keys[1:] >= sorted_keys[:-1]).all():
            return order, sorted_keys
    order = np.argsort(keys)
    return order, keys[order]


class KeyGrouping:
    """A sort-based group-by on a key array, computed once and reused across value columns."""

    def __init__(self, keys: np.ndarray):
        self.order, sorted_keys = _sort_keys(keys)
        self.bounds = find_run_bounds(sorted_keys)
        self.keys = sorted_keys[self.bounds[:-1]]
        self.sizes = np.diff(self.bounds)

    def reduce(self, combiner: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` to one int64 per distinct key, in ascending key order."""
        return combiner.reduceat(
            values[self.order].astype(np.int64, copy=False), self.bounds[:-1]
        )

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to the original positions of its key."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes)
        return values
