"""Exact substring deduplication: remove byte ranges that also occur in an earlier document.

A *window* is a substring of the minimum match length. Duplicate windows are found with
Burrows-Wheeler indexes that fit in the CPU cache, so the main job is to co-locate equal windows:

1. A window's *anchor* is its minimizer, the smallest hash among its half-length substrings, so
   equal windows have equal anchors. Text whose anchors are unique in the corpus is never indexed.
2. All occurrences of an anchor are routed to the shard of one document that contains it. Adjacent
   anchors usually pick the same document, so a duplicated passage is shuffled as one segment.
3. A very common anchor would skew its shard. Its windows repeat the first two steps with the
   whole window as the anchor, which partitions them by their full content.

At each step, identical segments are deduplicated and only the earliest document's are passed on.
Hashes only select shards: a collision can add work, but never changes what is removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct, xxhash64

from cardsignal.llm.arrays import (
    KeyGrouping,
    to_binary_array,
    sizes_to_bounds,
    to_byte_buffer,
    to_list_array,
    merge_intervals,
    splitmix64,
    segment_ids_at,
    bounds_to_segment_ids,
    concat_ranges,
    rebatch_by_bytes,
    find_run_bounds,
    to_struct_array,
)
from cardsignal.llm.blocks import (
    BLOCK_SCHEMA,
    KeyTotals,
    Block,
    KeyedValues,
    serialize_block,
    map_with_global_totals,
    store_blocks,
)
from cardsignal.llm.corpus import select_texts, text_version_hash
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.suffixes import build_lcp_array, build_suffix_array
from cardsignal.session import SHUFFLE_PARTITIONS_KEY

# Longer texts are split into overlapping pieces, which are hashed a few at a time.
PIECE_BYTES = 1 << 16
SHARD_BYTES = 1 << 17
BLOCK_BYTES = 1 << 21

# An anchor with more than COMMON_PLACES occurrences is a hot key, and every STRETCH_BYTES of a
# document map to a separate shard. Their product bounds the data one passage can send to a shard.
COMMON_PLACES = 1024
STRETCH_BYTES = 1024

# A segment's route is either its non-negative shard hash or one of these sentinel values.
UNIQUE, COMMON, REPEATED = -1, -2, -3

DOCUMENT_KEY = ["doc_id", "version"]
SEGMENT_SCHEMA = (
    "doc_id bigint, version bigint, start bigint, end bigint, route bigint, text binary"
)
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end-exclusive), and the
    ``kept`` bytes, which may be cut inside a multi-byte character. Matches are computed on the
    original input, may overlap and never span documents; repeats within one document are kept.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Rows with the
    same id each get a result and are not deduplicated against each other. Rows with a null id are
    dropped, other columns are ignored, and empty input gives an empty result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = select_texts(docs, "binary").withColumn(
        "version", text_version_hash("text")
    )
    with IntermediateStore() as store:
        full_texts = texts.withColumn("start", lit(0).cast("long"))
        coarse = _route_segments(
            store, full_texts, min_length, min_length // 2, COMMON_PLACES
        )
        common = coarse.filter(col("route") == COMMON)
        fine = _route_segments(store, common, min_length, min_length, np.inf)
        segments = coarse.unionByName(_mark_duplicate_segments(store, fine))
        repeated_spans = store.result(
            _find_repeated_ranges(segments.filter("route >= 0"), min_length)
            .unionByName(segments.filter(col("route") == REPEATED))
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set(struct("start", "end")).alias("spans"))
        )
    return texts.join(repeated_spans, DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def _route_segments(
    store: IntermediateStore,
    texts: DataFrame,
    window: int,
    anchor: int,
    common_places: float,
) -> DataFrame:
    """Split ``texts`` into segments that may contain a repeated window, and assign each a route."""
    bytes_per_anchor = (window - anchor) // 2 + 1

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            _split_with_overlap(batch, window) for batch in rebatch_by_bytes(batches)
        )
        for batch in rebatch_by_bytes(pieces, batch_bytes=BLOCK_BYTES):
            block = _rows_to_block(batch)
            n_windows = len(block["text"]) - batch.num_rows * (window - 1)
            yield serialize_block(block, n_windows // bytes_per_anchor)

    find_runs = partial(_find_minimizer_runs, window=window, anchor=anchor)
    build_segments = partial(
        _build_routed_segments, window=window, common_places=common_places
    )
    with IntermediateStore() as temp_store:
        packed = texts.select(*DOCUMENT_KEY, "start", "text").mapInArrow(
            pack_blocks, BLOCK_SCHEMA
        )
        blocks = store_blocks(temp_store, packed)
        return store.table(
            map_with_global_totals(
                temp_store,
                blocks,
                [find_runs],
                [np.add, np.minimum],
                build_segments,
                SEGMENT_SCHEMA,
            )
        )


def _rows_to_block(rows: pa.RecordBatch | pa.Table) -> Block:
    text, bounds = to_byte_buffer(rows["text"])
    metadata = {name: rows[name].to_numpy() for name in (*DOCUMENT_KEY, "start")}
    return {**metadata, "text": text, "bounds": bounds}


def _build_segments(
    block: Block, starts: np.ndarray, ends: np.ndarray, routes: np.ndarray | int
) -> pa.RecordBatch:
    """Build segment rows for byte ranges of a block. ``REPEATED`` segments omit their text."""
    routes = np.full(len(starts), routes, np.int64)
    row_ids = segment_ids_at(block["bounds"], starts)
    shift = block["start"][row_ids] - block["bounds"][row_ids]
    text = block["text"].tobytes()
    stops = np.where(routes == REPEATED, starts, ends)
    parts = [
        text[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    columns = {name: block[name][row_ids] for name in DOCUMENT_KEY}
    columns |= {"start": starts + shift, "end": ends + shift, "route": routes}
    return pa.record_batch({**columns, "text": pa.array(parts, pa.binary())})


def _split_with_overlap(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split texts into overlapping pieces so that each window falls in exactly one piece."""
    block = _rows_to_block(batch)
    bounds = block["bounds"]
    starts, ends = _split_ranges(bounds[:-1], bounds[1:] - window + 1, PIECE_BYTES)
    return _build_segments(block, starts, ends + window - 1, UNIQUE)


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into non-empty subranges no longer than ``step``."""
    counts = np.maximum(-((starts - ends) // step), 0)
    sub_starts = np.repeat(starts, counts) + step * concat_ranges(
        np.zeros_like(starts), counts
    )
    return sub_starts, np.minimum(sub_starts + step, np.repeat(ends, counts))


def _full_window_mask(bounds: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within the same text."""
    sizes = np.diff(bounds)
    tails = np.minimum(sizes, window - 1)
    return np.repeat(
        np.tile([True, False], len(sizes)), np.c_[sizes - tails, tails].ravel()
    )


def _compute_minimizers(text: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the smallest hash of any ``anchor``-byte substring in the window at each position."""
    padded = np.concatenate([text, np.zeros(window + 8, np.uint8)])
    words64 = np.ndarray(len(text) + window, "<u8", padded, strides=1)
    words64 = splitmix64(words64 << np.uint64(8 * max(8 - anchor, 0)))
    count = len(text) + window - anchor
    hashes = words64[:count].copy()
    for offset in range(8, anchor, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words64[min(offset, anchor - 8) :][:count]
    covered = 1
    while len(hashes) > len(text):
        step = min(covered, len(hashes) - len(text))
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _find_minimizer_runs(block: Block, window: int, anchor: int) -> KeyedValues:
    """Emit the anchor, a count of one and a candidate shard per run of same-anchor windows."""
    bounds, chunk_runs = block["bounds"], []
    # Process a few pieces at a time so that their hashes stay in the CPU cache.
    chunks = find_run_bounds(bounds[:-1] // PIECE_BYTES)
    for first, stop in zip(chunks[:-1], chunks[1:], strict=True):
        anchors = _compute_minimizers(
            block["text"][bounds[first] : bounds[stop]], window, anchor
        )
        is_full_window = _full_window_mask(bounds[first : stop + 1], window)
        runs = find_run_bounds(anchors, is_full_window)
        is_valid = is_full_window[runs[:-1]]
        starts, ends = _split_ranges(runs[:-1][is_valid], runs[1:][is_valid], window)
        chunk_runs.append(
            (anchors[starts], starts + bounds[first], ends + bounds[first])
        )
    anchors, starts, ends = (
        np.concatenate(column) for column in zip(*chunk_runs, strict=True)
    )
    # The smallest candidate is chosen. Its high bits come from the document hash, so adjacent
    # anchors usually pick the same shard.
    piece_ids = segment_ids_at(bounds, starts)
    offset_buckets = (
        starts + (block["start"] - bounds[:-1])[piece_ids]
    ) // STRETCH_BYTES
    doc_hashes = (
        splitmix64(~block["doc_id"].astype(np.uint64)) >> np.uint64(2)
    ).astype(np.int64)
    shard_keys = doc_hashes[piece_ids] + offset_buckets
    return KeyedValues(
        splitmix64(anchors), [np.ones(len(starts), np.int8), shard_keys], (starts, ends)
    )


def _build_routed_segments(
    block: Block, totals: Iterator[KeyTotals], window: int, common_places: float
) -> pa.RecordBatch:
    anchor_runs, (counts, shard_keys) = next(totals)
    starts, ends = anchor_runs.context
    routes = np.select(
        [counts == 1, counts > common_places], [UNIQUE, COMMON], shard_keys
    )
    # Don't merge runs with a common anchor: short segments have few distinct values, so most can
    # be deduplicated.
    breaks = (starts != np.roll(ends, 1)) | (routes == COMMON)
    runs = find_run_bounds(routes, np.cumsum(breaks))
    is_candidate = routes[runs[:-1]] != UNIQUE
    first_runs = runs[:-1][is_candidate]
    last_runs = runs[1:][is_candidate] - 1
    starts, ends = starts[first_runs], ends[last_runs]
    segments = _build_segments(block, starts, ends + window - 1, routes[first_runs])
    is_duplicate = _duplicate_segment_mask(segments)
    starts, ends = merge_intervals(starts[is_duplicate], ends[is_duplicate])
    duplicates = _build_segments(block, starts, ends + window - 1, REPEATED)
    return pa.concat_batches([segments.filter(~is_duplicate), duplicates])


def _duplicate_segment_mask(segments: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the segments that exactly match a segment of an earlier document."""
    by_text = KeyGrouping(segments["text"].dictionary_encode().indices.to_numpy())
    doc_ids = segments["doc_id"].to_numpy()
    return by_text.spread(by_text.reduce(np.minimum, doc_ids)) < doc_ids


def _mark_duplicate_segments(
    store: IntermediateStore, segments: DataFrame
) -> DataFrame:
    """Mark duplicate segments as ``REPEATED`` across all blocks.

    ``_duplicate_segment_mask`` only sees one block, and every block may emit the same common
    segment.
    """
    routed = segments.filter("route >= 0")
    earliest = store.table(
        routed.groupBy("text").agg(F.min("doc_id").alias("earliest"))
    )
    route = expr(f"if(doc_id > earliest, {REPEATED}, route)")
    marked = store.table(
        routed.join(earliest, "text").withColumn("route", route).drop("earliest")
    )
    return marked.unionByName(segments.filter("route < 0"))


def _find_repeated_ranges(segments: DataFrame, window: int) -> DataFrame:
    """Shard the routed segments and return the repeated byte ranges within them."""
    total_bytes = segments.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    n_partitions = int(segments.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    shard = pmod(
        xxhash64("route"), lit(max(2 * n_partitions, total_bytes // SHARD_BYTES))
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        batch = pa.concat_batches(rows.to_batches())
        is_duplicate = _duplicate_segment_mask(batch)
        duplicates = _rows_to_block(batch.filter(is_duplicate))
        remaining = _rows_to_block(batch.filter(~is_duplicate))
        full_matches = _build_segments(
            duplicates, duplicates["bounds"][:-1], duplicates["bounds"][1:], REPEATED
        )
        return pa.Table.from_batches(
            [full_matches, _find_repeats_in_shard(remaining, window)]
        )

    return (
        segments.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(search_shard, SEGMENT_SCHEMA)
    )


def _find_repeats_in_shard(shard: Block, window: int) -> pa.RecordBatch:
    """Return the ranges covered by windows that also occur in an earlier document of the shard."""
    text, bounds = shard["text"], shard["bounds"]
    suffix_array = build_suffix_array(text, window)
    lcp = build_lcp_array(text[suffix_array - 1], window)
    # Adjacent suffixes whose LCP reaches the limit start with the same window.
    group_bounds = np.append(np.flatnonzero(lcp < window), len(text))
    is_full_window = _full_window_mask(bounds, window)
    doc_ids = np.where(
        is_full_window,
        shard["doc_id"][bounds_to_segment_ids(bounds)],
        np.iinfo(np.int64).max,
    )[suffix_array]
    earliest = np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    starts = suffix_array[earliest < doc_ids]
    starts = starts[is_full_window[starts]]
    starts, ends = merge_intervals(starts, starts + 1)
    return _build_segments(shard, starts, ends + window - 1, REPEATED)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        text, bounds = to_byte_buffer(batch["text"])
        # Pad each text by one position so that ranges from adjacent texts are not merged.
        padded_bounds = bounds + np.arange(len(bounds))
        shift = np.repeat(
            padded_bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        spans = batch["spans"].flatten()
        starts, ends = merge_intervals(
            *(spans.field(name).to_numpy() + shift for name in ("start", "end"))
        )
        row_ids = segment_ids_at(padded_bounds, starts)
        edges = np.r_[0, np.c_[starts - row_ids, ends - row_ids].ravel(), len(text)]
        kept_bytes = text[np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))]
        span_bounds = np.searchsorted(starts, padded_bounds)
        removed = to_struct_array(
            start=starts - padded_bounds[row_ids], end=ends - padded_bounds[row_ids]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": to_list_array(removed, span_bounds),
                "kept": to_binary_array(
                    kept_bytes, bounds - sizes_to_bounds(ends - starts)[span_bounds]
                ),
            }
        )
