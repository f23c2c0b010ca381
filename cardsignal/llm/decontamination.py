"""Benchmark contamination detection using suffix arrays over the training text.

A word-level suffix array is built locally for each corpus shard, and every suffix of every
benchmark item is binary-searched in it; suffixes with a common prefix are searched together. A
small benchmark is broadcast, so no training text is shuffled. A large one is partitioned and
cross-joined with the stored suffix arrays in one job. Either way, each array is built once.
"""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from cardsignal.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    merge_intervals,
    segment_ids_at,
    concat_ranges,
    rebatch_by_bytes,
    find_run_bounds,
    to_struct_array,
)
from cardsignal.llm.block_pairs import cross_join_blocks
from cardsignal.llm.corpus import drop_null_ids, select_texts, text_version_hash
from cardsignal.llm.intermediates import IntermediateStore, broadcast_if_small
from cardsignal.llm.suffixes import lower_bound_rows, build_suffix_array
from cardsignal.llm.words import PUNCTUATION_TRANSLATION, tokenize

# Bytes of benchmark text a task holds at a time. Also the shard size, unless the benchmark is
# smaller.
PART_BYTES = 16 << 20

# Delimits documents and benchmark items. Word symbols start at 1.
SEPARATOR_SYMBOL = 0

DOCUMENT_KEY = ["doc_id", "version"]

MATCH_SCHEMA = (
    "part bigint, doc_id bigint, version bigint, n_words bigint, "
    "passages array<struct<start: bigint, end: bigint, item_id: string>>, "
    "longest struct<n_words: bigint, start: bigint, item_id: string, item_start: bigint>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Report where each document contains ``window`` consecutive words of a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` must match in full, and one without words matches nothing. Returns
    ``doc_id``, the text's ``version``, ``n_words``, ``n_hit`` (words covered by any match), the
    ``passages`` matched by each ``item_id``, and the ``longest`` verbatim match with its offsets in
    the document and the item (the earliest on ties, null for a clean document). Offsets are
    zero-based word positions.

    Null texts are treated as empty, and long texts are never truncated. Each row of ``docs`` gets a
    result, including duplicates; benchmark items are deduplicated. Items with a null id still
    match, while documents with a null id are dropped. Other columns are ignored. Empty ``docs``
    gives empty output, and an empty benchmark leaves every document clean.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_texts(docs, "binary").withColumn(
        "version", text_version_hash("text")
    )
    items = benchmark.selectExpr("string(item_id) AS item_id", "binary(text) AS text")
    items = items.filter("text IS NOT NULL").distinct()
    longest_first = expr("(-longest.n_words, longest)")
    with IntermediateStore() as store:
        matches = store.table(_search_corpus(store, texts, items, window, part_bytes))
        hits = (
            matches.filter("longest IS NOT NULL")
            .groupBy(DOCUMENT_KEY)
            .agg(
                expr(
                    "sort_array(array_distinct(flatten(collect_set(passages)))) AS passages"
                ),
                min_by("longest", longest_first).alias("longest"),
            )
        )
        first_part = matches.filter(
            col("part") == lit(matches.agg(F.min("part")).first()[0])
        )
        return store.result(
            first_part.select(*DOCUMENT_KEY, "n_words")
            .join(broadcast_if_small(hits), DOCUMENT_KEY, "left")
            .withColumn("passages", coalesce("passages", array()))
            .withColumn("n_hit", _count_covered_words(col("passages")))
        )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows with a null id or a ``find_contamination`` hit, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, window)
    contaminated = broadcast_if_small(
        report.filter("n_hit > 0").select("doc_id", "version")
    )
    join_condition = [
        expr("docs.doc_id = hit.doc_id"),
        text_version_hash("docs.text") == col("hit.version"),
    ]
    return (
        drop_null_ids(docs)
        .alias("docs")
        .join(contaminated.alias("hit"), join_condition, "left_anti")
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted by start."""

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc.reach, passage.end)
        n_covered = acc.words + max_end - greatest(acc.reach, passage.start)
        return struct(n_covered.alias("words"), max_end.alias("reach"))

    return aggregate(
        passages, expr("named_struct('words', 0L, 'reach', 0L)"), add_passage
    ).words


def _search_corpus(
    store: IntermediateStore,
    texts: DataFrame,
    items: DataFrame,
    window: int,
    part_bytes: int,
) -> DataFrame:
    """Return one ``MATCH_SCHEMA`` row per text and benchmark partition (``part``)."""
    size_aggs = (zeroifnull(agg_fn(F.length("text"))) for agg_fn in (F.sum, F.max))
    total_bytes, max_item_bytes = items.agg(*size_aggs).first()
    shard_bytes = max(min(total_bytes, part_bytes), BATCH_BYTES)
    if total_bytes <= part_bytes:
        broadcast_index = texts.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(items.toArrow(), window)
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_index = broadcast_index.value
            depth = int(np.diff(item_index["bounds"]).max(initial=1))
            for batch in rebatch_by_bytes(batches, batch_bytes=shard_bytes):
                yield _search_shard(
                    _build_shard_index(batch, depth, item_index["vocabulary"]),
                    item_index,
                )

        return texts.mapInArrow(search_partition, MATCH_SCHEMA)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes=shard_bytes):
            # No match is longer than an item, and a word plus its delimiter takes at least 2 bytes.
            yield _pickle_block(_build_shard_index(batch, max_item_bytes // 2 + 1))

    item_partitions = items.groupBy(
        pmod(xxhash64("item_id", "text"), lit(total_bytes // part_bytes + 1))
    )
    item_blocks = item_partitions.applyInArrow(
        lambda part: pa.table(_pickle_block(_build_benchmark_index(part, window))),
        "block binary",
    )
    shard_blocks = texts.mapInArrow(index_partition, "block binary")
    pairs = cross_join_blocks(store.table(item_blocks), store.table(shard_blocks))
    return pairs.mapInArrow(_search_block_pairs, MATCH_SCHEMA)


def _pickle_block(content: dict) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)]})


def _search_block_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = batch.select(["query_block", "data", "queries"]).columns
        for part_id, *blocks in zip(*columns, strict=True):
            shard, item_index = (pickle.loads(block.as_buffer()) for block in blocks)
            yield _search_shard(shard, item_index, part_id.as_py())


def _encode_texts(texts: pa.Array) -> dict:
    """Encode texts as one symbol array (``text``), with their ``bounds`` and ``vocabulary``."""
    words = tokenize(texts, PUNCTUATION_TRANSLATION)
    return {
        "vocabulary": words.vocabulary,
        "text": np.insert(words.codes + 1, words.bounds[1:], SEPARATOR_SYMBOL),
        "bounds": words.bounds + np.arange(len(words.bounds)),
    }


def _build_shard_index(
    batch: pa.RecordBatch, depth: int, wanted: pa.Array | None = None
) -> dict:
    """Build a shard's suffix array. Masking words not in ``wanted`` speeds up the sort."""
    shard = _encode_texts(batch["text"]) | {
        name: batch[name].to_numpy() for name in DOCUMENT_KEY
    }
    if wanted is not None:
        symbols = (
            pc.index_in(shard["vocabulary"], wanted)
            .fill_null(SEPARATOR_SYMBOL - 1)
            .to_numpy()
            + 1
        )
        shard |= {
            "text": np.insert(symbols, 0, SEPARATOR_SYMBOL)[shard["text"]],
            "vocabulary": wanted,
        }
    return shard | {"order": build_suffix_array(shard["text"], depth).astype(np.int32)}


def _build_benchmark_index(items: pa.Table, window: int) -> dict:
    """Index benchmark items. ``order`` holds the sorted suffixes that contain a full window."""
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    encoded = _encode_texts(items["text"])
    n_words = np.diff(encoded["bounds"]) - 1
    window_sizes = np.minimum(n_words, window)
    is_long_enough = np.zeros(len(encoded["text"]), bool)
    is_long_enough[
        concat_ranges(encoded["bounds"][:-1], n_words - window_sizes + (n_words > 0))
    ] = True
    suffix_array = build_suffix_array(encoded["text"], window).astype(np.int32)
    ids = items["item_id"].combine_chunks().cast(pa.string())
    return encoded | {
        "ids": ids,
        "windows": window_sizes,
        "order": suffix_array[is_long_enough[suffix_array]],
    }


def _iter_match_ranges(
    shard: dict, item_index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each prefix length, the item suffixes still matching, and their suffix array ranges."""
    text = shard["text"]
    suffix_array = shard["order"]
    suffixes = item_index["order"]
    # Map benchmark symbols to shard symbols. Words missing from the shard and separators map to -1.
    shard_codes = (
        pc.index_in(item_index["vocabulary"], shard["vocabulary"])
        .fill_null(-2)
        .to_numpy()
    )
    symbol_map = np.append(-1, shard_codes + 1)
    window = item_index["windows"].max(initial=0)
    # Suffixes with a common prefix form a group and share one suffix array range.
    groups = np.zeros_like(suffixes)
    low = np.array([0])
    high = np.array([len(text)])
    length = 0
    while len(suffixes):
        next_symbols = symbol_map[item_index["text"][suffixes + length]]
        bounds = find_run_bounds(groups, next_symbols)
        starts, sizes = bounds[:-1], np.diff(bounds)
        next_symbols = next_symbols[starts]
        low = low[groups[starts]]
        high = high[groups[starts]]
        low = lower_bound_rows(
            text,
            suffix_array,
            np.where(next_symbols < 0, high, low),
            high,
            length,
            next_symbols,
        )
        found = low < high
        found[found] = (
            text.take(suffix_array[low[found]] + length, mode="wrap")
            == next_symbols[found]
        )
        high = lower_bound_rows(
            text, suffix_array, low[found], high[found], length, next_symbols[found] + 1
        )
        suffixes = suffixes[np.repeat(found, sizes)]
        low = low[found]
        groups = np.repeat(np.arange(len(low)), sizes[found])
        length = length + 1
        yield length, suffixes, low[groups], high[groups]

        # Prune a suffix if each of its window matches extends a match of the preceding suffix,
        # since it cannot start a longest match.
        occurrences = (high - low)[groups] << 32 | suffixes
        if length == window:
            window_occurrences = occurrences
        elif length == window + 1:
            redundant_suffixes = (
                np.intersect1d(window_occurrences, occurrences + 1) & 0xFFFFFFFF
            )
            keep_mask = ~np.isin(suffixes, redundant_suffixes)
            suffixes = suffixes[keep_mask]
            groups = groups[keep_mask]


def _search_shard(shard: dict, item_index: dict, part_id: int = 0) -> pa.RecordBatch:
    suffix_array = shard["order"]
    bounds = shard["bounds"]
    min_window = item_index["windows"][item_index["windows"] > 0].min(
        initial=len(suffix_array)
    )

    # For each shard position: the longest match starting there, and its first matching item suffix.
    match_lengths, item_positions = np.zeros((2, len(suffix_array)), np.int64)
    window_matches = [np.zeros((0, 4), np.int64)]
    for length, suffixes, low, high in _iter_match_ranges(shard, item_index):
        if length < min_window:
            continue
        item_idx = segment_ids_at(item_index["bounds"], suffixes)
        window_sizes = item_index["windows"][item_idx]
        if (is_window := window_sizes == length).any():
            window_matches.append(
                np.column_stack([item_idx, low, high, window_sizes])[is_window]
            )
        selected = np.flatnonzero(window_sizes <= length)
        selected = selected[np.lexsort((suffixes[selected], low[selected]))]
        selected = selected[find_run_bounds(low[selected])[:-1]]
        sizes = (high - low)[selected]
        positions = suffix_array[concat_ranges(low[selected], sizes)]
        match_lengths[positions], item_positions[positions] = length, np.repeat(
            suffixes[selected], sizes
        )

    return pa.record_batch(
        {
            "part": np.full(len(bounds) - 1, part_id),
            **{name: shard[name] for name in DOCUMENT_KEY},
            "n_words": np.diff(bounds) - 1,
            "passages": _merge_passages(
                np.concatenate(window_matches), suffix_array, bounds, item_index
            ),
            "longest": _longest_matches(
                match_lengths, item_positions, bounds, item_index
            ),
        }
    )


def _merge_passages(
    window_matches: np.ndarray,
    suffix_array: np.ndarray,
    bounds: np.ndarray,
    item_index: dict,
) -> pa.Array:
    """Merge each item's overlapping or adjacent window matches into passages, per document."""
    item_idx, low, high, length = np.unique(window_matches, axis=0).T
    # Offset each item into a disjoint range, so that only windows of the same item are merged.
    starts = (
        np.repeat(item_idx * len(suffix_array), high - low)
        + suffix_array[concat_ranges(low, high - low)]
    )
    starts, ends = merge_intervals(starts, starts + np.repeat(length, high - low))
    position_order = np.argsort(starts % len(suffix_array))
    sizes = (ends - starts)[position_order]
    item_idx, positions = np.divmod(starts[position_order], len(suffix_array))
    starts = positions - bounds[segment_ids_at(bounds, positions)]
    passages = to_struct_array(
        start=starts, end=starts + sizes, item_id=item_index["ids"].take(item_idx)
    )
    return to_list_array(passages, np.searchsorted(positions, bounds))


def _longest_matches(
    match_lengths: np.ndarray,
    item_positions: np.ndarray,
    bounds: np.ndarray,
    item_index: dict,
) -> pa.Array:
    """Return each document's longest match (the earliest on ties), or null if it has none."""
    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.lexsort((-match_lengths[positions], segment_ids_at(bounds, positions)))
    ]
    positions = positions[find_run_bounds(segment_ids_at(bounds, positions))[:-1]]
    doc_idx = segment_ids_at(bounds, positions)
    item_idx = segment_ids_at(item_index["bounds"], item_positions[positions])
    matches = to_struct_array(
        n_words=match_lengths[positions],
        start=positions - bounds[doc_idx],
        item_id=item_index["ids"].take(item_idx),
        item_start=item_positions[positions] - item_index["bounds"][item_idx],
    )
    return matches.take(pc.index_in(np.arange(len(bounds) - 1), pa.array(doc_idx)))
