"""Represent documents as sets of word shingles, sorted by corpus-wide frequency, rarest first."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cardsignal.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    rebatch_by_bytes,
    find_run_bounds,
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
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.words import (
    WHITESPACE_TRANSLATION,
    fingerprints,
    hash_shingles,
    tokenize,
)

# A shingle is packed into one integer: its frequency class, followed by this many bits of its hash.
HASH_BITS = 56
CLASSES_PER_DOUBLING = 4

# Number of 64-bit words in a bitmap signature. Each shared shingle flips one bit.
SIGNATURE_WORDS = 16

SET_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, prefix array<bigint>, shared binary, "
    "signature array<bigint>"
)


def build_shingle_sets(
    store: IntermediateStore, docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize a table with schema ``SET_SCHEMA`` and one row per document.

    Two sets can reach ``threshold`` only if their prefixes intersect (prefix filtering). A shingle
    that occurs once in the corpus cannot match, so it counts towards ``size`` but is omitted from
    ``prefix`` and ``shared``. This leaves most documents with an empty prefix; they have a null
    ``digest`` and store no shingles. For the rest, equal sets have equal digests, and the Hamming
    distance between two signatures is a lower bound on the number of shared shingles in which the
    sets differ (Sandes et al., 2017).
    """
    count_fn = partial(_count_shingles, width=width)
    finalize_fn = partial(_build_sorted_sets, threshold=threshold)
    with IntermediateStore() as temp_store:
        blocks = store_blocks(
            temp_store,
            select_texts(docs, "binary").mapInArrow(_hash_words, BLOCK_SCHEMA),
        )
        return store.table(
            map_with_global_totals(
                temp_store, blocks, [count_fn], [np.add], finalize_fn, SET_SCHEMA
            )
        )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = tokenize(batch["text"], WHITESPACE_TRANSLATION)
        block = {
            "doc_id": batch["doc_id"].to_numpy(),
            "words": fingerprints(words.vocabulary),
            "codes": words.codes,
            "bounds": words.bounds,
        }
        yield serialize_block(block, len(words.codes))


def _count_shingles(block: Block, width: int) -> KeyedValues:
    hashes, counts = hash_shingles(
        block["words"][block["codes"]], block["bounds"], width
    )
    return KeyedValues(hashes, [np.ones(len(hashes), np.int8)], counts)


def _build_sorted_sets(
    block: Block, totals: Iterator[KeyTotals], threshold: Fraction
) -> pa.RecordBatch:
    shingles, (frequency,) = next(totals)
    n_documents = len(block["doc_id"])
    doc_indices = np.repeat(np.arange(n_documents), shingles.context)
    is_shared = frequency > 1
    n_singletons = np.bincount(doc_indices[~is_shared], minlength=n_documents)

    frequency_class = np.minimum(
        CLASSES_PER_DOUBLING * np.log2(frequency[is_shared]), 127
    ).astype(np.int64)
    hashes = (shingles.keys[is_shared] >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    keys = frequency_class << HASH_BITS | hashes
    doc_indices = doc_indices[is_shared]
    sort_order = np.lexsort((keys, doc_indices))
    distinct_indices = sort_order[
        find_run_bounds(doc_indices[sort_order], keys[sort_order])[:-1]
    ]
    keys = keys[distinct_indices]
    n_shared = np.bincount(doc_indices[distinct_indices], minlength=n_documents)

    sizes = n_singletons + n_shared
    starts = sizes_to_bounds(n_shared)[:-1]
    min_overlap = np.array(
        [max(math.ceil(threshold * size), 1) for size in sizes.tolist()]
    )
    prefix_sizes = np.maximum(n_shared - min_overlap + 1, 0)
    stored_sizes = np.where(prefix_sizes > 0, n_shared, 0)
    digests = [None] * n_documents
    for i in np.flatnonzero(stored_sizes):
        # A set with a singleton shingle cannot equal any other, so salt its digest with the doc id.
        salt = [n_singletons[i], block["doc_id"][i] if n_singletons[i] else 0]
        digests[i] = xxhash.xxh3_128_digest(
            np.append(keys[starts[i] :][: n_shared[i]], salt)
        )
    stored_keys = keys[concat_ranges(starts, stored_sizes)]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": to_list_array(
                keys[concat_ranges(starts, prefix_sizes)], sizes_to_bounds(prefix_sizes)
            ),
            "shared": to_binary_array(stored_keys, sizes_to_bounds(stored_sizes)),
            "signature": _compute_signatures(stored_keys, stored_sizes),
        }
    )


def _compute_signatures(keys: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a bitmap signature for each set concatenated in ``keys``; empty sets get an empty one."""
    bounds = sizes_to_bounds(SIGNATURE_WORDS * (sizes > 0))
    signature_words = np.zeros(bounds[-1], np.int64)
    word_indices = np.repeat(bounds[:-1], sizes) + keys // 64 % SIGNATURE_WORDS
    np.bitwise_xor.at(signature_words, word_indices, 1 << keys % 64)
    return to_list_array(signature_words, bounds)
