"""Detect near-duplicate documents by the Hamming distance of their SimHashes (Charikar, 2002).

Fingerprints are deduplicated before the search. Two fingerprints that differ in at most r bits
agree on at least one of r + 1 bit groups (Manku et al., 2007), so one BK-tree is built per value of
each group, and a fingerprint probes only the trees for its own values. An oversized tree is split
on its remaining bits in the same way. Executors build the trees per shard. The shards are broadcast
if they are small enough, and otherwise matched to their probes with a sort-merge join.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
)

from cardsignal.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    segment_ids_at,
    concat_ranges,
    rebatch_by_bytes,
    find_run_bounds,
)
from cardsignal.llm.bk_trees import Forest
from cardsignal.llm.components import (
    COMPONENT_SCHEMA,
    as_stars,
    connected_components,
    select_group_representatives,
)
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.partitions import split_skewed_partitions, assign_shards
from cardsignal.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts, tokenize
from cardsignal.operators.lookup import Lookup

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Fingerprints per tree and per shard, the broadcast threshold, and the batch size for hashing
# shingles. These bound memory usage and do not affect results.
TREE_SIZE = 2048
SHARD_SIZE = 50_000
BROADCAST_BYTES = 10 << 20
SHINGLES_AT_ONCE = 1 << 16

_FOREST_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in Forest._fields)]
)


def compute_simhashes(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` words joined by
    spaces, is counted once per occurrence, and is hashed with XXH64. A text with fewer words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            fingerprints = _majority_bits(
                tokenize(batch["text"], WHITESPACE_TRANSLATION), width
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs, "binary").mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def simhash_groups(docs: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if their ``compute_simhashes`` fingerprints differ in at most ``radius``
    bits, so null and empty texts are connected to each other. Texts are never truncated. Every row
    gets a result, including duplicates, and rows with the same id share their edges. Rows with a
    null id are dropped and other columns are ignored. Empty input produces an empty result.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must lie within 0 to {FINGERPRINT_BITS - 1}")
    with IntermediateStore() as store:
        doc_fingerprints = store.table(compute_simhashes(docs, width))
        distinct_fingerprints = store.table(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("class_id")
            )
        )
        doc_fingerprints = store.table(
            Lookup.of(distinct_fingerprints).attach_to(
                doc_fingerprints, ["fingerprint"]
            )
        )
        duplicate_edges = doc_fingerprints.filter("doc_id <> class_id").select(
            "doc_id", "class_id"
        )
        components = connected_components(
            store,
            _find_links(store, distinct_fingerprints, radius).union(duplicate_edges),
        )
        labelled_df = doc_fingerprints.join(components, expr("doc_id = node"), "left")
        component_id_expr = "coalesce(component, doc_id) AS component_id"
        return store.result(
            labelled_df.selectExpr("doc_id", "fingerprint", component_id_expr)
        )


def remove_simhash_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each of the ``simhash_groups``.

    Kept rows are unchanged. If several rows share that id, the one whose text sorts first is kept.
    """
    return select_group_representatives(docs, simhash_groups(docs, width, radius))


def _majority_bits(words: TokenizedTexts, width: int) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    bounds = sizes_to_bounds(shingle_counts)
    bit_counts = np.zeros((FINGERPRINT_BITS, len(word_counts)), np.uint32)
    for batch_start in range(0, bounds[-1], SHINGLES_AT_ONCE):
        shingle_indices = np.arange(
            batch_start, min(batch_start + SHINGLES_AT_ONCE, bounds[-1])
        )
        doc_indices = segment_ids_at(bounds, shingle_indices)
        starts = words.bounds[doc_indices] + shingle_indices - bounds[doc_indices]
        hashes = _hash_shingles(
            words, starts, np.minimum(word_counts[doc_indices], width)
        )
        run_starts = find_run_bounds(doc_indices)[:-1]
        for bit, counts in enumerate(bit_counts):
            counts[doc_indices[run_starts]] += np.add.reduceat(
                hashes >> bit & 1, run_starts
            )
    packed_bits = np.packbits(
        bit_counts > shingle_counts // 2, axis=0, bitorder="little"
    )
    return np.ascontiguousarray(packed_bits.T).view("<i8").ravel()


def _hash_shingles(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    shingle_words = to_list_array(
        words.vocabulary.take(words.codes[concat_ranges(starts, sizes)]),
        sizes_to_bounds(sizes),
    )
    shingles = pc.binary_join(shingle_words, b" ").to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def _find_links(
    store: IntermediateStore, distinct_fingerprints: DataFrame, radius: int
) -> DataFrame:
    """Return ``class_id`` edges with the same connected components as all pairs within ``radius``."""
    split_fn = partial(_partition_by_free_bits, groups=radius + 1)
    is_skewed = (count("*") > TREE_SIZE) & (F.min(bit_count("free")) > radius)
    unpartitioned_df = distinct_fingerprints.withColumn("free", lit(-1).cast("long"))
    partitioned_df = split_skewed_partitions(
        store, store.table(split_fn(unpartitioned_df)), is_skewed, split_fn
    )
    shards = assign_shards(partitioned_df.drop("free"), SHARD_SIZE).groupBy("shard")

    forests = store.table(shards.applyInArrow(_build_shard_forest, _FOREST_SCHEMA))
    n_bytes = forests.agg(F.sum(sum(map(length, Forest._fields)))).first()[0] or 0
    hinted_forests = forests.hint(
        "broadcast" if n_bytes <= BROADCAST_BYTES else "merge"
    )
    probes = shards.agg(
        collect_list(struct("part", "fingerprint", "class_id")).alias("probes")
    )
    joined_df = probes.join(hinted_forests, "shard")
    return joined_df.mapInArrow(
        lambda batches: as_stars(_probe_forests(batches, radius)), COMPONENT_SCHEMA
    )


def _partition_by_free_bits(entries: DataFrame, groups: int) -> DataFrame:
    """Emit each entry once per group of its ``free`` bits, partitioned by its value in that group."""
    bit_masks_expr = f"transform(sequence(0, {FINGERPRINT_BITS - 1}), at -> free & shiftleft(1L, at))"
    remaining_bits_expr = f"filter(free_bits, (bit, at) -> at % {groups} <> fixed)"
    return (
        entries.withColumn("free_bits", expr(f"array_remove({bit_masks_expr}, 0L)"))
        .withColumn("fixed", explode(lit(list(range(groups)))))
        .selectExpr(
            "fingerprint",
            "class_id",
            f"reduce({remaining_bits_expr}, 0L, (a, b) -> a | b) AS free",
        )
        .withColumn("part", expr("xxhash64(free, fingerprint & ~free)"))
    )


def _build_shard_forest(shard: pa.Table) -> pa.Table:
    forest = Forest.of(
        *(shard[name].to_numpy() for name in ("part", "fingerprint", "class_id"))
    )
    serialized_arrays = {
        name: [array.tobytes()] for name, array in forest._asdict().items()
    }
    return pa.table({"shard": shard["shard"][:1], **serialized_arrays})


def _probe_forests(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, *serialized_arrays in zip(
            *batch.select(["probes", *Forest._fields]).columns, strict=True
        ):
            forest = Forest(
                *(np.frombuffer(array.as_py(), np.int64) for array in serialized_arrays)
            )
            partition_keys, fingerprints, class_ids = (
                field.to_numpy() for field in probes.values.flatten()
            )
            for probe_indices, match_ids in forest.search(
                partition_keys, fingerprints, radius
            ):
                edges = pa.record_batch(
                    {"probe": class_ids[probe_indices], "match": match_ids}
                )
                yield edges.filter(match_ids < class_ids[probe_indices])
