"""Exact top-k maximum inner product search, using cover trees over both queries and data."""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, transform, when

from cardsignal.llm.block_pairs import cross_join_blocks
from cardsignal.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch, build_tree
from cardsignal.llm.intermediates import IntermediateStore

# Approximate number of elements per tree. For query trees, this includes the result buffers.
ELEMENTS_PER_BLOCK = 1 << 20

CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Null, NaN and infinity become null."""
    return transform(
        embedding.cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x)),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    elements_per_block: int = ELEMENTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` by inner product for each query, excluding its own id.

    Both inputs have a ``vec_id`` and an integer ``vector``. Returns ``query_id``, 1-based ``rank``,
    ``vec_id`` and the exact ``score``; ties go to the smaller id. Executors index both sides in
    blocks, one job cross joins the blocks, and each task emits only its top ``k`` per query.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded. Duplicate
    data rows are separate candidates; queries are deduplicated by id, keeping the smallest vector.
    Other columns are ignored, and the result is empty if either input is. A score that overflows
    64 bits raises an error instead of being rounded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    with IntermediateStore() as store:
        query_trees = store.table(
            _build_index(unique_queries, elements_per_block, 2 * k)
        )
        data_trees = store.table(
            _build_index(_filter_valid_vectors(data), elements_per_block, 1)
        )
        pairs = cross_join_blocks(query_trees, data_trees)
        return store.result(
            _select_top_k(
                pairs.mapInArrow(lambda b: _search(b, k), CANDIDATE_SCHEMA), k
            )
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _build_serialized_tree(batch: pa.RecordBatch) -> bytes:
    sizes = batch["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), sizes.max()), np.int64)
    vectors[np.arange(sizes.max()) < sizes[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    return pickle.dumps(tuple(build_tree(batch["vec_id"].to_numpy(), vectors)))


def _build_index(
    df: DataFrame, elements_per_block: int, overhead_per_row: int
) -> DataFrame:
    """Build cover trees per partition. Vector dimensions within a tree differ by at most 2x."""

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in batches:
            exponents = np.frexp(
                np.maximum(batch["vector"].value_lengths().to_numpy() - 1, 0)
            )[1]
            for exponent in np.unique(exponents).tolist():
                buffers[exponent].append(batch.filter(exponents == exponent))
                max_rows = max(
                    elements_per_block // (2**exponent + overhead_per_row), 1
                )
                while sum(map(len, buffers[exponent])) >= max_rows:
                    buffered = pa.concat_batches(buffers[exponent])
                    buffers[exponent] = [buffered[max_rows:]]
                    yield pa.record_batch(
                        {"tree": [_build_serialized_tree(buffered[:max_rows])]}
                    )
        for remainder in filter(len, map(pa.concat_batches, buffers.values())):
            yield pa.record_batch({"tree": [_build_serialized_tree(remainder)]})

    return df.mapInArrow(build_trees, "tree binary")


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates per query for each run of pairs sharing a query block."""
    batch_columns = (
        batch.select(["query_block", "queries", "data"]).columns for batch in batches
    )
    pairs = (pair for columns in batch_columns for pair in zip(*columns, strict=True))
    for _block, group in groupby(pairs, key=lambda pair: pair[0].as_py()):
        search = None
        for _block, query_tree, data_tree in group:
            search = search or DualTreeSearch(
                CoverTree(*pickle.loads(query_tree.as_buffer())), k
            )
            search.visit(CoverTree(*pickle.loads(data_tree.as_buffer())))
        query_idx, rank = np.nonzero(search.scores != NO_SCORE)
        results = [
            search.queries.ids[query_idx],
            search.found[query_idx, rank],
            search.scores[query_idx, rank],
        ]
        yield pa.record_batch(results, names=["query_id", "vec_id", "score"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
