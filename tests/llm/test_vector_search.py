"""Tests for dual-tree vector search against a brute-force reference."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from cardsignal.llm import block_pairs, vector_search
from cardsignal.llm.cover_tree import SCALE_BASE, DualTreeSearch, build_tree
from cardsignal.llm.vector_search import quantize, top_inner_products
from cardsignal.session import create_small_df
from tests.llm.samples import to_sorted_tuples, with_conflicting_columns


def make_vectors(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    return with_conflicting_columns(df, names=("rank", "score", "query_id", "tree"))


def brute_force(queries, data, k):
    def drop_nulls(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    result = []
    for query_id, query in dict(sorted(drop_nulls(queries), reverse=True)).items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in drop_nulls(data)
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return to_sorted_tuples(result)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(0).integers(-500, 500, (3000, 4))
    tree = build_tree(np.arange(len(points)), points)
    assert sorted(tree.ids) == list(range(len(points)))
    for node, centre in enumerate(tree.centres):
        distances = np.linalg.norm(tree.points[tree.rows(node)] - centre, axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        children = tree.children(np.array([node]))
        if len(children):
            centres = tree.centres[children]
            gaps = np.array(
                [np.linalg.norm(a - b) for a, b in combinations(centres, 2)]
            )
            assert (centres[0] == centre).all() and (
                gaps > tree.radius[node] / SCALE_BASE
            ).all()
            assert tree.size[children].sum() == tree.size[node]


def test_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(1)
    clusters = rng.integers(-1000, 1000, (30, 16))
    points = clusters[rng.integers(30, size=20_000)] + rng.integers(
        -30, 30, (20_000, 16)
    )
    ids = np.arange(len(points))
    search = DualTreeSearch(build_tree(ids[:2000], points[:2000]), 5)
    search.visit(build_tree(ids, points))
    assert search.pairs_scored < 0.15 * 2000 * len(points)
    for query_id, top_ids in list(zip(search.queries.ids, search.found, strict=True))[
        ::20
    ]:
        ranked = np.lexsort((ids, -(points @ points[query_id])))
        assert top_ids.tolist() == ranked[ranked != query_id][:5].tolist()


@pytest.mark.parametrize("numbers_per_block", [10**6, 12_000])
def test_handles_ties_duplicates_and_edge_cases(spark, numbers_per_block):
    rng = np.random.default_rng(2)
    data = [(n, rng.integers(-3, 4, 5).tolist()) for n in range(400)]
    data += [(1000 + n, [3, 3, 3, 3, 3]) for n in range(200)]
    edge_cases = [
        (2000, None),
        (2001, [1, None]),
        (None, [9] * 5),
        (2002, []),
        (2003, [0] * 5),
    ]
    edge_cases += [
        (2004, [1] * 900),
        (2005, [-7, 2]),
        (2005, [-7, 2]),
        (2006, [5]),
        (2006, [-5]),
    ]
    data, queries = data + edge_cases, data[::25] + edge_cases
    result = top_inner_products(
        make_vectors(spark, queries), make_vectors(spark, data), 7, numbers_per_block
    )
    assert to_sorted_tuples(result.collect()) == brute_force(queries, data, 7)


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_rows(spark):
    data = [(1, [10**9, 1]), (2, [10**9, 2]), (3, [10**9, 3]), (4, [0, 10**12])]
    result = top_inner_products(make_vectors(spark, data), make_vectors(spark, data))
    assert to_sorted_tuples(result.collect()) == brute_force(data, data, 10)


def test_large_component_is_scored_exactly_or_raises_on_overflow(spark):
    data = [(n, [n % 7 - 3, n]) for n in range(80)] + [(99, [1024 * 10**13 + 1, 5])]
    result = top_inner_products(
        make_vectors(spark, data[::10]), make_vectors(spark, data)
    )
    assert to_sorted_tuples(result.collect()) == brute_force(data[::10], data, 10)
    with pytest.raises(Exception, match="OverflowError"):
        top_inner_products(
            make_vectors(spark, [(1, [10**4])]), make_vectors(spark, data)
        )


def test_index_does_not_pad_all_vectors_to_longest(spark):
    df = make_vectors(spark, [(n, [n] * 8) for n in range(999)] + [(999, [1] * 10_000)])
    trees = vector_search._build_index(df.select("vec_id", "vector"), 1 << 20, 1)
    assert trees.agg(F.sum(length("tree"))).first()[0] < 300_000


def test_job_count_does_not_scale_with_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(block_pairs, "BROADCAST_BYTES", 0)
    data = list(enumerate(np.random.default_rng(3).integers(-9, 10, (300, 4)).tolist()))
    sc = spark.sparkContext

    def count_jobs(block_size):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"blocks of {block_size}")
        df = make_vectors(spark, data)
        result = top_inner_products(df, df, 3, block_size).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert to_sorted_tuples(result) == brute_force(data, data, 3)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(100) <= count_jobs(1_500) + 1


@pytest.mark.parametrize(
    "queries, data", [([], []), ([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_input_returns_no_rows(spark, queries, data):
    result = top_inner_products(make_vectors(spark, queries), make_vectors(spark, data))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    row = [[0.5, -0.0001, float("nan"), float("-inf"), None]]
    df = create_small_df(spark, [row], "embedding array<float>")
    assert df.select(quantize(col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        *[None] * 3,
    ]
