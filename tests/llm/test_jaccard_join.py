"""Tests for the Jaccard join and near-duplicate grouping against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsignal.llm import jaccard_join as joining
from cardsignal.llm.components import connected_components
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.jaccard_join import (
    jaccard_join,
    near_duplicate_groups,
    remove_near_duplicates,
)
from cardsignal.llm.overlaps import SortedSets
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
)


def get_shingles(text, width):
    words = text.encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold):
    return [
        (min(left_id, right_id), max(left_id, right_id), len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if not a.isdisjoint(b) and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def reference_components(edges):
    components = {}
    for src, dst, *_ in edges:
        component = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(component, component)
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, width=5, threshold=0.75):
    shingle_sets = [
        (doc_id, get_shingles(text, width)) for doc_id, text in normalize_rows(rows)
    ]
    components = reference_components(find_similar_pairs(shingle_sets, threshold))
    return to_sorted_tuples(
        (doc_id, len(shingles), components.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    )


def generate_variants(seed, count, n_words, max_edits):
    rng = random.Random(seed)
    original = generate_text(seed, n_words).split()
    for _ in range(count):
        words = original[rng.randrange(3) :]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        yield " ".join(words)


def assign_random_ids(texts):
    texts = list(texts)
    return list(
        zip(random.Random(0).sample(range(5000), len(texts)), texts, strict=True)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 60)), min_size=1, max_size=4), st.integers(0, 61)
)
def test_suffix_filter_never_underestimates_overlap(sets, match_element):
    elements = np.array([element for values in sets for element in sorted(values)], int)
    sorted_sets = SortedSets(elements, np.cumsum([0, *map(len, sets)]))
    left, right = np.indices([len(sets)] * 2).reshape(2, -1)
    exact_overlaps = [len(sets[i] & sets[j]) for i, j in zip(left, right, strict=True)]
    bounds = [
        sorted_sets.overlap_bounds(left, right, 0 * left, depth)
        for depth in (0, 1, 2, 6)
    ]
    assert (np.diff(bounds, axis=0) <= 0).all()
    assert (
        bounds[-1].tolist()
        == sorted_sets.overlaps(left, right).tolist()
        == exact_overlaps
    )
    assert (
        sorted_sets.overlap_bounds(left, right, 0 * left + match_element)
        >= exact_overlaps
    ).all()


@pytest.mark.parametrize("partitions", [1, 16])
def test_connected_components_on_chain_star_and_self_loop(spark, partitions):
    chain = random.Random(0).sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, n) for n in range(200, 500)),
        (7, 7),
    ]
    with IntermediateStore() as store:
        edges_df = create_small_df(spark, edges, "a bigint, b bigint").repartition(
            partitions
        )
        actual = connected_components(store, edges_df).collect()
    assert dict(actual) == {
        n: min_id for n, min_id in reference_components(edges).items() if n != min_id
    }


def test_groups_match_brute_force_on_chains_borderline_pairs_and_edge_cases(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        text
        for seed in range(8)
        for text in generate_variants(seed, 12, 40 + 10 * seed, 4)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 42, 7)]
    texts += ["a b c d e f g", "a b c d e f g h", "m n o p q r", "m n o p q r s"]
    texts += [
        "Few  words",
        "few\twords\n",
        "few words too",
        "few\xa0words",
        "x " * 7,
        "x " * 5,
    ]
    rows = [
        *assign_random_ids(texts),
        (9999, dict(edge_case_rows())[9004][5000:]),
        *edge_case_rows(),
    ]
    assert to_sorted_tuples(
        near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == brute_force(rows)


@pytest.mark.parametrize("width, similarity", [(1, 0.6), (2, 0.3)])
def test_links_and_groups_match_brute_force_with_small_vocabulary(
    spark, monkeypatch, width, similarity
):
    monkeypatch.setattr(joining, "TILE_SIZE", 8)
    rng = random.Random(width)
    texts = [rng.choices("abcdefghijklmno", k=rng.randrange(12)) for _ in range(200)]
    rows = assign_random_ids(map(" ".join, texts))
    min_id_by_set = {
        get_shingles(text, width): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        if text
    }
    result = jaccard_join(make_documents(spark, rows), width, similarity)

    expected_links = find_similar_pairs(
        [(doc_id, shingles) for shingles, doc_id in min_id_by_set.items()], similarity
    )
    assert expected_links and to_sorted_tuples(
        result.links.collect()
    ) == to_sorted_tuples(expected_links)
    set_by_id = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    expected_members = [
        (doc_id, len(set_by_id[doc_id]), min_id_by_set.get(set_by_id[doc_id], doc_id))
        for doc_id in set_by_id
    ]
    assert to_sorted_tuples(result.members.collect()) == to_sorted_tuples(
        expected_members
    )
    groups_df = near_duplicate_groups(make_documents(spark, rows), width, similarity)
    assert to_sorted_tuples(groups_df.collect()) == brute_force(rows, width, similarity)


@pytest.fixture
def tried(monkeypatch):
    """Record the candidate pairs whose shingle sets were fetched for verification."""
    recorded_pairs = []
    original_verify = joining._JoinState.verify

    def verify_and_record(state, pairs):
        links = original_verify(state, pairs)
        recorded_pairs[:] = state.tried.collect()
        return links

    monkeypatch.setattr(joining._JoinState, "verify", verify_and_record)
    return recorded_pairs


def generate_template_pages(count):
    """Yield 400-word pages from a template with 24 slots, each set to one of four values."""
    rng = random.Random(4)
    template = generate_text("template", 400).split()
    for _ in range(count):
        template[8:392:16] = (f"filling{rng.randrange(4)}" for _slot in range(24))
        yield " ".join(template)


def test_most_template_pairs_are_pruned_before_verification(spark, tried, monkeypatch):
    monkeypatch.setattr(joining, "BATCH_SHINGLES", 20_000)
    rows = assign_random_ids(generate_template_pages(150))
    assert to_sorted_tuples(
        near_duplicate_groups(make_documents(spark, rows)).collect()
    ) == brute_force(rows)
    assert 0 < len(tried) < 0.05 * 150 * 149 / 2


def test_large_cluster_verifies_few_pairs_without_repeats(spark, tried):
    rows = assign_random_ids(
        f"{text} tail{n}"
        for n, text in enumerate(generate_variants("mass", 1500, 150, 2))
    )
    groups = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert {row.component_id for row in groups} == {min(rows)[0]}
    assert len(set(tried)) == len(tried) < 10 * len(rows)


@pytest.mark.parametrize("hubs", [1, 3, 200])
def test_batch_size_is_bounded_regardless_of_skew(spark, monkeypatch, hubs):
    n_pairs, pairs_per_batch, weight = 40_000, 100, 50
    monkeypatch.setattr(joining, "BATCH_SHINGLES", pairs_per_batch * weight)
    id_exprs = f"id % {hubs} AS left_id", f"{hubs} + id div {hubs} AS right_id"
    pairs_df = spark.range(n_pairs).selectExpr(
        *id_exprs, "7L AS shingle", f"{weight} AS weight"
    )
    batched_pdf = joining._assign_batches(pairs_df, n_pairs * weight).toPandas()
    assert (
        len(batched_pdf)
        == len(batched_pdf.drop_duplicates(joining.PAIR_KEY))
        == n_pairs
    )
    assert batched_pdf["batch"].value_counts().max() <= 8 * pairs_per_batch


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, generate_text(1, 80)),
        (2, generate_text(1, 80) + " more"),
        (4, generate_text(1, 80).title()),
        (5, None),
    ]
    docs_df = make_documents(spark, rows + edge_case_rows())
    deduplicated_df = remove_near_duplicates(docs_df)
    expected_ids = {
        doc_id
        for doc_id, _, component_id in brute_force(rows + edge_case_rows())
        if doc_id == component_id
    }
    actual = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and set(actual) <= set(
        docs_df.collect()
    )
    assert sorted(row.doc_id for row in actual) == sorted(expected_ids)
    assert {2, 5, 9001} <= expected_ids and 3 not in expected_ids


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(make_documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in jaccard_join(make_documents(spark, [])))
