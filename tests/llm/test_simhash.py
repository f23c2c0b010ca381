"""Tests for SimHash grouping against brute-force fingerprints and Hamming distances."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsignal.llm import bk_trees, queries, simhash
from cardsignal.llm.bk_trees import Forest
from cardsignal.llm.simhash import remove_simhash_duplicates, simhash_groups
from cardsignal.sources.tables import table_path
from tests.llm.samples import (
    make_documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
)


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_groups(rows, radius: int = 3) -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in normalize_rows(rows)
    ]
    edges = [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if (x ^ y).bit_count() <= radius
    ]
    labels = {doc_id: doc_id for doc_id, _fingerprint in fingerprints}
    while active_edges := [(a, b) for a, b in edges if labels[b] < labels[a]]:
        for a, b in active_edges:
            labels[a] = min(labels[a], labels[b])
    return sorted(
        (doc_id, fingerprint, labels[doc_id]) for doc_id, fingerprint in fingerprints
    )


def collect_groups(docs, **options) -> list[tuple]:
    rows = simhash_groups(docs, **options).collect()
    return sorted(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in rows
    )


def generate_near_duplicate_chain(count: int) -> list[tuple]:
    """Generate chains of near-duplicates, each text differing from the previous by one word."""
    rng = random.Random(0)
    words = generate_text("drift", 400).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"Changed{i}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(5_000), count), texts, strict=True))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(-300, 300)), min_size=1, max_size=60
    ),
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(-300, 300)), min_size=1, max_size=20
    ),
    st.sampled_from([0, 1, 3, 60]),
)
def test_bk_tree_search_matches_brute_force(indexed, probes, radius):
    forest = Forest.of(*np.array(indexed).T, np.arange(len(indexed)))
    batches = forest.search(*np.array(probes).T, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (probe_idx, entry_idx)
        for probe_idx, (key, probe) in enumerate(probes)
        for entry_idx, (entry_key, fingerprint) in enumerate(indexed)
        if key == entry_key and ((probe ^ fingerprint) % 2**64).bit_count() <= radius
    ]


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    keys = np.zeros(2000, int)
    forest = Forest.of(keys, fingerprints, np.arange(2000))
    original_hamming = bk_trees.hamming
    comparison_counts = []
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or original_hamming(a, b),
    )
    assert (
        sum(
            len(matches)
            for _probe_indices, matches in forest.search(keys, fingerprints, 3)
        )
        == 2000
    )
    assert sum(comparison_counts) < 0.15 * 2000**2


def test_groups_match_reference_on_chains_duplicates_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1000)
    tie_rows = [
        (6000, "a b c d"),
        (6001, "A\tb  c\vd"),
        (6002, "two words"),
        (6003, "É a b"),
    ]
    rows = generate_near_duplicate_chain(120) + edge_case_rows() + tie_rows
    rows += [(9006, rows[0][1]), (9006, "a b c d")]
    expected = reference_groups(rows)
    assert collect_groups(make_documents(spark, rows)) == expected
    assert 10 < len({group for *_, group in expected}) < 80


def test_split_trees_without_broadcast_match_reference(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    monkeypatch.setattr(simhash, "BROADCAST_BYTES", 0)
    rows = generate_near_duplicate_chain(200)
    assert collect_groups(make_documents(spark, rows), radius=2) == reference_groups(
        rows, 2
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = make_documents(spark, edge_case_rows())
    deduplicated = remove_simhash_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {g for *_, g in reference_groups(edge_case_rows())}
    )
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input_returns_no_groups_and_invalid_radius_raises(spark):
    assert collect_groups(make_documents(spark, [])) == []
    with pytest.raises(ValueError, match="radius"):
        simhash_groups(make_documents(spark, []), radius=64)


def test_query_matches_reference_for_all_documents(spark, data_dir):
    table = pq.read_table(table_path(data_dir, "documents"), columns=["doc_id", "text"])
    expected = reference_groups(zip(*table.to_pydict().values(), strict=True))
    actual = sorted(queries.simhash_duplicates(spark, data_dir).collect())
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
