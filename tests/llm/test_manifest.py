"""Tests for Merkle manifests against an in-memory reference Merkle tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from cardsignal.llm.manifest import Manifest, root_from_proof, write_manifest
from cardsignal.session import create_small_df
from tests.llm.samples import (
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
CONFLICTING_COLUMNS = (
    "leaf",
    "rank",
    "tree",
    "slot_0",
    "position",
    "digest",
    "proof",
    "width",
    "id",
    "a.b",
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and the inclusion proof of each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
    ]
    root, parent_proofs = build_merkle_tree(
        [sha256_hex(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:slot]), "".join(siblings[slot + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs, strict=True)
        for slot in range(len(siblings))
    ]


def reference_manifest(rows, fanout: int = 16) -> tuple[str, list[tuple]]:
    """Return the expected root hash and the expected rows of ``Manifest.proofs``."""

    def sort_key(row):
        doc_id, source = row[:2]
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, leaf_of(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fanout) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _proofs in subtrees], fanout
    )
    return root, [
        (
            *row[:2],
            position,
            leaf_of(row),
            subroot,
            leaf_proofs[position] + subroot_proof,
        )
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(group)
    ]


def table(spark, rows, partitions=3):
    return with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), partitions, CONFLICTING_COLUMNS
    )


def sample_rows():
    """Return sources of 1, 2, 16, 17 and 257 rows whose names sort differently in UTF-8 and UTF-16."""
    source_sizes = {None: 17, "": 1, "web": 257, "\uffee": 16, "😀": 2}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (-7 * i, source, "é", i, generate_text(i, 3))
        for i, source in enumerate(sources)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in edge_case_rows()
    ]


@pytest.mark.parametrize(
    "rows, fanout",
    [(sample_rows(), 16), (sample_rows()[250:], 3), ([(None,) * 5], 16)],
    ids=["wide", "deep", "lone"],
)
def test_proofs_match_reference_tree(spark, tmp_path, rows, fanout):
    write_manifest(table(spark, rows), str(tmp_path), fanout=fanout)
    manifest = Manifest.read(spark, str(tmp_path))
    root, expected = reference_manifest(rows, fanout)
    actual = (
        manifest.proofs()
        .withColumn("top", root_from_proof(col("leaf"), col("proof")))
        .collect()
    )
    assert {manifest.root} == {row.top for row in actual} == {root}
    assert to_sorted_tuples(
        (*row[:5], list(map(tuple, row.proof))) for row in actual
    ) == to_sorted_tuples(expected)


def test_distinguishes_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 1, f"text {i}") for i in range(40)]
    rows += [(7, "s1", "en", 1, "twin"), (None, None, None, None, None)]
    manifest = write_manifest(table(spark, rows), str(tmp_path))
    # Deliberately corrupted rows: modified text, modified source and null text.
    corrupted_rows = [
        (0, "s0", "en", 1, "Text 0"),
        (1, "s0", "en", 1, "text 1"),
        (2, "s0", "en", 1, None),
    ]
    modified_df = table(
        spark, [*corrupted_rows, *rows[4:], (99, "s0", "en", 1, "new")], 5
    )

    results = manifest.verify(modified_df).collect()
    failed_roots = {row.doc_id: row.folded_root for row in results if not row.verified}
    assert len(results) == len(rows)
    assert sorted(failed_roots) == [0, 1, 2, 3]
    assert failed_roots.pop(3) is None and all(failed_roots.values())
    assert sorted(row.doc_id for row in manifest.unlisted(modified_df).collect()) == [
        0,
        1,
        2,
        99,
    ]
    with pytest.raises(FileExistsError):
        write_manifest(modified_df, str(tmp_path))


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, str(tmp_path))
    manifest = write_manifest(table(spark, []), str(tmp_path))
    assert manifest.root is None
    assert manifest.verify(table(spark, sample_rows())).isEmpty()
