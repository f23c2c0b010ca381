"""Tests for tokenization and the token store against ``tokenizers`` run on unchunked texts."""

import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardsignal.llm import queries, tokenizing
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.token_store import read_token_store, write_token_store
from cardsignal.llm.tokenizing import Encoder
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

FRAGMENTS = [
    *" \n\t\r.,'sS1-\x00\x1c\x85\xa0é\u0301Σß\u2003中😀",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def encoder(name):
    return Encoder(Path(tokenizer_path(name)).read_text())


def assert_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts
    ]


def expected_store(rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL))
    offset = 0
    records = []
    for doc_id, text in sorted(normalize_rows(rows)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        records.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return records


def read_stored_tokens(spark, store_dir, predicate=None):
    rows = read_token_store(spark, store_dir, predicate).collect()
    return to_sorted_tuples((*row[:3], bytes(row.ids)) for row in rows)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert_matches_tokenizer(encoder(name), texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    for seed in range(8):
        assert_matches_tokenizer(
            encoder(BYTE_LEVEL), [generate_text(seed, 300), generate_text(0, 50)]
        )


def test_add_prefix_space_disables_chunking():
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    prefix_space_encoder = Encoder(json.dumps(config))
    assert not prefix_space_encoder.cuts_texts
    assert_matches_tokenizer(prefix_space_encoder, ["One, two.\nThree", ""])


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_round_trip_preserves_tokens_and_order_on_edge_cases(
    spark, tmp_path, configure, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n * 7 % 100, generate_text(n, n)) for n in range(100)] + edge_case_rows()
    store_dir = f"{tmp_path}/a b[1]"
    manifest = write_token_store(
        make_documents(spark, rows), store_dir, tokenizer_path(BYTE_LEVEL), end_id
    )
    expected = expected_store(rows, end_id)
    assert read_stored_tokens(spark, store_dir) == to_sorted_tuples(expected)
    assert (manifest["id_type"], manifest["n_documents"]) == (id_type, len(expected))
    assert len(list(Path(store_dir, "data").glob("*.bin"))) > 1
    selected_ids = (3, 5, 9004)
    filtered_rows = read_stored_tokens(
        spark, store_dir, col("doc_id").isin(*selected_ids)
    )
    assert filtered_rows == to_sorted_tuples(
        row for row in expected if row[0] in selected_ids
    )


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n % 40, 30)} {generate_text(n, 5)}") for n in range(1500)
    ]
    docs = make_documents(spark, rows)
    manifest = write_token_store(docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), 2)
    expected = expected_store(rows, 2)
    baseline_frames = [
        zstandard.compress(np.frombuffer(row[3], "<u4").astype("<u2"))
        for row in expected
    ]
    assert manifest["n_bytes"] < 0.5 * sum(map(len, baseline_frames))
    assert zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    ).dict_id()
    assert read_stored_tokens(spark, str(tmp_path)) == to_sorted_tuples(expected)


@pytest.mark.parametrize("sizes", [[6_000] * 12, [60_000], [400], [3, 3]])
def test_dictionary_is_trained_unless_input_is_too_small(spark, tmp_path, sizes):
    rows = [(doc_id, generate_text(doc_id, size)) for doc_id, size in enumerate(sizes)]
    docs = make_documents(spark, rows)
    manifest = write_token_store(docs, str(tmp_path), tokenizer_path(BYTE_LEVEL), 2)
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    assert (
        manifest["dictionary_trained"] == bool(dictionary.dict_id()) == (sum(sizes) > 6)
    )
    assert read_stored_tokens(spark, str(tmp_path)) == to_sorted_tuples(
        expected_store(rows, 2)
    )


def test_orphan_files_are_ignored_and_corruption_raises(spark, tmp_path):
    rows = [(1, generate_text(1, 200))]
    store_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, store_dir)
    write_token_store(
        make_documents(spark, rows), store_dir, tokenizer_path(BYTE_LEVEL), 2
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, rows), store_dir, tokenizer_path(BYTE_LEVEL), 2
        )

    # Simulate a partially written file, then bit flips in the data file.
    (data_file,) = (tmp_path / "data").glob("*.bin")
    original_bytes = data_file.read_bytes()
    (tmp_path / "data" / "00000000-lost.bin").write_bytes(original_bytes[:50])
    assert read_stored_tokens(spark, store_dir) == expected_store(rows, 2)
    for offset in (10, len(original_bytes) - 1):
        data_file.write_bytes(
            original_bytes[:offset]
            + bytes([original_bytes[offset] ^ 1])
            + original_bytes[offset + 1 :]
        )
        with pytest.raises(PythonException):
            read_stored_tokens(spark, store_dir)
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, store_dir)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_documents(spark, []), str(tmp_path), tokenizer_path(BYTE_LEVEL), 2
    )
    assert read_stored_tokens(spark, str(tmp_path)) == []


def test_query_returns_checksums_of_stored_tokens(spark, tiny_dir):
    rows = (
        read_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_store(rows, 2)]
    assert to_sorted_tuples(
        queries.stored_tokens(spark, tiny_dir).collect()
    ) == to_sorted_tuples(expected)
