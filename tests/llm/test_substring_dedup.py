"""Tests for substring deduplication, suffix arrays and LCP arrays against brute force."""

import hashlib
import os
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsignal.llm import queries, substring_dedup
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.substring_dedup import remove_repeated_substrings
from cardsignal.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
)


def brute_force(rows, window):
    seen, results = set(), []
    for doc_id, group in groupby(sorted(normalize_rows(rows)), key=lambda row: row[0]):
        texts = [text.encode() for _, text in group]
        for data in texts:
            duplicate_mask = bytearray(len(data))
            for i in range(len(data) - window + 1):
                if data[i : i + window] in seen:
                    duplicate_mask[i : i + window] = b"\1" * window
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            retained_bytes = bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
                if not is_duplicate
            )
            results.append((doc_id, len(data), spans, retained_bytes))
        for data in texts:
            seen.update(data[i : i + window] for i in range(len(data) - window + 1))
    return to_sorted_tuples(results)


def collect_deduplicated(spark, rows, window=50):
    results = remove_repeated_substrings(make_documents(spark, rows), window).collect()
    return to_sorted_tuples(
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in results
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=60), st.integers(1, 70))
def test_lcp_array_from_bwt_matches_sorted_suffixes(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array = build_suffix_array(data, limit)
    suffixes = [(text * (limit + 1))[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    pairs = zip(["", *suffixes], suffixes, strict=False)
    expected = [len(os.path.commonprefix(pair)) for pair in pairs]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text("passage", 60)
    long_text = dict(edge_case_rows())[9004]
    digits = "".join(map(str, range(100, 200)))
    rows = [
        (1, f"{generate_text(1, 30)} {passage} {generate_text(2, 30)}"),
        (2, f"{passage}|{generate_text(3, 20)}|{passage[:120]}"),
        (3, generate_text("itself", 20) * 3),
        (4, digits),
        (5, f"<{digits[:49]}>"),
        (6, f"<{digits[60:110]}>"),
        (7, digits[200:230]),
        (8, digits[230:260]),
        (9500, long_text[1000:150_000] + "!" + long_text[150_001:]),
        (9501, generate_text("twice", 60)),
        *edge_case_rows(),
    ]
    actual = collect_deduplicated(spark, rows)
    assert actual == brute_force(rows, 50)
    spans = {row[0]: row[2] for row in actual}
    assert spans[6] == [(1, 51)]
    assert spans[1] == spans[3] == spans[5] == spans[7] == spans[8] == spans[9005] == []


def test_matches_brute_force_on_frequent_lines_near_duplicates_and_byte_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "COMMON_PLACES", 64)
    rng = random.Random(0)
    line = generate_text("line", 12)
    original = generate_text("original", 40).split()
    rows = []
    for i in range(192):
        edited = list(original)
        edited[rng.randrange(len(edited))] = str(i)
        texts = [
            f"{generate_text(i, 5)} {line} {generate_text(-i, 5)}",
            " ".join(edited),
            "=" * i,
        ]
        rows += [(rng.randrange(10**6), text) for text in texts]
    assert collect_deduplicated(spark, rows) == brute_force(rows, 50)


@pytest.mark.parametrize("window", [2, 13])
def test_custom_window_sizes_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(150)]
    assert collect_deduplicated(spark, rows, window) == brute_force(rows, window)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, generate_text(1, 50))]]
)
def test_input_without_repeated_substrings(spark, rows):
    assert collect_deduplicated(spark, rows) == brute_force(rows, 50)


def test_query_returns_hash_of_retained_bytes(spark, tiny_dir):
    rows = (
        read_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 50)
    ]
    assert to_sorted_tuples(
        queries.substring_dedup(spark, tiny_dir).collect()
    ) == to_sorted_tuples(expected)
