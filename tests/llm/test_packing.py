"""Tests for sequence packing against a sequential best-fit decreasing implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cardsignal.llm import queries
from cardsignal.llm.best_fit import plan_best_fit
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)

TOKENIZER = "word_bpe_49k.json"


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i
            for i, seq_length in enumerate(seq_lengths)
            if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[max(candidates, key=seq_lengths.__getitem__)] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_sequence_lengths(placements):
    """Return the sorted sequence lengths, asserting that pieces and sequence IDs are contiguous."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return sorted(seq_lengths.values())


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for doc_id, text in normalize_rows(rows):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def pack_rows(spark, rows, capacity, partitions=3):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, rows, partitions), tokenizer_path(TOKENIZER), 1, capacity
    )
    return pack_pieces(
        pieces_df.withColumns({"rank": lit("own"), "offset": lit(-1)}), capacity
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.sampled_from([1, 16, 50]), st.lists(st.integers(0, 49)))
def test_plan_matches_sequential_best_fit(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths] * 3
    plan = plan_best_fit(Counter(lengths), capacity)
    placements = [
        (p.first_sequence + sequence, p.first_offset + slot * p.length, p.length)
        for p in plan
        for sequence, slot in (divmod(n, p.per_sequence) for n in range(p.count))
    ]
    assert Counter(placement[2] for placement in placements) == Counter(lengths)
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    plan = plan_best_fit(counts, 4096)
    assert len(plan) < 50_000 and sum(p.count for p in plan) == sum(counts.values())
    with pytest.raises(ValueError):
        plan_best_fit({4097: 1}, 4096)


def test_packing_preserves_tokens_with_edge_cases_and_equal_lengths(spark):
    rows = [(n, generate_text(n, n % 70)) for n in range(200)] + [
        (500 + n, "the same") for n in range(150)
    ]
    rows += [(700, "a " * 127), (701, "a " * 128), *edge_case_rows()]
    packed_df = pack_rows(spark, rows, 128)
    actual = packed_df.collect()
    expected = to_sorted_tuples(expected_pieces(rows, 128))
    assert to_sorted_tuples((*row[:4], bytes(row.ids)) for row in actual) == expected
    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert get_sequence_lengths(placements) == reference_best_fit(
        [row.length for row in actual], 128
    )
    assert {row.rank for row in actual} == {"own"}
    assert to_sorted_tuples(
        pack_rows(spark, rows[::-1], 128, partitions=5).collect()
    ) == to_sorted_tuples(actual)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert sorted(len(ids) // 4 for ids in sequences.values()) == get_sequence_lengths(
        placements
    )


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(pack_rows(spark, [], 128)).isEmpty()


def test_packed_pieces_query_is_near_optimal(spark, tiny_dir):
    rows = (
        read_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_pieces(spark, tiny_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)
    seq_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert (
        max(seq_lengths) <= 4096
        and len(seq_lengths) <= math.ceil(sum(seq_lengths) / 4096) + 1
    )
