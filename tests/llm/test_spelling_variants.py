"""Tests for spelling variant grouping against brute-force pairwise edit distances."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsignal.llm import spelling_variants
from cardsignal.llm.automata import Acceptor, find_one_edit_pairs
from cardsignal.llm.spelling_variants import (
    group_spellings,
    find_near_word_pairs,
    extract_word_occurrences,
)
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    with_conflicting_columns,
)


def is_one_edit_apart(word, other) -> bool:
    """Return whether the edit distance is 1. ``other`` must be at least as long as ``word``."""
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other, strict=True)) == 1
    return len(other) == len(word) + 1 and any(
        other[:i] + other[i + 1 :] == word for i in range(len(other))
    )


def reference_groups(words, min_length=5, min_count=3) -> list[tuple]:
    """Compute the expected ``group_spellings`` rows by enumerating all single edits of each word."""
    counts = {
        w: c
        for w, c in Counter(words).items()
        if len(w) >= min_length and c >= min_count
    }
    letters = {"", *"".join(counts)}
    forms = {}
    neighbors = {}
    for word in counts:
        edits = product(range(len(word) + 1), letters, (0, 1))
        neighbors[word] = {
            word[:i] + inserted + word[i + n_deleted :]
            for i, inserted, n_deleted in edits
        } & counts.keys()
        neighbors[word].discard(word)
        most_frequent = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            most_frequent if counts.get(most_frequent, 0) >= 2 * counts[word] else None
        )

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return to_sorted_tuples(
        (w, forms[w], find_root(w), counts[w], len(neighbors[w]), counts.get(forms[w]))
        for w in counts
    )


def make_words_df(spark, words):
    column_names = ("n", "count", "form", "root", "size", "part", "shard", "a.b")
    return with_conflicting_columns(
        create_small_df(spark, [(word,) for word in words], "word string"),
        3,
        column_names,
    )


def build_acceptor(*sets) -> Acceptor:
    strings = [string for string_set in sets for string in string_set]
    width = max(map(len, strings))
    symbols = np.array([[*string, *[0] * (width - len(string))] for string in strings])
    offsets = np.cumsum([0, *map(len, sets)])
    return Acceptor(
        symbols, offsets, np.array([len(string_set[0]) for string_set in sets])
    )


def string_sets(length):
    strings = st.tuples(*[st.integers(1, 3)] * length)
    return st.sets(strings, min_size=1, max_size=25).map(
        lambda string_set: sorted((*s, 0) for s in string_set)
    )


@settings(deadline=None)
@given(string_sets(3), string_sets(4))
def test_composition_finds_each_one_edit_pair_once(shorter, longer):
    sets = shorter, longer
    set_ids, index_pairs = find_one_edit_pairs(
        build_acceptor(*sets), np.array([0, 0]), np.array([0, 1])
    )
    actual = [
        (shorter[a], sets[set_id][b])
        for set_id, (a, b) in zip(set_ids, index_pairs, strict=True)
    ]
    candidates = [*combinations(shorter, 2), *product(shorter, longer)]
    assert sorted(actual) == sorted(
        pair for pair in candidates if is_one_edit_apart(*pair)
    )


@settings(deadline=None)
@given(string_sets(2), string_sets(4), string_sets(4))
def test_acceptor_has_one_state_per_distinct_suffix_set(first, second, third):
    suffix_sets = {
        frozenset(
            string[depth:] for string in string_set if string[:depth] == word[:depth]
        )
        for string_set in (first, second, third)
        for word in string_set
        for depth in range(len(word) + 1)
    }
    assert len(build_acceptor(first, second, third).heights) == len(suffix_sets)


@pytest.mark.parametrize("words_per_task", [50_000, 12])
def test_near_word_pairs_are_independent_of_vocabulary_partitioning(
    spark, monkeypatch, words_per_task
):
    monkeypatch.setattr(spelling_variants, "ACCEPTOR_WORDS", words_per_task)
    rng = random.Random(1)
    words = ["".join(rng.choices("a:é\0😀", k=rng.randint(0, 6))) for _ in range(500)]
    words += ["shared stem " + word for word in words[:200]]
    long_word = "".join(rng.choices("ab", k=150))
    words += [
        long_word,
        long_word[1:],
        long_word[:-1],
        long_word[:70] + "c" + long_word[71:],
        "z" * 5_000,
    ]
    sorted_words = sorted(set(words), key=lambda word: (len(word), word))
    expected = [
        pair for pair in combinations(sorted_words, 2) if is_one_edit_apart(*pair)
    ]
    assert to_sorted_tuples(
        find_near_word_pairs(make_words_df(spark, [*words, None])).collect()
    ) == to_sorted_tuples(expected)


def test_preferred_forms_require_twice_the_count_and_resolve_to_root(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 6,
        "coler": 6,
        "cole": 3,
        "molar": 5,
        "polar": 9,
    }
    rows = group_spellings(
        make_words_df(spark, Counter(counts).elements()), min_length=4
    ).collect()
    assert sorted(rows) == [
        ("cole", "coler", "colour", 3, 2, 6),
        ("coler", "color", "colour", 6, 3, 12),
        ("color", "colour", "colour", 12, 3, 24),
        ("colour", None, "colour", 24, 1, None),
        ("colr", "color", "colour", 6, 3, 12),
        ("molar", None, "molar", 5, 1, None),
        ("polar", None, "polar", 9, 1, None),
    ]


def test_groups_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "Élan×É ÉLAN×É élan×é Élan×É İstanbul, STANBUL-stanbul"),
    ]
    words = [
        word.encode().lower().decode()
        for _id, text in normalize_rows(rows)
        for word in re.findall(spelling_variants.WORD_PATTERN, text)
    ]
    actual = to_sorted_tuples(
        group_spellings(extract_word_occurrences(make_documents(spark, rows))).collect()
    )
    assert actual == reference_groups(words)
    assert {"Élan×É", "stanbul"} <= {row[0] for row in actual}


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    grouped_df = group_spellings(extract_word_occurrences(make_documents(spark, [])))
    assert grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert grouped_df.isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(make_words_df(spark, []), dominance=1)
