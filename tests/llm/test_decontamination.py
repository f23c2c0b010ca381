"""Tests for benchmark decontamination against a brute-force comparison of all position pairs."""

import random
import re
from itertools import product

import pytest

from cardsignal.llm import block_pairs
from cardsignal.llm.decontamination import find_contamination, remove_contaminated
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string"), names=("doc_id",)
    )


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, window):
    expected = []
    for doc_id, text in normalize_rows(rows):
        words, hits, matches = split_words(text), set(), []
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            start_pairs = product(
                (pos for pos, w in enumerate(words) if w in item_words),
                range(len(item_words)),
            )
            for start, item_start in start_pairs:
                word_pairs = zip(
                    words[start : start + len(item_words)],
                    item_words[item_start:],
                    strict=False,
                )
                length = [*(a == b for a, b in word_pairs), False].index(False)
                if length >= min(window, len(item_words)):
                    hits |= {
                        (str(item_id), pos) for pos in range(start, start + length)
                    }
                    matches.append((-length, start))
        longest = (-min(matches)[0], min(matches)[1]) if matches else None
        expected.append(
            (doc_id, len(words), len({pos for _, pos in hits}), sorted(hits), longest)
        )
    return to_sorted_tuples(expected)


def collect_overlaps(spark, rows, items, window, **kwargs):
    overlaps_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window, **kwargs
    )
    return to_sorted_tuples(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted(
                (str(p.item_id), pos)
                for p in row.passages
                for pos in range(p.start, p.end)
            ),
            row.longest and row.longest[:2],
        )
        for row in overlaps_df.collect()
    )


QUESTION = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (2, "Two, plus TWO?"),
    (10, " ".join(QUESTION[15:])),
    (3, None),
    (4, "?!"),
    (None, "an item without id"),
]
ROWS = [
    (1, f"{generate_text(1, 20)} {' ; '.join(QUESTION[5:28])} end"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:18])),
    (4, " ".join(QUESTION[:10])),
    (5, "two plus two plus two is not two plus three"),
    (5, "another text under the same id"),
    (6, "AN ITEM WITHOUT ID"),
    (7, f"{generate_text('before', 30_000)} two-plus-two"),
    *edge_case_rows(),
]


def test_matches_brute_force_on_passages_short_items_and_edge_cases(spark):
    assert collect_overlaps(spark, ROWS, BENCHMARK_ITEMS, 10) == brute_force(
        ROWS, BENCHMARK_ITEMS, 10
    )


def test_longest_match_reports_document_and_item_offsets(spark):
    row = find_contamination(
        make_documents(spark, ROWS[:1]), make_benchmark(spark, BENCHMARK_ITEMS)
    ).first()
    assert row.longest.asDict() == {
        "n_words": 23,
        "start": 20,
        "item_id": "1",
        "item_start": 5,
    }


@pytest.mark.parametrize("part_bytes", [10**6, 150])
def test_overlapping_windows_with_small_vocabulary(spark, part_bytes):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(60)]
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(3, 16)))) for n in range(20)
    ]
    rows = [*rows, (60, "a " * 200)]
    items = [*items, (20, "a " * 30)]
    assert collect_overlaps(
        spark, rows, items, 5, part_bytes=part_bytes
    ) == brute_force(rows, items, 5)


def test_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(block_pairs, "BROADCAST_BYTES", 0)
    assert collect_overlaps(
        spark, ROWS, BENCHMARK_ITEMS, 10, part_bytes=60
    ) == brute_force(ROWS, BENCHMARK_ITEMS, 10)


def test_match_extends_to_end_of_long_item(spark):
    item_words = generate_text("book", 20_000).split()
    rows = [
        (1, " ".join(["x", *item_words[3:]])),
        (2, " ".join([*item_words[:40], "x", *item_words[900:1000]])),
    ]
    overlaps_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, [(7, " ".join(item_words))])
    )
    assert sorted(
        (row.doc_id, row.n_hit, *row.longest) for row in overlaps_df.collect()
    ) == [
        (1, 19_997, 19_997, 1, "7", 3),
        (2, 140, 100, 41, "7", 900),
    ]


def test_removes_only_contaminated_rows(spark):
    docs_df = make_documents(spark, ROWS)
    actual_df = remove_contaminated(docs_df, make_benchmark(spark, BENCHMARK_ITEMS))
    expected_df = docs_df.filter(
        "doc_id NOT IN (1, 4, 6, 7) AND (doc_id <> 5 OR text LIKE 'another%')"
    )
    assert actual_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        actual_df.collect()
    ) == to_sorted_tuples(expected_df.collect())


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), (ROWS[:5], []), ([(1, None)], [(1, "")])]
)
def test_handles_empty_inputs(spark, rows, items):
    assert collect_overlaps(spark, rows, items, 10) == brute_force(rows, items, 10)
