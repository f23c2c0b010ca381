"""Tests for cross-entropy difference scoring against in-memory reference n-gram models."""

import math
import random
import re
from collections import Counter

import pytest

from cardsignal.llm import queries
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.cross_entropy import cross_entropy_difference
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    normalize_rows,
    edge_case_rows,
    generate_text,
)


def brute_force(rows, target_ids, order, smoothing=100.0):
    tokenized_docs = [
        (
            doc_id,
            re.findall(
                rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", text.encode().lower()
            ),
        )
        for doc_id, text in normalize_rows(rows)
    ]
    word_counts = Counter(
        word
        for doc_id, words in tokenized_docs
        if doc_id in target_ids
        for word in words
    )
    vocab = {word for word, count in word_counts.items() if count >= 2}

    def to_padded_tokens(words):
        return (
            ["<"] * order + [word if word in vocab else "?" for word in words] + [">"]
        )

    def count_ngrams(words):
        tokens = to_padded_tokens(words)
        ends = range(order, len(tokens) + 1)
        ngrams = Counter(
            tuple(tokens[end - n : end]) for end in ends for n in range(1, order + 1)
        )
        return ngrams + Counter({(): len(words) + 1})

    models = Counter(), Counter()
    for doc_id, words in tokenized_docs:
        for model in models[doc_id not in target_ids :]:
            model.update(count_ngrams(words))

    def compute_cross_entropy(words, model, held_out):
        scale = models[0][()] / max(model[()], 1)
        tokens = to_padded_tokens(words)
        total_bits = 0.0
        for end in range(order + 1, len(tokens) + 1):
            prob = 1 / (len(vocab) + 2)
            prior_weight = len(vocab) + 2
            for n in range(1, order + 1):
                ngram = tuple(tokens[end - n : end])
                ngram_count, context_count = (
                    scale * (model[key] - held_out[key]) for key in (ngram, ngram[:-1])
                )
                prob = (ngram_count + prior_weight * prob) / (
                    context_count + prior_weight
                )
                prior_weight = smoothing
            total_bits -= math.log2(prob)
        return total_bits / (len(words) + 1)

    expected = []
    for doc_id, words in tokenized_docs:
        doc_counts = count_ngrams(words)
        target_loss = compute_cross_entropy(
            words, models[0], doc_counts if doc_id in target_ids else Counter()
        )
        corpus_loss = compute_cross_entropy(words, models[1], doc_counts)
        n_unknown = sum(word not in vocab for word in words)
        losses = target_loss, corpus_loss, target_loss - corpus_loss
        expected.append(
            (doc_id, doc_id in target_ids, len(words) + 1, n_unknown, *losses)
        )
    return sorted(expected)


def scores(spark, rows, target_ids, **kwargs):
    target_df = create_small_df(
        spark, [[doc_id] for doc_id in target_ids], "doc_id bigint"
    )
    scored_df = cross_entropy_difference(
        make_documents(spark, rows), target_df, **kwargs
    )
    return sorted(map(tuple, scored_df.collect()))


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force_with_edge_cases(spark, order):
    rows = [
        (n, generate_text(n % 50, 40 + n).title().replace("a ", "a,! "))
        for n in range(80)
    ]
    rows += edge_case_rows()
    target_ids = [*range(0, 80, 3), 9001, 9005, 9005, None, 123_456]
    actual = scores(spark, rows, target_ids, order=order)
    for row, expected in zip(
        actual, brute_force(rows, set(target_ids), order), strict=True
    ):
        assert row[:4] == expected[:4] and row[4:] == pytest.approx(
            expected[4:], abs=1e-9
        )


def test_identifies_unlabelled_in_domain_documents_by_word_order(spark):
    def make_cyclic_text(seed, step):
        start = random.Random(seed).randrange(20)
        return " ".join(f"w{(start + step * i) % 20}" for i in range(60))

    rows = [(n, make_cyclic_text(n, 1 if n % 2 else -1)) for n in range(200)]
    unlabelled = [row for row in scores(spark, rows, range(1, 100, 2)) if not row[1]]
    in_domain, out_of_domain = (
        [row[-1] for row in unlabelled if row[0] % 2 == parity] for parity in (1, 0)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_handles_empty_target_or_corpus(spark):
    assert [row[-1] for row in scores(spark, [(1, "a b"), (2, None)], [], order=2)] == [
        0,
        0,
    ]
    assert scores(spark, [], [1], order=2) == []


def test_quality_scores_query_scores_every_document(spark, tiny_dir):
    actual = queries.quality_scores(spark, tiny_dir).collect()
    assert len(actual) == read_corpus_table(spark, tiny_dir, "documents").count()
    assert all(math.isfinite(row.score) for row in actual) and any(
        row.in_target for row in actual
    )
