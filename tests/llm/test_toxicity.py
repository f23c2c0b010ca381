"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import math
import random
import re
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from cardsignal.llm import queries, toxicity, toxicity_training
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.lexicon import NO_MATCH, Trie, allowed_edits, lexicon_edit_distances
from cardsignal.llm.toxicity import (
    ToxicityModel,
    find_term_matches,
    normalize_and_tokenize,
    remove_toxic,
    toxicity_score,
)
from cardsignal.llm.toxicity_training import fit_toxicity
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)


@cache
def distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def min_edit_distance(word, terms):
    distances = [
        0 for term in terms if term.endswith("*") and word[:-1].startswith(term[:-1])
    ]
    distances += [
        edits
        for term in terms
        if (edits := distance(word, term)) <= allowed_edits(term)
    ]
    return min(distances, default=NO_MATCH)


def reference_score(text, model):
    """Compute the expected toxicity score word by word. Supports ASCII text only."""
    weights, n_words = defaultdict(list), 0
    for line in (text or "").lower().split("\n"):
        matches = list(re.finditer(r"[a-z0-9]+", line))
        words = [match[0] for match in matches]
        n_words = n_words + len(matches)
        quote_positions = [
            sum(w.start() < offset for w in matches)
            for offset, c in enumerate(line)
            if c == '"'
        ]
        for position, word in enumerate(words):
            edits = min_edit_distance(word, model.terms)
            if edits == NO_MATCH or (edits and word in model.harmless):
                continue
            quoted_spans = zip(
                quote_positions[::2], quote_positions[1::2], strict=False
            )
            is_quoted = line.startswith(">") or any(
                0 <= position - start <= 30 and 0 < end - position <= 30
                for start, end in quoted_spans
            )
            before = words[max(position - 5, 0) : position]
            after = words[position + 1 : position + 6]
            weight = 0.6**edits * (
                0.5 if set(before) & set(toxicity.REPORTED_SPEECH_WORDS) else 1
            )
            is_second_person = set(before + after) & set(toxicity.SECOND_PERSON_WORDS)
            weights[word].append(
                weight * (0.2 if is_quoted else 1.5 if is_second_person else 1)
            )
    total_weight = sum(
        sum(word_weights) / math.sqrt(len(word_weights))
        for word_weights in weights.values()
    )
    features = (
        1,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / (n_words + 20)),
    )
    return 1 / (
        1 + math.exp(-sum(x * w for x, w in zip(features, model.weights, strict=True)))
    )


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int").withColumn(
        "text", lit("idiot")
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12), max_size=40),
    st.lists(st.from_regex(r"[aé]{4,10}\*?", fullmatch=True), max_size=8),
)
def test_automata_match_reference_edit_distances(words, terms):
    distances = lexicon_edit_distances(pa.array(words, pa.string()), Trie.of(terms))
    assert distances.tolist() == [min_edit_distance(word, terms) for word in words]


def test_words_over_automaton_length_limit_match_only_stems():
    words = ["a" * 28, "a" * 30, "a" * 31, "a" * 5000, "stem" + "x" * 5000]
    distances = lexicon_edit_distances(pa.array(words), Trie.of(["a" * 28, "stem*"]))
    assert distances.tolist() == [0, 2, NO_MATCH, NO_MATCH, 0]


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What an IDIOT…", [1]),
        ("what an idoit, a m0ron", [0.6, 0.6]),
        ("you are an idiot", [1.5]),
        ("you left\nidiot", [1]),
        ("“you idiot” was on the wall", [0.2]),
        ('They wrote "moron" there, the idiot', [0.1, 0.5]),
        ('"fine", idiot, "fine"', [1]),
        ('a 5" disk, idiot\n"', [1]),
        ('"' + "so " * 40 + 'idiot"', [1]),
        ("> idiot", [0.2]),
        ("a closer look at the idiom", []),
    ],
)
def test_match_weights_depend_on_spelling_and_context(text, weights):
    matches = find_term_matches(
        *normalize_and_tokenize(pa.array(['you said "', text, '" you'])),
        ToxicityModel(),
    )
    assert matches.weight.tolist() == pytest.approx(weights) and set(matches.text) <= {
        1
    }


def test_scores_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        *"Idiot idoit moron mormon loser lose you said".split(),
        '"',
        '"',
        "\n",
        "\n>",
    ]
    fragments += ["so,", "and so it goes", "on " * 14] * 3
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(400)
    ]
    scored_df = make_documents(spark, rows).select(
        "doc_id", toxicity_score(col("text"), ToxicityModel())
    )
    expected = {doc_id: reference_score(text, ToxicityModel()) for doc_id, text in rows}
    assert dict(scored_df.collect()) == pytest.approx(expected)


def test_drops_only_near_duplicate_training_examples(spark):
    footer = generate_text("footer", 60)
    original = generate_text("original", 200)
    texts = [f"{generate_text(i, 30)}\n{footer}" for i in range(100)] + ["", "?"]
    texts += [f"{original} copy{i}" for i in range(50)]
    rows = [(i == 151, text, i) for i, text in enumerate(texts)]
    examples_df = create_small_df(
        spark, rows, "toxic boolean, text string, example bigint"
    )
    with IntermediateStore() as store:
        deduplicated = toxicity_training._drop_near_duplicates(
            store, examples_df
        ).collect()
    assert sorted(row.example for row in deduplicated) == [*range(103), 151]


def test_exceeding_max_terms_raises_instead_of_truncating(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)} grobbel snarfle") for doc_id in range(9)
    ]
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(
            make_documents(spark, rows),
            labels(spark, [(n, 1) for n in range(9)]),
            max_terms=3,
        )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_query_scores_all_rows_with_non_null_id(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, label) for doc_id, _text in rows for label in (0, None)]
    labels(spark, label_rows).write.parquet(f"{tmp_path}/labels.parquet")
    results = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in results) == sorted(
        n for n, _text in rows if n is not None
    )
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in results)


def test_removes_toxic_documents_and_keeps_quotations_and_edge_cases(spark):
    rows = [
        (1, "you stupid idiot"),
        (1, "you stupid idiot"),
        (2, "you stuppid idoit"),
        (3, 'The witness said "you stupid idiot" was shouted twice.'),
        (4, generate_text(4, 30_000) + "\n" + "you moron " * 20),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows)
    filtered_df = remove_toxic(docs, ToxicityModel())
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        docs.filter("doc_id NOT IN (1, 2, 4)").collect()
    )
    assert remove_toxic(make_documents(spark, []), ToxicityModel()).isEmpty()
    assert remove_toxic(
        docs, ToxicityModel(weights=(0.0, 0.0, 0.0)), threshold=0.5
    ).isEmpty()


def test_training_learns_new_toxic_terms_but_not_co_occurring_words(spark):
    rng = random.Random(0)
    insults = [f"grobb{suffix}" for suffix in ("el", "ik", "ast", "ung", "or")] + [
        "snarfle"
    ]

    def make_text(doc_id):
        words = generate_text(doc_id, 80).split() + (
            rng.choices(insults, k=3) if doc_id % 5 == 0 else []
        )
        return " ".join(rng.sample(words, len(words))) + " snaffle" * (doc_id % 7 == 1)

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    rows += [
        (1000 + n, f"{rows[0][1]} bystander") for n in range(200)
    ] + edge_case_rows()
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1000 + n, 1) for n in range(200)
    ]
    label_rows += [(9001, 0), (9004, 0), (9005, 0), (9005, 0), (9006, None), (None, 1)]
    model = fit_toxicity(make_documents(spark, rows), labels(spark, label_rows))
    assert set(model.terms) - set(ToxicityModel().terms) == {"grobb*", *insults}
    assert "snaffle" in model.harmless

    held_out_rows = [
        *rows[400:600],
        (600, "grobbesque grobbish"),
        (605, "snarlfe grobel snarfel"),
    ]
    scored_df = make_documents(spark, held_out_rows).select(
        "doc_id", toxicity_score(col("text"), model)
    )
    assert all(
        (score >= 0.7) == (doc_id % 5 == 0) for doc_id, score in scored_df.collect()
    )


@pytest.mark.parametrize("rows, marks", [([], [(1, 1)]), ([(1, "text")], [])])
def test_training_without_examples_returns_default_model(spark, rows, marks):
    assert (
        fit_toxicity(make_documents(spark, rows), labels(spark, marks))
        == ToxicityModel()
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).filter("held_out")
    rows = held_out_df.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert not any(row.predicted for row in rows if not row.toxic)
    assert sum(row.predicted for row in rows) >= 0.6 * sum(row.toxic for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped_label = expr(f"if({queries.HELD_OUT_PREDICATE}, 1 - toxic, toxic)")
    labels_df = read_corpus_table(spark, tiny_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, tiny_dir)
