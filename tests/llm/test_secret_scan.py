"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import http
import logging
import math
import random
import re
import string
import uuid
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsignal.llm import queries
from cardsignal.llm.corpus import read_corpus_table
from cardsignal.llm.names import (
    CLASS_TRANSITIONS,
    LETTER_FREQUENCIES,
    add_name_p_values,
)
from cardsignal.llm.randomness import (
    ENCODINGS,
    SYMBOL_CLASSES,
    P_VALUE_COLUMNS,
    filter_random_tokens,
    add_randomness_p_values,
)
from cardsignal.llm.secret_scan import redact_secrets, scan_secrets
from cardsignal.session import create_small_df
from tests.llm.samples import (
    make_documents,
    to_sorted_tuples,
    normalize_rows,
    edge_case_rows,
    generate_text,
)

# Secret kind -> (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def key(encoding, length, seed):
    return "".join(
        random.Random(f"{encoding}{seed}").choices(ENCODINGS[encoding], k=length)
    )


def reference_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_p_values(spark, tokens):
    return add_randomness_p_values(
        create_small_df(spark, [[token] for token in tokens], "token string")
    )


def reference_p_values(token):
    """Return the four randomness p-values and the name p-value, using the exact normal CDF."""

    def normal_tail(z):
        return math.erfc(z / math.sqrt(2)) / 2

    def chi_squared_tail(value, dof):
        approx_variance = 2 / 9 / dof
        return normal_tail(
            (math.cbrt(value / dof) - 1 + approx_variance) / math.sqrt(approx_variance)
        )

    def get_symbol_class(symbol):
        return [symbol in symbols for symbols in SYMBOL_CLASSES].index(True)

    alphabet = next(
        symbols for symbols in ENCODINGS.values() if set(token) <= set(symbols)
    )
    n, k = len(token), len(alphabet)
    statistic = sum((token.count(symbol) - n / k) ** 2 * k / n for symbol in alphabet)
    variance = 2 * (k - 1) * (n - 1) / n
    dof = variance**3 / 2 / ((k - 1) * (2 + (k - 8) / n - (k - 6) / n**2)) ** 2
    adjusted_statistic = dof + (statistic - k + 1) * math.sqrt(2 * dof / variance)
    class_sizes = Counter(map(get_symbol_class, alphabet))
    observed = Counter(map(get_symbol_class, token))
    class_statistic = sum(
        (observed[c] - n * class_sizes[c] / k) ** 2 / (n * class_sizes[c] / k)
        for c in class_sizes
    )
    products = [
        a * b
        for a, b in pairwise(alphabet.index(symbol) - (k - 1) / 2 for symbol in token)
    ]
    runs = sum(math.copysign(1, x) for x in products)
    serial = sum(products) * 12 / (k * k - 1)

    likelihood_ratio = 1.0
    for previous, symbol in pairwise(
        "_" + (token.lower() if token == token.upper() else token)
    ):
        symbol_prob = 1 / len(SYMBOL_CLASSES[get_symbol_class(symbol)])
        if symbol.isalpha():
            symbol_prob = LETTER_FREQUENCIES[ord(symbol.lower()) - ord("a")] / sum(
                LETTER_FREQUENCIES
            )
        likelihood_ratio *= (
            CLASS_TRANSITIONS[get_symbol_class(previous)][get_symbol_class(symbol)]
            * symbol_prob
            * k
        )
    two_sided_p = (
        2 * normal_tail(abs(total) / math.sqrt(n - 1)) for total in (runs, serial)
    )
    chi_squared_p = chi_squared_tail(adjusted_statistic, dof), chi_squared_tail(
        class_statistic, len(class_sizes) - 1
    )
    return *chi_squared_p, *two_sided_p, min(likelihood_ratio, 1.0)


def reference_rejected_spans(p_values, fdr=0.01):
    """Return the spans rejected by Benjamini-Hochberg within each power-of-two length bucket."""
    rejected = set()
    for length in {(end - start).bit_length() for _id, start, end in p_values}:
        bucket_spans = [
            span for span in p_values if (span[2] - span[1]).bit_length() == length
        ]
        bucket_spans.sort(key=p_values.get)
        quantized_p = [
            2 ** (math.ceil(8 * math.log2(max(p_values[span], 2**-64))) / 8)
            for span in bucket_spans
        ]
        significant_ranks = [
            rank
            for rank, p in enumerate(quantized_p, 1)
            if p <= fdr * rank / len(bucket_spans)
        ]
        rejected |= set(bucket_spans[: max(significant_ranks, default=0)])
    return rejected


def reference_random_spans(rows):
    p_values = {}
    for doc_id, text in rows:
        spans = {
            m.span()
            for s in ("+/", "_-", "")
            for m in re.finditer(f"[A-Za-z0-9{s}]+", text)
        }
        for match in re.finditer("[A-Za-z0-9+/_-]+", text):
            prefix = re.match("([A-Z]?[a-z]*[0-9]{0,2}[+/_-])*", match[0])
            spans.add((match.start() + prefix.end(), match.end()))
        for start, end in (span for span in spans if span[1] - span[0] >= 20):
            token, alnum_tail = text[start:end], re.sub(
                "[+/_-]", "", text[start + 1 : end]
            )
            is_word = re.fullmatch(
                "[^0-9][a-z]*|[^a-z0-9][A-Z]*|[^A-Za-z][0-9]*", token[0] + alnum_tail
            )
            has_encoding = any(
                set(token) <= set(symbols) for symbols in ENCODINGS.values()
            )
            if has_encoding and not is_word:
                p_values[doc_id, start, end] = reference_p_values(token)
    non_random_spans = reference_rejected_spans(
        {span: min(1, 4 * min(p[:4])) for span, p in p_values.items()}
    )
    key_spans = reference_rejected_spans(
        {span: p[4] for span, p in p_values.items() if span not in non_random_spans}
    )
    return sorted(
        (doc_id, start, end)
        for doc_id, start, end in key_spans
        if sum(
            other_id == doc_id and low <= start and end <= high
            for other_id, low, high in key_spans
        )
        == 1
    )


def collect_random_spans(spark, rows):
    results = scan_secrets(make_documents(spark, rows)).collect()
    return sorted(
        (row.doc_id, *s[1:]) for row in results for s in row.spans if s.kind == "random"
    )


def load_stdlib_sources():
    """Load standard library sources as negative examples: many long identifiers, no secrets."""
    paths = [
        path
        for package in (http, logging)
        for path in Path(package.__file__).parent.glob("*.py")
    ]
    return [(-i, path.read_text()) for i, path in enumerate(paths, 1)]


# (template the key is embedded in, key encoding, key length)
SECRET_TEMPLATES = [
    ("ghp_{}", "base62", 36),
    ("key_{}", "base64", 32),
    ("https://example.com/api/v2/hooks/{}", "base62", 24),
    ("https://example.com/download/{}/report.pdf", "base36", 26),
    ("sk_live_{}", "base36", 24),
    ("sk-project-{}", "base64url", 40),
]

ROWS_WITH_SECRETS = [
    (1, f"😀é TOKEN = \"{key('hex', 40, 1)}\" and Api_Key':'abc.def'"),
    (2, f"passwd=short token=token = abcdefgh AKIA{key('base32', 15, 2)} {'a' * 23}"),
    (3, f"AKIA{key('base32', 16, 3)}\n{key('hex', 24, 3)}"),
    (4, f"Bearer {key('base62', 40, 4)} for internationalizationally long words"),
    (5, " ".join(f"{generate_text(n, 9)} secret:{n:06d}" for n in range(3000))),
    (6, "password=first-version"),
    (6, "the password=second-version"),
    (7, "a password=repeated"),
    (7, "a password=repeated"),
    (None, "password=nameless"),
]


def test_spans_match_reference_regexes_on_edge_cases(spark):
    rows = ROWS_WITH_SECRETS + edge_case_rows()
    results = scan_secrets(make_documents(spark, rows)).collect()
    pattern_spans = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != "random"])
        for row in results
    ]
    assert to_sorted_tuples(pattern_spans) == to_sorted_tuples(
        (doc_id, reference_pattern_spans(text)) for doc_id, text in normalize_rows(rows)
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in results}
    assert spans[4] == [("random", 7, 47)]
    assert spans[3] == [
        ("access", 0, 20),
        ("random", 0, 20),
        ("hex", 21, 45),
        ("random", 21, 45),
    ]
    assert spans[2] == spans[9004] == []


def test_redaction_replaces_only_detected_spans(spark):
    docs = make_documents(spark, ROWS_WITH_SECRETS + edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    redacted_df = redact_secrets(docs, "#")
    assert redacted_df.dtypes == docs.dtypes

    expected = []
    for row in docs.filter("doc_id IS NOT NULL").collect():
        chars = list(row.text or "")
        for _, start, end in reference_pattern_spans(row.text or "") + [
            ("random", 7, 47)
        ] * (row.doc_id == 4):
            chars[start:end] = "#" * (end - start)
        text = row.text and re.sub("#+", "#", "".join(chars))
        expected.append(
            (row.doc_id, text, *row[2:-1], None if text is None else len(text))
        )
    assert to_sorted_tuples(redacted_df.collect()) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents(spark, [])).isEmpty()
    assert redact_secrets(make_documents(spark, [])).isEmpty()


def test_filter_keeps_random_keys_and_drops_structured_tokens(spark):
    keys = {
        key(encoding, length, seed)
        for encoding in ENCODINGS
        for length in (24, 64)
        for seed in range(60)
    }
    rng = random.Random(0)
    words = [
        "get",
        "User",
        "Account",
        "Balance",
        "Request",
        "Handler",
        "Service",
        "Entry",
        "List",
    ]
    structured = {"".join(rng.choices(words, k=7)) for _ in range(200)}
    structured |= {str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(200)}
    structured |= {
        "/".join(rng.choices(words, k=6)).lower() + "/v2" for _ in range(200)
    }
    random_tokens = {
        row.token
        for row in filter_random_tokens(
            compute_p_values(spark, keys | structured), 0.01
        ).collect()
    }
    assert len(random_tokens & keys) >= 0.98 * len(keys)
    assert len(random_tokens & structured) <= 0.02 * len(structured)


@pytest.mark.parametrize(
    "token, encoding, test",
    [
        ("1a1aa11a1a11aa1a1aaa11a1", "hex", "p_symbols"),
        ("qHwneKzrbTmyxcLvjPdsgufA", "base62", "p_classes"),
        ("08192a3b4c5d6e7f78695a4b3c2d1e0f", "hex", "p_runs"),
        (string.digits + string.ascii_lowercase, "base36", "p_serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, encoding, test):
    row = compute_p_values(spark, [token]).first()
    assert row.encoding == encoding and row[test] < 0.06
    assert row.p_value == pytest.approx(
        len(P_VALUE_COLUMNS) * min(row[name] for name in P_VALUE_COLUMNS)
    )


def test_p_values_match_reference(spark):
    tokens = [
        key(encoding, length, 0) for encoding in ENCODINGS for length in (20, 33, 200)
    ]
    tokens += [
        "BaseHTTPRequestHandler",
        "CERTIFICATE2REQUESTHANDLER",
        "1a1aa11a1a11aa1a1aaa11a1",
    ]
    results = (
        add_name_p_values(compute_p_values(spark, tokens))
        .select("token", *P_VALUE_COLUMNS, "p_name")
        .collect()
    )
    assert len(results) == len(tokens)
    for token, *p_values in results:
        assert p_values == pytest.approx(
            reference_p_values(token), rel=0.004, abs=1e-250
        )


def test_detects_prefixed_and_url_keys_without_flagging_identifiers(spark):
    keys = [
        (template, key(*key_spec, seed))
        for template, *key_spec in SECRET_TEMPLATES
        for seed in range(100)
    ]
    rows = [
        (n, f"Use {template.format(secret)} now")
        for n, (template, secret) in enumerate(keys)
    ]
    spans = collect_random_spans(spark, rows + load_stdlib_sources())
    assert spans == reference_random_spans(rows + load_stdlib_sources())
    fully_detected_ids = {
        n for n, start, end in spans if n >= 0 and keys[n][1] in rows[n][1][start:end]
    }
    hits_by_template = Counter(keys[doc_id][0] for doc_id in fully_detected_ids)
    assert (
        len(hits_by_template) == len(SECRET_TEMPLATES)
        and min(hits_by_template.values()) >= 90
    )
    assert not [span for span in spans if span[0] < 0]
    assert collect_random_spans(spark, load_stdlib_sources()) == []


def test_false_discovery_rate_is_controlled_per_length_bucket(spark):
    rows = [("s" * 20, p) for p in (0.004, 0.5, 0.6, 0.7)]
    rows += [("l" * 80, p) for p in (0.004, 0.0, 1e-9, 0.7)]
    filtered_df = filter_random_tokens(
        create_small_df(spark, rows, "token string, p_value double"), 0.01
    )
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        [*rows[:4], rows[-1]]
    )


def test_query_returns_counts_and_hash_of_pattern_spans(spark, data_dir):
    expected = []
    for doc_id, text, *_ in read_corpus_table(spark, data_dir, "documents").collect():
        spans = reference_pattern_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    results = queries.secret_spans(spark, data_dir).collect()
    assert to_sorted_tuples(row[:5] for row in results) == to_sorted_tuples(expected)
