"""Detect and redact credentials, using regexes for known formats and randomness tests for others.

Only Spark built-in functions are used, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    inline_outer,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cardsignal.functions.names import quoted
from cardsignal.llm.corpus import drop_null_ids, select_texts, text_version_hash
from cardsignal.llm.intermediates import IntermediateStore, broadcast_if_small
from cardsignal.llm.names import drop_names, add_name_p_values
from cardsignal.llm.randomness import filter_random_tokens, add_randomness_p_values

ASSIGN = "assign"
ACCESS = "access"
HEX = "hex"
RANDOM = "random"

# An assignment to a credential-like name, a cloud access key, a long hex string, and any token long
# enough for the randomness tests. Spans with the same start offset are sorted in this order.
SECRET_PATTERNS = {
    ASSIGN: (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    RANDOM: r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_LENGTH = 6

# A key often follows a prefix or is embedded in a path, so these parts of a long token are tested:
# runs in either base64 alphabet, runs between punctuation, and the suffix after any leading words.
TOKEN_PART_PATTERNS = {
    "base64": r"[A-Za-z0-9+/]{20,}",
    "base64url": r"[A-Za-z0-9_-]{20,}",
    "between_signs": r"[A-Za-z0-9]{20,}",
    "after_words": r"(?<![A-Za-z0-9])(?![A-Z]?[a-z]*+[0-9]{0,2}[+/_-]).{20,}",
}

DOCUMENT_KEY = ["doc_id", "version"]
CHUNK_LENGTH = 4096


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and ``spans``: each secret's ``kind``, ``start`` and ``end``, sorted by start.

    A span is a full match of one of the ``SECRET_PATTERNS``, given as zero-based code point offsets
    with an exclusive end. Spans of different kinds may overlap, and ties are broken by pattern
    order. For the ``random`` kind, only the outermost ``TOKEN_PART_PATTERNS`` matches that pass the
    randomness tests and are shown not to be names are kept. ``false_discovery_rate`` bounds both
    kinds of error over the whole corpus.

    Null and empty texts have no spans. Every row gets a result, but duplicate rows count only once
    towards corpus statistics. Rows with a null id are dropped and other columns are ignored. Empty
    input produces an empty result.
    """
    pattern_rank = array_position(lit(list(SECRET_PATTERNS)), col("kind")).alias("rank")
    spans_by_doc = (
        _find_spans(docs, false_discovery_rate)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(
                collect_list(struct("start", pattern_rank, "kind", "end"))
            ).alias("spans")
        )
    )
    spans = transform(
        coalesce("spans", array()),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    doc_keys = select_texts(docs).select(
        "doc_id", text_version_hash("text").alias("version")
    )
    return doc_keys.join(spans_by_doc, DOCUMENT_KEY, "left").select(
        "doc_id", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each contiguous range of text reported by ``scan_secrets`` with ``marker``.

    If an ``n_chars`` column exists, it is recomputed for redacted texts. All other values and all
    documents without secrets are unchanged, including null texts. Rows with a null id are dropped.
    """
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_gap = when(
        expr("reach IS NULL OR reach < start"),
        struct(coalesce("reach", lit(0)).alias("start"), col("start").alias("end")),
    )
    redactions_df = broadcast_if_small(
        _find_spans(docs, false_discovery_rate)
        .withColumn("reach", prev_max_end)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(preceding_gap)).alias("clear"),
            F.max("end").alias("rest"),
        )
    )
    text = col("docs.text")
    retained_ranges = col("cuts.clear")
    trailing_range = struct(
        col("cuts.rest").alias("start"), length(text).cast("long").alias("end")
    )
    redacted = array_join(
        _extract_substrings(text, array_append(retained_ranges, trailing_range)), marker
    )
    updated_columns = {"text": redacted, "n_chars": length(redacted)}

    def build_output_column(name: str) -> Column:
        original = col(f"docs.{quoted(name)}")
        if name not in updated_columns:
            return original
        updated = updated_columns[name].cast(docs.schema[name].dataType)
        return when(retained_ranges.isNull(), original).otherwise(updated).alias(name)

    join_condition = [
        expr("docs.doc_id = cuts.doc_id"),
        text_version_hash("docs.text") == col("cuts.version"),
    ]
    joined_df = (
        drop_null_ids(docs)
        .alias("docs")
        .join(redactions_df.alias("cuts"), join_condition, "left")
    )
    return joined_df.select(*map(build_output_column, docs.columns))


def _find_spans(docs: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return one row per secret span in each distinct document."""
    columns = [*DOCUMENT_KEY, "kind", "start", "end"]
    assigned_value = regexp_extract("token", SECRET_PATTERNS[ASSIGN], 2)
    meets_min_length = (col("kind") != ASSIGN) | (
        length(assigned_value) >= MIN_ASSIGNED_LENGTH
    )
    texts = select_texts(docs).withColumn("version", text_version_hash("text"))
    with IntermediateStore() as store:
        matches = store.table(
            _find_pattern_matches(texts, SECRET_PATTERNS, DOCUMENT_KEY).filter(
                meets_min_length
            )
        )
        token_parts = _extract_token_parts(matches.filter(col("kind") == RANDOM))
        p_values_df = store.table(
            add_name_p_values(add_randomness_p_values(token_parts))
        )
        random_tokens = drop_names(
            filter_random_tokens(p_values_df, false_discovery_rate),
            false_discovery_rate,
        )
        span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", desc("end"))
        prev_max_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        random_spans = random_tokens.withColumn("reach", prev_max_end).filter(
            "reach IS NULL OR reach < end"
        )
        pattern_spans = matches.filter(col("kind") != RANDOM)
        return store.result(
            pattern_spans.select(columns).union(random_spans.select(columns))
        )


def _extract_token_parts(tokens: DataFrame) -> DataFrame:
    """Return the distinct ``TOKEN_PART_PATTERNS`` matches in ``tokens``, with document offsets."""
    texts = tokens.selectExpr(*DOCUMENT_KEY, "start AS offset", "token AS text")
    offset_exprs = "offset + start AS start", "offset + end AS end"
    token_parts = _find_pattern_matches(
        texts, TOKEN_PART_PATTERNS, [*DOCUMENT_KEY, "offset"]
    )
    return token_parts.selectExpr(
        *DOCUMENT_KEY, f"'{RANDOM}' AS kind", "token", *offset_exprs
    ).distinct()


def _find_pattern_matches(
    texts: DataFrame, patterns: Mapping[str, str], key_cols: Sequence[str]
) -> DataFrame:
    """Find all pattern matches and their offsets in a single scan that shuffles only the matches.

    ``key_cols`` identify each text. Spark's regex functions do not return match offsets, so each
    end offset is computed as the running sum of match and gap lengths.
    """
    extracted_df = texts.withColumns(
        {
            kind: regexp_extract_all("text", lit(regex), 0)
            for kind, regex in patterns.items()
        }
    )
    matches_by_kind = []
    for kind, regex in patterns.items():
        tokens_with_gaps = zip_with(
            kind,
            F.slice(split("text", regex), 1, size(kind)),
            lambda token, gap: struct(token.alias("token"), length(gap).alias("gap")),
        )
        matches = when(size(kind) > 0, tokens_with_gaps)
        matches_by_kind.append(
            struct(lit(kind).alias("kind"), matches.alias("matches"))
        )
    cumulative_window = Window.partitionBy(*key_cols, "kind").orderBy("pos")
    return (
        extracted_df.select(*key_cols, array(*matches_by_kind).alias("all"))
        .select(*key_cols, inline_outer("all"))
        .select(*key_cols, "kind", posexplode("matches"))
        .select(*key_cols, "kind", "pos", "col.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length("token")).over(cumulative_window))
        .withColumn("start", col("end") - length("token"))
        .drop("pos", "gap")
    )


def _extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring of ``text`` for each range in ``ranges``.

    Seeking to a code point in UTF-8 requires a linear scan, so each substring is taken from only
    the chunks that contain it. This avoids rescanning a long text once per secret.
    """

    def extract_range(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            floor(span[field] / CHUNK_LENGTH).cast("int") for field in ("start", "end")
        )
        covering_text = array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return substring(
            covering_text, span["start"] % CHUNK_LENGTH + 1, span["end"] - span["start"]
        )

    chunked_text = array(regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0))
    return transform(
        chunked_text,
        lambda chunks: transform(ranges, lambda r: extract_range(chunks, r)),
    )[0]
