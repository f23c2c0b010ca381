"""Queries that run each corpus operator on a directory of tables, given ``(spark, data_dir)``.

Texts, spans and token ids are reported as counts and digests, which are cheap to store and to
compare between two runs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from cardsignal.llm.corpus import drop_null_ids, read_corpus_table
from cardsignal.llm.cross_entropy import cross_entropy_difference
from cardsignal.llm.decontamination import find_contamination
from cardsignal.llm.jaccard_join import near_duplicate_groups
from cardsignal.llm.packing import tokenize_into_pieces, pack_pieces
from cardsignal.llm.secret_scan import ACCESS, ASSIGN, HEX, RANDOM, scan_secrets
from cardsignal.llm.simhash import simhash_groups
from cardsignal.llm.substring_dedup import remove_repeated_substrings
from cardsignal.llm.token_store import read_token_store, write_token_store
from cardsignal.llm.tokenizing import resolve_tokenizer_path
from cardsignal.llm.toxicity import ToxicityModel, toxicity_score
from cardsignal.llm.toxicity_training import fit_toxicity
from cardsignal.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, derive_seed_hosts
from cardsignal.llm.vector_search import quantize, top_inner_products
from cardsignal.sources.scratch import new_scratch_path

# Hold out a third of the documents from training so the toxicity model can be evaluated on them.
HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7

SEQUENCE_LENGTH = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    deduped_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), 50
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding.

    Embeddings are quantized in steps of 1/1024.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
        FROM vectors AS q JOIN vectors AS d ON q.vec_id <> d.vec_id WHERE q.vec_id % 100 = 0
    )
    QUALIFY rank <= 10
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: high-quality documents vs. the full corpus."""
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1"
    )
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), high_quality_labels
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES, derive_seed_hosts(pages, URL_RULES))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known formats."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, (ASSIGN, ACCESS, HEX)),
        sha2(format_spans(F.filter("spans", lambda s: s.kind != RANDOM)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with benchmark items, and its longest match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("passages.item_id")))
    return find_contamination(docs, items, 10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("longest.n_words").alias("longest_n_words"),
        col("longest.start").alias("longest_start"),
        col("longest.item_id").alias("longest_item_id"),
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT DISTINCT item_id::TEXT AS item_id, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item_id, least(len(words), 10) AS width, place, words[place + 1:place + width] gram
        FROM items, range(len(words) - least(len(words), 10) + 1) AS places (place)
        WHERE len(words) > 0
    ),
    found AS (
        SELECT doc_id, item_id, width, start, start - place AS diagonal
        FROM (
            SELECT doc_id, width, start, words[start + 1:start + width] AS gram
            FROM docs, (SELECT DISTINCT width FROM windows), range(len(words)) AS starts (start)
        )
        JOIN windows USING (width, gram)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
        FROM found, range(start, start + width) AS covered (word) GROUP BY doc_id
    ),
    longest AS (
        SELECT doc_id, count(*) + width - 1 AS longest_n_words, min(start) AS longest_start,
               item_id AS longest_item_id
        FROM (
            SELECT *, start - rank() OVER along AS run FROM found
            WINDOW along AS (PARTITION BY doc_id, item_id, diagonal ORDER BY start)
        )
        GROUP BY doc_id, item_id, width, diagonal, run
        QUALIFY 1 = row_number()
            OVER (PARTITION BY doc_id ORDER BY longest_n_words DESC, longest_start, item_id)
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(item_ids), 0) AS n_items,
           sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
           n_hit IS NOT NULL AS contaminated, longest_n_words, longest_start, longest_item_id
    FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding held-out documents."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HELD_OUT_PREDICATE})"
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold.

    Every row with a non-null id is scored, including duplicates and regardless of its text. Other
    columns are not read. Empty input produces an empty result.
    """
    score = toxicity_score(col("text"), train_toxicity_model(spark, data_dir))
    return (
        drop_null_ids(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id", expr(HELD_OUT_PREDICATE).alias("held_out"), score.alias("score")
        )
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into pieces that each fit in a training sequence."""
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed training sequences."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(_replace_ids_with_checksum(pieces), SEQUENCE_LENGTH)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to a new token store, then read back and checksum them."""
    store_path = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, store_path, resolve_tokenizer_path(STORE_TOKENIZER), STORE_END_ID
    )
    return _replace_ids_with_checksum(read_token_store(spark, store_path))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), 5, 0.75
    )


NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start + 1:start + 5], ' ') AS shingle
        FROM (
            SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
            FROM documents
        ), range(greatest(len(words) - 4, least(len(words), 1))) AS starts (start)
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group within Hamming distance 3."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"), 3, 3)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
