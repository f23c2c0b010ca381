"""Corpus table schemas, and the document normalisation shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cardsignal.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, text_type: str = "string") -> DataFrame:
    """Select non-null ``doc_id`` and ``text``, casting text to ``string`` or UTF-8 ``binary``."""
    text = coalesce("text", lit("")).cast(text_type)
    return drop_null_ids(docs).select(col("doc_id").cast("long"), text.alias("text"))


def text_version_hash(text_col: str) -> Column:
    """Hash the text to distinguish different versions stored under the same id."""
    return xxhash64(coalesce(col(text_col).cast("binary"), lit(b"")))
