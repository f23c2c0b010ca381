"""Streaming queries over incoming purchases.

None of them sets a watermark: late-arriving purchases are always counted, and state is kept per
card or category rather than per time window.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from cardsignal.features.purchases import AMOUNT_CATEGORIES, clean_purchases
from cardsignal.features.settings import DEFAULT_SETTINGS, FeatureSettings
from cardsignal.functions.statistics import statistic
from cardsignal.sources.keyed_table import KeyedTable
from cardsignal.sources.tables import PURCHASE_SCHEMA
from cardsignal.streaming.arrivals import Arrivals

UNKNOWN_MONTH = "unknown"
CATEGORY_PARTITIONS = 4

_CLEANED_SCHEMA = (
    "card_id string, purchase_date timestamp_ntz, purchase_amount double, installments int, "
    "month_lag int, authorized_flag int, category_1 int, category_2 double, category_3 int, "
    "merchant_id string, merchant_category_id bigint, subsector_id bigint, purchase_month string"
)


def append_cleaned(
    source: Arrivals, table_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Clean purchases and append them exactly once to a table partitioned by ``purchase_month``."""
    month = expr(f"coalesce(left(string(purchase_date), 7), '{UNKNOWN_MONTH}')")
    df = _read_cleaned_stream(source, settings).withColumn("purchase_month", month)
    # Rebalance so each micro-batch writes evenly sized files per month, not one file per task.
    df = df.hint("rebalance", "purchase_month")
    return (
        source.writer(df)
        .format("parquet")
        .partitionBy("purchase_month")
        .start(table_dir)
    )


def read_cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the purchases from all micro-batches committed by ``append_cleaned``."""
    return spark.read.schema(_CLEANED_SCHEMA).parquet(table_dir)


def card_profile_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["card_id"])


def maintain_card_profiles(
    source: Arrivals, table_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a query that upserts each card's purchase counts, amount statistics and date range."""
    by_card = (
        _read_cleaned_stream(source, settings)
        .filter("card_id IS NOT NULL")
        .groupBy("card_id")
    )
    profiles = by_card.agg(
        count("*").alias("purchases"),
        count_if(col("authorized_flag") == 1).alias("authorized"),
        *_amount_statistics("sum", "mean", "min", "max", "var"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return source.keep_current(profiles, card_profile_table(source.spark, table_dir))


def category_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_dir, ["category", "code"])


def maintain_category_amounts(
    source: Arrivals, table_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a query that upserts the amount statistics for each region and payment plan."""
    code_columns = [col(category).cast("double") for category in AMOUNT_CATEGORIES]
    category_stats = (
        _read_cleaned_stream(source, settings)
        .select("purchase_amount", *code_columns)
        .unpivot("purchase_amount", list(AMOUNT_CATEGORIES), "category", "code")
        .filter("code IS NOT NULL")
        .groupBy("category", "code")
        .agg(
            count("*").alias("purchases"),
            *_amount_statistics("sum", "mean", "min", "max"),
        )
    )
    # The codes are low-cardinality and pre-aggregated, so extra state partitions would be empty.
    category_source = replace(
        source, partitions=source.partitions or CATEGORY_PARTITIONS
    )
    return category_source.keep_current(
        category_stats, category_table(source.spark, table_dir)
    )


def _read_cleaned_stream(source: Arrivals, settings: FeatureSettings) -> DataFrame:
    return clean_purchases(source.read(PURCHASE_SCHEMA), settings)


def _amount_statistics(*names: str) -> list[Column]:
    return [statistic(name, "purchase_amount", f"amount_{name}") for name in names]
