"""Lists of features to drop, partitioned by the metric and threshold that produced them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract_all, when

from cardsignal.sources import files

DEFAULT_METRIC = "split"
DEFAULT_THRESHOLD = 99

_STORE_SCHEMA = "features array<string>, metric string, threshold int"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lists.
_LIST_LITERAL_PATTERN = r"\A\s*+\[\s*+(?:'[^']*+'\s*+(?:,\s*+'[^']*+'\s*+)*+)?+\]\s*+\z"


def parse_name_list(text: Column) -> Column:
    """Parse a list literal like ``['a', 'b']`` into an array of names, or null if malformed."""
    return when(
        text.rlike(_LIST_LITERAL_PATTERN), regexp_extract_all(text, lit("'([^']*)'"))
    )


def parse_drop_lists(raw_df: DataFrame) -> DataFrame:
    """Parse the ``features`` column from list literals into arrays."""
    return raw_df.withColumn("features", parse_name_list(col("features")))


def save_drop_lists(drop_lists_df: DataFrame, path: str) -> None:
    """Write ``features`` by ``metric`` and ``threshold``, overwriting only matching partitions."""
    partitioned_df = drop_lists_df.select(
        "features", "metric", "threshold"
    ).repartition("metric", "threshold")
    writer = partitioned_df.write.partitionBy("metric", "threshold")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def load_drop_lists(spark: SparkSession, path: str) -> DataFrame:
    """Load all stored drop lists. Filters on metric and threshold use partition pruning."""
    drop_lists_df = spark.read.schema(_STORE_SCHEMA).parquet(files.escape_glob(path))
    return drop_lists_df.select("metric", "threshold", "features")


def get_drop_list(
    drop_lists_df: DataFrame,
    metric: str = DEFAULT_METRIC,
    threshold: int = DEFAULT_THRESHOLD,
) -> list[str]:
    """Return the feature names in one drop list.

    Raises if the list is missing or malformed, so a model never silently trains on every feature.
    """
    row = drop_lists_df.filter(
        (col("metric") == metric) & (col("threshold") == threshold)
    ).first()
    if row is None or row.features is None:
        reason = "missing" if row is None else "unreadable"
        raise ValueError(f"the {metric} drop list at threshold {threshold} is {reason}")
    return row.features
