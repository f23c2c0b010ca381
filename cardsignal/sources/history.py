"""The trial history: one JSON record per run, with its settings, loss and ensemble members."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    reverse,
    schema_of_variant,
    size,
    when,
)

from cardsignal.sources import files

_RECORD_SCHEMA = (
    "loss double, settings map<string, variant>, members array<string>, run string"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

logger = logging.getLogger(__name__)


def parse_settings(text: Column) -> Column:
    """Parse JSON into a map of variants, or null unless the text is exactly one complete object.

    Duplicate keys keep their last value.
    """
    # from_json ignores trailing content, so append a sentinel to verify it parsed the whole input.
    wrapped = concat(lit("["), text, lit(', {"end": true}]'))
    objects = from_json(wrapped, "array<map<string, variant>>", _STRICT_JSON_OPTIONS)
    is_complete = (size(objects) == 2) & map_contains_key(get(objects, 1), "end")

    entries = reverse(map_entries(get(objects, 0)))
    keys = entries["key"]
    deduped_entries = F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    return when(is_complete, map_from_entries(reverse(deduped_entries)))


def save_records(runs_df: DataFrame, path: str) -> list[str]:
    """Upsert one record per run from the ``run``, ``params`` (JSON string) and ``loss`` columns.

    The ``members`` array column is also saved if present. Returns the runs whose settings could
    not be parsed; these are saved without settings.
    """
    members = (
        col("members")
        if "members" in runs_df.columns
        else lit(None).cast("array<string>")
    )
    records_df = runs_df.select(
        "loss",
        parse_settings(col("params")).alias("settings"),
        members.alias("members"),
        "run",
    )
    writer = records_df.write.partitionBy("run").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.json(path, mode="overwrite")

    invalid_df = records_df.filter("settings IS NULL").select("run")
    invalid_runs = sorted(row.run for row in invalid_df.collect())
    if invalid_runs:
        logger.warning("runs with unreadable settings: %s", ", ".join(invalid_runs))
    return invalid_runs


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Load one row per run, with columns ``run``, ``loss``, ``settings`` and ``members``."""
    records_df = spark.read.schema(_RECORD_SCHEMA).json(
        files.escape_glob(path), mode="FAILFAST"
    )
    return records_df.select("run", "loss", "settings", "members")


def explode_settings(records_df: DataFrame) -> DataFrame:
    """Return one row per run and setting, with numeric and string values in separate columns."""
    settings_df = records_df.select(
        "run", "loss", explode("settings").alias("setting", "value")
    )
    value = col("value")
    value_type = schema_of_variant("value")
    return settings_df.select(
        "run",
        "setting",
        when(value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast("double")).alias(
            "number_value"
        ),
        when(value_type == "STRING", value.cast("string")).alias("text_value"),
        "loss",
    )
