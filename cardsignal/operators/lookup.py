"""Skew-safe joins of per-group lookup tables back to their rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from cardsignal.functions.names import quoted_col, quoted
from cardsignal.sources.scratch import checkpoint

MAX_BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and whether it is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> "Lookup":
        """Checkpoint ``table``, collecting its row count and estimated size in the same pass."""
        observation = Observation()
        metrics = count("*").alias("rows"), F.sum(_estimate_row_bytes(table)).alias(
            "bytes"
        )
        checkpointed_df = checkpoint(table.observe(observation, *metrics))
        num_rows = observation.get["rows"]
        size_in_bytes = observation.get["bytes"] or 0
        return cls(
            checkpointed_df,
            is_small=num_rows <= max_rows and size_in_bytes <= BROADCAST_BYTES,
        )

    def attach_to(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left-join the lookup to ``rows`` without shuffling all rows of a hot key to one task."""
        keys = list(keys)
        if self.is_small:
            joined_df = rows.join(broadcast(self.table), keys, "left")
        else:
            joined_df = skew_join(rows, self.table, keys)
        value_columns = [column for column in self.table.columns if column not in keys]
        return joined_df.selectExpr(*map(quoted, [*rows.columns, *value_columns]))

    def attach_groupings(
        self, rows: DataFrame, categories: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Join each category's grouping set to ``rows`` as ``<category>_<value column>``."""
        value_columns = [
            name for name in self.table.columns if name not in (*within, *categories)
        ]
        for category in categories:
            keys = [*within, category]
            alias_exprs = [
                f"{quoted(column)} AS {quoted(f'{category}_{column}')}"
                for column in value_columns
            ]
            category_df = self.table.filter(f"{quoted(category)} IS NOT NULL")
            category_lookup = replace(
                self, table=category_df.selectExpr(*map(quoted, keys), *alias_exprs)
            )
            rows = category_lookup.attach_to(rows, keys)
        return rows


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as eight bytes per value plus the string length of non-numeric values."""
    non_numeric_columns = [
        quoted_col(f.name)
        for f in table.schema
        if not isinstance(f.dataType, NumericType)
    ]
    lengths = (
        zeroifnull(octet_length(column.cast("string")))
        for column in non_numeric_columns
    )
    return sum(lengths, lit(8 * len(table.columns)).cast("long"))


def skew_join(
    rows: DataFrame, table: DataFrame, keys: list[str], hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Left-join a large table, using a broadcast join for hot keys and a shuffle join for the rest.

    No shuffled key accounts for more than ``1 / hot_keys`` of the rows.
    """
    keyed_df = rows.withColumn("_key", struct(*map(quoted, keys)))
    hot_keys_df = (
        keyed_df.groupBy("_key").count().orderBy(desc("count"), "_key").limit(hot_keys)
    )
    hot_lookup_df = checkpoint(
        hot_keys_df.select("_key", "_key.*").join(table, keys, "left").drop(*keys)
    )
    hot_df = keyed_df.join(broadcast(hot_lookup_df), "_key")
    regular_df = keyed_df.join(
        broadcast(hot_lookup_df.select("_key")), "_key", "left_anti"
    )
    return hot_df.unionByName(regular_df.join(table, keys, "left")).drop("_key")
