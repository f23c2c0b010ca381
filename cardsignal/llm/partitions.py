"""Split a similarity search into partitions of bounded size without losing any matching pair.

Similar records agree on at least one of several blocking keys, so each record is replicated to one
partition per key. An oversized partition is the same search problem over the features its members
do not yet agree on, so it is split recursively.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, pmod, when

from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.operators.lookup import Lookup
from cardsignal.session import SHUFFLE_PARTITIONS_KEY


def split_skewed_partitions(
    store: IntermediateStore,
    entries: DataFrame,
    is_skewed: Column,
    split_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split ``entries`` until no partition satisfies the aggregate predicate ``is_skewed``.

    Partitions are keyed by ``part``, a 64-bit hash. ``split_fn`` reassigns the entries of skewed
    partitions to finer ones. An entry that is alone in a skewed partition cannot form a pair
    there, so it is dropped from that partition.
    """
    completed_dfs = []
    while True:
        partition_sizes = entries.groupBy("part").agg(
            when(is_skewed, count("*")).alias("crowd")
        )
        skewed_lookup = Lookup.of(partition_sizes.filter("crowd IS NOT NULL"))
        if skewed_lookup.table.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, entries)
        flagged_df = skewed_lookup.attach_to(entries, ["part"])
        completed_dfs.append(flagged_df.filter("crowd IS NULL").drop("crowd"))
        entries = store.table(split_fn(flagged_df.filter("crowd > 1").drop("crowd")))


def assign_shards(entries: DataFrame, shard_size: int) -> DataFrame:
    """Add a ``shard`` column that buckets whole partitions into about ``shard_size`` rows or fewer."""
    shuffle_partitions = int(entries.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    n_shards = max(shuffle_partitions, entries.count() // shard_size)
    return entries.withColumn("shard", pmod("part", lit(n_shards)))
