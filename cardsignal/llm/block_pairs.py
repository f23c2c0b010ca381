"""Cross join query blocks with data blocks in a single Spark job."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64, zeroifnull

from cardsignal.session import SHUFFLE_PARTITIONS_KEY

BROADCAST_BYTES = 16 << 20
TILES_PER_PARTITION = 4


def cross_join_blocks(queries: DataFrame, data: DataFrame) -> DataFrame:
    """Return a row with ``query_block``, ``queries`` and ``data`` for every pair of blocks.

    Both inputs must be materialized tables with a single binary column, and query blocks must be
    distinct. A small query side is broadcast to avoid shuffling the data. Otherwise the pairs are
    partitioned into a grid of tiles, shaped to minimize the bytes replicated. Within a tile, rows
    with the same ``query_block`` are contiguous.
    """
    queries = queries.toDF("queries")
    data = data.toDF("data")
    (n_queries, query_bytes), (grid_rows, grid_cols) = _measured(queries), (1, 1)
    if query_bytes > BROADCAST_BYTES:
        n_data, data_bytes = _measured(data)
        n_tiles = TILES_PER_PARTITION * int(
            data.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
        )
        grid_rows = min(
            math.isqrt(n_tiles * query_bytes // max(data_bytes, 1)) or 1, n_queries
        )
        grid_cols = min(math.ceil(n_tiles / grid_rows), max(n_data, 1))
    keyed_queries = queries.withColumn("query_block", xxhash64("queries"))
    tiled_queries = keyed_queries.selectExpr(
        "*",
        f"pmod(query_block, {grid_rows}) row",
        _explode_range_sql(grid_cols, "column"),
    )
    tiled_data = data.selectExpr(
        "*",
        f"pmod(xxhash64(data), {grid_cols}) column",
        _explode_range_sql(grid_rows, "row"),
    )
    join_hint = "merge" if query_bytes > BROADCAST_BYTES else "broadcast"
    return (
        tiled_queries.hint(join_hint)
        .join(tiled_data, ["row", "column"])
        .drop("row", "column")
    )


def _measured(blocks: DataFrame) -> tuple[int, int]:
    return blocks.agg(
        F.count("*"), zeroifnull(F.sum(length(blocks.columns[0])))
    ).first()


def _explode_range_sql(count: int, alias: str) -> str:
    return f"explode(sequence(0L, {count - 1}L)) AS {alias}"
