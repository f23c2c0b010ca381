"""Pack documents into training sequences without splitting any that fit in a single sequence."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from cardsignal.functions.names import quoted
from cardsignal.llm.arrays import to_binary_array, concat_ranges, rebatch_by_bytes
from cardsignal.llm.best_fit import Placement, plan_best_fit
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import frugal_settings
from cardsignal.llm.tokenizing import get_encoder, broadcast_tokenizer
from cardsignal.session import create_small_df
from cardsignal.sources.scratch import checkpoint

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Pieces of equal length are ranked in salt buckets (lanes) so a common length does not skew one task.
MIN_LANES = 32
PIECES_PER_LANE = 50_000
MAX_BROADCAST_PLACEMENTS = 1_200_000


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only ``end_id``. Duplicate rows each yield their own pieces, rows with a null id are
    dropped, other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, bounds = get_encoder(tokenizer).encode(batch["text"], end_id)
            piece_counts = -(-np.diff(bounds) // capacity)
            piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_bounds = np.append(
                np.repeat(bounds[:-1], piece_counts) + capacity * piece_index, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_index.astype(np.int32),
                    "start": capacity * piece_index,
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(ids, piece_bounds),
                }
            )

    return select_texts(docs, "binary").mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` using best-fit decreasing.

    Packing is global and independent of partitioning: the plan is built from a histogram of piece
    lengths, and each piece is placed by its rank among pieces of the same length. Ties in length are
    broken by a hash of the id, so the result is deterministic. ``pieces`` must have ``doc_id``,
    ``piece`` and ``length``. Other columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    with frugal_settings(pieces.sparkSession):
        pieces = checkpoint(
            pieces.select("length", struct(*map(quoted, passthrough_cols)).alias("row"))
        )
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    placements = plan_best_fit(length_counts, capacity)
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_df(pieces.sparkSession, placements, schema)
    if len(placements) <= MAX_BROADCAST_PLACEMENTS:
        plan = broadcast(plan)
    n_salts = max(MIN_LANES, max(length_counts.values(), default=0) // PIECES_PER_LANE)
    return (
        _rank_within_length(pieces, n_salts)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``doc_ids``, ``offsets`` and ``ids``.

    ``packed`` is the output of ``pack_pieces`` and must include ``ids``. A document is listed once
    per piece it has in the sequence, even if it is a duplicate or contains only the end id. Offsets
    are unique within a sequence, and row size is bounded by the capacity. Other columns are ignored,
    and empty input gives empty output.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            expr("aggregate(parts.ids, X'', (ids, more) -> ids || more) AS ids"),
        )
    )


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length."""
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("row.doc_id", "row.piece"), lit(n_salts))
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .selectExpr(
            "length",
            "lane",
            "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS ahead",
        )
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "row"
    )
    return (
        salted.withColumn("place", row_number().over(bucket_window))
        .join(bucket_offsets, ["length", "lane"])
        .selectExpr("row", "length", "ahead + place - 1 AS rank")
    )
