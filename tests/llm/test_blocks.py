"""Tests for global per-key totals over blocks, using both direct and multi-level aggregation."""

import numpy as np
import pyarrow as pa
import pytest

from cardsignal.llm import blocks
from cardsignal.llm.arrays import KeyGrouping, splitmix64, rebatch_by_bytes
from cardsignal.llm.blocks import (
    BLOCK_SCHEMA,
    KeyedValues,
    serialize_block,
    map_with_global_totals,
    store_blocks,
)
from cardsignal.llm.intermediates import IntermediateStore
from tests.llm.samples import to_sorted_tuples


@pytest.mark.parametrize("senders", [3, 100])
def test_global_totals_match_window_aggregates(spark, monkeypatch, senders):
    monkeypatch.setattr(blocks, "SENDERS_PER_RECEIVER", senders)
    df = spark.range(0, 3_000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id * id % 71) key", "id - 9 x"
    )

    def serialize_batches(batches):
        for batch in batches:
            for chunk in pa.table(batch).to_batches(150):
                yield serialize_block(
                    {name: chunk[name].to_numpy() for name in ("key", "x")}, len(chunk)
                )

    def extract_keyed_values(block):
        return KeyedValues(
            splitmix64(block["key"].astype(np.uint64)), [block["x"], block["x"]]
        )

    def attach_totals(block, aggregates):
        _, (total, minimum) = next(aggregates)
        return pa.record_batch({**block, "total": total, "least": minimum})

    schema = "key bigint, x bigint, total bigint, least bigint"
    with IntermediateStore() as store:
        stored_blocks = store_blocks(
            store, df.mapInArrow(serialize_batches, BLOCK_SCHEMA)
        )
        totals_df = map_with_global_totals(
            store,
            stored_blocks,
            [extract_keyed_values],
            [np.add, np.minimum],
            attach_totals,
            schema,
        )
        actual = totals_df.collect()
    window_exprs = (f"{name}(x) OVER (PARTITION BY key)" for name in ("sum", "min"))
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        df.selectExpr("*", *window_exprs).collect()
    )


def test_key_grouping_distinguishes_keys_by_low_bits():
    grouping = KeyGrouping(np.array([2**63 + 1, 2**63, 5, 2**63 + 1], np.uint64))
    assert grouping.spread(grouping.sizes).tolist() == [2, 1, 1, 2]


def test_rebatch_by_bytes_preserves_all_rows():
    texts = ["x" * size for size in (0, 500, 10, 10, 10, 68, 0)]
    batches = pa.table({"text": texts}).to_batches(3)
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(batches, batch_bytes=100)
    ]
    assert rebatched == [texts[:2], texts[2:5], texts[5:6], texts[6:]]
