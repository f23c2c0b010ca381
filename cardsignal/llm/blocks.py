"""Corpus-wide aggregation of high-cardinality keys, without creating a Spark row per key.

The corpus is stored in blocks of a few megabytes. Each block pre-aggregates its keys, partitions
them into buckets and sends one packed message per bucket. Each bucket aggregates its messages and
replies to every block with the other blocks' contribution. The bucket count scales with the corpus.

With a very large number of blocks, messages would shrink to single keys, and a hot key present in
every block would overload its bucket. In that case messages go through a tree aggregation: each
relay combines the messages of a bounded number of senders and forwards them as if it were a block.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import product
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cardsignal.llm.arrays import (
    KeyGrouping,
    to_binary_array,
    to_byte_buffer,
    release_memory,
    find_run_bounds,
)
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.session import SHUFFLE_PARTITIONS_KEY

BLOCK_SCHEMA = "content binary, n_keys bigint"
KEYS_PER_BUCKET = 1 << 18
SENDERS_PER_RECEIVER = 2048

# A key's high bits select its bucket, which receives only the low six bytes. About one key in a
# billion therefore collides and shares its totals with another, regardless of corpus size.
KEY_BYTES = 6
OVERFLOW_MARKER = 255

Block = dict[str, Any]


class KeyedValues(NamedTuple):
    """A block's aggregation input: uniformly distributed uint64 keys and their integer values."""

    keys: np.ndarray
    values: Sequence[np.ndarray]
    context: Any = None  # optional caller data, passed back unchanged with the totals


KeyExtractor = Callable[[Block], KeyedValues]
KeyTotals = tuple[KeyedValues, list[np.ndarray]]


def serialize_block(block: Block, n_keys: int, **summary: float) -> pa.RecordBatch:
    """Serialize ``block`` as a ``BLOCK_SCHEMA`` row. ``n_keys`` is its estimated key count."""
    content = zstandard.compress(pickle.dumps(block, pickle.HIGHEST_PROTOCOL), 1)
    return pa.RecordBatch.from_pylist(
        [{"content": content, "n_keys": int(n_keys), **summary}]
    )


def store_blocks(store: IntermediateStore, rows: DataFrame) -> DataFrame:
    """Assign ids to ``BLOCK_SCHEMA`` rows and materialize them so that the ids stay stable."""
    return store.table(rows.withColumn("block", monotonically_increasing_id()))


def map_with_global_totals(
    store: IntermediateStore,
    blocks: DataFrame,
    extractors: Sequence[KeyExtractor],
    combiners: Sequence[np.ufunc],
    map_fn: Callable[[Block, Iterator[KeyTotals]], pa.RecordBatch],
    schema: str,
    passes: int = 1,
) -> DataFrame:
    """Map each of the stored ``blocks`` to output rows, using corpus-wide totals for its keys.

    ``combiners`` has one ufunc, such as ``np.add``, per value array. ``map_fn`` receives the block
    and, for each of ``extractors`` in order, the extracted ``KeyedValues`` and the totals aligned
    with its keys. With multiple ``passes``, each shuffles one key range to reduce peak disk usage.
    """
    n_blocks, n_keys = blocks.selectExpr("count(*)", "zeroifnull(sum(n_keys))").first()
    n_partitions = int(blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    shuffle = _KeyShuffle(
        combiners, max(max(passes, 2) * n_partitions, n_keys // KEYS_PER_BUCKET)
    )
    joined_df = blocks.select("block", "content")
    for (index, extractor), part in product(enumerate(extractors), range(passes)):
        replies = store.table(
            shuffle.replies(
                blocks, n_blocks, _restrict_to_key_range(extractor, part, passes)
            )
        )
        renamed_df = replies.withColumnRenamed("reply", f"reply_{index}_{part}").hint(
            "merge"
        )
        joined_df = joined_df.join(renamed_df, "block", "left")

    def map_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _deserialize_blocks(batches):
            totals = (
                _merge_totals(
                    extractor(block),
                    combiners,
                    [row[f"reply_{index}_{p}"] for p in range(passes)],
                )
                for index, extractor in enumerate(extractors)
            )
            yield map_fn(block, totals)

    return joined_df.mapInArrow(map_blocks, schema)


def _restrict_to_key_range(
    extractor: KeyExtractor, part: int, parts: int
) -> KeyExtractor:
    def extract_in_range(block: Block) -> KeyedValues:
        keys, values, _ = extractor(block)
        selected = np.flatnonzero(_key_range_index(keys, parts) == part)
        return KeyedValues(keys[selected], [column[selected] for column in values])

    return extractor if parts == 1 else extract_in_range


def _key_range_index(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Return the index of each key's range, out of ``n_ranges`` equal-width ranges."""
    shift = np.uint64(32)
    return ((keys >> shift) * np.uint64(n_ranges)) >> shift


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, pickle.loads(zstandard.decompress(row["content"]))
    release_memory()


class _KeyShuffle:
    """Shuffles packed messages from blocks to buckets and routes the replies back.

    Replies are delta-encoded: each total is sent as its difference from the sender's own value.
    Most keys occur in only one block, so replies are mostly zeros and compress well.
    """

    def __init__(self, combiners: Sequence[np.ufunc], buckets: int):
        self.combiners = {
            f"value_{index}": combiner for index, combiner in enumerate(combiners)
        }
        self.buckets = buckets
        value_fields = (
            f"{size}_{name} binary"
            for name in self.combiners
            for size in ("small", "large")
        )
        self.reply_schema = ", ".join(["block bigint, bucket bigint", *value_fields])
        self.parcel_schema = f"{self.reply_schema}, keys binary"

    def replies(
        self, blocks: DataFrame, n_blocks: int, extractor: KeyExtractor
    ) -> DataFrame:
        """Return the concatenated ``reply`` for each ``block`` that has at least one key."""

        def emit_messages(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, block in _deserialize_blocks(batches):
                keyed_values = extractor(block)
                yield self._parcels(
                    row["block"], n_blocks, keyed_values.keys, keyed_values.values
                )

        def concat_replies(replies: pa.Table) -> pa.Table:
            reply = zstandard.compress(
                np.concatenate(self._values(replies.sort_by("bucket"))), 1
            )
            return pa.table({"block": replies["block"][:1], "reply": [reply]})

        messages = blocks.select("block", "content").mapInArrow(
            emit_messages, self.parcel_schema
        )
        replies = self._settled(messages, n_blocks).groupBy("block")
        return replies.applyInArrow(concat_replies, "block bigint, reply binary")

    def _settled(self, messages: DataFrame, n_senders: int) -> DataFrame:
        """Return one reply per message, given at most ``n_senders`` senders per bucket."""
        n_relays = _count_relays(n_senders)
        if n_relays == 1:
            by_bucket = messages.groupBy("bucket")
            return by_bucket.applyInArrow(
                lambda group: self._reply(group, KEY_BYTES), self.reply_schema
            )

        def combine_and_forward(group: pa.Table) -> pa.Table:
            keys = to_byte_buffer(group["keys"])[0].view("<u8")
            return pa.table(
                self._parcels(
                    group["relay"][0].as_py(), n_relays, keys, self._values(group)
                )
            )

        relayed = messages.selectExpr(
            "*", f"bucket * {n_relays} + pmod(hash(block), {n_relays}) relay"
        )
        forwarded = relayed.groupBy("relay").applyInArrow(
            combine_and_forward, self.parcel_schema
        )
        cogrouped = relayed.groupBy("relay").cogroup(
            self._settled(forwarded, n_relays).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda group, upstream: self._reply(group, 8, upstream), self.reply_schema
        )

    def _parcels(
        self,
        sender_id: int,
        n_senders: int,
        keys: np.ndarray,
        values: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        """Pre-aggregate one sender's keys into one message per bucket.

        Buckets that are split across relays cover a proportionally wider key range.
        """
        grouping = KeyGrouping(keys)
        n_relays = _count_relays(n_senders)
        key_buckets = _key_range_index(grouping.keys, -(-self.buckets // n_relays))
        bounds = find_run_bounds(key_buckets)
        buckets = key_buckets[bounds[:-1]].astype(np.int64)
        messages = {"block": np.full_like(buckets, sender_id), "bucket": buckets}
        for (name, combiner), column in zip(
            self.combiners.items(), values, strict=True
        ):
            messages |= _pack_values(name, grouping.reduce(combiner, column), bounds)
        key_bytes = grouping.keys.astype("<u8").view(np.uint8).reshape(-1, 8)
        encoded_keys = key_bytes[:, :KEY_BYTES] if n_relays == 1 else key_bytes
        return pa.record_batch(
            {**messages, "keys": to_binary_array(encoded_keys, bounds)}
        )

    def _reply(
        self, messages: pa.Table, key_width: int, upstream: pa.Table | None = None
    ) -> pa.Table:
        """Build the replies for a bucket, or for a relay given its ``upstream`` replies."""
        encoded_keys, bounds = to_byte_buffer(messages["keys"])
        keys = np.zeros((len(encoded_keys) // key_width, 8), np.uint8)
        keys[:, -key_width:] = encoded_keys.reshape(-1, key_width)
        grouping = KeyGrouping(keys.view("<u8").ravel())
        replies = {"block": messages["block"], "bucket": messages["bucket"]}
        for name, combiner in self.combiners.items():
            values = _unpack_values(name, messages)
            totals = grouping.reduce(combiner, values)
            if upstream is not None:
                totals += _unpack_values(name, upstream.sort_by("bucket"))
            replies |= _pack_values(
                name, grouping.spread(totals) - values, bounds // key_width
            )
        return pa.table(replies)

    def _values(self, messages: pa.Table) -> list[np.ndarray]:
        return [_unpack_values(name, messages) for name in self.combiners]


def _count_relays(n_senders: int) -> int:
    return max(-(-n_senders // SENDERS_PER_RECEIVER), 1)


def _pack_values(
    name: str, values: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    """Encode values as two columns: one byte per value, plus eight for each that overflows."""
    small = np.minimum(values.view(np.uint64), OVERFLOW_MARKER).astype(np.uint8)
    overflow_idx = np.flatnonzero(small == OVERFLOW_MARKER)
    return {
        f"small_{name}": to_binary_array(small, bounds),
        f"large_{name}": to_binary_array(
            values[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }


def _unpack_values(name: str, messages: pa.Table) -> np.ndarray:
    """Decode the ``_pack_values`` columns for ``name``, concatenated across all messages."""
    small = to_byte_buffer(messages[f"small_{name}"])[0]
    values = small.astype(np.int64)
    values[small == OVERFLOW_MARKER] = to_byte_buffer(messages[f"large_{name}"])[
        0
    ].view(np.int64)
    return values


def _merge_totals(
    keyed_values: KeyedValues,
    combiners: Sequence[np.ufunc],
    replies: Sequence[bytes | None],
) -> KeyTotals:
    grouping = KeyGrouping(keyed_values.keys)
    decoded = [zstandard.decompress(reply) if reply else b"" for reply in replies]
    deltas = np.hstack(
        [np.split(np.frombuffer(part, np.int64), len(combiners)) for part in decoded]
    )
    columns = zip(combiners, keyed_values.values, deltas, strict=True)
    return keyed_values, [
        grouping.spread(grouping.reduce(combiner, values) + delta)
        for combiner, values, delta in columns
    ]
