"""Helpers for creating a Spark session and submitting independent jobs concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# These settings do not affect results. They clean up checkpoints, keep streaming state off-heap
# and speed up query planning and execution.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Folds and rounds reuse a few hundred generated classes; cache them so each compiles once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Favor throughput over short GC pauses for batch jobs. Ignored if spark-submit started the JVM.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

_batch_lock = threading.Lock()
_active_batch_limits: WeakKeyDictionary[SparkSession, list[int]] = WeakKeyDictionary()


def build_session(
    app_name: str = "cardsignal",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at 1 MiB, unless the session sets its own limit.

    Otherwise large binary values accumulate in a single batch, and every task has to regrow its
    buffers while the Python worker sits idle.
    """
    return _limit_batch_bytes(spark, 2**20)


def row_limited_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, unless the session sets its own limit.

    With any lower byte limit, Spark recomputes the size of every column after each row. That costs
    more than converting the row, and is unnecessary for rows of only numbers and short codes.
    """
    return _limit_batch_bytes(spark, 2**31 - 1)


@contextmanager
def _limit_batch_bytes(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Cap the Arrow batch size. Overlapping contexts, as in concurrent jobs, use the lowest cap."""
    with _batch_lock:
        limits = _active_batch_limits.setdefault(spark, [])
        if (
            should_override := bool(limits)
            or spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
        ):
            limits.append(max_bytes)
            spark.conf.set(MAX_BATCH_BYTES_KEY, min(limits))
    try:
        yield
    finally:
        if should_override:
            with _batch_lock:
                limits.remove(max_bytes)
                if limits:
                    spark.conf.set(MAX_BATCH_BYTES_KEY, min(limits))
                else:
                    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Call ``job`` on every item, running up to ``at_once`` jobs concurrently.

    Results are returned in the order of ``items``. The first failure cancels jobs not yet started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as coefficients or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
