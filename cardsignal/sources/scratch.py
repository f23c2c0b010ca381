"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are stored here rather than on executors, so they survive executor loss.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsignal.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="cardsignal-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and truncate their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    temp_dir = new_scratch_path(spark, prefix)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet. Unlike a checkpoint, the files are deleted on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, "table") as temp_dir:
        rows.write.partitionBy(list(partition_by)).parquet(temp_dir)
        yield spark.read.schema(rows.schema).parquet(files.escape_glob(temp_dir))
