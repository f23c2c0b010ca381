"""Intermediate tables, materialised between job steps in the shared checkpoint directory."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cardsignal.operators.lookup import Lookup
from cardsignal.sources import files
from cardsignal.sources.scratch import checkpoint, temporary_folder

# Delete shuffle files as soon as their query ends, and send small Arrow batches to Python workers.
LOW_FOOTPRINT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# Rows can be megabytes each, so check page sizes often and keep row groups small.
WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

MAX_BROADCAST_ROWS = 1_000_000


class IntermediateStore(ExitStack):
    """Materialises a job's steps, so that losing an executor never recomputes a finished step.

    The tables are deleted when the ``with`` block exits; only the output of ``result`` outlives it.
    """

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to temporary Parquet and read it back. Valid until the block exits."""
        spark = df.sparkSession
        temp_dir = self.enter_context(temporary_folder(spark, "step"))
        with frugal_settings(spark):
            df.write.options(**WRITE_OPTIONS).parquet(temp_dir)
        return spark.read.schema(df.schema).parquet(files.escape_glob(temp_dir))

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` eagerly. The checkpoint is retained as long as it is referenced."""
        with frugal_settings(df.sparkSession):
            return checkpoint(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if it is small, so joins don't shuffle text."""
    lookup = Lookup.of(df, max_rows=MAX_BROADCAST_ROWS)
    return broadcast(lookup.table) if lookup.is_small else lookup.table


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory use. Results are unaffected."""
    original_conf = {key: spark.conf.get(key) for key in LOW_FOOTPRINT_SPARK_CONF}
    for key, value in LOW_FOOTPRINT_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
