"""A Structured Streaming source over a directory of incoming Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsignal.session import SHUFFLE_PARTITIONS_KEY
from cardsignal.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class Arrivals:
    """The source directory, checkpoint location and trigger settings of a file stream.

    Attributes:
        source_dir: The directory that fully written files are moved into.
        checkpoint_dir: A directory on shared storage, unique to this stream. Restarting from it
            resumes the stream without losing or duplicating rows.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all available.
        interval: The trigger interval, such as ``5 minutes``. If unset, the stream processes the
            available files and then stops.
        partitions: The number of shuffle and state partitions. Defaults to the session's shuffle
            partitions, and cannot be changed after the stream first starts.
    """

    spark: SparkSession
    source_dir: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.source_dir)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint_dir).trigger(
            **trigger
        )

    def keep_current(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Upsert the updated groups of a streaming aggregation into ``table``.

        Each micro-batch contains full aggregates rather than deltas, so replays are idempotent.
        """
        writer = self.writer(aggregated_df).outputMode("update")
        writer = writer.foreachBatch(lambda batch_df, _batch_id: table.upsert(batch_df))
        # Shuffle partitions cannot be set per query; a query copies the session config on start.
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
