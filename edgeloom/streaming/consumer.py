"""Base classes for stream consumers, and a helper that replays a stored table through one."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from edgeloom.plans import files
from edgeloom.plans.sessions import with_settings
from edgeloom.plans.sizing import SMALL_TABLE_BYTES, estimated_bytes
from edgeloom.plans.storage import materialize, released_afterwards, scratch_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late data must not be dropped, so state is unbounded. Keep it on disk rather than on the heap.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Consumer(ABC):
    """Maintains a result from a stream, storing its tables and checkpoint in ``folder``.

    A new consumer on the same folder resumes from where the previous one stopped or crashed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start consuming ``stream``; without a ``trigger``, process all available data and stop.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change
        after the first run. State is kept in RocksDB unless the session configures another provider.
        The query runs in an isolated session, so ``spark.streams`` does not list it.
        """
        settings = (
            {}
            if stream.sparkSession._jconf.contains(_STATE_STORE_PROVIDER_KEY)
            else dict(_ROCKSDB_SETTINGS)
        )
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self._writer(with_settings(stream, settings))
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""


class BatchConsumer(Consumer):
    """A consumer that applies each micro-batch to its :class:`BatchTable` tables."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`_apply`."""
        return stream

    @abstractmethod
    def _apply(self, batch: DataFrame, version: int) -> None:
        """Write ``version`` of the tables from ``batch`` and version - 1. Must be idempotent."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with released_afterwards():
                # Materialize the batch so it can be read repeatedly, and with adaptive execution.
                self._apply(materialize(batch, read_in=self.spark).frame, batch_id + 1)

        return (
            self._prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )


def replay(consumer: Consumer, table_path: str, num_batches: int = 3) -> DataFrame:
    """Replay a Parquet table through a new ``consumer`` in row order and return its result.

    This backfills a consumer's result from history. The table is split into slices that arrive as
    files; the query stops after each slice and restarts from its checkpoint for the next.
    """
    spark = consumer.spark
    source_df = spark.read.parquet(table_path)
    staging_dir = scratch_path(spark, "replay")
    row_index = col("_metadata.row_index")
    rows_per_file = (
        source_df.select(row_index.alias("row")).agg(F.max("row")).first()[0] or 0
    ) + 1
    sliced_df = source_df.withColumn(
        "_slice", floor(row_index * num_batches / rows_per_file)
    )
    sliced_df.write.partitionBy("_slice").parquet(f"{staging_dir}/waiting")
    state_partitions = 2 + estimated_bytes(source_df) // SMALL_TABLE_BYTES

    for slice_id in files.list_folder_numbers(
        spark, f"{staging_dir}/waiting", "_slice="
    ):
        files.rename(
            spark,
            f"{staging_dir}/waiting/_slice={slice_id}",
            f"{staging_dir}/arrived/{slice_id}",
        )
        stream = spark.readStream.schema(source_df.schema).parquet(
            f"{staging_dir}/arrived/*"
        )
        consumer.start(stream, state_partitions).awaitTermination()
    return consumer.result()
