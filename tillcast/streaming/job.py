"""Shared support for streaming jobs: checkpointing and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillcast.session import defaults, is_local, get_file_listing_config
from tillcast.sources.batch_table import BatchTable

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config, with the state partition count based on the cores.

    The count is fixed when a query first starts. A cluster may have few executors at that point,
    so it always gets at least Spark's default of 200 partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, 200)
    return STATE_STORE_DEFAULTS | {"spark.sql.shuffle.partitions": str(num_partitions)}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is the
    micro-batch timestamp, which stays the same on retry.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder on shared storage.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Table writes are
    idempotent, so no row is lost or counted twice. ``table`` must be written last.
    """

    table: BatchTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one transformed micro-batch to the job's tables under the given batch name."""

    def read(self) -> DataFrame:
        """Read the job's current output."""
        return self.table.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval like ``every="1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        # A query copies the session config when it starts.
        with defaults(self.spark, _get_stream_defaults(self.spark)):
            return writer.foreachBatch(self._store_once).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Like ``start``, but wait for the query to terminate and return the result."""
        # Unlike the rest of the query, the file source keeps reading the session config.
        with defaults(self.spark, get_file_listing_config(self.spark)):
            self.start(stream, every).awaitTermination()
        return self.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if self.table.has(batch_name):
            # Spark commits state only for a fully evaluated batch, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_name)
