"""Split stored deliveries into weekly batches or replay them as a stream."""

import math
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions.times import week_start
from tillcast.schema import RECEIVED_AT_COL
from tillcast.sources import files
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.tables import divided

REPLAY_BATCHES = 3
# Process a backlog in micro-batches small enough for the cluster to cache.
BYTES_PER_CORE = 2**30


def apply_weekly_batches(
    feed: DataFrame, table: BatchTable, apply_batch: Callable[[DataFrame, str], None]
) -> None:
    """Pass each ``received_at`` week missing from ``table`` to ``apply_batch``, with a batch name.

    The name includes an order-independent fingerprint of the week's rows, so only exact replays
    are skipped. A week with additional or different rows is processed again. ``feed`` can
    therefore be either the full history or an increment.
    """
    committed_names = {batch.name for batch in table.finished()}
    weekly_df = feed.withColumn("week", week_start(RECEIVED_AT_COL))
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*feed.columns, *map(isnull, feed.columns))
    fingerprints = weekly_df.groupBy("week").agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    )
    batch_names = {
        week: f"week-{week}-{row_count}-{checksum}"
        for week, row_count, checksum in fingerprints.collect()
    }
    pending_weeks = sorted(
        week for week, name in batch_names.items() if name not in committed_names
    )
    backlog_df = weekly_df.filter(col("week").isin(pending_weeks))
    # Parquet has no predicate pushdown for timestamp_ntz, so partition to avoid a full scan per week.
    with (
        divided(backlog_df, "week")
        if len(pending_weeks) > 1
        else nullcontext(backlog_df)
    ) as deliveries:
        for week in pending_weeks:
            apply_batch(
                deliveries.filter(col("week") == week).drop("week"), batch_names[week]
            )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by file count if given, else bytes."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BYTES_PER_CORE)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of Parquet files arriving in a folder."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def replay_as_stream(
    df: DataFrame, folder: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write a DataFrame to a new folder and stream it back in several micro-batches."""
    spark = df.sparkSession
    rows_per_file = math.ceil(df.count() / num_batches)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    files_per_batch = math.ceil(files.count(spark, folder, "*.parquet") / num_batches)
    return read_parquet_stream(spark, folder, schema, files_per_batch)
