"""Read input tables from a data folder and write plain Parquet output."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, inline
from pyspark.sql.types import StructType

from tillcast.functions.expressions import typed_literal
from tillcast.operators.history import View
from tillcast.sources import files


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the central purchase log, with one raw row per receipt."""
    return spark.read.parquet(f"{data_dir}/purchases.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-of-sale deliveries received after the log snapshot."""
    return spark.read.parquet(f"{data_dir}/purchase_feed.parquet")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back-office corrections to the customer and purchase time of receipts."""
    return spark.read.parquet(f"{data_dir}/purchase_corrections.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests."""
    return spark.read.parquet(f"{data_dir}/score_requests.parquet")


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of shop export files, with one row per line."""
    return spark.read.parquet(f"{data_dir}/export_lines.parquet")


def read_weekly_runs(spark: SparkSession, data_dir: str) -> list[View]:
    """Read the run schedule of the weekly job."""
    return weekly_runs(spark.read.parquet(f"{data_dir}/weekly_runs.parquet"))


def weekly_runs(schedule_df: DataFrame) -> list[View]:
    """Collect each weekly run's ``cutoff`` and ``started_at`` into a sorted list."""
    return sorted(
        View(*run) for run in schedule_df.select("cutoff", "started_at").collect()
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as per-model metrics, from literals to avoid Python workers."""
    field_names = StructType.fromDDL(schema).fieldNames()
    records = [dict(zip(field_names, row, strict=True)) for row in rows]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(typed_literal(records, f"array<struct<{schema}>>"))
    )


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    output_pattern = f"{partition_by[0]}=*" if partition_by else "part-*.parquet"
    files.require_replaceable(rows.sparkSession, path, output_pattern)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


@contextmanager
def divided(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table partitioned by ``column`` for partition pruning."""
    with files.temporary_folder(rows.sparkSession, column) as folder:
        yield write_table(rows, f"{folder}/rows", column)


def write_partition(rows: DataFrame, path: str, column: str, day: date) -> DataFrame:
    """Overwrite one date partition of the table at ``path`` and read it back."""
    return write_table(rows, f"{path}/{column}={day}")


def write_partitions(
    rows: DataFrame, path: str, column: str, days: Sequence[date]
) -> DataFrame:
    """Overwrite the given date partitions and read them back, leaving the others unchanged."""
    spark = rows.sparkSession
    existing_partitions = {
        folder.rpartition("=")[2] for folder in files.find(spark, path, f"{column}=*")
    }
    old_files = {
        day: next(files.find(spark, f"{path}/{column}={day}", "*.parquet"), None)
        for day in days
        if str(day) in existing_partitions
    }
    # Rebalancing gives each date a few large files instead of a small one from every task.
    # For a single date, rebalancing by the column would send every row to one partition.
    rebalanced_df = (
        rows.hint("rebalance", column) if len(days) > 1 else rows.hint("rebalance")
    )
    writer = rebalanced_df.write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    # Dynamic overwrite skips dates that no longer have rows, so clear those stale partitions.
    for day, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            write_partition(rows.drop(column).limit(0), path, column, day)
    is_target_partition = array_contains(
        typed_literal(days, "array<date>"), col(column)
    )
    return _read_back(rows, path).filter(is_target_partition)
