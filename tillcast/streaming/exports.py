"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.amounts import sum_or_zero
from tillcast.operators.exports import (
    EXTRA_FIELDS,
    QUARANTINE_SCHEMA,
    STANDARD_FORMAT,
    ExportFormat,
)
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL, TYPED_PURCHASES_SCHEMA
from tillcast.sources import files
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.exports import check_export_files, find_possibly_skipped_files
from tillcast.streaming.job import StreamJob


class ExportLoader(StreamJob):
    """Loads each file exactly once: valid records to a typed table, invalid ones to quarantine.

    The input is ``sources.exports.stream_export_lines`` for the ``inbox`` folder. In ``strict``
    mode, any validation error fails the micro-batch before anything is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        export_format: ExportFormat = STANDARD_FORMAT,
        inbox: str | None = None,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.export_format = export_format
        self.inbox = inbox
        self.strict = strict
        columns = [
            f"file_name string, {TYPED_PURCHASES_SCHEMA}",
            "total_quantity decimal(19,4), total_revenue decimal(19,4)",
            *(f"`{name}` string" for name in export_format.extra_columns),
        ]
        if export_format.keep_all_columns:
            columns.append(f"{EXTRA_FIELDS} map<string,string>")
        self.table = BatchTable(spark, f"{folder}/purchases", ", ".join(columns))
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.inbox:
            find_possibly_skipped_files(self.spark, self.inbox)
        return super().start(stream, every)

    def read(self) -> DataFrame:
        if (
            not files.exists(self.spark, f"{self.folder}/progress")
            and not self.table.finished()
        ):
            raise FileNotFoundError(f"No exports have been loaded into {self.folder}")
        return super().read()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with check_export_files(
            batch_df, self.export_format, self.inbox
        ).parsed_once() as exports:
            if self.strict:
                exports.require_loadable()
            # The first write populates the cache, with one job per scan. Write bad records second:
            # they need two scans, whose jobs would otherwise parse the same files concurrently.
            self.table.append(exports.purchases(), batch_name)
            self.quarantine.append(exports.bad_records().hint("rebalance"), batch_name)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, retrying if it reached ``table`` but not the quarantine."""
        batch_name = f"stream-{batch_id}"
        if self.table.has(batch_name) and not self.quarantine.has(batch_name):
            self.store(batch_df, batch_name)
        else:
            super()._store_once(batch_df, batch_id)

    def summary(self) -> DataFrame:
        """Return load and quarantine metrics for each file that has records."""
        valid_df = self.table.read()
        quarantined_df = self.quarantine.read()
        load_metrics = valid_df.groupBy("file_name").agg(
            count("*").alias("loaded"),
            count_distinct(CUSTOMER_KEY_COL).alias("customers"),
            F.max(PURCHASE_TIME_COL).alias("last_purchase_at"),
            sum_or_zero("total_revenue").cast("double").alias("revenue"),
        )
        quarantine_counts = quarantined_df.groupBy("file_name").agg(
            count("*").alias("quarantined")
        )
        metric_columns = (
            "loaded",
            "quarantined",
            "customers",
            "last_purchase_at",
            "revenue",
        )
        return (
            load_metrics.join(quarantine_counts, "file_name", "full")
            .fillna(0)
            .select("file_name", *metric_columns)
        )
