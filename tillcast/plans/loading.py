"""Validate, quarantine and load the shops' export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillcast.operators.catalog import column_catalog
from tillcast.operators.exports import (
    QUARANTINE_SCHEMA,
    STANDARD_FORMAT,
    CheckedExports,
    ExportFormat,
)
from tillcast.sources.batch_table import BatchTable
from tillcast.sources.exports import read_exports, stream_export_lines
from tillcast.sources.tables import write_table
from tillcast.streaming.exports import ExportLoader

_QUARANTINE_SALTS = 256


def write_validation_report(exports: CheckedExports, output: str) -> DataFrame:
    """Write a per-file report of whether each export would pass a strict load and, if not, why."""
    return write_table(exports.verdicts(), output)


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of bad records, partitioned by reason."""
    return BatchTable(spark, path, QUARANTINE_SCHEMA, partition_by=["reason"])


def quarantine_bad_records(exports: CheckedExports, path: str) -> DataFrame:
    """Write the exports' bad records to the quarantine table and return the full table.

    Existing rows for the same files are replaced, so reprocessing a fixed file clears its rows.
    """
    table = quarantine_table(exports.lines.sparkSession, path)
    retained = table.read().join(
        exports.headers.select("file_name"), "file_name", "left_anti"
    )
    bad_records = retained.unionByName(exports.bad_records().select(*table.columns))
    # Salt by input partition to avoid write skew, since one reason may account for most rows.
    salted = bad_records.withColumn("salt", spark_partition_id() % _QUARANTINE_SALTS)
    table.replace(salted.hint("rebalance", "reason", "salt"))
    return table.read()


def load_new_files(
    spark: SparkSession,
    folder: str,
    output: str,
    export_format: ExportFormat = STANDARD_FORMAT,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load new files under ``folder`` into ``output`` and return all purchases.

    Bad records are quarantined. If ``strict``, any validation error in ``folder`` instead fails the
    load before anything is written. The loader's checkpoint tracks which files have been loaded, so
    reruns are idempotent, even after an interruption.
    """
    if strict:
        read_exports(spark, folder, export_format).require_loadable()
    loader = ExportLoader(spark, output, export_format, folder, strict)
    return loader.run(stream_export_lines(spark, folder))


def catalog_columns(exports: CheckedExports, output: str) -> DataFrame:
    """Write all columns of the exports and build a column catalog from the written data.

    ``output/records`` holds each record's ``fields`` keyed by header name, ``output/headers`` the
    names, and ``output/catalog`` the catalog. The export format must set ``keep_all_columns``.
    """
    records = write_table(exports.whole_records(), f"{output}/records")
    header_names = write_table(exports.header_names(), f"{output}/headers")
    return write_table(column_catalog(header_names, records), f"{output}/catalog")
