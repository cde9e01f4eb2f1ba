"""Queries for parsing, validating and loading shop export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tillcast.operators.cleaning import with_double_amounts
from tillcast.operators.exports import EXTRA_FIELDS, ExportFormat
from tillcast.plans import loading
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.session import new_scratch_path
from tillcast.sources.exports import check_export_archive, read_exports, restore_exports
from tillcast.sources.tables import read_export_archive

_ALL_COLUMNS = ExportFormat(keep_all_columns=True)


def restored_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore archived exports as semicolon-delimited files in a new directory and return its path."""
    return restore_exports(
        read_export_archive(spark, data_dir), new_scratch_path(spark, "exports")
    )


def scan_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the CSV exports, serializing any extra columns as one JSON object."""
    exports = read_exports(spark, restored_exports(spark, data_dir), _ALL_COLUMNS)
    valid_records = with_double_amounts(exports.good_records())
    return valid_records.withColumn(EXTRA_FIELDS, to_json(EXTRA_FIELDS))


def parse_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid record's purchase timestamp, handling the shops' different date formats."""
    exports = check_export_archive(read_export_archive(spark, data_dir))
    return exports.good_records().select(
        "file_name", CUSTOMER_KEY_COL, PURCHASE_TIME_COL
    )


def load_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into a typed purchase table with totals, quarantining bad records."""
    export_dir = restored_exports(spark, data_dir)
    return with_double_amounts(
        loading.load_new_files(spark, export_dir, new_scratch_path(spark, "load"))
    )


def validate_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exports pass strict validation, where any error rejects the whole file."""
    exports = check_export_archive(read_export_archive(spark, data_dir))
    return loading.write_validation_report(
        exports, new_scratch_path(spark, "validation")
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad records with their raw text and rejection reason so the shop can fix them."""
    exports = check_export_archive(read_export_archive(spark, data_dir))
    return loading.quarantine_bad_records(
        exports, new_scratch_path(spark, "quarantine")
    )


def catalog_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export columns and catalog each with its non-null count and inferred type."""
    exports = read_exports(spark, restored_exports(spark, data_dir), _ALL_COLUMNS)
    return loading.catalog_columns(exports, new_scratch_path(spark, "catalog"))
