"""Cleaning, slicing, ordering and auditing the purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.keys import clean_key, display_key
from tillcast.operators import cleaning, ordering
from tillcast.plans.datasets import write_slices
from tillcast.plans.reports import write_report
from tillcast.schema import AMOUNT_COLUMNS, CUSTOMER_KEY_COL, TRANSACTION_ID_COL
from tillcast.session import new_scratch_path
from tillcast.settings import CODED_SETTINGS
from tillcast.sources.tables import read_purchases


def normalize_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw and normalized customer key; invalid keys normalize to null."""
    purchases = read_purchases(spark, data_dir)
    return purchases.select(
        TRANSACTION_ID_COL,
        col(CUSTOMER_KEY_COL).alias("raw_key"),
        clean_key(CUSTOMER_KEY_COL).alias(CUSTOMER_KEY_COL),
    )


def normalize_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer key with its normalized key and row count."""
    return cleaning.key_spellings(read_purchases(spark, data_dir))


def format_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's normalized key and its hyphenated export format."""
    customers = cleaning.with_clean_keys(
        read_purchases(spark, data_dir).select(CUSTOMER_KEY_COL)
    ).distinct()
    return customers.withColumn("display_key", display_key(CUSTOMER_KEY_COL))


def decode_online_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw and parsed online flag."""
    purchases = read_purchases(spark, data_dir).withColumn("raw_flag", col("is_online"))
    return cleaning.with_online_flag(purchases).select(
        TRANSACTION_ID_COL, "raw_flag", "is_online"
    )


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amounts and totals; a total is null if either component is null."""
    amounts = read_purchases(spark, data_dir).select(
        TRANSACTION_ID_COL, *AMOUNT_COLUMNS
    )
    return cleaning.with_double_amounts(cleaning.with_totals(amounts))


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases made before the scoring date that have a valid customer key."""
    past_purchases = cleaning.filter_before(
        read_purchases(spark, data_dir), CODED_SETTINGS.scoring_date
    )
    return cleaning.with_double_amounts(
        cleaning.with_online_flag(cleaning.with_clean_keys(past_purchases))
    )


def split_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the past, future, scoring and undated slices, and return a summary with row counts."""
    output_path = new_scratch_path(spark, "slices")
    return write_slices(
        read_purchases(spark, data_dir),
        output_path,
        CODED_SETTINGS.cutoff,
        CODED_SETTINGS.scoring_date,
    )


def transactions_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the purchase log in deterministic chronological order."""
    return ordering.transactions_by_time(read_purchases(spark, data_dir))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases chronologically, including hot keys such as shared cards."""
    return ordering.customer_timeline(read_purchases(spark, data_dir))


def purchase_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase log rows flagged by each of eight data quality checks."""
    output_path = new_scratch_path(spark, "audit")
    return write_report(
        "purchase_log_quality", read_purchases(spark, data_dir), output_path
    )
