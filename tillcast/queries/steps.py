"""Intermediate steps that transform the purchase log into the training table."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.gaps import FEATURE_NAMES
from tillcast.operators import history, stepwise
from tillcast.operators.cleaning import filter_before, extract_visits
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.settings import AS_CODED, CODED_SETTINGS
from tillcast.sources.tables import read_purchases

_DAY_DIFFERENCE_COLUMNS = ("day_difference", "day_difference_2", "day_difference_3")


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_visits(read_purchases(spark, data_dir))


def _read_visits_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_before(_read_visits(spark, data_dir), CODED_SETTINGS.cutoff)


def _build_unfilled_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stepwise.unfilled_values(
        _read_visits(spark, data_dir), CODED_SETTINGS.cutoff
    ).select(CUSTOMER_KEY_COL, *columns)


def _build_filled_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stepwise.fill_sentinels(_build_unfilled_features(spark, data_dir, *columns))


def purchase_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer key, timestamp and calendar date of each purchase."""
    return stepwise.with_purchase_day(_read_visits(spark, data_dir))


def distinct_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last purchase timestamps per customer and purchase day."""
    return history.purchase_days(_read_visits(spark, data_dir))


def previous_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase days with three lagged dates and the day differences."""
    return history.previous_purchase_days(_read_visits(spark, data_dir))


def purchase_day_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day differences between each pre-cutoff purchase day and the preceding ones."""
    purchase_days_df = history.previous_purchase_days(
        _read_visits_before_cutoff(spark, data_dir)
    )
    return purchase_days_df.select(
        CUSTOMER_KEY_COL, "purchase_day", *_DAY_DIFFERENCE_COLUMNS
    )


def latest_purchase_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest pre-cutoff purchase day; missing differences are null."""
    return stepwise.latest_purchase_row(_read_visits_before_cutoff(spark, data_dir))


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each customer's missing day differences and days to next purchase with sentinels."""
    return _build_filled_features(
        spark, data_dir, "next_purchase_day", *_DAY_DIFFERENCE_COLUMNS
    )


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customers with a purchase before the cutoff."""
    return stepwise.distinct_customers(_read_visits_before_cutoff(spark, data_dir))


def last_past_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase before the cutoff."""
    return stepwise.last_past_purchase(
        _read_visits(spark, data_dir), CODED_SETTINGS.cutoff
    )


def first_future_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest purchase on or after the cutoff."""
    return stepwise.first_future_purchase(
        _read_visits(spark, data_dir), CODED_SETTINGS.cutoff
    )


def next_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole days between each customer's last pre-cutoff purchase and their next."""
    date_columns = ("last_purchase_date", "first_purchase_date")
    return _build_unfilled_features(spark, data_dir, *date_columns, "next_purchase_day")


def attach_gap_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pre-cutoff customer's days to next purchase, or 999 with no repurchase."""
    return _build_filled_features(spark, data_dir, "next_purchase_day")


def attach_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest pre-cutoff purchase day with all five features."""
    return _build_filled_features(
        spark, data_dir, "purchase_day", *FEATURE_NAMES[AS_CODED]
    )


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table without the label column."""
    return _build_filled_features(
        spark, data_dir, "next_purchase_day", *FEATURE_NAMES[AS_CODED]
    )


def purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether customers repurchased within seven days of their last pre-cutoff purchase."""
    return stepwise.with_purchase_label(attach_gap_to_customers(spark, data_dir))
