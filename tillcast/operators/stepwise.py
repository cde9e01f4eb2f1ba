"""Step-by-step construction of the training table, for tracing how a customer's row is derived.

Jobs use ``features.training_table``, which returns only the final result. These functions expose
each intermediate value. Each table scans the purchase log once and requires no joins.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, stddev_samp, to_date

from tillcast.functions.gaps import FEATURE_NAMES, coded_features
from tillcast.functions.labels import days_to_next_purchase, within_horizon
from tillcast.operators.cleaning import filter_before, filter_since
from tillcast.operators.history import history_at, previous_purchase_days
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import AS_CODED, CODED_SETTINGS, Settings


def with_purchase_day(visits: DataFrame) -> DataFrame:
    """Add the calendar day of each purchase."""
    return visits.withColumn("purchase_day", to_date(PURCHASE_TIME_COL))


def distinct_customers(visits: DataFrame) -> DataFrame:
    """Return the distinct customers with at least one purchase."""
    return visits.select(CUSTOMER_KEY_COL).distinct()


def last_past_purchase(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's latest purchase time before the cutoff."""
    return (
        filter_before(visits, cutoff)
        .groupBy(CUSTOMER_KEY_COL)
        .agg(F.max(PURCHASE_TIME_COL).alias("last_purchase_date"))
    )


def first_future_purchase(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's earliest purchase time at or after the cutoff."""
    return (
        filter_since(visits, cutoff)
        .groupBy(CUSTOMER_KEY_COL)
        .agg(F.min(PURCHASE_TIME_COL).alias("first_purchase_date"))
    )


def unfilled_values(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return raw training values for customers seen before the cutoff, null where undefined.

    Includes the nearest purchase on each side of the cutoff, the whole days between them, the
    latest ``purchase_day`` and the five ``as_coded`` features.
    """
    days = col("days")
    return history_at(visits, cutoff).select(
        CUSTOMER_KEY_COL,
        col("last_purchase_at").alias("last_purchase_date"),
        col("next_purchase_at").alias("first_purchase_date"),
        days_to_next_purchase().alias("next_purchase_day"),
        get(days, 0).alias("purchase_day"),
        *(feature.alias(name) for name, feature in coded_features(days).items()),
    )


def fill_sentinels(df: DataFrame, settings: Settings = CODED_SETTINGS) -> DataFrame:
    """Fill nulls with sentinel values in any feature or ``next_purchase_day`` columns present."""
    fill_values = dict.fromkeys(FEATURE_NAMES[AS_CODED], settings.missing_gap)
    fill_values["next_purchase_day"] = settings.no_return
    return df.fillna(
        {name: fill_values[name] for name in df.columns if name in fill_values}
    )


def latest_purchase_row(visits: DataFrame) -> DataFrame:
    """Return each customer's latest purchase day, with lagged purchase days and day differences."""
    return previous_purchase_days(visits).filter("is_latest").drop("is_latest")


def gap_statistics(gaps: DataFrame, settings: Settings = CODED_SETTINGS) -> DataFrame:
    """Compute the count, mean and sample standard deviation of ``day_difference`` per customer."""
    statistics = gaps.groupBy(CUSTOMER_KEY_COL).agg(
        count("day_difference").alias("gaps"),
        avg("day_difference").alias("day_difference_mean"),
        stddev_samp("day_difference").alias("day_difference_std"),
    )
    return fill_sentinels(statistics, settings)


def with_purchase_label(
    df: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Add ``purchase_next_week``: whether ``next_purchase_day`` is within the prediction horizon."""
    return df.withColumn(
        "purchase_next_week", within_horizon(col("next_purchase_day"), settings)
    )
