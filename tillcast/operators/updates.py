"""Incremental updates of stored per-customer rows, using only new purchases.

Every update is a set union, minimum or maximum. The result therefore matches a full recomputation
even when purchases are late, duplicated or out of order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    first,
    flatten,
    isnotnull,
    isnull,
    lead,
    size,
    to_date,
    when,
)

from tillcast.functions import labels
from tillcast.functions.gaps import merge_purchase_days, latest_purchase_days
from tillcast.functions.times import timestamp_literal, following_monday, date_literal
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import CODED_SETTINGS, Settings


def recent_days(visits: DataFrame) -> DataFrame:
    """Return each customer's four latest purchase ``days`` and ``last_purchase_at``."""
    return visits.groupBy(CUSTOMER_KEY_COL).agg(
        latest_purchase_days(collect_set(to_date(PURCHASE_TIME_COL))).alias("days"),
        F.max(PURCHASE_TIME_COL).alias("last_purchase_at"),
    )


def merge_recent_days(parts: DataFrame) -> DataFrame:
    """Merge per-batch ``recent_days`` results into one row per customer."""
    distinct_days = array_distinct(flatten(collect_list("days")))
    return parts.groupBy(CUSTOMER_KEY_COL).agg(
        latest_purchase_days(distinct_days).alias("days"),
        F.max("last_purchase_at").alias("last_purchase_at"),
    )


def advance_history(
    stored_history: DataFrame, visits: DataFrame, settings: Settings
) -> DataFrame:
    """Incrementally update the ``days`` stored at an earlier cutoff to ``settings.cutoff``.

    ``visits`` must include all known purchases not yet merged into ``stored_history``; overlap is
    safe. Returns ``days``, ``next_purchase_at`` and each customer's ``row_state``.
    """
    is_before_cutoff = col(PURCHASE_TIME_COL) < timestamp_literal(settings.cutoff)
    stored_days = stored_history.select(CUSTOMER_KEY_COL, col("days").alias("stored"))
    updated_history = (
        visits.unionByName(stored_days, allowMissingColumns=True)
        .groupBy(CUSTOMER_KEY_COL)
        .agg(
            first("stored", ignorenulls=True).alias("stored"),
            collect_set(when(is_before_cutoff, to_date(PURCHASE_TIME_COL))).alias(
                "arrived"
            ),
            F.min(when(~is_before_cutoff, col(PURCHASE_TIME_COL))).alias(
                "next_purchase_at"
            ),
        )
        .filter(isnotnull("stored") | (size("arrived") > 0))
        .withColumn("days", merge_purchase_days(col("stored"), col("arrived")))
    )
    row_state = (
        when(isnull("stored"), "inserted")
        .when(col("stored") != col("days"), "shifted")
        .otherwise("unchanged")
    )
    cutoff = date_literal(settings.cutoff).alias("cutoff")
    return updated_history.select(
        CUSTOMER_KEY_COL,
        cutoff,
        "days",
        "next_purchase_at",
        row_state.alias("row_state"),
    )


def buying_weeks(visits: DataFrame) -> DataFrame:
    """Return the first and last purchase per customer and week, keyed by the week-ending ``cutoff``."""
    return visits.groupBy(
        CUSTOMER_KEY_COL, following_monday(PURCHASE_TIME_COL).alias("cutoff")
    ).agg(
        F.min(PURCHASE_TIME_COL).alias("first_purchase_at"),
        F.max(PURCHASE_TIME_COL).alias("last_purchase_at"),
    )


def labelled_weeks(parts: DataFrame, settings: Settings = CODED_SETTINGS) -> DataFrame:
    """Merge the ``buying_weeks`` results of one or more batches and add labels."""
    # A batch has one row per customer and week, so a single shuffle by customer serves both the
    # aggregation and the window.
    customer_weeks = parts.repartition(CUSTOMER_KEY_COL).groupBy(
        CUSTOMER_KEY_COL, "cutoff"
    )
    merged = customer_weeks.agg(
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
    )
    customer_window = Window.partitionBy(CUSTOMER_KEY_COL).orderBy("cutoff")
    return (
        merged.withColumn(
            "next_purchase_at", lead("first_purchase_at").over(customer_window)
        )
        .withColumn("next_purchase_day", labels.next_purchase_day(settings))
        .withColumn("purchase_next_week", labels.gap_label(settings))
        .drop("next_purchase_at")
    )
