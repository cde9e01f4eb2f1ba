"""Recompute features after corrections, which can remove a customer's purchase day.

A *row version* records a transaction's customer and purchase time. The purchase log provides the
base row versions, and each delivery or correction adds another. A transaction's latest update
supersedes all its other row versions; rows without a transaction ID are independent. Row versions
are stored in batches, each identified by a ``version``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    size,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from tillcast.functions.gaps import (
    coded_features,
    fill_missing_features,
    latest_purchase_days,
)
from tillcast.operators.cleaning import filter_dated, with_clean_keys
from tillcast.operators.merging import DELIVERY
from tillcast.operators.skew import salted_lookup_join
from tillcast.schema import (
    RECEIVED_AT_COL,
    CUSTOMER_KEY_COL,
    TRANSACTION_ID_COL,
    PURCHASE_TIME_COL,
    require_columns,
)
from tillcast.settings import MISSING_GAP_SENTINEL

ROW_VERSIONS_SCHEMA = """
    transaction_id string, contact_key string, date_key timestamp_ntz,
    received_at timestamp_ntz, is_correction boolean, update_id bigint
"""

_FACT_COLUMNS = (TRANSACTION_ID_COL, CUSTOMER_KEY_COL, PURCHASE_TIME_COL)
_PRECEDENCE = (RECEIVED_AT_COL, "is_correction", "update_id")


def base_row_versions(purchases: DataFrame) -> DataFrame:
    """Build row versions from the purchase log, with null precedence columns."""
    facts_df = require_columns(purchases, *_FACT_COLUMNS).select(*_FACT_COLUMNS)
    return facts_df.withColumns(dict.fromkeys(_PRECEDENCE, lit(None)))


def incoming_row_versions(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build row versions from deliveries and corrections. Corrections win ``received_at`` ties."""

    def to_row_versions(
        df: DataFrame, update_id_col: str, is_correction: bool
    ) -> DataFrame:
        require_columns(df, *_FACT_COLUMNS, RECEIVED_AT_COL, update_id_col)
        projected_df = df.select(
            *_FACT_COLUMNS, RECEIVED_AT_COL, lit(is_correction), update_id_col
        )
        return projected_df.toDF(*_FACT_COLUMNS, *_PRECEDENCE)

    return to_row_versions(feed, DELIVERY, False).unionByName(
        to_row_versions(corrections, "correction_id", True)
    )


def _build_validity_intervals(booked: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the key, time and ``[since, until)`` version range of each row that was ever current."""
    valid_from = col("version").alias("since")
    candidate = col("claim")
    previous_best = col("rival")
    # Updates without a transaction ID are only deduplicated within a batch and never superseded.
    fallback_key = when(
        isnull(TRANSACTION_ID_COL),
        struct(CUSTOMER_KEY_COL, PURCHASE_TIME_COL, "version"),
    ).alias("lone")
    # The window sees one row per transaction and batch, regardless of duplicate deliveries.
    transaction_window = Window.partitionBy(TRANSACTION_ID_COL, "lone").orderBy(
        "version"
    )
    effective_updates_df = (
        updates.groupBy(TRANSACTION_ID_COL, fallback_key, "version")
        .agg(
            F.max(struct(*_PRECEDENCE, CUSTOMER_KEY_COL, PURCHASE_TIME_COL)).alias(
                "claim"
            )
        )
        .withColumn(
            "rival",
            F.max(candidate).over(
                transaction_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(previous_best.isNull() | (candidate > previous_best))
        .withColumn("until", lead("version").over(transaction_window))
    )
    # A transaction's first update supersedes its base rows. Both uses of effective_updates_df
    # share one scan and its shuffles, as long as neither filters directly on the transaction ID.
    superseded_id = when(previous_best.isNull(), col(TRANSACTION_ID_COL)).alias(
        TRANSACTION_ID_COL
    )
    first_updates_df = effective_updates_df.select(
        superseded_id, col("version").alias("until")
    ).dropna()
    base_intervals_df = booked.select(*_FACT_COLUMNS, valid_from)
    base_intervals_df = salted_lookup_join(
        base_intervals_df,
        first_updates_df,
        TRANSACTION_ID_COL,
        spread_by=spark_partition_id(),
    )
    update_intervals_df = effective_updates_df.select(
        f"claim.{CUSTOMER_KEY_COL}", f"claim.{PURCHASE_TIME_COL}", valid_from, "until"
    )
    return update_intervals_df.unionByName(base_intervals_df.drop(TRANSACTION_ID_COL))


def feature_revisions(
    booked: DataFrame,
    updates: DataFrame,
    after: int,
    missing_gap: int = MISSING_GAP_SENTINEL,
) -> DataFrame:
    """Recompute features for the customers affected by each ``version`` greater than ``after``.

    ``booked`` holds the stored ``base_row_versions`` and ``updates`` all stored
    ``incoming_row_versions``. Customers with no remaining purchases have 0 ``purchase_days``.
    Rows are aggregated by day before ``collect_list``, so each customer's array is bounded by the
    date range and the number of new versions.
    """
    intervals_df = _build_validity_intervals(booked, updates).filter(
        isnull("until") | (col("until") > after)
    )
    cleaned_df = with_clean_keys(filter_dated(intervals_df))
    valid_from = greatest("since", lit(after)).alias("since")
    daily_df = cleaned_df.groupBy(
        CUSTOMER_KEY_COL, to_date(PURCHASE_TIME_COL), valid_from, "until"
    ).agg(F.max(PURCHASE_TIME_COL).alias(PURCHASE_TIME_COL))
    customers_df = daily_df.groupBy(CUSTOMER_KEY_COL).agg(
        collect_list(struct(PURCHASE_TIME_COL, "since", "until")).alias("all")
    )

    def is_valid_at_version(interval: Column) -> Column:
        has_ended = coalesce(interval["until"] <= col("version"), lit(False))
        return (interval["since"] <= col("version")) & ~has_ended

    changed_versions = F.filter(
        array_union("all.since", "all.until"), lambda version: version > after
    )
    revisions_df = (
        customers_df.withColumn("version", explode(changed_versions))
        .withColumn("times", F.filter("all", is_valid_at_version)[PURCHASE_TIME_COL])
        .withColumn("days", array_distinct(col("times").cast("array<date>")))
    )
    return revisions_df.select(
        "version",
        CUSTOMER_KEY_COL,
        array_max("times").alias("last_purchase_at"),
        size("days").alias("purchase_days"),
        *fill_missing_features(
            coded_features(latest_purchase_days(col("days"))), missing_gap
        ),
    )
