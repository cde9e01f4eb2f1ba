"""Clean and filter raw purchase rows and normalise their customer keys."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, nullif, when

from tillcast.functions.amounts import is_online, total_quantity, total_revenue
from tillcast.functions.expressions import with_pushdown_barrier
from tillcast.functions.keys import clean_key, display_key, clean_key_or_fail
from tillcast.functions.times import timestamp_literal
from tillcast.schema import (
    RECEIVED_AT_COL,
    CUSTOMER_KEY_COL,
    PURCHASE_TIME_COL,
    require_columns,
)


def with_clean_keys(df: DataFrame, strict: bool = False) -> DataFrame:
    """Normalise customer keys. Drop rows with an invalid key, or fail on them if ``strict``."""
    require_columns(df, CUSTOMER_KEY_COL)
    if strict:
        return df.withColumn(CUSTOMER_KEY_COL, clean_key_or_fail(CUSTOMER_KEY_COL))
    cleaned_df = df.withColumn(CUSTOMER_KEY_COL, clean_key(CUSTOMER_KEY_COL))
    return cleaned_df.withColumn(
        CUSTOMER_KEY_COL, with_pushdown_barrier(CUSTOMER_KEY_COL)
    ).filter(isnotnull(CUSTOMER_KEY_COL))


def with_online_flag(df: DataFrame) -> DataFrame:
    """Parse the ``is_online`` string as a non-null boolean. No-op if it is already boolean."""
    if ("is_online", "boolean") in df.dtypes:
        return df
    return df.withColumn("is_online", is_online(col("is_online")))


def with_online_text(df: DataFrame) -> DataFrame:
    """Convert a boolean ``is_online``, as in loaded exports, to the raw log's Y/N format."""
    if ("is_online", "boolean") not in df.dtypes:
        return df
    return df.withColumn("is_online", when(col("is_online"), "Y").otherwise("N"))


def with_totals(df: DataFrame) -> DataFrame:
    """Add ``total_quantity`` and ``total_revenue``."""
    return df.withColumns(
        {"total_quantity": total_quantity(), "total_revenue": total_revenue()}
    )


def with_double_amounts(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, for consumers that do not sum them further."""
    decimal_cols = (
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    )
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def filter_dated(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null purchase time."""
    return df.filter(isnotnull(PURCHASE_TIME_COL))


def filter_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep purchases made strictly before ``cutoff``."""
    return df.filter(col(PURCHASE_TIME_COL) < timestamp_literal(cutoff))


def filter_since(df: DataFrame, cutoff: date) -> DataFrame:
    """Keep purchases made at or after ``cutoff``."""
    return df.filter(col(PURCHASE_TIME_COL) >= timestamp_literal(cutoff))


def extract_visits(purchases: DataFrame, feed_df: DataFrame | None = None) -> DataFrame:
    """Return the normalised customer key and time of every dated purchase with a valid key.

    If ``feed_df`` is given, its rows are unioned in with their ``received_at``, which is null for
    rows from the purchase log.
    """
    visits_df = require_columns(purchases, CUSTOMER_KEY_COL, PURCHASE_TIME_COL).select(
        CUSTOMER_KEY_COL, PURCHASE_TIME_COL
    )
    if feed_df is not None:
        feed_visits_df = require_columns(
            feed_df, CUSTOMER_KEY_COL, PURCHASE_TIME_COL, RECEIVED_AT_COL
        ).select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL, RECEIVED_AT_COL)
        visits_df = visits_df.unionByName(feed_visits_df, allowMissingColumns=True)
    return with_clean_keys(filter_dated(visits_df))


def key_spellings(purchases: DataFrame) -> DataFrame:
    """Map each distinct raw key in the purchase log to its normalised key, or null if invalid."""
    variants_df = (
        purchases.filter(isnotnull(CUSTOMER_KEY_COL))
        .groupBy(col(CUSTOMER_KEY_COL).alias("raw_key"))
        .agg(count("*").alias("row_count"))
        .withColumn(CUSTOMER_KEY_COL, clean_key("raw_key"))
    )
    # Partition invalid keys by their raw value to avoid skew from a single null partition.
    customer_window = Window.partitionBy(coalesce(CUSTOMER_KEY_COL, "raw_key"))
    return variants_df.select(
        "raw_key",
        CUSTOMER_KEY_COL,
        display_key(CUSTOMER_KEY_COL).alias("display_key"),
        "row_count",
        nullif(count(CUSTOMER_KEY_COL).over(customer_window), lit(0)).alias(
            "spellings"
        ),
    )
