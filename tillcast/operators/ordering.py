"""Order the purchase log by time, globally and per customer, and slice it around the cutoff."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillcast.functions.amounts import sum_or_zero
from tillcast.functions.times import timestamp_literal
from tillcast.operators.cleaning import with_clean_keys
from tillcast.operators.numbering import POSITION, number_rows, number_rows_per_key
from tillcast.schema import CUSTOMER_KEY_COL, TRANSACTION_ID_COL, PURCHASE_TIME_COL

# The scoring slice overlaps the others. Slices are defined as sets of disjoint periods so that
# each row is stored only once.
SLICE_PERIODS = {
    "past": ("past",),
    "future": ("label_period", "later"),
    "scoring": ("past", "label_period"),
    "undated": ("undated",),
}


def transactions_by_time(purchases: DataFrame) -> DataFrame:
    """Number all raw rows by purchase time, customer key and transaction ID, with nulls last."""
    columns = (PURCHASE_TIME_COL, CUSTOMER_KEY_COL, TRANSACTION_ID_COL)
    order_by = [asc_nulls_last(name) for name in columns]
    return number_rows(purchases.select(*columns), order_by).rows.select(
        POSITION, *columns
    )


def customer_timeline(purchases: DataFrame) -> DataFrame:
    """Number each customer's purchases by time and transaction ID, with nulls last."""
    cleaned = with_clean_keys(
        purchases.select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL, TRANSACTION_ID_COL)
    )
    order_by = [asc_nulls_last(PURCHASE_TIME_COL), asc_nulls_last(TRANSACTION_ID_COL)]
    return number_rows_per_key(cleaned, CUSTOMER_KEY_COL, order_by).select(
        CUSTOMER_KEY_COL, POSITION, PURCHASE_TIME_COL, TRANSACTION_ID_COL
    )


def with_period(purchases: DataFrame, cutoff: date, scoring_date: date) -> DataFrame:
    """Add the ``period`` in which each purchase falls."""
    if scoring_date < cutoff:
        raise ValueError(
            f"The scoring date {scoring_date} lies before the cutoff {cutoff}"
        )
    purchase_time = col(PURCHASE_TIME_COL)
    period = (
        when(purchase_time.isNull(), "undated")
        .when(purchase_time < timestamp_literal(cutoff), "past")
        .when(purchase_time < timestamp_literal(scoring_date), "label_period")
        .otherwise("later")
    )
    return purchases.withColumn("period", period)


def in_slice(name: str) -> Column:
    """Return a predicate matching rows whose ``period`` belongs to the named slice."""
    if name not in SLICE_PERIODS:
        raise ValueError(
            f"Unknown slice {name!r}; choose from {', '.join(SLICE_PERIODS)}"
        )
    return col("period").isin(*SLICE_PERIODS[name])


def slice_summary(purchases: DataFrame) -> DataFrame:
    """Return the row count, customer count and time range of all four slices, including empty ones."""
    customer_aggs, slice_aggs = [], []
    for name in SLICE_PERIODS:
        count_col, first_col, last_col = (
            f"{name}_{metric}" for metric in ("rows", "first", "last")
        )
        purchase_time = when(in_slice(name), col(PURCHASE_TIME_COL))
        customer_aggs += [
            count_if(in_slice(name)).alias(count_col),
            F.min(purchase_time).alias(first_col),
            F.max(purchase_time).alias(last_col),
        ]
        slice_aggs.append(
            struct(
                lit(name).alias("slice_name"),
                sum_or_zero(count_col).alias("row_count"),
                count_if(col(count_col) > 0).alias("customers"),
                F.min(first_col).alias("first_purchase_at"),
                F.max(last_col).alias("last_purchase_at"),
            )
        )
    totals = (
        purchases.groupBy(CUSTOMER_KEY_COL)
        .agg(*customer_aggs)
        .agg(array(*slice_aggs).alias("slices"))
    )
    return totals.select(inline("slices"))
