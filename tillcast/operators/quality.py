"""Data quality checks for rows that other jobs drop, misinterpret or count as purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, least, when

from tillcast.functions.amounts import sum_or_zero, total_quantity, total_revenue
from tillcast.functions.keys import clean_key, display_key
from tillcast.operators.cleaning import with_online_text
from tillcast.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_KEY_COL,
    PURCHASE_COLUMNS,
    TRANSACTION_ID_COL,
    PURCHASE_TIME_COL,
    require_columns,
)


def _row_checks(customer_key: Column) -> dict[str, Column]:
    """Return the failure condition of each row-level check. A null result counts as a pass."""
    return {
        "invalid_key": customer_key.isNull(),
        "respelled_key": display_key(customer_key) != col(CUSTOMER_KEY_COL),
        "undated": isnull(PURCHASE_TIME_COL),
        "odd_flag": isnull("is_online") | ~col("is_online").isin("Y", "N"),
        "missing_amount": total_quantity().isNull() | total_revenue().isNull(),
        "negative_amount": least(*AMOUNT_COLUMNS) < 0,
    }


def purchase_log_quality(purchases: DataFrame) -> DataFrame:
    """Count the rows flagged by each of eight checks in a single scan of the log.

    The log is grouped into distinct rows and then by transaction ID, preserving row counts. Both
    steps aggregate before shuffling, so heavily duplicated rows and skewed IDs stay cheap.
    """
    require_columns(purchases, *PURCHASE_COLUMNS)
    row_count = col("count")
    checks = _row_checks(col("customer"))
    receipts = (
        with_online_text(purchases)
        .groupBy(*PURCHASE_COLUMNS)
        .count()
        .withColumn("customer", clean_key(CUSTOMER_KEY_COL))
        .groupBy(TRANSACTION_ID_COL)
        .agg(
            F.sum(row_count).alias("rows"),
            count("*").alias("variants"),
            *(
                F.sum(when(failed, row_count)).alias(name)
                for name, failed in checks.items()
            ),
        )
    )
    is_conflict = isnotnull(TRANSACTION_ID_COL) & (col("variants") > 1)
    totals = receipts.agg(
        F.sum("rows").alias("all_rows"),
        *(sum_or_zero(name).alias(name) for name in checks),
        sum_or_zero(col("rows") - col("variants")).alias("repeated_row"),
        sum_or_zero(when(is_conflict, col("rows"))).alias("conflicting_id"),
    )
    return totals.unpivot("all_rows", None, "check_name", "flagged_rows").select(
        "check_name",
        "flagged_rows",
        (col("flagged_rows") / col("all_rows")).alias("flagged_share"),
    )
