"""Sales time series. All dated rows are included, even those without a valid customer key.

The purchase log is aggregated by day or week first. Window functions run only on those totals,
so their input size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    month,
    to_date,
    try_divide,
    weekday,
)

from tillcast.functions.amounts import (
    mean_from_total,
    sum_or_zero,
    total_quantity,
    total_revenue,
)
from tillcast.functions.keys import clean_key
from tillcast.functions.times import following_monday, week_start
from tillcast.operators.cleaning import filter_dated, with_online_flag
from tillcast.schema import (
    AMOUNT_COLUMNS,
    RECEIVED_AT_COL,
    CUSTOMER_KEY_COL,
    PURCHASE_TIME_COL,
)

SERIES = ("quantity", "revenue")


def sales_week() -> Column:
    """Return the ``week_start`` column: the Monday of the purchase week."""
    return week_start(PURCHASE_TIME_COL).alias("week_start")


def sales_totals() -> list[Column]:
    """Return exact ``quantity`` and ``revenue`` sum expressions, ignoring null totals."""
    return [
        sum_or_zero(total_quantity()).alias("quantity"),
        sum_or_zero(total_revenue()).alias("revenue"),
    ]


def cast_series_to_double(df: DataFrame) -> DataFrame:
    """Cast the exact ``SERIES`` columns to double for reporting. Apply after all summation."""
    return df.withColumns({name: col(name).cast("double") for name in SERIES})


def _weekly_series(purchases: DataFrame) -> DataFrame:
    return cast_series_to_double(
        filter_dated(purchases).groupBy(sales_week()).agg(*sales_totals())
    )


def _series_range() -> dict[str, Column]:
    return {"range_min": F.min(least(*SERIES)), "range_max": F.max(greatest(*SERIES))}


def weekly_sales(purchases: DataFrame) -> DataFrame:
    """Return weekly quantity and revenue, with their combined range for scaling a chart axis."""
    global_window = Window.partitionBy()
    bounds = {
        name: bound.over(global_window) for name, bound in _series_range().items()
    }
    return _weekly_series(purchases).withColumns(bounds)


def weekly_sales_range(purchases: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum across both weekly series."""
    bounds = (bound.alias(name) for name, bound in _series_range().items())
    return _weekly_series(purchases).agg(*bounds)


def weekly_channel_mix(purchases: DataFrame) -> DataFrame:
    """Break down weekly sales by channel (online or in store) and by core versus other goods."""
    channel_totals = (
        with_online_flag(filter_dated(purchases))
        .withColumn(CUSTOMER_KEY_COL, clean_key(CUSTOMER_KEY_COL))
        .groupBy(sales_week(), "is_online")
        .agg(
            count("*").alias("purchase_count"),
            count_distinct(CUSTOMER_KEY_COL).alias("customers"),
            *(sum_or_zero(name).cast("double").alias(name) for name in AMOUNT_COLUMNS),
            sum_or_zero(total_revenue()).cast("double").alias("total_revenue"),
        )
    )
    weekly_purchase_count = F.sum("purchase_count").over(
        Window.partitionBy("week_start")
    )
    return channel_totals.select(
        "week_start",
        "is_online",
        "purchase_count",
        (col("purchase_count") / weekly_purchase_count).alias("purchase_share"),
        "customers",
        *AMOUNT_COLUMNS,
        "total_revenue",
    )


def sales_seasonality(purchases: DataFrame) -> DataFrame:
    """Compute mean daily sales by weekday and by month, and their ratio to the overall mean."""
    daily_totals = (
        filter_dated(purchases)
        .groupBy(to_date(PURCHASE_TIME_COL).alias("day"))
        .agg(*sales_totals())
    )
    period_totals = (
        daily_totals.withColumns({"weekday": weekday("day") + 1, "month": month("day")})
        .unpivot(list(SERIES), ["weekday", "month"], "period_type", "period")
        .groupBy("period_type", "period")
        .agg(count("*").alias("days"), *(F.sum(name).alias(name) for name in SERIES))
    )
    period_type_window = Window.partitionBy("period_type")
    mean_cols, index_cols = [], []
    for name in SERIES:
        period_mean = mean_from_total(col(name), col("days"))
        overall_mean = mean_from_total(
            F.sum(name).over(period_type_window), F.sum("days").over(period_type_window)
        )
        mean_cols.append(period_mean.alias(f"mean_{name}"))
        index_cols.append(try_divide(period_mean, overall_mean).alias(f"{name}_index"))
    return period_totals.select(
        "period_type", "period", "days", *mean_cols, *index_cols
    )


def _days_late() -> Column:
    """Return days from the purchase week's Sunday to arrival, or 0 if received within the week."""
    return greatest(
        datediff(to_date(RECEIVED_AT_COL), following_monday(PURCHASE_TIME_COL)) + 1,
        lit(0),
    )


def weekly_deliveries(feed: DataFrame) -> DataFrame:
    """Aggregate record counts, late arrivals and sales by purchase week. Supports streaming input."""
    grouped_by_week = filter_dated(feed).groupBy(sales_week())
    return cast_series_to_double(
        grouped_by_week.agg(
            count("*").alias("deliveries"),
            count_if(_days_late() > 0).alias("late_deliveries"),
            *sales_totals(),
        )
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Compute the cumulative share of each week's purchases received, by days after the week ends."""
    arrivals = filter_dated(feed).groupBy(sales_week(), _days_late().alias("days_late"))
    week_window = Window.partitionBy("week_start")
    cumulative_count = F.sum("deliveries").over(week_window.orderBy("days_late"))
    return arrivals.agg(count("*").alias("deliveries")).withColumn(
        "complete_share", cumulative_count / F.sum("deliveries").over(week_window)
    )
