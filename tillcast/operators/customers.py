"""Per-customer metrics and their distribution curves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    to_date,
    weekday,
    when,
)

from tillcast.functions.amounts import (
    exact_mean_sort_key,
    mean_from_total,
    sum_or_zero,
    total_quantity,
    total_revenue,
)
from tillcast.functions.times import week_start, whole_days_between
from tillcast.operators.cleaning import (
    filter_dated,
    extract_visits,
    with_clean_keys,
    with_online_flag,
)
from tillcast.operators.history import purchase_intervals
from tillcast.operators.numbering import POSITION, number_rows
from tillcast.operators.stepwise import gap_statistics
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import CODED_SETTINGS, Settings

METRICS = ("purchase_count", "avg_quantity", "span_weeks")


def customer_activity(purchases: DataFrame) -> DataFrame:
    """Compute ``METRICS`` and the exact quantity sum and count per customer. Supports streaming."""
    return (
        with_clean_keys(purchases)
        .groupBy(CUSTOMER_KEY_COL)
        .agg(
            count("*").alias("purchase_count"),
            F.sum(total_quantity()).alias("quantity"),
            count(total_quantity()).alias("quantity_rows"),
            (
                whole_days_between(F.min(PURCHASE_TIME_COL), F.max(PURCHASE_TIME_COL))
                / 7
            ).alias("span_weeks"),
        )
        .withColumn(
            "avg_quantity", mean_from_total(col("quantity"), col("quantity_rows"))
        )
    )


def _curve_sort_key(metric: str) -> Column:
    """Return a metric's ascending sort key. Purchase counts are negated to sort highest first."""
    if metric == "purchase_count":
        return -col(metric)
    if metric == "avg_quantity":
        return exact_mean_sort_key(col("quantity"), col("quantity_rows"))
    return col(metric)


def _build_curve(purchases: DataFrame, metric: str) -> DataFrame:
    metric_df = customer_activity(purchases).select(
        CUSTOMER_KEY_COL, metric, _curve_sort_key(metric).alias("rank")
    )
    return number_rows(metric_df, [asc_nulls_last("rank"), CUSTOMER_KEY_COL]).rows.drop(
        "rank"
    )


def purchases_per_customer(purchases: DataFrame) -> DataFrame:
    """Rank customers by purchase row count, descending."""
    return _build_curve(purchases, "purchase_count")


def avg_quantity_per_customer(purchases: DataFrame) -> DataFrame:
    """Rank customers by mean quantity per purchase, ascending."""
    return _build_curve(purchases, "avg_quantity")


def customer_span_weeks(purchases: DataFrame) -> DataFrame:
    """Rank customers by weeks between their first and last purchase, ascending."""
    return _build_curve(purchases, "span_weeks")


def ranked_customer_curves(purchases: DataFrame) -> DataFrame:
    """Build all three curves in long format, using one scan of the purchase log and one sort."""
    points_df = customer_activity(purchases).select(
        "*", posexplode(array(*METRICS)).alias("curve", "metric_value")
    )
    sort_keys = [
        when(col("curve") == curve_index, _curve_sort_key(metric)).alias(metric)
        for curve_index, metric in enumerate(METRICS)
    ]
    sort_order = [
        "curve",
        *(asc_nulls_last(metric) for metric in METRICS),
        CUSTOMER_KEY_COL,
    ]
    numbered_df, row_count = number_rows(
        points_df.select("curve", CUSTOMER_KEY_COL, "metric_value", *sort_keys),
        sort_order,
    )
    customer_count = lit(row_count // len(METRICS)).cast("bigint")
    return numbered_df.select(
        get(lit(list(METRICS)), "curve").alias("metric"),
        CUSTOMER_KEY_COL,
        "metric_value",
        (col(POSITION) - col("curve") * customer_count).alias(POSITION),
    )


def purchase_concentration(purchases: DataFrame) -> DataFrame:
    """Compute the share of purchases per customer decile, highest purchase counts first.

    Customers with equal counts are interchangeable, so only the histogram of counts is ranked.
    N purchases yield fewer than sqrt(2 N) distinct counts, which fit in a single partition.
    """
    histogram_df = customer_activity(purchases).groupBy("purchase_count").count()
    rank_window = Window.orderBy(desc("purchase_count"))
    rank_ranges_df = histogram_df.select(
        col("purchase_count").alias("purchases"),
        "count",
        F.sum("count").over(rank_window).alias("last_rank"),
        F.sum("count").over(Window.partitionBy()).alias("everyone"),
    ).withColumn("decile", explode(sequence(lit(1), lit(10))))

    def get_last_rank(decile: Column) -> Column:
        return ceil(decile * col("everyone") / 10)

    overlap = least("last_rank", get_last_rank(col("decile"))) - greatest(
        col("last_rank") - col("count"), get_last_rank(col("decile") - 1)
    )
    deciles_df = (
        rank_ranges_df.withColumn("customers", overlap)
        .filter(col("customers") > 0)
        .groupBy("decile")
        .agg(
            F.sum("customers").alias("customers"),
            F.sum(col("customers") * col("purchases")).alias("purchase_count"),
            F.min("purchases").alias("min_purchases"),
            F.max("purchases").alias("max_purchases"),
        )
    )
    total_purchases = F.sum("purchase_count").over(Window.partitionBy())
    cumulative_purchases = F.sum("purchase_count").over(Window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "purchase_share": col("purchase_count") / total_purchases,
            "cumulative_share": cumulative_purchases / total_purchases,
        }
    )


def customer_weekly_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, purchase days, online purchases, quantity and revenue by customer and week."""
    # A weekday bitmask counts distinct days without a second shuffle.
    weekday_bit = call_function(
        "shiftleft", lit(1), weekday(to_date(PURCHASE_TIME_COL))
    )
    return (
        with_online_flag(with_clean_keys(filter_dated(purchases)))
        .groupBy(CUSTOMER_KEY_COL, week_start(PURCHASE_TIME_COL).alias("week_start"))
        .agg(
            count("*").alias("purchase_count"),
            bit_count(bit_or(weekday_bit)).alias("purchase_days"),
            count_if("is_online").alias("online_count"),
            sum_or_zero(total_quantity()).cast("double").alias("quantity"),
            sum_or_zero(total_revenue()).cast("double").alias("revenue"),
        )
    )


def gap_mean_std(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute per-customer statistics over all gaps between consecutive purchase days."""
    gap_days = datediff("next_day", "purchase_day").alias("day_difference")
    return gap_statistics(
        purchase_intervals(extract_visits(purchases)).select(
            CUSTOMER_KEY_COL, gap_days
        ),
        settings,
    )
