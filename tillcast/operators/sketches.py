"""Approximate reports built from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    trunc,
    unix_date,
)

from tillcast.functions.expressions import typed_literal
from tillcast.operators.cleaning import extract_visits, with_clean_keys
from tillcast.operators.customers import METRICS, customer_activity
from tillcast.operators.history import purchase_intervals
from tillcast.operators.sales import sales_week
from tillcast.operators.skew import find_heavy_hitters
from tillcast.schema import CUSTOMER_KEY_COL

# 2**14 HyperLogLog registers take 16 KiB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

GAP_PERCENTS = (10, 25, 50, 75, 90, 99)


def weekly_customer_sketches(purchases: DataFrame) -> DataFrame:
    """Return each week's exact purchase count and a HyperLogLog ``sketch`` of its customers."""
    return (
        extract_visits(purchases)
        .groupBy(sales_week())
        .agg(
            count("*").alias("purchase_count"),
            hll_sketch_agg(CUSTOMER_KEY_COL, _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches into one row with the estimated number of distinct ``customers``."""
    return sketches.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per week, over a rolling four-week window and to date."""
    week_window = Window.orderBy(unix_date("week_start"))
    merged_sketch = hll_union_agg("sketch")
    return sketches.select(
        "week_start",
        "purchase_count",
        hll_sketch_estimate("sketch").alias("customers_week"),
        hll_sketch_estimate(merged_sketch.over(week_window.rangeBetween(-21, 0))).alias(
            "customers_4_weeks"
        ),
        hll_sketch_estimate(merged_sketch.over(week_window)).alias("customers_to_date"),
    )


def _approx_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percents: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Return the exact non-null count and approximate percentile for each group and percent."""
    fractions = typed_literal([percent / 100 for percent in percents], "array<double>")
    summaries = df.groupBy(group_col).agg(
        count(value_col).alias(count_col),
        percentile_approx(value_col, fractions, _RANK_ACCURACY).alias(value_col),
        typed_literal(list(percents), "array<int>").alias("percent"),
    )
    exploded = summaries.select(
        group_col, count_col, inline(arrays_zip("percent", value_col))
    )
    return exploded.select(group_col, "percent", count_col, value_col)


def approx_customer_curves(purchases: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of the three per-customer metrics."""
    metric_values = (
        customer_activity(purchases)
        .unpivot([], list(METRICS), "metric", "metric_value")
        .filter(isnotnull("metric_value"))
    )
    return _approx_percentiles(
        metric_values, "metric", "metric_value", range(1, 100), "customers"
    )


def approx_gap_quantiles(purchases: DataFrame) -> DataFrame:
    """Estimate quantiles of the gaps between purchase days, by the month in which each gap ends."""
    gaps = (
        purchase_intervals(extract_visits(purchases))
        .filter(isnotnull("next_day"))
        .select(
            trunc("next_day", "month").alias("month_start"),
            datediff("next_day", "purchase_day").alias("gap_days"),
        )
    )
    return _approx_percentiles(gaps, "month_start", "gap_days", GAP_PERCENTS, "gaps")


def approx_heavy_customers(purchases: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters (shared cards, bulk accounts) with at least ``share`` of all purchases."""
    heavy_hitters = find_heavy_hitters(
        with_clean_keys(purchases.select(CUSTOMER_KEY_COL)), CUSTOMER_KEY_COL, share
    )
    return heavy_hitters.withColumnRenamed("estimate", "estimated_purchases")
