"""Jobs that forecast next week's buyers and revenue for known customers and evaluate the forecasts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    size,
    to_date,
    try_divide,
)

from tillcast.functions.amounts import mean_from_total, sum_or_zero, total_revenue
from tillcast.functions.expressions import typed_literal
from tillcast.functions.times import week_start
from tillcast.operators.cleaning import filter_before, with_clean_keys
from tillcast.plans.prediction import training_and_scoring_histories, train_and_score
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import DOCUMENTED_SETTINGS, Settings
from tillcast.sources.tables import write_partition, write_table


class Forecast(NamedTuple):
    """Per-customer forecasts and a single-row summary of the week's expected buyers and revenue."""

    customers: DataFrame
    totals: DataFrame


def forecast_sales(
    purchases: DataFrame, output: str, settings: Settings = DOCUMENTED_SETTINGS
) -> Forecast:
    """Forecast next week's revenue as purchase probability times mean revenue per active week.

    Uses only purchases before the scoring date. ``output/customers`` and ``output/totals`` are
    partitioned by ``week``, and ``output/validation`` holds the random forest's holdout results.
    """
    week = settings.scoring_date
    amounts = filter_before(purchases, week).select(
        CUSTOMER_KEY_COL, PURCHASE_TIME_COL, total_revenue().alias("revenue")
    )
    num_active_weeks = size(collect_set(week_start(PURCHASE_TIME_COL)))
    weekly_revenue = mean_from_total(sum_or_zero("revenue"), num_active_weeks).alias(
        "weekly_revenue"
    )
    histories = training_and_scoring_histories(
        with_clean_keys(amounts), settings, weekly_revenue
    )
    scored, _ = train_and_score(histories, output, settings, keep=["weekly_revenue"])

    expected_revenue = (col("probability") * col("weekly_revenue")).alias(
        "expected_revenue"
    )
    forecast = scored.select(
        CUSTOMER_KEY_COL, "probability", "weekly_revenue", expected_revenue
    )
    customer_forecasts = write_partition(forecast, f"{output}/customers", "week", week)
    totals = customer_forecasts.agg(
        sum_or_zero("probability").alias("expected_buyers"),
        sum_or_zero("expected_revenue").alias("expected_revenue"),
    )
    return Forecast(
        customer_forecasts, write_partition(totals, f"{output}/totals", "week", week)
    )


def compare_forecasts(forecasts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare forecasts with actuals over the seven days starting at each ``week``.

    ``revenue_bias`` is the signed relative error: positive when the forecast is too high, and null
    when actual revenue is zero. ``mean_revenue_error`` is the mean absolute error per customer, and
    ``brier_score`` is the mean squared error of the probabilities. Customers without a forecast are
    excluded.
    """
    week_starts = [row.week for row in forecasts.select("week").distinct().collect()]
    forecast_weeks = typed_literal(week_starts, "array<date>")
    matching_weeks = F.filter(
        forecast_weeks,
        lambda week: datediff(to_date(PURCHASE_TIME_COL), week).between(0, 6),
    )
    revenue = total_revenue().alias("revenue")
    amounts = with_clean_keys(
        purchases.select(
            CUSTOMER_KEY_COL, explode(matching_weeks).alias("week"), revenue
        )
    )
    actuals = amounts.groupBy("week", CUSTOMER_KEY_COL).agg(
        sum_or_zero("revenue").alias("spent")
    )

    has_purchase = isnotnull("spent").cast("int")
    actual_revenue = coalesce("spent", lit(0))
    totals = forecasts.join(actuals, ["week", CUSTOMER_KEY_COL], "left").groupBy("week")
    totals = totals.agg(
        count("*").alias("customers"),
        F.sum("probability").alias("expected_buyers"),
        F.sum(has_purchase).alias("buyers"),
        avg((col("probability") - has_purchase) ** 2).alias("brier_score"),
        F.sum("expected_revenue").alias("expected_revenue"),
        F.sum(actual_revenue).cast("double").alias("revenue"),
        avg(F.abs(col("expected_revenue") - actual_revenue)).alias(
            "mean_revenue_error"
        ),
    )
    revenue_error = col("expected_revenue") - col("revenue")
    return totals.withColumn(
        "revenue_bias", try_divide(revenue_error, F.abs("revenue"))
    )


def report_accuracy(purchases: DataFrame, output: str) -> DataFrame:
    """Evaluate all forecasts in ``output`` against later purchases and write ``output/accuracy``."""
    forecasts = purchases.sparkSession.read.parquet(f"{output}/customers")
    return write_table(compare_forecasts(forecasts, purchases), f"{output}/accuracy")
