"""Customer retention and repurchase reports.

Each report shuffles the purchase log once to collect a set of days or weeks per customer, then
aggregates those sets. The date range bounds the size of both the sets and the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    get,
    isnull,
    lit,
    posexplode,
    product,
    sort_array,
)

from tillcast.functions.gaps import purchase_gap_days
from tillcast.functions.labels import week_label
from tillcast.functions.times import date_literal, week_start
from tillcast.operators.cleaning import filter_before, extract_visits
from tillcast.operators.history import history_at, purchase_intervals
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import CODED_SETTINGS, Settings


def _active_weeks(purchases: DataFrame) -> DataFrame:
    """Return one row per customer and active week, with the first, previous and next active week."""
    weeks = sort_array(collect_set(week_start(PURCHASE_TIME_COL))).alias("weeks")
    return (
        extract_visits(purchases)
        .groupBy(CUSTOMER_KEY_COL)
        .agg(weeks)
        .select("weeks", posexplode("weeks").alias("index", "week_start"))
        .select(
            "week_start",
            get("weeks", 0).alias("first_week"),
            get("weeks", col("index") - 1).alias("previous_week"),
            get("weeks", col("index") + 1).alias("next_week"),
        )
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new customers who buy in each later week."""
    weeks_since = (datediff("week_start", "first_week") / 7).cast("int")
    cohort_activity = (
        _active_weeks(purchases)
        .groupBy(
            col("first_week").alias("cohort_week"), weeks_since.alias("weeks_since")
        )
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def weekly_customer_flow(purchases: DataFrame) -> DataFrame:
    """Count new, retained and returning customers per week, and those who buy the next week."""
    gap_days = datediff("week_start", "previous_week")
    return (
        _active_weeks(purchases)
        .groupBy("week_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(gap_days.isNull()).alias("new_customers"),
            count_if(gap_days == 7).alias("retained_customers"),
            count_if(gap_days > 7).alias("returning_customers"),
            count_if(datediff("next_week", "week_start") == 7).alias("buy_next_week"),
        )
        .withColumn("repeat_rate", col("buy_next_week") / col("active_customers"))
    )


def repurchase_rate_by_gap(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute the label period's repurchase rate by the latest purchase gap before the cutoff."""
    latest_gap = purchase_gap_days(col("days"), 0, 1)
    return (
        history_at(extract_visits(purchases), settings.cutoff)
        .groupBy(
            latest_gap.isNotNull().alias("has_gap"),
            coalesce(latest_gap, lit(settings.missing_gap)).alias("day_difference"),
        )
        .agg(count("*").alias("customers"), F.sum(week_label(settings)).alias("buyers"))
        .withColumn("repurchase_rate", col("buyers") / col("customers"))
    )


def time_to_next_purchase(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days until the next purchase.

    Intervals still open at the scoring date are right-censored: they count as at risk for their
    observed duration.
    """
    censor_date = settings.scoring_date
    wait_days = datediff(
        coalesce("next_day", date_literal(censor_date)), "purchase_day"
    )
    duration_counts = (
        purchase_intervals(filter_before(extract_visits(purchases), censor_date))
        .groupBy(wait_days.alias("wait_days"))
        .agg(
            count("next_day").alias("returned"),
            count_if(isnull("next_day")).alias("still_open"),
        )
    )
    at_risk_window = Window.orderBy(desc("wait_days"))
    at_risk = F.sum(col("returned") + col("still_open")).over(at_risk_window)
    conditional_survival = 1 - col("returned") / col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).withColumn(
        "share_waiting", product(conditional_survival).over(Window.orderBy("wait_days"))
    )
