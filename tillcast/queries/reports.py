"""Reports on sales and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import customers, retention, sales, sketches
from tillcast.plans.reports import write_report
from tillcast.session import new_scratch_path
from tillcast.sources.tables import read_feed, read_purchases


def _write_and_read_report(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return write_report(
        name, read_purchases(spark, data_dir), new_scratch_path(spark, name)
    )


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue by week, with their combined range for a shared chart axis."""
    return _write_and_read_report("weekly_sales", spark, data_dir)


def weekly_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum across all weekly quantity and revenue totals."""
    return sales.weekly_sales_range(read_purchases(spark, data_dir))


def weekly_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly sales by channel (online or in-store) and category (core or other)."""
    return sales.weekly_channel_mix(read_purchases(spark, data_dir))


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily sales by weekday and by month with the overall daily mean."""
    return sales.sales_seasonality(read_purchases(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed completeness by days since the week ended to help schedule the weekly job."""
    return sales.feed_lateness(read_feed(spark, data_dir))


def purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by purchase count."""
    return _write_and_read_report("purchases_per_customer", spark, data_dir)


def avg_quantity_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by mean quantity per purchase."""
    return _write_and_read_report("avg_quantity_per_customer", spark, data_dir)


def customer_span_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by the number of weeks between their first and last purchase."""
    return _write_and_read_report("customer_span_weeks", spark, data_dir)


def ranked_customer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three customer rankings into one long-format table."""
    return customers.ranked_customer_curves(read_purchases(spark, data_dir))


def purchase_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer decile's share of total purchases."""
    return customers.purchase_concentration(read_purchases(spark, data_dir))


def customer_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, distinct purchase days and sales by customer and week."""
    return customers.customer_weekly_activity(read_purchases(spark, data_dir))


def gap_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of all purchase gaps for each customer."""
    return customers.gap_mean_std(read_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by first purchase week."""
    return retention.cohort_retention(read_purchases(spark, data_dir))


def weekly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's new, retained and returning buyers, and those who buy the following week."""
    return retention.weekly_customer_flow(read_purchases(spark, data_dir))


def repurchase_rate_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-week repurchase rate by the customer's latest purchase gap."""
    return retention.repurchase_rate_by_gap(read_purchases(spark, data_dir))


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to next purchase, including right-censored customers who have not returned."""
    return retention.time_to_next_purchase(read_purchases(spark, data_dir))


def approx_weekly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct buyers from stored weekly sketches."""
    return sketches.rolling_customers(
        _write_and_read_report("weekly_customer_sketches", spark, data_dir)
    )


def approx_customer_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each of the three customer rankings as 99 approximate percentiles for charting."""
    return sketches.approx_customer_curves(read_purchases(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the days between a customer's purchases."""
    return sketches.approx_gap_quantiles(read_purchases(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared cards and bulk accounts, with at least 0.1% of log rows."""
    return sketches.approx_heavy_customers(read_purchases(spark, data_dir))
