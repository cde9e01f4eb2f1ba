"""Registry of purchase log reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillcast.operators import cleaning, customers, quality, retention, sales, sketches
from tillcast.sources.tables import write_table

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "weekly_sales": sales.weekly_sales,
    "weekly_channel_mix": sales.weekly_channel_mix,
    "sales_seasonality": sales.sales_seasonality,
    "purchases_per_customer": customers.purchases_per_customer,
    "avg_quantity_per_customer": customers.avg_quantity_per_customer,
    "customer_span_weeks": customers.customer_span_weeks,
    "purchase_concentration": customers.purchase_concentration,
    "customer_weekly_activity": customers.customer_weekly_activity,
    "gap_mean_std": customers.gap_mean_std,
    "cohort_retention": retention.cohort_retention,
    "weekly_customer_flow": retention.weekly_customer_flow,
    "weekly_customer_sketches": sketches.weekly_customer_sketches,
    "approx_customer_curves": sketches.approx_customer_curves,
    "approx_gap_quantiles": sketches.approx_gap_quantiles,
    "approx_heavy_customers": sketches.approx_heavy_customers,
    "key_spellings": cleaning.key_spellings,
    "purchase_log_quality": quality.purchase_log_quality,
}


def write_report(name: str, purchases: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with the named report and return the written table."""
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return write_table(REPORTS[name](purchases), output)
