"""DuckDB SQL equivalents of the queries in ``tillcast.queries.reports``."""

from tillcast.queries.common_sql import (
    LOG_VISITS,
    ONLINE,
    PURCHASE_DAYS,
    QUANTITY,
    REVENUE,
    SCORING_DATE,
    WEEK,
    clean_key_sql,
    history_sql,
    with_clean_keys_sql,
)

_DATED_PURCHASES = "(FROM purchases WHERE date_key IS NOT NULL)"

WEEKLY_SALES = f"""
    SELECT *, least(min(quantity) OVER (), min(revenue) OVER ()) AS range_min,
        greatest(max(quantity) OVER (), max(revenue) OVER ()) AS range_max
    FROM (
        SELECT {WEEK} AS week_start, {QUANTITY}::DOUBLE AS quantity, {REVENUE}::DOUBLE AS revenue
        FROM {_DATED_PURCHASES} GROUP BY ALL
    )
"""

WEEKLY_SALES_RANGE = f"""
    SELECT min(range_min) AS range_min, max(range_max) AS range_max FROM ({WEEKLY_SALES})
"""

WEEKLY_CHANNEL_MIX = f"""
    SELECT week_start, online AS is_online, count(*) AS purchase_count,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS purchase_share,
        count(DISTINCT {clean_key_sql("contact_key")}) AS customers,
        coalesce(sum(core_quantity), 0)::DOUBLE AS core_quantity,
        coalesce(sum(other_quantity), 0)::DOUBLE AS other_quantity,
        coalesce(sum(core_revenue), 0)::DOUBLE AS core_revenue,
        coalesce(sum(other_revenue), 0)::DOUBLE AS other_revenue,
        {REVENUE}::DOUBLE AS total_revenue
    FROM (SELECT *, {WEEK} AS week_start, {ONLINE} AS online FROM {_DATED_PURCHASES})
    GROUP BY week_start, online
"""

SALES_SEASONALITY = f"""
    WITH daily AS (
        SELECT date_key::DATE AS day, {QUANTITY} AS quantity, {REVENUE} AS revenue
        FROM {_DATED_PURCHASES} GROUP BY ALL
    )
    SELECT period_type, period::INT AS period, count(*) AS days,
        avg(quantity) AS mean_quantity, avg(revenue) AS mean_revenue,
        avg(quantity) / (SELECT nullif(avg(quantity), 0) FROM daily) AS quantity_index,
        avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM daily) AS revenue_index
    FROM (
        SELECT 'weekday' AS period_type, isodow(day) AS period, * FROM daily
        UNION ALL SELECT 'month', month(day), * FROM daily
    )
    GROUP BY period_type, period
"""

FEED_LATENESS = f"""
    SELECT *, sum(deliveries) OVER (PARTITION BY week_start ORDER BY days_late)
        / sum(deliveries) OVER (PARTITION BY week_start) AS complete_share
    FROM (
        SELECT {WEEK} AS week_start,
            greatest(received_at::DATE - ({WEEK} + 6), 0)::INT AS days_late, count(*) AS deliveries
        FROM purchase_feed WHERE date_key IS NOT NULL GROUP BY ALL
    )
"""


def build_customer_activity_sql(table: str) -> str:
    """Build a query for each customer's purchase count, mean quantity and span in weeks."""
    return f"""
        SELECT contact_key, count(*) AS purchase_count,
            avg(core_quantity::DECIMAL(38, 4) + other_quantity) AS avg_quantity,
            date_sub('day', min(date_key), max(date_key)) / 7 AS span_weeks
        FROM {with_clean_keys_sql(table)} GROUP BY contact_key
    """


def _build_ranked_metric_sql(metric: str, order_by: str) -> str:
    return f"""
        SELECT contact_key, {metric}, row_number() OVER (ORDER BY {order_by}, contact_key) AS position
        FROM ({build_customer_activity_sql("purchases")})
    """


PURCHASES_PER_CUSTOMER = _build_ranked_metric_sql(
    "purchase_count", "purchase_count DESC"
)

AVG_QUANTITY_PER_CUSTOMER = _build_ranked_metric_sql(
    "avg_quantity", "round(avg_quantity, 11)"
)

CUSTOMER_SPAN_WEEKS = _build_ranked_metric_sql("span_weeks", "span_weeks")

RANKED_CUSTOMER_CURVES = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, contact_key, {metric}::DOUBLE AS metric_value, position "
    f"FROM ({ranked_sql})"
    for metric, ranked_sql in (
        ("purchase_count", PURCHASES_PER_CUSTOMER),
        ("avg_quantity", AVG_QUANTITY_PER_CUSTOMER),
        ("span_weeks", CUSTOMER_SPAN_WEEKS),
    )
)

PURCHASE_CONCENTRATION = f"""
    SELECT *, purchase_count / sum(purchase_count) OVER () AS purchase_share,
        sum(purchase_count) OVER (ORDER BY decile) / sum(purchase_count) OVER () AS cumulative_share
    FROM (
        SELECT decile, count(*) AS customers, sum(n)::BIGINT AS purchase_count,
            min(n) AS min_purchases, max(n) AS max_purchases
        FROM (
            SELECT purchase_count AS n, (1 + 10 * (position - 1) // count(*) OVER ())::INT AS decile
            FROM ({PURCHASES_PER_CUSTOMER})
        )
        GROUP BY decile
    )
"""

CUSTOMER_WEEKLY_ACTIVITY = f"""
    SELECT contact_key, {WEEK} AS week_start, count(*) AS purchase_count,
        count(DISTINCT date_key::DATE)::INT AS purchase_days,
        count(*) FILTER (is_online = 'Y') AS online_count,
        {QUANTITY}::DOUBLE AS quantity, {REVENUE}::DOUBLE AS revenue
    FROM {LOG_VISITS} GROUP BY ALL
"""

GAP_MEAN_STD = f"""
    SELECT contact_key, count(next_day) AS gaps,
        coalesce(avg(next_day - day), 99) AS day_difference_mean,
        coalesce(stddev_samp(next_day - day), 99) AS day_difference_std
    FROM {PURCHASE_DAYS} GROUP BY contact_key
"""

_ACTIVE_WEEKS = f"""(
    SELECT *, min(week_start) OVER (PARTITION BY contact_key) AS cohort_week
    FROM (SELECT DISTINCT contact_key, {WEEK} AS week_start FROM {LOG_VISITS})
)"""

COHORT_RETENTION = f"""
    SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_size,
        count(*) AS active_customers, count(*) / cohort_size AS retention
    FROM {_ACTIVE_WEEKS} JOIN (
        SELECT cohort_week, count(DISTINCT contact_key) AS cohort_size
        FROM {_ACTIVE_WEEKS} GROUP BY cohort_week
    ) USING (cohort_week)
    GROUP BY cohort_week, week_start, cohort_size
"""

WEEKLY_CUSTOMER_FLOW = f"""
    WITH active AS {_ACTIVE_WEEKS}
    SELECT this.week_start, count(*) AS active_customers,
        count(*) FILTER (this.week_start = this.cohort_week) AS new_customers,
        count(earlier.week_start) AS retained_customers,
        active_customers - new_customers - retained_customers AS returning_customers,
        count(later.week_start) AS buy_next_week, buy_next_week / active_customers AS repeat_rate
    FROM active AS this
    LEFT JOIN active AS earlier
        ON earlier.contact_key = this.contact_key AND earlier.week_start = this.week_start - 7
    LEFT JOIN active AS later
        ON later.contact_key = this.contact_key AND later.week_start = this.week_start + 7
    GROUP BY this.week_start
"""

REPURCHASE_RATE_BY_GAP = f"""
    SELECT d1 IS NOT NULL AS has_gap, coalesce(d0 - d1, 99)::INT AS day_difference,
        count(*) AS customers, sum(week_label)::BIGINT AS buyers, avg(week_label) AS repurchase_rate
    FROM {history_sql()} GROUP BY ALL
"""

TIME_TO_NEXT_PURCHASE = f"""
    WITH lengths AS (
        SELECT (least(next_day, {SCORING_DATE}) - day)::INT AS wait_days,
            count(*) FILTER (next_day < {SCORING_DATE}) AS returned,
            count(*) - returned AS still_open
        FROM {PURCHASE_DAYS} WHERE day < {SCORING_DATE} GROUP BY wait_days
    )
    SELECT *, product(1 - returned / at_risk) OVER (ORDER BY wait_days) AS share_waiting
    FROM (
        SELECT *, (sum(returned + still_open) OVER (ORDER BY wait_days DESC))::BIGINT AS at_risk
        FROM lengths
    )
"""
