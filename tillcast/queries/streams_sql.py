"""DuckDB SQL batch queries that reproduce the final results of ``tillcast.queries.streams``."""

from tillcast.queries.common_sql import (
    CONSECUTIVE_GAPS,
    DOUBLE_AMOUNTS,
    FEED_VISITS,
    ONLINE,
    QUANTITY,
    REVENUE,
    WEEK,
    WHOLE_HISTORY,
    with_clean_keys_sql,
)
from tillcast.queries.exports_sql import RECORDS
from tillcast.queries.reports_sql import build_customer_activity_sql

INGESTED_FILES = f"""
    SELECT file_name, count(*) - count(reason) AS loaded, count(reason) AS quarantined,
        count(DISTINCT contact_key) FILTER (reason IS NULL) AS customers,
        max(date_key) FILTER (reason IS NULL) AS last_purchase_at,
        coalesce(
            sum(core_revenue::DECIMAL(38, 4) + other_revenue) FILTER (reason IS NULL), 0
        )::DOUBLE AS revenue
    FROM {RECORDS} GROUP BY file_name
"""

CURRENT_GAPS = f"""
    SELECT contact_key, d0 AS last_purchase_date, {CONSECUTIVE_GAPS} FROM {WHOLE_HISTORY}
"""

WEEKLY_DELIVERIES = f"""
    SELECT {WEEK} AS week_start, count(*) AS deliveries,
        count(*) FILTER (received_at >= {WEEK} + 7) AS late_deliveries,
        {QUANTITY}::DOUBLE AS quantity, {REVENUE}::DOUBLE AS revenue
    FROM purchase_feed WHERE date_key IS NOT NULL GROUP BY ALL
"""

FEED_CUSTOMER_ACTIVITY = build_customer_activity_sql("purchase_feed")

DISTINCT_PURCHASES = f"""
    SELECT DISTINCT contact_key, transaction_id, date_key, {ONLINE} AS is_online, {DOUBLE_AMOUNTS}
    FROM {with_clean_keys_sql("purchase_feed")}
"""

WEEKLY_LABELS = f"""
    WITH weeks AS (
        SELECT contact_key, {WEEK} + 7 AS cutoff, max(date_key) AS last_purchase_at
        FROM {FEED_VISITS} GROUP BY ALL
    )
    SELECT weeks.*,
        coalesce(date_sub('day', last_purchase_at, date_key), 999)::INT AS next_purchase_day,
        (next_purchase_day <= 7)::INT AS purchase_next_week
    FROM weeks ASOF LEFT JOIN {FEED_VISITS} AS bought
        ON bought.contact_key = weeks.contact_key AND cutoff::TIMESTAMP <= date_key
"""

REQUEST_OUTCOMES = f"""
    SELECT request_id, asked.contact_key, requested_at, min(date_key) AS first_purchase_at,
        (count(date_key) > 0)::INT AS bought
    FROM {with_clean_keys_sql("score_requests")} AS asked LEFT JOIN {FEED_VISITS} AS bought
        ON bought.contact_key = asked.contact_key
        AND date_key > requested_at AND date_key <= requested_at + INTERVAL 168 HOUR
    GROUP BY ALL
"""
