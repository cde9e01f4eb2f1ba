"""DuckDB SQL equivalents of the queries in ``tillcast.queries.steps``."""

from tillcast.queries.common_sql import (
    CODED_FEATURES,
    CUTOFF,
    DIFFERENCES,
    LOG_VISITS,
    history_sql,
)

PURCHASES_WITH_DAY = f"""
    SELECT contact_key, date_key, date_key::DATE AS purchase_day FROM {LOG_VISITS}
"""

DISTINCT_PURCHASE_DAYS = f"""
    SELECT contact_key, date_key::DATE AS purchase_day,
        min(date_key) AS first_purchase_at, max(date_key) AS last_purchase_at
    FROM {LOG_VISITS} GROUP BY ALL
"""

PREVIOUS_PURCHASE_DAYS = f"""
    SELECT contact_key, purchase_day, first_purchase_at,
        lag(purchase_day, 1) OVER days AS previous_purchase_day,
        lag(purchase_day, 2) OVER days AS previous_2_purchase_day,
        lag(purchase_day, 3) OVER days AS previous_3_purchase_day,
        (purchase_day - previous_purchase_day)::INT AS day_difference,
        (purchase_day - previous_2_purchase_day)::INT AS day_difference_2,
        (purchase_day - previous_2_purchase_day)::INT AS day_difference_3,
        purchase_day = max(purchase_day) OVER (PARTITION BY contact_key) AS is_latest
    FROM ({DISTINCT_PURCHASE_DAYS})
    WINDOW days AS (PARTITION BY contact_key ORDER BY purchase_day)
"""

PURCHASE_DAY_DIFFERENCES = f"""
    SELECT contact_key, purchase_day, day_difference, day_difference_2, day_difference_3
    FROM ({PREVIOUS_PURCHASE_DAYS}) WHERE purchase_day < {CUTOFF}
"""

LATEST_PURCHASE_ROWS = f"""
    SELECT * EXCLUDE is_latest FROM ({PREVIOUS_PURCHASE_DAYS}) WHERE purchase_day < {CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY contact_key ORDER BY purchase_day DESC) = 1
"""

FILLED_DIFFERENCES = (
    f"SELECT contact_key, next_purchase_day, {DIFFERENCES} FROM {history_sql()}"
)

PAST_CUSTOMERS = (
    f"SELECT DISTINCT contact_key FROM {LOG_VISITS} WHERE date_key < {CUTOFF}"
)

LAST_PAST_PURCHASES = (
    f"SELECT contact_key, last_at AS last_purchase_date FROM {history_sql()}"
)

FIRST_FUTURE_PURCHASES = f"""
    SELECT contact_key, min(date_key) AS first_purchase_date
    FROM {LOG_VISITS} WHERE date_key >= {CUTOFF} GROUP BY contact_key
"""

NEXT_PURCHASE_GAPS = f"""
    SELECT contact_key, last_at AS last_purchase_date, next_at AS first_purchase_date,
        date_sub('day', last_at, next_at)::INT AS next_purchase_day
    FROM {history_sql()}
"""

CUSTOMERS_WITH_GAP = f"SELECT contact_key, next_purchase_day FROM {history_sql()}"

LATEST_ROWS_WITH_STATISTICS = f"""
    SELECT contact_key, d0 AS purchase_day, {CODED_FEATURES} FROM {history_sql()}
"""

CUSTOMERS_WITH_FEATURES = f"""
    SELECT contact_key, next_purchase_day, {CODED_FEATURES} FROM {history_sql()}
"""

PURCHASE_LABELS = f"""
    SELECT contact_key, next_purchase_day, gap_label AS purchase_next_week FROM {history_sql()}
"""
