"""DuckDB SQL equivalents of the queries in ``tillcast.queries.log``."""

from tillcast.queries.common_sql import (
    CUSTOMER_ROWS,
    CUTOFF,
    DOUBLE_AMOUNTS,
    DOUBLE_TOTALS,
    ONLINE,
    SCORING_DATE,
    clean_key_sql,
    display_key_sql,
)

RECEIPT_KEYS = f"""
    SELECT transaction_id, contact_key AS raw_key, {clean_key_sql("contact_key")} AS contact_key
    FROM purchases
"""

KEY_SPELLINGS = f"""
    SELECT raw_key, contact_key, {display_key_sql("contact_key")} AS display_key, row_count,
        nullif(count(contact_key) OVER (PARTITION BY contact_key), 0) AS spellings
    FROM (
        SELECT raw_key, contact_key, count(*) AS row_count
        FROM ({RECEIPT_KEYS}) WHERE raw_key IS NOT NULL GROUP BY ALL
    )
"""

DISPLAY_KEYS = f"""
    SELECT DISTINCT contact_key, {display_key_sql("contact_key")} AS display_key FROM {CUSTOMER_ROWS}
"""

ONLINE_FLAGS = f"SELECT transaction_id, is_online AS raw_flag, {ONLINE} AS is_online FROM purchases"

TRANSACTION_TOTALS = (
    f"SELECT transaction_id, {DOUBLE_AMOUNTS}, {DOUBLE_TOTALS} FROM purchases"
)

SCORING_HISTORY = f"""
    SELECT contact_key, transaction_id, date_key, {ONLINE} AS is_online, {DOUBLE_AMOUNTS}
    FROM {CUSTOMER_ROWS} WHERE date_key < {SCORING_DATE}
"""

SLICE_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS slice_name, count(*) AS row_count, count(DISTINCT contact_key) AS customers,
        min(date_key) AS first_purchase_at, max(date_key) AS last_purchase_at
    FROM {CUSTOMER_ROWS} WHERE date_key {condition}
    """
    for name, condition in (
        ("past", f"< {CUTOFF}"),
        ("future", f">= {CUTOFF}"),
        ("scoring", f"< {SCORING_DATE}"),
        ("undated", "IS NULL"),
    )
)

TRANSACTIONS_BY_TIME = """
    SELECT row_number() OVER (ORDER BY date_key, contact_key, transaction_id) AS position,
        date_key, contact_key, transaction_id
    FROM purchases
"""

CUSTOMER_TIMELINE = f"""
    SELECT contact_key,
        row_number() OVER (PARTITION BY contact_key ORDER BY date_key, transaction_id) AS position,
        date_key, transaction_id
    FROM {CUSTOMER_ROWS}
"""

LOG_QUALITY = f"""
    WITH checked AS (
        SELECT *, {clean_key_sql("contact_key")} AS customer,
            [core_quantity, other_quantity, core_revenue, other_revenue] AS amounts
        FROM purchases
    ), conflicts AS (
        SELECT transaction_id FROM (SELECT DISTINCT * FROM purchases)
        GROUP BY transaction_id HAVING count(*) > 1
    ), totals AS (
        SELECT count(*) AS all_rows,
            count(*) FILTER (customer IS NULL) AS invalid_key,
            count(*) FILTER (contact_key <> {display_key_sql("customer")}) AS respelled_key,
            count(*) FILTER (date_key IS NULL) AS undated,
            count(*) FILTER (coalesce(is_online, '') NOT IN ('Y', 'N')) AS odd_flag,
            count(*) FILTER (list_count(amounts) < 4) AS missing_amount,
            count(*) FILTER (list_min(amounts) < 0) AS negative_amount,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_row,
            count(*) FILTER (transaction_id IN (FROM conflicts)) AS conflicting_id
        FROM checked
    )
    SELECT check_name, flagged_rows, flagged_rows / nullif(all_rows, 0) AS flagged_share
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE all_rows) INTO NAME check_name VALUE flagged_rows)
"""
