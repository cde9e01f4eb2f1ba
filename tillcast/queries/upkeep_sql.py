"""DuckDB SQL queries that fully recompute the results of ``tillcast.queries.upkeep``."""

from tillcast.queries.common_sql import (
    ALL_VISITS,
    CODED_FEATURES,
    CONSECUTIVE_GAPS,
    DOUBLE_AMOUNTS,
    QUANTITY,
    REVENUE,
    SCORING_DATE,
    WEEK,
    WHOLE_HISTORY,
    history_sql,
    visits_sql,
)

_MERGED_PURCHASES = """(
    FROM purchases ANTI JOIN purchase_feed USING (transaction_id)
    UNION ALL BY NAME
    FROM purchase_feed
    QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC
    )
)"""

MERGED_LOG = f"""
    SELECT contact_key, transaction_id, date_key, is_online, {DOUBLE_AMOUNTS}, delivery_id
    FROM {_MERGED_PURCHASES}
"""

CURRENT_FEATURES = f"""
    SELECT contact_key, last_at AS last_purchase_at, d1 AS previous_purchase_day,
        d2 AS previous_2_purchase_day, d3 AS previous_3_purchase_day, {CODED_FEATURES}
    FROM {WHOLE_HISTORY}
"""

_CORRECTED_PURCHASES = """(
    WITH updates AS (FROM purchase_feed UNION ALL BY NAME FROM purchase_corrections)
    FROM purchases ANTI JOIN updates USING (transaction_id)
    UNION ALL BY NAME
    FROM updates
    QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, correction_id DESC NULLS LAST, delivery_id DESC
    )
)"""

CORRECTED_FEATURES = f"""
    SELECT contact_key, last_at AS last_purchase_at, len(days)::INT AS purchase_days,
        {CODED_FEATURES}
    FROM {history_sql("DATE '9999-01-01'", visits_sql(_CORRECTED_PURCHASES))}
"""

_RECEIVED_BEFORE_ROLLOVER = (
    "received_at IS NULL OR received_at < TIMESTAMP '2022-01-12 02:00:00'"
)

ROLLED_TRAINING_TABLE = f"""
    SELECT contact_key, d0 AS last_purchase_date, {CONSECUTIVE_GAPS}, week_label AS label,
        CASE WHEN old_days IS NULL THEN 'inserted' WHEN old_days <> days[:4] THEN 'shifted'
            ELSE 'unchanged' END AS row_state
    FROM {history_sql(SCORING_DATE, ALL_VISITS, _RECEIVED_BEFORE_ROLLOVER)}
    LEFT JOIN (SELECT contact_key, days[:4] AS old_days FROM {history_sql()}) USING (contact_key)
"""


def _build_weekly_totals_sql(table: str) -> str:
    return f"""(
        SELECT {WEEK} AS week_start, count(*) AS n, {QUANTITY} AS q, {REVENUE} AS r
        FROM {table} WHERE date_key IS NOT NULL GROUP BY ALL
    )"""


REFRESHED_WEEKLY_SALES = f"""
    SELECT week_start, merged.n AS purchase_count,
        merged.q::DOUBLE AS quantity, merged.r::DOUBLE AS revenue,
        CASE WHEN booked.n IS NULL THEN 'new'
            WHEN (merged.n, merged.q, merged.r) <> (booked.n, booked.q, booked.r) THEN 'restated'
            ELSE 'unchanged' END AS week_state
    FROM {_build_weekly_totals_sql(_MERGED_PURCHASES)} AS merged LEFT JOIN {_build_weekly_totals_sql("purchases")} AS booked USING (week_start)
"""
