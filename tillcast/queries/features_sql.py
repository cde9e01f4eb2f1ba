"""DuckDB SQL equivalents of the queries in ``tillcast.queries.features``."""

from tillcast.queries.common_sql import (
    ALL_VISITS,
    CODED_FEATURES,
    CONSECUTIVE_GAPS,
    DIFFERENCES,
    EVERY_MONDAY,
    SCORING_DATE,
    clean_key_sql,
    history_sql,
)

_TRAINING_COLUMNS = f"""
    contact_key, next_purchase_day, {CODED_FEATURES}, gap_label AS purchase_next_week
"""
_DOCUMENTED_COLUMNS = f"""
    contact_key, d0 AS last_purchase_date, (cutoff - d0)::INT AS recency_days, {CONSECUTIVE_GAPS}
"""

TRAINING_TABLE = f"SELECT {_TRAINING_COLUMNS} FROM {history_sql()}"

WEEKLY_TRAINING_TABLES = (
    f"SELECT cutoff, {_TRAINING_COLUMNS} FROM {history_sql(EVERY_MONDAY)}"
)

DOCUMENTED_TRAINING_TABLE = (
    f"SELECT {_DOCUMENTED_COLUMNS}, week_label AS label FROM {history_sql()}"
)

SCORING_FEATURES = (
    f"SELECT contact_key, {CODED_FEATURES} FROM {history_sql(SCORING_DATE)}"
)

CONSECUTIVE_GAP_FEATURES = (
    f"SELECT {_DOCUMENTED_COLUMNS} FROM {history_sql(SCORING_DATE)}"
)

RECENT_PURCHASE_GAPS = f"""
    SELECT contact_key, d0 AS last_purchase_date, {DIFFERENCES} FROM {history_sql()}
"""

CALENDAR_WEEK_LABELS = f"SELECT contact_key, week_label AS label FROM {history_sql()}"

MODEL_EXAMPLES = (
    f"SELECT contact_key, {CODED_FEATURES}, gap_label AS label FROM {history_sql()}"
)

POINT_IN_TIME_FEATURES = f"""
    WITH asked AS (
        SELECT DISTINCT request_id, {clean_key_sql("contact_key")} AS contact_key, requested_at
        FROM score_requests
    ), visible AS (
        SELECT request_id, asked.contact_key, count(DISTINCT date_key::DATE) AS purchase_days,
            list_reverse_sort(list_distinct(list(date_key::DATE))) AS days
        FROM asked LEFT JOIN {ALL_VISITS} AS bought
            ON bought.contact_key = asked.contact_key AND date_key < requested_at
            AND coalesce(received_at, date_key) < requested_at
        GROUP BY ALL
    )
    SELECT request_id, contact_key, purchase_days::INT AS purchase_days,
        d0 AS last_purchase_date, {CODED_FEATURES}
    FROM (SELECT *, days[1] AS d0, days[2] AS d1, days[3] AS d2 FROM visible)
"""
