"""Shared SQL fragments for the DuckDB queries in this package."""

CUTOFF = "DATE '2021-12-27'"
SCORING_DATE = "DATE '2022-01-03'"
EVERY_MONDAY = (
    f"unnest(generate_series(DATE '2021-01-11', {CUTOFF}, INTERVAL 7 DAY))::DATE"
)

WEEK = "date_trunc('week', date_key)::DATE"
QUANTITY = "coalesce(sum(core_quantity::DECIMAL(38, 4) + other_quantity), 0)"
REVENUE = "coalesce(sum(core_revenue::DECIMAL(38, 4) + other_revenue), 0)"
ONLINE = "coalesce(is_online = 'Y', false)"
DOUBLE_AMOUNTS = """
    core_quantity::DOUBLE AS core_quantity, other_quantity::DOUBLE AS other_quantity,
    core_revenue::DOUBLE AS core_revenue, other_revenue::DOUBLE AS other_revenue
"""
DOUBLE_TOTALS = """
    (core_quantity::DECIMAL(38, 4) + other_quantity)::DOUBLE AS total_quantity,
    (core_revenue::DECIMAL(38, 4) + other_revenue)::DOUBLE AS total_revenue
"""


def clean_key_sql(raw_key: str) -> str:
    """Return SQL that normalizes a key to 32 lowercase hex digits, or null if it is invalid."""
    hex_digits = f"replace(trim(replace(replace({raw_key}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return f"CASE WHEN regexp_full_match({hex_digits}, '[0-9a-fA-F]{{32}}') THEN lower({hex_digits}) END"


def display_key_sql(key: str) -> str:
    """Return SQL that formats a normalized key as a hyphenated UUID."""
    return rf"regexp_replace({key}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '\1-\2-\3-\4-')"


def with_clean_keys_sql(table: str) -> str:
    """Return a subquery that normalizes customer keys and drops rows with an invalid key."""
    return f"""(
        SELECT * FROM (SELECT * REPLACE ({clean_key_sql("contact_key")} AS contact_key) FROM {table})
        WHERE contact_key IS NOT NULL
    )"""


def visits_sql(table: str) -> str:
    """Return a subquery for the rows with a valid key and a non-null purchase time."""
    return f"(SELECT * FROM {with_clean_keys_sql(table)} WHERE date_key IS NOT NULL)"


CUSTOMER_ROWS = with_clean_keys_sql("purchases")
LOG_VISITS = visits_sql("purchases")
FEED_VISITS = visits_sql("purchase_feed")
ALL_VISITS = visits_sql("(FROM purchases UNION ALL BY NAME FROM purchase_feed)")

PURCHASE_DAYS = f"""(
    SELECT *, lead(day) OVER (PARTITION BY contact_key ORDER BY day) AS next_day
    FROM (SELECT DISTINCT contact_key, date_key::DATE AS day FROM {LOG_VISITS})
)"""


def history_sql(
    cutoffs: str = CUTOFF, rows: str = LOG_VISITS, join_condition: str = "true"
) -> str:
    """Return a subquery with one row per cutoff and customer who purchased before it.

    Each row has the four latest purchase dates before the cutoff (d0 to d3), the last purchase
    before the cutoff, and the first purchase on or after it.
    """
    calendar = (
        "weekly_runs" if cutoffs == "weekly_runs" else f"(SELECT {cutoffs} AS cutoff)"
    )
    return f"""(
        SELECT *, days[1] AS d0, days[2] AS d1, days[3] AS d2, days[4] AS d3,
            [d0 - d1, d1 - d2, d2 - d3] AS gaps,
            coalesce(date_sub('day', last_at, next_at), 999)::INT AS next_purchase_day,
            coalesce(next_at < last_at + INTERVAL 192 HOUR, false)::INT AS gap_label,
            coalesce(next_at < cutoff + 7, false)::INT AS week_label
        FROM (
            SELECT cutoff, contact_key,
                list_reverse_sort(list(DISTINCT date_key::DATE) FILTER (date_key < cutoff)) AS days,
                max(date_key) FILTER (date_key < cutoff) AS last_at,
                min(date_key) FILTER (date_key >= cutoff) AS next_at
            FROM {calendar} JOIN {rows} ON {join_condition}
            GROUP BY cutoff, contact_key
            HAVING last_at IS NOT NULL
        )
    )"""


WHOLE_HISTORY = history_sql("DATE '9999-01-01'", ALL_VISITS)

DIFFERENCES = """
    coalesce(d0 - d1, 99)::INT AS day_difference,
    coalesce(d0 - d2, 99)::INT AS day_difference_2,
    coalesce(d0 - d2, 99)::INT AS day_difference_3
"""
CODED_FEATURES = f"""
    {DIFFERENCES},
    coalesce(d0 - d1, 99)::DOUBLE AS day_difference_mean, 99::DOUBLE AS day_difference_std
"""
CONSECUTIVE_GAPS = """
    coalesce(gaps[1], 99)::INT AS gap_1, coalesce(gaps[2], 99)::INT AS gap_2,
    coalesce(gaps[3], 99)::INT AS gap_3,
    coalesce(list_avg(gaps), 99) AS gap_mean, coalesce(list_stddev_samp(gaps), 99) AS gap_std
"""
