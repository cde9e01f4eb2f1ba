"""DuckDB SQL equivalents of the queries in ``tillcast.queries.diagnostics``."""

from tillcast.queries.common_sql import (
    ALL_VISITS,
    CUTOFF,
    DIFFERENCES,
    EVERY_MONDAY,
    history_sql,
)

LABEL_COMPARISON = f"""
    SELECT cutoff, count(*) AS customers,
        count(*) FILTER (gap_label + week_label = 2) AS both_labels,
        count(*) FILTER (gap_label > week_label) AS gap_only,
        count(*) FILTER (gap_label < week_label) AS week_only,
        count(*) FILTER (gap_label + week_label = 0) AS neither_label,
        avg((gap_label = week_label)::INT) AS agreement
    FROM {history_sql(EVERY_MONDAY)} GROUP BY cutoff
"""

BASELINE_RULE_SCORES = f"""
    SELECT cutoff, rule_name,
        count(*) FILTER (answer AND gap_label = 1) AS true_positives,
        count(*) FILTER (answer AND gap_label = 0) AS false_positives,
        count(*) FILTER (NOT answer AND gap_label = 0) AS true_negatives,
        count(*) FILTER (NOT answer AND gap_label = 1) AS false_negatives,
        avg((answer::INT = gap_label)::INT) AS accuracy
    FROM (
        SELECT cutoff, gap_label, unnest(['nobody', 'bought_last_week', 'short_gap']) AS rule_name,
            unnest([false, last_at >= cutoff - 7, coalesce(d0 - d1 <= 7, false)]) AS answer
        FROM {history_sql(EVERY_MONDAY)}
    )
    GROUP BY ALL
"""

FEATURE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) - count(value) AS missing,
        count(*) FILTER (abs(value - 99) <= 1e-9) AS real_99,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
        nullif(corr(coalesce(value, 99), week_label), 'NaN'::DOUBLE) AS label_correlation
    FROM (SELECT ({expr})::DOUBLE AS value, week_label FROM {history_sql()})
    """
    for name, expr in (
        ("recency_days", "cutoff - d0"),
        ("gap_1", "d0 - d1"),
        ("gap_2", "d1 - d2"),
        ("gap_3", "d2 - d3"),
        ("gap_mean", "list_avg(gaps)"),
        ("gap_std", "list_stddev_samp(gaps)"),
    )
)


def _histogram_sql(cutoffs: str) -> str:
    return f"""(
        SELECT cutoff, feature, value, count(*) AS n
        FROM (
            SELECT cutoff,
                unnest(['recency_days', 'day_difference', 'day_difference_2']) AS feature,
                unnest([cutoff - d0, coalesce(d0 - d1, 99), coalesce(d0 - d2, 99)]) AS value
            FROM {history_sql(cutoffs, ALL_VISITS)}
        )
        GROUP BY ALL
    )"""


FEATURE_DRIFT = f"""
    WITH weekly AS {_histogram_sql("weekly_runs")}, baseline AS {_histogram_sql(CUTOFF)},
    points AS (SELECT feature, value AS x FROM weekly UNION SELECT feature, value FROM baseline),
    weekly_shares AS (
        SELECT cutoff, feature, x, sum(n)::BIGINT AS customers,
            sum(n * value) / sum(n) AS mean_value, sum(n * (value <= x)::INT) / sum(n) AS share
        FROM weekly JOIN points USING (feature) GROUP BY ALL
    ), baseline_shares AS (
        SELECT feature, x, sum(n * (value <= x)::INT) / sum(n) AS baseline_share
        FROM baseline JOIN points USING (feature) GROUP BY ALL
    )
    SELECT cutoff, feature, customers, mean_value, max(abs(share - baseline_share)) AS distance
    FROM weekly_shares LEFT JOIN baseline_shares USING (feature, x) GROUP BY ALL
"""

_KNOWN_TO_RUN = "received_at IS NULL OR received_at < started_at"
KNOWN_HISTORY = history_sql("weekly_runs", ALL_VISITS, _KNOWN_TO_RUN)

LATE_ROW_RESTATEMENT = f"""
    WITH known AS (SELECT cutoff, contact_key, gap_label, {DIFFERENCES} FROM {KNOWN_HISTORY}),
    hindsight AS (
        SELECT cutoff, contact_key, gap_label, {DIFFERENCES}
        FROM {history_sql("weekly_runs", ALL_VISITS)}
    )
    SELECT cutoff, count(known.gap_label) AS known_customers,
        count(hindsight.gap_label) - known_customers AS missed_customers,
        count(*) FILTER (
            known.day_difference <> hindsight.day_difference
            OR known.day_difference_2 <> hindsight.day_difference_2
        ) AS changed_features,
        count(*) FILTER (known.gap_label <> hindsight.gap_label) AS changed_labels
    FROM weekly_runs LEFT JOIN hindsight USING (cutoff) LEFT JOIN known USING (cutoff, contact_key)
    GROUP BY cutoff
"""
