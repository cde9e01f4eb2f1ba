"""DuckDB SQL equivalents of the ``tillcast.queries.models`` queries with closed-form results."""

from tillcast.queries.features_sql import MODEL_EXAMPLES

GAUSSIAN_PARAMETERS = f"""
    WITH inputs AS (
        UNPIVOT ({MODEL_EXAMPLES}) ON COLUMNS('day_difference.*') INTO NAME feature VALUE value
    )
    SELECT label, feature, count(*) AS customers,
        count(*) / (SELECT count(DISTINCT contact_key) FROM inputs) AS prior, avg(value) AS mean,
        var_pop(value) + 1e-9 * (
            SELECT max(spread) FROM (SELECT var_pop(value) AS spread FROM inputs GROUP BY feature)
        ) AS variance
    FROM inputs GROUP BY label, feature
"""
