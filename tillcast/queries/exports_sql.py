"""DuckDB SQL equivalents of the queries in ``tillcast.queries.exports``."""

from tillcast.queries.common_sql import DOUBLE_AMOUNTS, DOUBLE_TOTALS, clean_key_sql
from tillcast.schema import AMOUNT_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^";]*)'


def _fields(line: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({line}, '{_FIELD_PATTERN}(;{_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all({line} || ';', '{_FIELD_PATTERN};', 1)
        ] END
    """


def _field_value_sql(name_expr: str) -> str:
    field = f"fields[list_position(names, {name_expr})]"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {field} END"


def _raw_field_sql(column_name: str) -> str:
    return _field_value_sql(f"'{column_name}'")


_FIRST_LINE = "nullif(max(line_text) FILTER (line_no = 1), '')"
_KNOWN_COLUMNS = str(
    ["contact_key", "transaction", "date_key", "is_online", *AMOUNT_COLUMNS]
)

_HEADERS = f"""(
    SELECT file_name, names, coalesce(array_to_string([
        name FOR name IN ['contact_key', 'core_quantity', 'core_revenue', 'date_key', 'is_online',
            'other_quantity', 'other_revenue']
        IF NOT list_contains(names, name)
    ], ','), '') AS missing_columns
    FROM (
        SELECT file_name, coalesce({_fields(_FIRST_LINE)}, []) AS names
        FROM export_lines GROUP BY file_name
    )
)"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_AMOUNT_PATTERN = r"-?\d{1,14}(\.\d{1,4})?"
_BAD_AMOUNT = " OR ".join(
    f"NOT regexp_full_match({_raw_field_sql(c)}, '{_AMOUNT_PATTERN}')"
    for c in AMOUNT_COLUMNS
)
_TYPED_AMOUNTS = ", ".join(
    f"TRY_CAST({_raw_field_sql(c)} AS DECIMAL(18, 4)) AS {c}" for c in AMOUNT_COLUMNS
)

RECORDS = f"""(
    SELECT file_name, line_text, {clean_key_sql(_raw_field_sql("contact_key"))} AS contact_key,
        {_raw_field_sql("transaction")} AS transaction_id,
        TRY_CAST({_raw_field_sql("date_key")} AS TIMESTAMP) AS date_key,
        coalesce({_raw_field_sql("is_online")} = 'Y', false) AS is_online, {_TYPED_AMOUNTS},
        names, fields,
        CASE
            WHEN missing_columns <> '' THEN 'missing_column'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
            WHEN contact_key IS NULL THEN 'bad_key'
            WHEN NOT regexp_full_match({_raw_field_sql("date_key")}, '{_TIMESTAMP_PATTERN}') OR year(date_key) < 1
                OR ({_raw_field_sql("date_key")} IS NOT NULL AND date_key IS NULL) THEN 'bad_date'
            WHEN {_BAD_AMOUNT} THEN 'bad_amount'
        END AS reason
    FROM (
        SELECT *, {_fields("line_text")} AS fields
        FROM export_lines WHERE line_no <> 1 AND line_text <> ''
    ) JOIN {_HEADERS} USING (file_name)
)"""

_EXTRA_NAMES = f"""list_filter(
    names,
    lambda name, i: list_position(names, name) = i AND NOT list_contains({_KNOWN_COLUMNS}, name)
)"""

GOOD_RECORDS = f"""
    SELECT file_name, contact_key, transaction_id, date_key, is_online, {DOUBLE_AMOUNTS},
        to_json(map({_EXTRA_NAMES}, [{_field_value_sql("name")} FOR name IN {_EXTRA_NAMES}]))::VARCHAR
            AS extra_fields
    FROM {RECORDS} WHERE reason IS NULL
"""

PURCHASE_TIMES = (
    f"SELECT file_name, contact_key, date_key FROM {RECORDS} WHERE reason IS NULL"
)

LOADED_PURCHASES = f"""
    SELECT file_name, contact_key, transaction_id, date_key, is_online,
        {DOUBLE_AMOUNTS}, {DOUBLE_TOTALS}
    FROM {RECORDS} WHERE reason IS NULL
"""

FILE_VERDICTS = f"""
    SELECT file_name, missing_columns, count(line_text) AS records, count(reason) AS bad_records,
        missing_columns = '' AND bad_records = 0 AS loadable
    FROM {_HEADERS} LEFT JOIN {RECORDS} USING (file_name)
    GROUP BY file_name, missing_columns
"""

BAD_RECORDS = (
    f"SELECT file_name, line_text, reason FROM {RECORDS} WHERE reason IS NOT NULL"
)

COLUMN_CATALOG = rf"""
    SELECT file_name, column_name, position,
        NOT list_contains({_KNOWN_COLUMNS}, column_name) AS is_extra,
        count(fields) AS records, count(value) AS filled, count(DISTINCT value) AS distinct_values,
        max(length(value))::INT AS max_length,
        CASE WHEN filled = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
    FROM (
        SELECT *, list_position(names, column_name) AS position, {_field_value_sql("column_name")} AS value
        FROM (SELECT file_name, names, unnest(list_distinct(names)) AS column_name FROM {_HEADERS})
        LEFT JOIN (SELECT file_name, fields FROM {RECORDS} WHERE len(fields) = len(names))
            USING (file_name)
    )
    GROUP BY file_name, column_name, position
"""
