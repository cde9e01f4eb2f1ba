"""Column names and table schemas shared across jobs."""

from pyspark.sql import DataFrame

CUSTOMER_KEY_COL = "contact_key"
PURCHASE_TIME_COL = "date_key"
TRANSACTION_ID_COL = "transaction_id"
RECEIVED_AT_COL = "received_at"

AMOUNT_TYPE = "decimal(18,4)"
AMOUNT_COLUMNS = ("core_quantity", "other_quantity", "core_revenue", "other_revenue")
PURCHASE_COLUMNS = (
    CUSTOMER_KEY_COL,
    TRANSACTION_ID_COL,
    PURCHASE_TIME_COL,
    "is_online",
    *AMOUNT_COLUMNS,
)

AMOUNTS_SCHEMA = ", ".join(f"{name} {AMOUNT_TYPE}" for name in AMOUNT_COLUMNS)
PURCHASES_SCHEMA = (
    "contact_key string, transaction_id string, date_key timestamp_ntz, is_online string, "
    + AMOUNTS_SCHEMA
)
TYPED_PURCHASES_SCHEMA = (
    "contact_key string, transaction_id string, date_key timestamp_ntz, is_online boolean, "
    + AMOUNTS_SCHEMA
)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {PURCHASES_SCHEMA}"
CORRECTIONS_SCHEMA = (
    "correction_id bigint, received_at timestamp_ntz, transaction_id string, "
    "contact_key string, date_key timestamp_ntz"
)
REQUESTS_SCHEMA = (
    "request_id bigint, contact_key string, requested_at timestamp_ntz, "
    "purchase_times array<timestamp_ntz>"
)


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing any missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the column(s) {', '.join(missing)}")
    return df
