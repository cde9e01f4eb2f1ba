"""Upsert deliveries into the purchase log.

The latest delivery of a receipt replaces every other row with that ``transaction_id``. A delivery
without one is keyed by its ``delivery_id``. *Booked* rows are log rows that did not come from the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    stack,
    struct,
    when,
)

from tillcast.operators.skew import salted_lookup_join
from tillcast.schema import RECEIVED_AT_COL, TRANSACTION_ID_COL

DELIVERY = "delivery_id"
CONFLICT_KEYS_SCHEMA = "receipt_key string"

MAX_BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_KEY = 48


def _receipt_key_columns() -> list[Column]:
    return [
        col(TRANSACTION_ID_COL),
        when(isnull(TRANSACTION_ID_COL), col(DELIVERY)).alias("lone_delivery"),
    ]


def _receipt_key() -> Column:
    """Return the merge key as a string. Booked rows without an ID get null and are never replaced."""
    transaction_id, delivery_id = (
        col(name).cast("string") for name in (TRANSACTION_ID_COL, DELIVERY)
    )
    key = coalesce(concat(lit("r"), transaction_id), concat(lit("d"), delivery_id))
    return key.alias("receipt_key")


def _precedence_struct(deliveries: DataFrame) -> Column:
    """Pack a delivery into a struct ordered so that ``max`` selects the latest one."""
    value_cols = (
        name
        for name in deliveries.columns
        if name not in (RECEIVED_AT_COL, DELIVERY, TRANSACTION_ID_COL)
    )
    return struct(RECEIVED_AT_COL, DELIVERY, *value_cols)


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries, keeping the latest one for each receipt."""
    latest = deliveries.groupBy(*_receipt_key_columns()).agg(
        F.max(_precedence_struct(deliveries)).alias("row")
    )
    return latest.select(TRANSACTION_ID_COL, "row.*").select(*deliveries.columns)


def find_conflicting_receipts(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the receipt keys present in both inputs, reading only IDs. Most deliveries are inserts."""
    existing_keys, incoming_keys = (
        df.select(_receipt_key()).distinct() for df in (existing, deliveries)
    )
    return existing_keys.join(incoming_keys, "receipt_key", "left_semi")


def can_broadcast(conflict_keys: DataFrame) -> bool:
    """Return whether a materialized ``find_conflicting_receipts`` result fits the broadcast limit."""
    (estimated_bytes,) = conflict_keys.agg(
        F.sum(octet_length("receipt_key") + _BYTES_PER_KEY)
    ).first()
    return (estimated_bytes or 0) <= MAX_BROADCAST_BYTES


def with_conflict_flag(existing: DataFrame, conflict_keys: DataFrame) -> DataFrame:
    """Add ``is_contested``, avoiding a shuffle if the conflicting keys can be broadcast."""
    keyed = existing.select("*", _receipt_key())
    flags = conflict_keys.withColumn("flag", lit(True))
    if can_broadcast(conflict_keys):
        flagged = keyed.join(broadcast(flags), "receipt_key", "left")
    else:
        # Existing rows are read in a fixed order, so row IDs give duplicates a deterministic salt.
        flagged = salted_lookup_join(
            keyed, flags, "receipt_key", monotonically_increasing_id()
        )
    return flagged.select(*existing.columns, isnotnull("flag").alias("is_contested"))


def upsert_deliveries(
    existing: DataFrame, deliveries: DataFrame, conflict_keys: DataFrame
) -> DataFrame:
    """Upsert deliveries into the existing rows, deduplicating against conflicting rows only."""
    flagged = with_conflict_flag(existing, conflict_keys)
    conflicting = flagged.filter(col("is_contested") & isnotnull(DELIVERY)).drop(
        "is_contested"
    )
    unchanged = flagged.filter(~col("is_contested")).drop("is_contested")
    return unchanged.unionByName(latest_deliveries(conflicting.unionByName(deliveries)))


def build_changelog(booked: DataFrame, deliveries: DataFrame, after: int) -> DataFrame:
    """Return the log rows inserted and deleted by each batch later than version ``after``.

    ``deliveries`` holds the ``latest_deliveries`` of every batch, earlier ones included, with the
    batch's ``version``. The result has the log's columns, ``version``, and a ``sign`` of 1 or -1.
    """
    unversioned = deliveries.drop("version")
    # A receipt has at most one row per batch here.
    receipt_window = Window.partitionBy(*_receipt_key_columns()).orderBy("version")
    preceding_window = receipt_window.rowsBetween(Window.unboundedPreceding, -1)
    current, previous = col("row"), col("rival")
    signed_changes = stack(lit(2), lit(1), current, lit(-1), previous)
    delivery_changes = (
        deliveries.withColumn("row", _precedence_struct(unversioned))
        .withColumn("rival", F.max(current).over(preceding_window))
        .filter((col("version") > after) & (previous.isNull() | (current > previous)))
        .select(TRANSACTION_ID_COL, "version", signed_changes.alias("sign", "change"))
        .filter(isnotnull("change"))
        .select(TRANSACTION_ID_COL, "version", "sign", "change.*")
    )
    first_deliveries = deliveries.groupBy(TRANSACTION_ID_COL).agg(
        F.min("version").alias("version")
    )
    # Salt by partition ID, since nothing else distinguishes duplicate rows.
    joined = salted_lookup_join(
        booked, first_deliveries, TRANSACTION_ID_COL, spread_by=spark_partition_id()
    )
    replaced = joined.filter(col("version") > after)
    return replaced.withColumn("sign", lit(-1)).unionByName(delivery_changes)
