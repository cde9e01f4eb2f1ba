"""Shared DataFrame helpers for the corpus operators."""

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tillcast.functions.expressions import typed_literal
from tillcast.operators.skew import salted_lookup_join
from tillcast.session import defaults, new_scratch_path

# Broadcast threshold. With a few fixed-width columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 500_000

_PASSTHROUGH_PREFIX = "carried:"
_BUCKETS_PER_PARTITION = 8
_STORE_SETTINGS = {
    # Upstream shuffle files are not read again once a table is written, so free their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default Arrow batch of 10,000 documents would need large off-heap buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in ``folder`` or the shared scratch directory and read it back."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "table")
    )
    with defaults(spark, _STORE_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is at most ``BROADCAST_ROWS``."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_narrow(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left-join a narrow lookup table, broadcasting it if small and salting hot keys otherwise."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, "left")
    return salted_lookup_join(rows, lookup, key, spread_by)


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def carried(name: str) -> Column:
    """Reference a passthrough column from ``prefix_columns`` by its original name."""
    return _quoted_col(_PASSTHROUGH_PREFIX + name)


def prefix_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, prefixing the original columns to avoid name collisions."""
    passthrough_cols = (
        _quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in rows.columns
    )
    return rows.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in working_cols.items()),
    )


def restore_columns(prefixed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the original columns and append ``result_cols``, replacing any of the same name."""
    names = (
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in prefixed.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    )
    passthrough_cols = (
        carried(name).alias(name) for name in names if name.lower() not in result_cols
    )
    return prefixed.select(*passthrough_cols, *result_cols)


def rank_within_group(
    rows: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    draw: Column,
    tiebreakers: Sequence[Column],
) -> DataFrame:
    """Add a consecutive zero-based ``rank`` per group, ordered by ``draw`` and then ``tiebreakers``.

    Group ids are small non-negative integers, with row counts given by ``group_sizes``. Each group
    is split by the uniform ``draw`` into range buckets that are a fraction of a partition in size.
    Buckets are ranked independently and then offset. The offsets are broadcast: there is at most
    one per group plus eight per partition. ``rows`` is scanned twice.
    """
    total_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket_size = max(1, sum(group_sizes.values()) / total_buckets)
    group_ids = range(max(group_sizes, default=0) + 1)
    num_buckets = typed_literal(
        [math.ceil(group_sizes.get(key, 0) / bucket_size) for key in group_ids],
        "array<int>",
    )
    bucketed = rows.withColumn("lane", floor(draw * get(num_buckets, col(group_col))))

    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("lane"))
    offsets = bucketed.groupBy(group_col, "lane").count()
    offsets = offsets.select(
        group_col, "lane", (running_count - col("count")).alias("shift")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(group_col, "lane").orderBy(draw, *tiebreakers)
    )
    ranked = bucketed.withColumn("rank", rank_in_bucket).join(
        broadcast(offsets), [group_col, "lane"]
    )
    return ranked.withColumn("rank", col("shift") + col("rank") - 1).drop(
        "lane", "shift"
    )


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` to the rows retained by deduplication, preserving all columns.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for every row. Among rows with the same
    id and text, one is retained if any is marked ``kept``. Only dropped or duplicated keys are
    joined to the documents.
    """
    join_keys = ["has_id", "doc_id", "text_hash"]

    def with_null_safe_id(rows: DataFrame) -> DataFrame:
        return rows.withColumn("has_id", isnotnull("doc_id")).fillna({"doc_id": 0})

    key_stats = with_null_safe_id(decisions).groupBy(*join_keys)
    key_stats = key_stats.agg(count("*").alias("rows"), bool_or("kept").alias("kept"))
    affected_keys = store(key_stats.filter("rows > 1 OR NOT kept"))
    text_hash = xxhash64(sanitize_text(text_col))
    rows = with_null_safe_id(
        prefix_columns(docs, doc_id=col(id_col).cast("bigint"), text_hash=text_hash)
    )
    deduped = rows.join(broadcast_if_small(affected_keys), join_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(duplicate_keys, join_keys, "left_semi").dropDuplicates(join_keys)
        )
    return restore_columns(deduped)
