"""Assign row numbers without shuffling an entire table or hot key into a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tillcast.functions.expressions import typed_literal
from tillcast.operators.skew import hot_keys
from tillcast.session import materialize

POSITION = "position"

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    total: int


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> NumberedRows:
    """Add a consecutive, 1-based ``position`` in the given sort order.

    Rows are range-partitioned and indexed within each partition, then offset by the sizes of the
    preceding partitions. Spark samples range boundaries randomly, so the sorted rows are
    materialized before they are counted. Only one count per partition is collected.
    """
    # Break ties by input partition so that many equal rows can span multiple range partitions.
    ordered = df.withColumn("origin", spark_partition_id()).orderBy(*order_by, "origin")
    indexed = ordered.drop("origin").withColumn(POSITION, monotonically_increasing_id())
    materialized = materialize(indexed)
    partition_id = shiftright(POSITION, _INDEX_BITS).cast("int")
    row_index = col(POSITION).bitwiseAND((1 << _INDEX_BITS) - 1)

    partition_sizes = dict(materialized.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    partition_offsets = typed_literal(
        list(accumulate(ordered_sizes, initial=1)), "array<bigint>"
    )
    numbered = materialized.withColumn(
        POSITION, get(partition_offsets, partition_id) + row_index
    )
    return NumberedRows(numbered, sum(partition_sizes.values()))


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` within each value of the non-null string column ``key``.

    Non-skewed keys use a window function. Rows with hot keys are numbered together across
    many tasks, then offset so that each key starts at 1.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    hot_key_values = list(hot_keys(df, key))
    if not hot_key_values:
        return df.withColumn(POSITION, row_number)

    is_hot = col(key).isin(hot_key_values)
    hot_rows = number_rows(df.filter(is_hot), [key, *order_by]).rows
    # Safe to broadcast: one row per hot key.
    key_offsets = broadcast(hot_rows.groupBy(key).agg(F.min(POSITION).alias("start")))
    hot_rows = hot_rows.join(key_offsets, key).withColumn(
        POSITION, col(POSITION) - col("start") + 1
    )
    return (
        df.filter(~is_hot)
        .withColumn(POSITION, row_number)
        .unionByName(hot_rows.drop("start"))
    )
