"""Hot key detection and salted joins for skewed data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillcast.functions.expressions import typed_literal

# Merge sketches in two stages so that no task merges a sketch from every input partition.
_MERGE_GROUPS = 256
# The sketch overcounts by at most 3.5 / counters of all rows: about a third of the share threshold.
_COUNTERS_PER_SHARE = 10
_SMALLEST_HOT_SHARE = 1e-4


def find_heavy_hitters(df: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Find keys with at least ``min_share`` of the rows, in one pass and without shuffling by key.

    Returns the key, ``estimate`` and the exact ``total_rows``. Estimates never undercount, and
    overcount by at most ``0.35 * min_share * total_rows``, so the result has fewer than
    ``2 / min_share`` rows.
    """
    num_counters = lit(math.ceil(_COUNTERS_PER_SHARE / min_share))
    max_keys = lit(math.ceil(2 / min_share))
    bucketed_keys = df.select(
        key_col, (spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    partial_sketches = bucketed_keys.groupBy("group").agg(
        call_function("approx_top_k_accumulate", col(key_col), num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_keys)
    return merged_sketch.select(
        inline(top_k).alias(key_col, "estimate"), "total_rows"
    ).filter(col("estimate") / col("total_rows") >= min_share)


def hot_keys(df: DataFrame, key_col: str) -> dict[str | int, int]:
    """Map each hot string or integer key to the number of shards it needs.

    A key is hot if it fills at least a quarter of an average shuffle partition. The key and shard
    counts are therefore bounded by a small multiple of the partition count, regardless of table size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(0.25 / num_partitions, _SMALLEST_HOT_SHARE)
    heavy_hitters = (
        find_heavy_hitters(df, key_col, min_share).filter(isnotnull(key_col)).collect()
    )
    return {
        row[key_col]: math.ceil(row.estimate / row.total_rows / min_share)
        for row in heavy_hitters
    }


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: Column
) -> DataFrame:
    """Left-join ``df``, whose keys may be hot or null, to a lookup table with one row per key.

    Hot keys are salted across shards by the hash of ``spread_by``, and only their lookup rows are
    replicated to each shard. Null keys never match, so they are salted over the full hash range.
    """
    shards_by_key = hot_keys(df, join_key)
    hot_shard_count = element_at(
        typed_literal(shards_by_key, "map<string,int>"), col(join_key).cast("string")
    )
    num_shards = when(
        col(join_key).isin(list(shards_by_key)), hot_shard_count
    ).otherwise(1)
    row_hash = F.hash(spread_by)
    salt = when(isnull(join_key), row_hash).otherwise(pmod(row_hash, num_shards))
    salted_df = df.withColumn("shard", salt)
    replicated_lookup_df = lookup_df.withColumn(
        "shard", explode(sequence(lit(0), num_shards - 1))
    )
    return salted_df.join(replicated_lookup_df, [join_key, "shard"], "left").drop(
        "shard"
    )
