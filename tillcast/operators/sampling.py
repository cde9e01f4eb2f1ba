"""Deterministic pseudorandom customer splits.

Customers are ordered by a seeded hash of their key. The result is independent of row order and
partitioning, and retried tasks produce the same rows.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillcast.functions.expressions import typed_literal
from tillcast.operators.numbering import POSITION, number_rows
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import materialize
from tillcast.settings import CODED_SETTINGS, Settings

FOLD = "fold"
TRAIN, VALIDATION = "train", "validation"

_PREFIX_BITS = 14


def _seeded_key_hash(seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), CUSTOMER_KEY_COL)


def holdout_size(num_customers: int, ratio: float) -> int:
    """Return ``ceil(ratio * num_customers)`` exactly. With floats, 0.07 * 100 would round up to 8."""
    return math.ceil(Fraction(str(ratio)) * num_customers)


def _fold_ends(num_customers: int, settings: Settings) -> list[int]:
    """Return the 1-based end position of each fold. Remainder rows go to the first folds."""
    num_train = num_customers - holdout_size(num_customers, settings.holdout_ratio)
    fold_size, remainder = divmod(num_train, settings.folds)
    return [i * fold_size + min(i, remainder) for i in range(1, settings.folds + 1)]


def assign_folds(
    customers: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Split a table with one row per customer into an exact-size holdout and training folds.

    Adds ``train_customers`` and ``fold``, which is null for holdout customers. Folds are
    contiguous ranges in hash order. To avoid a global sort, row counts per hash prefix identify
    the prefixes containing fold boundaries, and only rows in those prefixes are ranked.
    """
    materialized = materialize(customers)
    key_hash = _seeded_key_hash(settings.seed)
    prefix = shiftright(key_hash, 64 - _PREFIX_BITS)
    prefix_counts = dict(sorted(materialized.groupBy(prefix).count().collect()))
    prefixes = list(prefix_counts)
    offsets = list(accumulate(prefix_counts.values(), initial=0))
    fold_ends = _fold_ends(offsets[-1], settings)
    prefix_indexes = {end: bisect_left(offsets, end) - 1 for end in fold_ends if end}

    sort_key = struct(key_hash.alias("draw"), CUSTOMER_KEY_COL)
    offset_by_prefix = typed_literal(
        {prefixes[i]: offsets[i] for i in prefix_indexes.values()}, "map<string,bigint>"
    )
    offset = try_element_at(offset_by_prefix, prefix.cast("string")).alias("start")
    boundary_rows = materialized.select(sort_key.alias("place"), offset).filter(
        isnotnull("start")
    )
    position = col("start") + row_number().over(
        Window.partitionBy("start").orderBy("place")
    )
    ranked = boundary_rows.select(position.alias(POSITION), "place")
    upper_bounds = dict(ranked.filter(col(POSITION).isin(fold_ends)).collect())

    fold_cases = [
        when(
            sort_key
            <= struct(lit(bound.draw).cast("bigint"), lit(bound[CUSTOMER_KEY_COL])),
            fold_id,
        )
        for fold_id, end in enumerate(fold_ends)
        if (bound := upper_bounds.get(end))
    ]
    fold = coalesce(*fold_cases, lit(None).cast("int"))
    return materialized.withColumns(
        {"train_customers": lit(fold_ends[-1]).cast("bigint"), FOLD: fold}
    )


def assign_folds_with_position(
    customers: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Assign folds like ``assign_folds``, adding each training customer's hash-order ``position``."""
    ranked, num_customers = number_rows(
        customers, [_seeded_key_hash(settings.seed), CUSTOMER_KEY_COL]
    )
    fold_ends = _fold_ends(num_customers, settings)
    position = col(POSITION)
    fold = coalesce(
        *(when(position <= end, fold_id) for fold_id, end in enumerate(fold_ends))
    )
    return ranked.select(
        *customers.columns,
        lit(fold_ends[-1]).cast("bigint").alias("train_customers"),
        when(position <= fold_ends[-1], position).alias(POSITION),
        fold.alias(FOLD),
    )


def split_column() -> Column:
    """Return the train/validation ``split`` column for the output of ``assign_folds``."""
    return when(isnull(FOLD), VALIDATION).otherwise(TRAIN).alias("split")


def is_in_stable_holdout(settings: Settings = CODED_SETTINGS) -> Column:
    """Return a predicate that is true for approximately ``holdout_ratio`` of all keys.

    Unlike an exact split, it depends only on the key, so assignments stay stable as customers are
    added. This prevents holdout leakage in models that reuse weights from week to week.
    """
    return _seeded_key_hash(settings.seed) < int(
        (2 * Fraction(settings.holdout_ratio) - 1) * 2**63
    )
