"""Tests that data splits are exactly sized, randomly assigned and reproducible."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_rows_equal, connect_duckdb, customer, create_df
from tillcast.operators.sampling import (
    assign_folds,
    holdout_size,
    is_in_stable_holdout,
    assign_folds_with_position,
)
from tillcast.queries import features, features_sql
from tillcast.settings import Settings


def customers(count):
    return create_df([(customer(i),) for i in range(count)], "contact_key string")


def is_near_twenty_percent(flags):
    return abs(sum(flags) / len(flags) - 0.2) < 4 * math.sqrt(0.2 * 0.8 / len(flags))


@pytest.mark.parametrize(
    ("count", "settings", "held_out", "fold_sizes"),
    [
        (40_001, Settings(), 8001, [10_667, 10_667, 10_666]),
        (103, Settings(), 21, [28, 27, 27]),
        (100, Settings(holdout_ratio=0.07, folds=5), 7, [19, 19, 19, 18, 18]),
        (3, Settings(), 1, [1, 1]),
        (1, Settings(), 1, []),
        (0, Settings(), 0, []),
    ],
)
def test_splits_and_folds_have_exact_sizes(count, settings, held_out, fold_sizes):
    numbered_df = assign_folds_with_position(customers(count), settings)
    assert_rows_equal(
        assign_folds(customers(count), settings), numbered_df.drop("position")
    )
    rows = numbered_df.collect()
    train_assignments = sorted(
        (row.position, row.fold) for row in rows if row.fold is not None
    )
    expected_folds = [fold for fold, size in enumerate(fold_sizes) for _ in range(size)]
    assert train_assignments == list(enumerate(expected_folds, start=1))
    assert sum(row.position is None for row in rows) == held_out
    assert {row.contact_key for row in rows} == set(map(customer, range(count)))
    assert all(row.train_customers == count - held_out for row in rows)


def test_holdout_size_rounds_up_without_float_error():
    assert [holdout_size(count, 0.2) for count in (5, 6, 15, 5 * 10**17)] == [
        1,
        2,
        3,
        10**17,
    ]


def test_split_depends_on_seed_not_row_order_or_partitioning():
    customers_df = customers(300)
    split_rows = assign_folds(customers_df).collect()
    assert_rows_equal(
        assign_folds(customers_df.orderBy(desc("contact_key")).repartition(5)),
        split_rows,
    )
    assert set(assign_folds(customers_df, Settings(seed=7)).collect()) != set(
        split_rows
    )


def test_stored_split_randomly_divides_training_table(spark, sample_dir):
    rows = sorted(features.train_validation_split(spark, sample_dir).collect())
    expected_sql = (
        f"SELECT * EXCLUDE next_purchase_day FROM ({features_sql.TRAINING_TABLE})"
    )
    assert_rows_equal(
        [row[:-1] for row in rows],
        connect_duckdb(sample_dir).execute(expected_sql).fetchall(),
    )
    assert Counter(row.split for row in rows)["validation"] == math.ceil(len(rows) / 5)

    midpoint = len(rows) // 2
    rows_by_label = [
        [row for row in rows if row.purchase_next_week == label] for label in (0, 1)
    ]
    for group in (rows[:midpoint], rows[midpoint:], *rows_by_label):
        assert is_near_twenty_percent([row.split == "validation" for row in group])

    fold_rows = features.kfold_assignment(spark, sample_dir).collect()
    holdout_keys = {row.contact_key for row in rows if row.split == "validation"}
    assert {row.contact_key for row in fold_rows if row.fold is None} == holdout_keys


def test_stable_holdout_approximates_target_ratio():
    flags = [row[0] for row in customers(5000).select(is_in_stable_holdout()).collect()]
    assert is_near_twenty_percent(flags)
