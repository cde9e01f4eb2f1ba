"""Test atomic batch writes and partition overwrites for stored tables."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.support import (
    assert_rows_equal,
    customer,
    create_df,
    make_purchase,
    write_rows,
)
from tillcast.plans import datasets
from tillcast.plans.reports import REPORTS, write_report
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources import batch_table, files
from tillcast.sources.batch_table import BatchTable, UpsertTable
from tillcast.sources.predictions import write_predictions
from tillcast.sources.purchase_log import PurchaseLog
from tillcast.sources.tables import divided

SCHEMA = "name string, week int, value int"


def rows(*values):
    return create_df(values, SCHEMA)


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "a folder"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for name, value in (("first", 1), ("first", 2), (None, 3), (None, 3)):
        table.append(rows(("a", 1, value)), name)
    assert_rows_equal(table.read(), [("a", 1, 1), ("a", 1, 3), ("a", 1, 3)])


@pytest.mark.parametrize("name", ["snapshot", "../elsewhere", ""])
def test_invalid_batch_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError):
        BatchTable(spark, str(tmp_path), SCHEMA).append(rows(), name)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(rows(("a", 1, 1)), "first")
    with pytest.raises(PySparkException):
        failing_df = (
            rows(("b", 1, 2)).repartition(1).withColumn("value", raise_error("lost"))
        )
        table.append(failing_df, "second")
    write_rows(
        tmp_path / "version=2/batch=second/part-0.parquet", [("b", 1, 2)], SCHEMA
    )
    assert_rows_equal(table.read(), [("a", 1, 1)])

    table.append(rows(("b", 1, 2), ("c", 1, 3)), "second")
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 1, 2), ("c", 1, 3)])
    assert table.obsolete_folders() == [f"{tmp_path}/version=2"]


def test_upserts_overwrite_with_nulls_and_respect_precedence(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, key=["name"], precedence=["week"])
    table.upsert(rows(("a", 2, 1), ("b", 2, 1), ("c", 2, 1)))
    before_df = table.read()
    table.upsert(rows(("a", 2, None), ("b", 1, 5), ("d", 1, 5)))

    assert_rows_equal(
        table.read(), [("a", 2, None), ("b", 2, 1), ("c", 2, 1), ("d", 1, 5)]
    )
    assert_rows_equal(table.read("value"), [(None,), (1,), (1,), (5,)])
    assert_rows_equal(before_df, [("a", 2, 1), ("b", 2, 1), ("c", 2, 1)])


def test_live_batch_limit_triggers_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MAX_LIVE_BATCHES", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, key=["name"])
    for batch_id in (1, 2, 3, 4, 1):
        table.upsert(
            rows(("a", batch_id, 0), (f"only {batch_id}", batch_id, 0)),
            f"batch-{batch_id}",
        )
    assert [batch.name for batch in table.live()] == ["snapshot", "batch-4"]
    assert len(table.obsolete_folders()) == 3
    inserted = [(f"only {batch_id}", batch_id, 0) for batch_id in (1, 2, 3, 4)]
    assert_rows_equal(table.read(), [("a", 4, 0), *inserted])


PURCHASE_LOG = [
    make_purchase(1, "2021-12-01"),
    make_purchase(1, "2021-12-15"),
    make_purchase(2, "2021-12-22"),
]


def customers_by_partition(spark, path, partition_col):
    counts_df = (
        spark.read.parquet(str(path)).groupBy(col(partition_col).cast("string")).count()
    )
    return dict(counts_df.collect())


@pytest.mark.parametrize(
    ("write", "column", "expected"),
    [
        (datasets.write_training_table, "cutoff", {"2021-12-06": 1, "2021-12-27": 1}),
        (
            datasets.write_scoring_table,
            "scoring_date",
            {"2021-12-13": 1, "2022-01-03": 1},
        ),
    ],
)
def test_write_overwrites_only_its_date_partition(
    spark, tmp_path, write, column, expected
):
    write(create_df(PURCHASE_LOG), str(tmp_path), Settings(date(2021, 12, 6)))
    write(create_df(PURCHASE_LOG), str(tmp_path))
    write(create_df(PURCHASE_LOG[2:]), str(tmp_path))
    assert customers_by_partition(spark, tmp_path, column) == expected


def test_backfill_overwrites_cutoff_partitions_even_with_empty_results(spark, tmp_path):
    datasets.backfill_training_tables(
        create_df(PURCHASE_LOG), str(tmp_path), date(2021, 12, 13)
    )
    rerun_df = datasets.backfill_training_tables(
        create_df(PURCHASE_LOG[2:]), str(tmp_path), date(2021, 12, 20)
    )
    assert_rows_equal(
        rerun_df.select("cutoff", "contact_key"), [(CODED_SETTINGS.cutoff, customer(2))]
    )
    assert customers_by_partition(spark, tmp_path, "cutoff") == {
        "2021-12-13": 1,
        "2021-12-27": 1,
    }


def test_each_slice_is_readable_independently_with_all_columns(spark, tmp_path):
    log = [*PURCHASE_LOG, make_purchase(3, None)]
    with_guest_df = create_df([*log, make_purchase("guest", "2021-12-01")])
    datasets.write_slices(
        with_guest_df, str(tmp_path), date(2021, 12, 15), date(2021, 12, 22)
    )
    slices = {
        "past": log[:1],
        "future": log[1:3],
        "scoring": log[:2],
        "undated": log[3:],
    }
    for name, expected in slices.items():
        assert_rows_equal(datasets.read_slice(spark, str(tmp_path), name), expected)


def test_read_split_requires_written_split(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="split the training table first"):
        datasets.read_split(spark, str(tmp_path), "train")
    schema = "contact_key string, next_purchase_day int"
    df = create_df([(customer(customer_id), 5) for customer_id in range(10)], schema)
    datasets.write_split(df, str(tmp_path), Settings(holdout_ratio=0.25))
    train_df = datasets.read_split(spark, str(tmp_path), "train")
    validation_df = datasets.read_split(spark, str(tmp_path), "validation")
    assert (train_df.count(), validation_df.count(), train_df.columns) == (
        7,
        3,
        ["contact_key"],
    )


def test_write_report_overwrites_previous_report(spark, tmp_path):
    write_report("purchases_per_customer", create_df(PURCHASE_LOG), str(tmp_path))
    write_report("purchases_per_customer", create_df(PURCHASE_LOG[2:]), str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(customer(2), 1, 1)])
    with pytest.raises(ValueError, match=next(iter(REPORTS))):
        write_report("unheard_of", create_df(PURCHASE_LOG), str(tmp_path))


def test_write_report_does_not_overwrite_unrelated_paths(tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not a report")
    for output_path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_report("weekly_sales", create_df(PURCHASE_LOG), str(output_path))
    assert unrelated_file.exists()


def test_write_report_does_not_overwrite_log_or_predictions(spark, tmp_path):
    log = PurchaseLog(spark, str(tmp_path / "log"))
    log.start(create_df(PURCHASE_LOG))
    predictions = create_df([(customer(1), 1)], "contact_key string, prediction int")
    stored_df = write_predictions(predictions, str(tmp_path / "predictions"))
    for dir_name in ("log", "predictions"):
        with pytest.raises(FileExistsError):
            write_report(
                "weekly_sales", create_df(PURCHASE_LOG), str(tmp_path / dir_name)
            )
    assert (log.read().count(), stored_df.count()) == (len(PURCHASE_LOG), 1)


def test_temporary_partitioned_table_is_deleted_on_context_exit(spark):
    with divided(rows(("a", 1, 1), ("b", 2, 2)), "week") as partitioned_df:
        assert_rows_equal(partitioned_df.filter("week = 2"), [("b", 2, 2)])
        part_files = partitioned_df.inputFiles()
    assert len(part_files) == 2 and not any(
        files.exists(spark, path) for path in part_files
    )


def test_write_predictions_overwrites_output_with_semicolon_delimited_csv(tmp_path):
    schema = "contact_key string, prediction double"
    write_predictions(
        create_df([(customer(1), 0.0), (customer(2), 0.0)], schema), str(tmp_path)
    )
    stored_df = write_predictions(
        create_df([(customer(10), 1.0)], schema), str(tmp_path), parts=1
    )
    key = "00000000-0000-0000-0000-00000000000a"
    (csv_file,) = tmp_path.glob("*.csv")
    assert csv_file.read_text() == f"contact_key;prediction\n{key};1\n"
    assert_rows_equal(stored_df, [(key, 1)])
