"""Test that weekly incremental updates handle failures, replays and out-of-order batches."""

from datetime import date

import pytest

from tests.support import (
    Stop,
    assert_rows_equal,
    at,
    customer,
    make_delivery,
    create_df,
    on_each_write,
    get_physical_plan,
    make_purchase,
    settings_of,
    inject_failure_at_call,
)
from tillcast.operators import corrections, merging
from tillcast.plans import upkeep
from tillcast.plans.corrections import CorrectedFeatures
from tillcast.plans.sales_refresh import WeeklySalesReport
from tillcast.schema import CORRECTIONS_SCHEMA, FEED_SCHEMA
from tillcast.settings import CODED_SETTINGS
from tillcast.sources.batch_table import BatchTable, UpsertTable
from tillcast.sources.feature_store import FeatureStore
from tillcast.sources.purchase_log import PurchaseLog

PURCHASE_LOG = [
    make_purchase(1, "2021-12-01", "kept"),
    make_purchase(1, "2021-12-08", "corrected"),
    make_purchase(1, "2021-12-08", "corrected"),
    make_purchase(2, "2021-12-09", None),
    make_purchase(2, "2021-12-28", "label week"),
]
FEED = [
    make_delivery(9, "2022-01-05", 1, "2021-12-15", "corrected", (2, 0, 20, 0)),
    make_delivery(2, "2022-01-06", 3, "2022-01-06", None),
    make_delivery(3, "2022-01-12", 3, "2022-01-06", None),
    make_delivery(4, "2022-01-13", 3, "2022-01-13", "sent twice"),
    make_delivery(6, "2022-01-19", 1, "2021-12-22", "corrected", (5, 0, None, 0)),
    make_delivery(5, "2022-01-19", 1, "2021-11-01", "corrected"),
    make_delivery(7, "2022-01-20", 3, "2022-01-13", "sent twice"),
]
WEEKLY_BATCHES = [FEED[:2], FEED[2:4], FEED[4:]]
EXPECTED_MERGED = [
    ("kept", None),
    (None, None),
    ("label week", None),
    (None, 2),
    (None, 3),
    ("corrected", 6),
    ("sent twice", 7),
]
SALES = [
    (date(2021, 11, 29), 1, 1.0, 10.0, "unchanged"),
    (date(2021, 12, 6), 1, 1.0, 10.0, "restated"),
    (date(2021, 12, 20), 1, 5.0, 0.0, "new"),
    (date(2021, 12, 27), 1, 1.0, 10.0, "unchanged"),
    (date(2022, 1, 3), 2, 2.0, 20.0, "new"),
    (date(2022, 1, 10), 1, 1.0, 10.0, "new"),
]


def feed(rows=FEED):
    return create_df(rows, FEED_SCHEMA)


def read_receipt_ids(log):
    return log.read().select("transaction_id", "delivery_id")


def test_merge_resumes_from_first_uncommitted_week(spark, tmp_path, monkeypatch):
    inject_failure_at_call(monkeypatch, BatchTable, "append", 2)
    with pytest.raises(Stop):
        upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path))
    assert_rows_equal(
        read_receipt_ids(PurchaseLog(spark, str(tmp_path))),
        [*EXPECTED_MERGED[:4], ("corrected", 9)],
    )

    log = upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path))
    assert_rows_equal(read_receipt_ids(log), EXPECTED_MERGED)
    assert len(log.table.finished()) == 4


def test_merge_completes_partially_loaded_week(tmp_path):
    upkeep.merge_feed(create_df(PURCHASE_LOG), feed(FEED[:3]), str(tmp_path))
    assert_rows_equal(
        read_receipt_ids(
            upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path))
        ),
        EXPECTED_MERGED,
    )


def test_applies_distinct_batches_of_same_week_and_size_but_skips_replay(
    spark, tmp_path
):
    monday, tuesday = (
        make_delivery(n, f"2022-01-0{n}", n, f"2022-01-0{n}", f"r{n}") for n in (3, 4)
    )
    report = WeeklySalesReport(spark, str(tmp_path / "sales"))
    for delivery in (monday, tuesday, monday):
        log = upkeep.merge_feed(create_df([]), feed([delivery]), str(tmp_path / "log"))
        store = upkeep.update_features(
            create_df([]), feed([delivery]), str(tmp_path / "features")
        )
        report.refresh(log)
    assert_rows_equal(read_receipt_ids(log), [("r3", 3), ("r4", 4)])
    assert_rows_equal(store.read("contact_key"), [(customer(3),), (customer(4),)])
    assert_rows_equal(report.read(), [(date(2022, 1, 3), 2, 2.0, 20.0, "new")])
    assert len(log.table.finished()) == len(store.table.finished()) == 3


def test_log_read_shuffles_only_deliveries(spark, tmp_path):
    log = upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path))
    write_plans = []
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with on_each_write(write_plans.append):
            plan = get_physical_plan(log.read())
    unshuffled, shuffled = plan.split("Exchange hashpartitioning")
    assert not write_plans and "batch=snapshot" in unshuffled
    (scan,) = (line for line in shuffled.splitlines() if "batch=snapshot" in line)
    assert "IsNotNull(delivery_id)" in scan and "BroadcastHashJoin" in shuffled


def test_log_is_compacted_when_corrections_exceed_broadcast_limit(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_BYTES", 0)
    log = upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path))
    assert "Exchange" not in get_physical_plan(log.read())
    assert_rows_equal(read_receipt_ids(log), EXPECTED_MERGED)


def test_merge_is_unaffected_by_batch_order_replays_and_compaction(spark, tmp_path):
    log = PurchaseLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.merge(feed())
    log.start(create_df(PURCHASE_LOG))
    first_batch, second_batch, third_batch = map(feed, WEEKLY_BATCHES)
    log.merge(third_batch)
    log.merge(second_batch)
    log.compact()
    assert "Exchange" not in get_physical_plan(log.read())
    log.merge(first_batch)
    log.merge(second_batch)
    assert_rows_equal(read_receipt_ids(log), EXPECTED_MERGED)


def test_sales_refresh_does_not_double_count_after_failure_or_replay(
    spark, tmp_path, monkeypatch
):
    report = WeeklySalesReport(spark, str(tmp_path / "sales"))
    log = upkeep.merge_feed(
        create_df(PURCHASE_LOG), feed(FEED[:3]), str(tmp_path / "log")
    )
    inject_failure_at_call(monkeypatch, UpsertTable, "upsert", 3)
    with pytest.raises(Stop):
        report.refresh(log)

    # Before the refresh resumes, compact the log, extend a partial week and replay the full feed.
    log.compact()
    upkeep.merge_feed(create_df(PURCHASE_LOG), feed(), str(tmp_path / "log")).merge(
        feed()
    )
    for _ in range(2):
        report.refresh(log)
        assert_rows_equal(report.read(), SALES)

    first_batch = report.weeks.scan(report.weeks.finished()[1:2]).select("week_start")
    assert_rows_equal(
        first_batch, [(date(2021, 12, 6),), (date(2021, 12, 13),), (date(2022, 1, 3),)]
    )


def test_incremental_sales_refresh_handles_out_of_order_batches(spark, tmp_path):
    report = WeeklySalesReport(spark, str(tmp_path / "sales"))
    log = PurchaseLog(spark, str(tmp_path / "log"))
    log.start(create_df(PURCHASE_LOG))
    for batch in reversed(WEEKLY_BATCHES):
        log.merge(feed(batch))
        log.compact()
        report.refresh(log)
    assert_rows_equal(report.read(), SALES)


def test_feature_update_resumes_and_writes_only_customers_in_batch(
    spark, tmp_path, monkeypatch
):
    inject_failure_at_call(monkeypatch, BatchTable, "append", 3)
    with pytest.raises(Stop):
        upkeep.update_features(
            create_df(PURCHASE_LOG), feed(), str(tmp_path / "weekly")
        )
    store = upkeep.update_features(create_df([]), feed(), str(tmp_path / "weekly"))
    written_df = store.table.scan(store.table.finished()[1:]).select(
        "version", "contact_key"
    )
    plans = []
    with on_each_write(plans.append):
        store.update(feed())
    (plan,) = plans
    assert "FileScan" not in plan and plan.count("Exchange") == 1

    rebuilt_store = FeatureStore(spark, str(tmp_path / "whole"))
    rebuilt_store.start(create_df([*PURCHASE_LOG, *(row[2:] for row in FEED)]))
    assert_rows_equal(store.read(), rebuilt_store.read())
    expected_writes = [(2, 1), (2, 3), (3, 3), (4, 1), (4, 3)]
    assert_rows_equal(
        written_df,
        [(version, customer(customer_id)) for version, customer_id in expected_writes],
    )


def test_corrections_retract_purchase_days_across_failures_replays_and_late_batches(
    spark, tmp_path, monkeypatch
):
    days_by_receipt = {
        "a": "12-01",
        "b": "12-05",
        "c": "12-12",
        "d": "12-20",
        "also d": "12-20",
    }
    log = [
        make_purchase(1, f"2021-{day}", receipt_id)
        for receipt_id, day in days_by_receipt.items()
    ]
    log += [
        make_purchase(2, "2021-12-02", "only"),
        make_purchase(4, "2021-12-03", "untouched"),
    ]
    job = CorrectedFeatures(spark, str(tmp_path))

    def apply_correction(received_at, receipt_id, customer_id, purchased_at):
        row = (
            1,
            at(received_at),
            receipt_id,
            customer_id and customer(customer_id),
            at(purchased_at),
        )
        features = job.update(
            create_df(log), feed([]), create_df([row], CORRECTIONS_SCHEMA)
        )
        return {int(row.contact_key, 16): row[2:5] for row in features.collect()}

    single_day_features = (1, 99, 99)
    inject_failure_at_call(monkeypatch, UpsertTable, "upsert", 2)
    with pytest.raises(Stop):
        apply_correction("2022-01-11", "d", 3, "2021-12-20")
    expected_day_retained = {
        1: (4, 8, 15),
        3: single_day_features,
        4: single_day_features,
    }
    assert (
        apply_correction("2022-01-12", "only", None, "2021-12-02")
        == expected_day_retained
    )
    expected_day_retracted = {1: (3, 7, 11), 3: (2, 1, 99), 4: single_day_features}
    assert (
        apply_correction("2022-01-13", "also d", 3, "2021-12-21")
        == expected_day_retracted
    )
    assert (
        apply_correction("2022-01-11", "d", 3, "2021-12-20") == expected_day_retracted
    )
    assert (
        apply_correction("2022-01-04", "d", 1, "2021-12-31") == expected_day_retracted
    )

    written_df = job.features.scan(job.features.finished()[1:]).select(
        "version", "contact_key"
    )
    expected_writes = [(2, 1), (2, 3), (3, 2), (4, 1), (4, 3)]
    assert_rows_equal(
        written_df,
        [(version, customer(customer_id)) for version, customer_id in expected_writes],
    )


def test_feature_revisions_scan_log_and_updates_once_each(spark, tmp_path, monkeypatch):
    original_feature_revisions = corrections.feature_revisions
    plans = []

    def capture_revision_plan(*args, **kwargs):
        revisions = original_feature_revisions(*args, **kwargs)
        revisions.collect()
        plans.append(get_physical_plan(revisions))
        return revisions

    monkeypatch.setattr(corrections, "feature_revisions", capture_revision_plan)
    job = CorrectedFeatures(spark, str(tmp_path))
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.update(create_df(PURCHASE_LOG), feed(), create_df([], CORRECTIONS_SCHEMA))
    (plan,) = plans
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    scan_sources = [("batch=log" in scan, "batch=week" in scan) for scan in scans]
    assert sorted(scan_sources) == [(False, True), (True, False)]


def test_records_without_receipt_id_are_independent_and_nulls_overwrite(
    spark, tmp_path
):
    log = [
        make_purchase(1, "2021-12-01", None),
        make_purchase(1, "2021-12-02", "shared"),
        make_purchase(2, "2021-12-03", "shared"),
        make_purchase(3, "2021-12-04", ""),
    ]
    deliveries = [
        make_delivery(1, "2022-01-05", 1, "2022-01-04", None),
        make_delivery(1, "2022-01-05", 1, "2022-01-04", None),
        make_delivery(1, "2022-01-05", 1, "2022-01-03", None),
        make_delivery(2, "2022-01-05", None, None, None),
        make_delivery(3, "2022-01-12", 1, "2022-01-04", None),
        make_delivery(4, "2022-01-19", None, "2021-12-02", "shared"),
        make_delivery(5, "2022-01-19", 3, None, ""),
    ]
    job = CorrectedFeatures(spark, str(tmp_path))
    empty_corrections = create_df([], CORRECTIONS_SCHEMA)
    job.update(create_df(log), feed([]), empty_corrections)
    features = job.update(create_df(log), feed(deliveries), empty_corrections)
    assert_rows_equal(
        features, [(customer(1), at("2022-01-04"), 3, 1, 34, 34, 1.0, 99.0)]
    )

    written_df = job.features.scan(job.features.finished())
    expected_day_counts = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 1),
        (2, 1, 4),
        (3, 1, 4),
        (4, 1, 3),
        (4, 2, 0),
        (4, 3, 0),
    ]
    assert_rows_equal(
        written_df.select("version", "contact_key", "purchase_days"),
        [
            (version, customer(customer_id), count)
            for version, customer_id, count in expected_day_counts
        ],
    )


def test_rolling_training_table_advances_once_per_cutoff(spark, tmp_path):
    table = upkeep.RollingTrainingTable(spark, str(tmp_path))
    first_run = at("2022-01-12")
    second_run = at("2022-01-20")
    with pytest.raises(FileNotFoundError):
        table.move_on(create_df(PURCHASE_LOG), feed(), first_run)
    table.start(create_df(PURCHASE_LOG))

    columns = ("contact_key", "gap_1", "gap_2", "gap_3", "label", "row_state")
    for _ in range(2):
        advanced_df = table.move_on(create_df(PURCHASE_LOG[-1:]), feed(), first_run)
        assert_rows_equal(
            advanced_df.select(*columns),
            [
                (customer(1), 7, 7, 99, 0, "shifted"),
                (customer(2), 19, 99, 99, 0, "shifted"),
            ],
        )
    next_settings = CODED_SETTINGS.at(CODED_SETTINGS.scoring_date)
    assert_rows_equal(
        table.move_on(
            create_df([]), feed(), second_run, next_settings, first_run
        ).select(*columns),
        [
            (customer(1), 7, 7, 7, 0, "shifted"),
            (customer(2), 19, 99, 99, 0, "unchanged"),
            (customer(3), 99, 99, 99, 1, "inserted"),
        ],
    )
