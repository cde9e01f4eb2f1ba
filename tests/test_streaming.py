"""Test that restarted streaming jobs produce the same results as uninterrupted runs."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    make_delivery,
    create_df,
    on_each_write,
    make_active_and_lapsed_purchases,
    write_rows,
)
from tillcast.operators.cleaning import with_double_amounts
from tillcast.plans.prediction import train_and_save
from tillcast.queries import common_sql, streams_sql
from tillcast.schema import FEED_SCHEMA, REQUESTS_SCHEMA
from tillcast.sources.feed import read_parquet_stream, replay_as_stream
from tillcast.sources.tables import read_feed, read_purchases
from tillcast.streaming import feed
from tillcast.streaming.job import STATE_STORE_DEFAULTS
from tillcast.streaming.requests import (
    RequestOutcomes,
    RequestScorer,
    union_requests_and_purchases,
)


class FileStreamSource:
    """A test streaming source that delivers randomly ordered rows as three Parquet files."""

    def __init__(self, spark, folder, rows, schema):
        folder.mkdir()
        shuffled = random.Random(5).sample(rows, len(rows))
        self.folder, self.schema = folder, schema
        self.pending = [shuffled[offset::3] for offset in range(3)]
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, num_files=1):
        for _ in range(num_files):
            path = self.folder / f"{len(self.pending)}.parquet"
            write_rows(path, self.pending.pop(), self.schema)


def fail_before_batch_commit(job, stream):
    """Inject a worst-case failure: after output is written but before Spark commits the batch."""
    original_store = job.store

    def store_and_fail(batch_df, batch_name):
        original_store(batch_df, batch_name)
        raise Stop

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job.run(stream)


@pytest.fixture
def deliveries(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", odd_tables.feed(), FEED_SCHEMA)


def run_with_restarts(job, source):
    source.deliver()
    job.run(source.stream)
    source.deliver(2)
    fail_before_batch_commit(job, source.stream)
    return job.run(source.stream)


def test_weekly_sales(spark, deliveries, tmp_path, odd_dir):
    result = run_with_restarts(
        feed.LiveWeeklySales(spark, str(tmp_path / "job")), deliveries
    )
    assert_matches_sql(result, streams_sql.WEEKLY_DELIVERIES, odd_dir)


def test_customer_activity(spark, deliveries, tmp_path, odd_dir):
    result = run_with_restarts(
        feed.LiveCustomerActivity(spark, str(tmp_path / "job")), deliveries
    )
    assert_matches_sql(result, streams_sql.FEED_CUSTOMER_ACTIVITY, odd_dir)


def test_weekly_labels(spark, deliveries, tmp_path, odd_dir):
    result = run_with_restarts(
        feed.LiveWeeklyLabels(spark, str(tmp_path / "job")), deliveries
    )
    assert_matches_sql(
        result.drop("first_purchase_at"), streams_sql.WEEKLY_LABELS, odd_dir
    )


def test_deduplicates_purchases_and_quarantines_invalid_keys(
    spark, deliveries, tmp_path, odd_dir
):
    job = feed.PurchaseDeduplicator(spark, str(tmp_path / "job"))
    result = with_double_amounts(run_with_restarts(job, deliveries))
    assert_matches_sql(result, streams_sql.DISTINCT_PURCHASES, odd_dir)
    invalid_rows_sql = f"SELECT * FROM purchase_feed WHERE {common_sql.clean_key_sql('contact_key')} IS NULL"
    assert_rows_equal(
        job.quarantine.read(),
        connect_duckdb(odd_dir).execute(invalid_rows_sql).fetchall(),
    )


def test_duplicates_are_partially_aggregated_before_shuffle(spark, tmp_path):
    duplicates = [
        make_delivery(delivery_id, "2022-01-06", 1, "2022-01-05", "same")
        for delivery_id in range(3000)
    ]
    source = FileStreamSource(spark, tmp_path / "feed", duplicates, FEED_SCHEMA)
    source.deliver(3)
    job = feed.PurchaseDeduplicator(spark, str(tmp_path / "job"))
    query = job.start(source.stream)
    query.awaitTermination()
    assert job.read().count() == 1
    plan = query._jsq.explainInternal(False)
    assert plan.index("Exchange") < plan.index("partial_min")


def test_features(spark, deliveries, tmp_path, odd_dir):
    job = feed.LiveFeatures(spark, str(tmp_path / "job"))
    job.features.start(read_purchases(spark, odd_dir))
    result = run_with_restarts(job, deliveries)
    gaps = result.select(
        "contact_key", "last_purchase_date", result.colRegex("`gap_.*`")
    )
    assert_matches_sql(gaps, streams_sql.CURRENT_GAPS, odd_dir)
    assert max(len(row.days) for row in result.collect()) == 4


@pytest.mark.parametrize("job_type", [feed.LiveFeatures, feed.LiveWeeklyLabels])
def test_trigger_scans_micro_batch_once_without_reading_stored_data(
    spark, deliveries, tmp_path, job_type
):
    plans = []
    deliveries.deliver(3)
    with on_each_write(plans.append):
        job_type(spark, str(tmp_path / "job")).run(deliveries.stream)
    assert [(plan.count("Scan"), plan.count("FileScan")) for plan in plans] == [
        (1, 0)
    ] * 3


def test_retried_requests_do_not_duplicate_responses(spark, tmp_path):
    train_and_save(
        create_df(make_active_and_lapsed_purchases(20)), str(tmp_path), ["naive_bayes"]
    )
    request_source = FileStreamSource(
        spark, tmp_path / "requests", odd_tables.requests(), REQUESTS_SCHEMA
    )
    job = RequestScorer(spark, str(tmp_path / "job"), str(tmp_path / "naive_bayes"))
    responses = run_with_restarts(job, request_source)
    assert_rows_equal(
        responses.select("request_id"), {row[:1] for row in odd_tables.requests()}
    )


@pytest.mark.parametrize("requests_lead", [True, False])
def test_request_outcomes(spark, deliveries, tmp_path, odd_dir, requests_lead):
    request_source = FileStreamSource(
        spark, tmp_path / "requests", odd_tables.requests(), REQUESTS_SCHEMA
    )
    combined_stream = union_requests_and_purchases(
        request_source.stream, deliveries.stream
    )
    leading, trailing = (
        (request_source, deliveries) if requests_lead else (deliveries, request_source)
    )
    job = RequestOutcomes(spark, str(tmp_path / "job"))

    leading.deliver(2)
    job.run(combined_stream)
    leading.deliver()
    trailing.deliver(3)
    fail_before_batch_commit(job, combined_stream)
    assert_matches_sql(job.run(combined_stream), streams_sql.REQUEST_OUTCOMES, odd_dir)


def test_processing_time_trigger_updates_output_after_each_batch(
    spark, deliveries, tmp_path
):
    job = feed.LiveWeeklySales(spark, str(tmp_path / "job"))
    query = job.start(deliveries.stream, every="100 milliseconds")
    dated_row_count = 0
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_STORE_DEFAULTS)
        for _ in range(2):
            dated_row_count += sum(row[4] is not None for row in deliveries.pending[-1])
            deliveries.deliver()
            query.processAllAvailable()
            assert (
                sum(week.deliveries for week in job.read().collect()) == dated_row_count
            )
    finally:
        query.stop()


def test_replay_produces_multiple_micro_batches(spark, tmp_path, odd_dir):
    job = feed.LiveWeeklySales(spark, str(tmp_path / "job"))
    job.run(
        replay_as_stream(read_feed(spark, odd_dir), str(tmp_path / "feed"), FEED_SCHEMA)
    )
    assert len(job.table.finished()) == 3
