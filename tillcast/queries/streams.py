"""Streaming jobs run on a replay of the stored tables until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.gaps import GAP_SIGNALS
from tillcast.models.classifiers import RANDOM_FOREST
from tillcast.operators.cleaning import with_double_amounts
from tillcast.operators.requests import REQUEST
from tillcast.plans.prediction import train_and_save
from tillcast.schema import FEED_SCHEMA, CUSTOMER_KEY_COL, REQUESTS_SCHEMA
from tillcast.session import new_scratch_path
from tillcast.sources.exports import replay_exports
from tillcast.sources.feed import replay_as_stream
from tillcast.sources.tables import (
    read_export_archive,
    read_feed,
    read_purchases,
    read_requests,
)
from tillcast.streaming import feed, requests
from tillcast.streaming.exports import ExportLoader


def _replay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(
        read_feed(spark, data_dir), new_scratch_path(spark, "feed"), FEED_SCHEMA
    )


def _replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    replay_dir = new_scratch_path(spark, "requests")
    return replay_as_stream(read_requests(spark, data_dir), replay_dir, REQUESTS_SCHEMA)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export once and return a per-file summary of loaded and quarantined rows."""
    inbox_dir = new_scratch_path(spark, "exports")
    loader = ExportLoader(spark, new_scratch_path(spark, "load"), inbox=inbox_dir)
    loader.run(replay_exports(read_export_archive(spark, data_dir), inbox_dir))
    return loader.summary()


def stream_feature_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each customer's consecutive gaps from the log and update them from the feed."""
    job = feed.LiveFeatures(spark, new_scratch_path(spark, "features"))
    job.features.start(read_purchases(spark, data_dir))
    job.run(_replay_feed(spark, data_dir))
    gap_columns = ("gap_1", "gap_2", "gap_3", "gap_mean", "gap_std")
    return job.features.read(CUSTOMER_KEY_COL, "last_purchase_date", *gap_columns)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into running weekly totals, updating past weeks for late data."""
    job = feed.LiveWeeklySales(spark, new_scratch_path(spark, "sales"))
    return job.run(_replay_feed(spark, data_dir))


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's purchase count, mean quantity and activity span from the feed."""
    job = feed.LiveCustomerActivity(spark, new_scratch_path(spark, "activity"))
    return job.run(_replay_feed(spark, data_dir))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed and deduplicate redelivered purchases."""
    job = feed.PurchaseDeduplicator(spark, new_scratch_path(spark, "purchases"))
    return with_double_amounts(job.run(_replay_feed(spark, data_dir)))


def stream_weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the labels for each week's buyers as their next purchases arrive."""
    job = feed.LiveWeeklyLabels(spark, new_scratch_path(spark, "labels"))
    return job.run(_replay_feed(spark, data_dir)).drop("first_purchase_at")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score each streamed request once."""
    models_dir = new_scratch_path(spark, "models")
    train_and_save(read_purchases(spark, data_dir), models_dir, [RANDOM_FOREST])
    output_dir = new_scratch_path(spark, "answers")
    job = requests.RequestScorer(spark, output_dir, f"{models_dir}/{RANDOM_FOREST}")
    predictions_df = job.run(_replay_requests(spark, data_dir))
    return predictions_df.select(REQUEST, "purchase_days", *GAP_SIGNALS, "prediction")


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the customer made a purchase within seven days after each request."""
    events_df = requests.union_requests_and_purchases(
        _replay_requests(spark, data_dir), _replay_feed(spark, data_dir)
    )
    return requests.RequestOutcomes(spark, new_scratch_path(spark, "outcomes")).run(
        events_df
    )
