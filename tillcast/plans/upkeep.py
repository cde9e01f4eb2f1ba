"""Incrementally update stored tables from the feed in weekly batches.

Every job is idempotent and can be rerun at any point: completed weeks are skipped, and
reapplying a week is a no-op.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.functions import labels
from tillcast.functions.gaps import (
    consecutive_gaps,
    fill_missing_features,
    last_purchase_date,
)
from tillcast.functions.times import timestamp_literal
from tillcast.operators.cleaning import filter_since, extract_visits
from tillcast.operators.features import LABEL
from tillcast.operators.history import history_at
from tillcast.operators.updates import advance_history
from tillcast.schema import RECEIVED_AT_COL, CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources import files
from tillcast.sources.feature_store import FeatureStore
from tillcast.sources.feed import apply_weekly_batches
from tillcast.sources.purchase_log import PurchaseLog
from tillcast.sources.tables import write_partition


def merge_feed(purchases: DataFrame, feed: DataFrame, path: str) -> PurchaseLog:
    """Initialize the log at ``path`` from ``purchases`` if needed, then merge the feed into it."""
    log = PurchaseLog(purchases.sparkSession, path)
    log.start(purchases)
    apply_weekly_batches(feed, log.table, log.merge)
    log.settle()
    return log


def update_features(purchases: DataFrame, feed: DataFrame, path: str) -> FeatureStore:
    """Initialize the feature store at ``path`` from ``purchases`` if needed, then apply the feed."""
    store = FeatureStore(purchases.sparkSession, path)
    store.start(purchases)
    apply_weekly_batches(
        feed.select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL, RECEIVED_AT_COL),
        store.table,
        store.update,
    )
    return store


class RollingTrainingTable:
    """A training table that advances incrementally by cutoff without re-aggregating the full log.

    Each cutoff is a separate partition derived from the previous one, so advancing is idempotent:
    a rerun writes the same rows and never shifts the history twice.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def has(self, cutoff: date) -> bool:
        """Return whether the partition for ``cutoff`` has been fully written."""
        return files.exists(self.spark, f"{self.path}/cutoff={cutoff}/_SUCCESS")

    def start(
        self, purchases: DataFrame, settings: Settings = CODED_SETTINGS
    ) -> DataFrame:
        """Write the initial partition for ``settings.cutoff`` from the full purchase log."""
        history = history_at(extract_visits(purchases), settings.cutoff)
        return self._write(history.withColumn("row_state", lit("inserted")), settings)

    def move_on(
        self,
        purchases: DataFrame,
        feed: DataFrame,
        known_until: datetime,
        settings: Settings = CODED_SETTINGS,
        previous_known_until: datetime | None = None,
    ) -> DataFrame:
        """Merge the label period after ``settings.cutoff`` into the history and label the next period.

        ``previous_known_until`` is the ``known_until`` of the previous call, if any. When given,
        feed records that call already merged are skipped.
        """
        if not self.has(settings.cutoff):
            raise FileNotFoundError(
                f"{self.path} holds no training table for {settings.cutoff}"
            )
        received = feed.filter(col(RECEIVED_AT_COL) < timestamp_literal(known_until))
        if previous_known_until:
            is_new = col(RECEIVED_AT_COL) >= timestamp_literal(previous_known_until)
            received = received.filter(
                is_new | (col(PURCHASE_TIME_COL) >= timestamp_literal(settings.cutoff))
            )
        new_visits = extract_visits(filter_since(purchases, settings.cutoff), received)
        next_settings = settings.at(settings.scoring_date)
        previous_history = self.spark.read.parquet(
            f"{self.path}/cutoff={settings.cutoff}"
        )
        return self._write(
            advance_history(previous_history, new_visits, next_settings), next_settings
        )

    def _write(self, history: DataFrame, settings: Settings) -> DataFrame:
        days = col("days")
        table = history.select(
            CUSTOMER_KEY_COL,
            last_purchase_date(days),
            *fill_missing_features(consecutive_gaps(days), settings.missing_gap),
            labels.week_label(settings).alias(LABEL),
            "row_state",
            days,
        )
        return write_partition(table, self.path, "cutoff", settings.cutoff).drop("days")
