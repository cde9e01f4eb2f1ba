"""Incrementally updated store of per-customer features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tillcast.functions.gaps import (
    coded_features,
    consecutive_gaps,
    fill_missing_features,
    last_purchase_date,
)
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.history import PREVIOUS_DAYS
from tillcast.operators.updates import merge_recent_days, recent_days
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.settings import MISSING_GAP_SENTINEL
from tillcast.sources.batch_table import UpsertTable

_SCHEMA = """
    contact_key string, days array<date>, last_purchase_at timestamp_ntz, last_purchase_date date,
    previous_purchase_day date, previous_2_purchase_day date, previous_3_purchase_day date,
    day_difference int, day_difference_2 int, day_difference_3 int,
    day_difference_mean double, day_difference_std double,
    gap_1 int, gap_2 int, gap_3 int, gap_mean double, gap_std double
"""


class FeatureStore:
    """One fixed-size row per customer: the last four purchase days and both sets of gap features.

    Updates write rows computed from the incoming purchases only and never read the store. Each
    customer's rows are merged on read, and compaction persists the merged result.
    """

    def __init__(
        self, spark: SparkSession, path: str, missing_gap: int = MISSING_GAP_SENTINEL
    ) -> None:
        self.table = UpsertTable(
            spark, path, _SCHEMA, key=[CUSTOMER_KEY_COL], merge=self._merged
        )
        self.missing_gap = missing_gap

    def start(self, purchases: DataFrame) -> None:
        """Initialize the store from the full purchase log, unless it is already initialized."""
        if not self.table.finished():
            self.table.replace(
                self._with_features(recent_days(extract_visits(purchases)))
            )

    def update(self, purchases: DataFrame, batch_name: str | None = None) -> None:
        """Upsert features from a batch of raw purchases. The cost depends only on the batch."""
        self.table.upsert(
            self._with_features(recent_days(extract_visits(purchases))), batch_name
        )

    def read(self, *columns: str) -> DataFrame:
        """Return each customer's current row, optionally selecting only the given columns."""
        return self.table.read(*columns)

    def _merged(self, partial_features: DataFrame) -> DataFrame:
        return self._with_features(merge_recent_days(partial_features))

    def _with_features(self, customers: DataFrame) -> DataFrame:
        days = col("days")
        return customers.select(
            "*",
            last_purchase_date(days),
            *(
                get(days, lag).alias(name)
                for lag, name in enumerate(PREVIOUS_DAYS, start=1)
            ),
            *fill_missing_features(
                coded_features(days) | consecutive_gaps(days), self.missing_gap
            ),
        )
