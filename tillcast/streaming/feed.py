"""Streaming jobs for the live purchase feed. Each consumes a stream of ``schema.FEED_SCHEMA``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct

from tillcast.functions.keys import clean_key
from tillcast.operators.cleaning import (
    extract_visits,
    with_clean_keys,
    with_online_flag,
)
from tillcast.operators.customers import customer_activity
from tillcast.operators.sales import weekly_deliveries
from tillcast.operators.updates import buying_weeks, labelled_weeks
from tillcast.schema import (
    FEED_SCHEMA,
    CUSTOMER_KEY_COL,
    PURCHASE_COLUMNS,
    PURCHASE_TIME_COL,
    TYPED_PURCHASES_SCHEMA,
)
from tillcast.session import cached
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources.batch_table import BatchTable, UpsertTable
from tillcast.sources.feature_store import FeatureStore
from tillcast.streaming.job import StreamJob, deduplicate_stream


class LiveWeeklySales(StreamJob):
    """Maintains running totals per purchase week. Late deliveries update their original week."""

    SCHEMA = """
        week_start date, deliveries bigint, late_deliveries bigint, quantity double, revenue double
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/weeks", self.SCHEMA, key=["week_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return weekly_deliveries(stream)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)


class LiveCustomerActivity(StreamJob):
    """Tracks purchase count, mean quantity and activity span with five state values per customer."""

    SCHEMA = "contact_key string, purchase_count bigint, avg_quantity double, span_weeks double"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{folder}/customers", self.SCHEMA, key=[CUSTOMER_KEY_COL]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return customer_activity(stream)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(batch_df, batch_name)


class PurchaseDeduplicator(StreamJob):
    """Deduplicates purchases, regardless of how late a duplicate arrives.

    Deliveries with an invalid key are quarantined unchanged and never enter the state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/purchases", TYPED_PURCHASES_SCHEMA)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", FEED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = with_online_flag(with_clean_keys(stream.select(*PURCHASE_COLUMNS)))
        rejected_df = stream.filter(clean_key(CUSTOMER_KEY_COL).isNull()).select(
            struct("*").alias("rejected")
        )
        return deduplicate_stream(purchases).unionByName(
            rejected_df, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            self.quarantine.append(
                batch_df.filter(isnotnull("rejected")).select("rejected.*"), batch_name
            )
            self.table.append(batch_df.filter(isnull("rejected")), batch_name)


class LiveFeatures(StreamJob):
    """Keeps a ``FeatureStore`` up to date. Initialize it from the log before the first batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.features = FeatureStore(spark, f"{folder}/features")
        self.table = self.features.table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(CUSTOMER_KEY_COL, PURCHASE_TIME_COL)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.features.update(batch_df, batch_name)


class LiveWeeklyLabels(StreamJob):
    """Maintains a label per customer and purchase week, updating it as purchases arrive.

    Each micro-batch writes only the weeks it contains. A customer's weeks are merged on read,
    which also updates the label of an earlier week when a subsequent purchase arrives late.
    """

    SCHEMA = """
        contact_key string, cutoff date, first_purchase_at timestamp_ntz,
        last_purchase_at timestamp_ntz, next_purchase_day int, purchase_next_week int
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = CODED_SETTINGS
    ) -> None:
        super().__init__(spark, folder)
        self.label = partial(labelled_weeks, settings=settings)
        self.table = UpsertTable(
            spark,
            f"{folder}/labels",
            self.SCHEMA,
            key=[CUSTOMER_KEY_COL, "cutoff"],
            merge=self.label,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_visits(stream)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(self.label(buying_weeks(batch_df)), batch_name)
