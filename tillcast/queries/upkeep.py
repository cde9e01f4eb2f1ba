"""Weekly incremental updates of stored tables from the purchase feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.gaps import FEATURE_NAMES
from tillcast.operators.cleaning import with_double_amounts
from tillcast.operators.history import PREVIOUS_DAYS
from tillcast.operators.merging import DELIVERY
from tillcast.plans import upkeep
from tillcast.plans.corrections import CorrectedFeatures
from tillcast.plans.sales_refresh import WeeklySalesReport
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_COLUMNS
from tillcast.session import new_scratch_path
from tillcast.settings import AS_CODED
from tillcast.sources.purchase_log import PurchaseLog
from tillcast.sources.tables import read_corrections, read_feed, read_purchases

# First rollover of the training table: the Wednesday night after the second label week.
FIRST_ROLLOVER_AT = datetime(2022, 1, 12, 2)


def _build_merged_log(spark: SparkSession, data_dir: str) -> PurchaseLog:
    purchases_df = read_purchases(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    return upkeep.merge_feed(purchases_df, feed_df, new_scratch_path(spark, "log"))


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the log, deduplicating redeliveries and applying corrections."""
    merged_df = _build_merged_log(spark, data_dir).read()
    return with_double_amounts(merged_df.select(*PURCHASE_COLUMNS, DELIVERY))


def incremental_feature_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's stored features after applying all weekly feed batches."""
    purchases_df = read_purchases(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    feature_store = upkeep.update_features(
        purchases_df, feed_df, new_scratch_path(spark, "features")
    )
    return feature_store.read(
        CUSTOMER_KEY_COL, "last_purchase_at", *PREVIOUS_DAYS, *FEATURE_NAMES[AS_CODED]
    )


def features_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored features after correcting purchase dates and customer keys."""
    input_dfs = (
        reader(spark, data_dir)
        for reader in (read_purchases, read_feed, read_corrections)
    )
    return CorrectedFeatures(spark, new_scratch_path(spark, "corrected")).update(
        *input_dfs
    )


def roll_training_table_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored training table one week and return it with each row's change status."""
    purchases_df = read_purchases(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    table = upkeep.RollingTrainingTable(spark, new_scratch_path(spark, "training"))
    table.start(purchases_df)
    return table.move_on(purchases_df, feed_df, known_until=FIRST_ROLLOVER_AT)


def refresh_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored weekly sales from the merged log, flagging new and restated weeks."""
    report = WeeklySalesReport(spark, new_scratch_path(spark, "sales"))
    report.refresh(_build_merged_log(spark, data_dir))
    return report.read()
