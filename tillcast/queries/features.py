"""Training tables, scoring tables and their splits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.gaps import (
    coded_features,
    fill_missing_features,
    last_purchase_date,
)
from tillcast.operators import features
from tillcast.operators.cleaning import filter_before, extract_visits
from tillcast.operators.history import history_at
from tillcast.operators.requests import point_in_time_features
from tillcast.operators.sampling import assign_folds_with_position
from tillcast.operators.stepwise import distinct_customers
from tillcast.plans import datasets
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import new_scratch_path
from tillcast.settings import CODED_SETTINGS, DOCUMENTED_SETTINGS
from tillcast.sources.tables import read_feed, read_purchases, read_requests

# The first Monday of the year with a full week of purchases before it.
FIRST_CUTOFF = date(2021, 1, 11)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with pre-cutoff gap features and a seven-day repurchase label."""
    output_path = new_scratch_path(spark, "training")
    return datasets.write_training_table(read_purchases(spark, data_dir), output_path)


def documented_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with recency, three consecutive gaps and the calendar-week label."""
    output_path = new_scratch_path(spark, "training")
    return datasets.write_training_table(
        read_purchases(spark, data_dir), output_path, DOCUMENTED_SETTINGS
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's gap features for scoring, including purchases from the label week."""
    output_path = new_scratch_path(spark, "scoring")
    return datasets.write_scoring_table(read_purchases(spark, data_dir), output_path)


def consecutive_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency and three consecutive gaps as of the scoring date."""
    return features.scoring_table(read_purchases(spark, data_dir), DOCUMENTED_SETTINGS)


def recent_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last pre-cutoff purchase date and the three day-difference features."""
    past_visits = filter_before(
        extract_visits(read_purchases(spark, data_dir)), CODED_SETTINGS.cutoff
    )
    days = col("days")
    gaps = history_at(past_visits, CODED_SETTINGS.cutoff).select(
        CUSTOMER_KEY_COL,
        last_purchase_date(days),
        *fill_missing_features(coded_features(days))
    )
    return gaps.drop("day_difference_mean", "day_difference_std")


def calendar_week_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each existing customer by whether they buy in the seven days starting at the cutoff."""
    training_df = features.training_table(
        read_purchases(spark, data_dir), DOCUMENTED_SETTINGS
    )
    return training_df.select(CUSTOMER_KEY_COL, features.LABEL)


def feature_target_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training examples with only the customer key, the five features and the label."""
    return features.examples(
        history_at(
            extract_visits(read_purchases(spark, data_dir)), CODED_SETTINGS.cutoff
        )
    )


def training_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a point-in-time training table for every Monday cutoff of the year."""
    output_path = new_scratch_path(spark, "backfill")
    return datasets.backfill_training_tables(
        read_purchases(spark, data_dir), output_path, FIRST_CUTOFF
    )


def request_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap features for each scoring request using only data available at request time."""
    visits = extract_visits(read_purchases(spark, data_dir), read_feed(spark, data_dir))
    return point_in_time_features(read_requests(spark, data_dir), visits)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with a random 20% of rows (rounded up) marked for validation."""
    training_df = features.training_table(read_purchases(spark, data_dir))
    return datasets.write_split(training_df, new_scratch_path(spark, "split"))


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training customer a position in a random ordering and a cross-validation fold."""
    past_visits = filter_before(
        extract_visits(read_purchases(spark, data_dir)), CODED_SETTINGS.cutoff
    )
    return assign_folds_with_position(distinct_customers(past_visits))
