"""Jobs that write the training and scoring datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.cleaning import extract_visits, with_clean_keys
from tillcast.operators.features import scoring_table, training_columns, training_table
from tillcast.operators.history import weekly_histories
from tillcast.operators.ordering import in_slice, slice_summary, with_period
from tillcast.operators.sampling import TRAIN, VALIDATION, assign_folds, split_column
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources import files
from tillcast.sources.tables import write_partition, write_partitions, write_table


def write_training_table(
    purchases: DataFrame, output: str, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Write the training table, overwriting only its ``cutoff`` partition."""
    return write_partition(
        training_table(purchases, settings), output, "cutoff", settings.cutoff
    )


def write_scoring_table(
    purchases: DataFrame, output: str, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Write the scoring table, overwriting only its ``scoring_date`` partition."""
    scoring_df = scoring_table(purchases, settings)
    return write_partition(scoring_df, output, "scoring_date", settings.scoring_date)


def backfill_training_tables(
    purchases: DataFrame,
    output: str,
    first_cutoff: date,
    settings: Settings = CODED_SETTINGS,
) -> DataFrame:
    """Backfill the training table for each Monday from ``first_cutoff`` through ``settings.cutoff``.

    Uses the same layout as ``write_training_table`` and preserves other partitions in ``output``.
    """
    history = weekly_histories(extract_visits(purchases), first_cutoff, settings.cutoff)
    cutoff_ordinals = range(
        first_cutoff.toordinal(), settings.cutoff.toordinal() + 1, 7
    )
    training_df = history.select("cutoff", *training_columns(settings))
    return write_partitions(
        training_df,
        output,
        "cutoff",
        [date.fromordinal(ordinal) for ordinal in cutoff_ordinals],
    )


def write_slices(
    purchases: DataFrame, output: str, cutoff: date, scoring_date: date
) -> DataFrame:
    """Write rows with a valid key, partitioned by period for ``read_slice``; return a slice summary."""
    sliced_df = with_period(with_clean_keys(purchases), cutoff, scoring_date)
    return slice_summary(write_table(sliced_df, output, "period"))


def read_slice(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the ``past``, ``future``, ``scoring`` or ``undated`` slice using partition pruning."""
    return spark.read.parquet(path).filter(in_slice(name)).drop("period")


def write_split(
    training_df: DataFrame, output: str, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Write train and validation partitions, dropping the column that would leak the label."""
    examples = training_df.drop("next_purchase_day")
    split_df = assign_folds(examples, settings).select(
        *examples.columns, split_column()
    )
    return write_table(split_df, output, "split")


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the ``train`` or ``validation`` split written by ``write_split``."""
    if name not in (TRAIN, VALIDATION):
        raise ValueError(f"Unknown side {name!r}; choose {TRAIN} or {VALIDATION}")
    if not files.count(spark, path, "split=*"):
        raise FileNotFoundError(
            f"There is no split at {path}; split the training table first"
        )
    return spark.read.parquet(path).filter(col("split") == name).drop("split")
