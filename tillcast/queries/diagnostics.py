"""Model-independent diagnostics for labels and features."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import diagnostics
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.history import history_at, weekly_histories
from tillcast.queries.features import FIRST_CUTOFF
from tillcast.settings import CODED_SETTINGS
from tillcast.sources.tables import read_feed, read_purchases, read_weekly_runs


def _year_of_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_histories(
        extract_visits(read_purchases(spark, data_dir)),
        FIRST_CUTOFF,
        CODED_SETTINGS.cutoff,
    )


def label_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and agreement of the two label definitions at each Monday cutoff."""
    return diagnostics.label_definition_comparison(_year_of_histories(spark, data_dir))


def baseline_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest simple rules at each Monday cutoff to establish a baseline for model accuracy."""
    return diagnostics.baseline_rule_backtest(_year_of_histories(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature, including imputed versus observed 99s and correlation with the label."""
    history = history_at(
        extract_visits(read_purchases(spark, data_dir)), CODED_SETTINGS.cutoff
    )
    return diagnostics.feature_profile(history)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each weekly run's feature drift relative to the first training week."""
    visits = extract_visits(read_purchases(spark, data_dir), read_feed(spark, data_dir))
    cutoffs = [run.cutoff for run in read_weekly_runs(spark, data_dir)]
    return diagnostics.feature_drift(visits, cutoffs)


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows that late-arriving data would add or change in each weekly run."""
    visits = extract_visits(read_purchases(spark, data_dir), read_feed(spark, data_dir))
    return diagnostics.late_row_restatement(visits, read_weekly_runs(spark, data_dir))
