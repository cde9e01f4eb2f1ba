"""Evaluation studies that compare models, features and weeks. Each shuffles the purchase log once."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    desc,
    floor,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
)

from tillcast.functions import labels
from tillcast.functions.gaps import FEATURE_NAMES
from tillcast.models.classifiers import MODEL_NAMES, RANDOM_FOREST
from tillcast.models.experiment import Experiment
from tillcast.models.metrics import confusion_counts
from tillcast.models.summaries import selection_table, validation_table
from tillcast.models.tally import count_examples
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.features import LABEL, examples, feature_columns, feature_names
from tillcast.operators.history import View, histories_for_views, history_at
from tillcast.operators.numbering import POSITION, number_rows
from tillcast.operators.sampling import FOLD, assign_folds
from tillcast.plans.prediction import build_experiment
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import materialize, run_concurrently
from tillcast.settings import CODED_SETTINGS, DOCUMENTED_SETTINGS, VARIANTS, Settings
from tillcast.sources.tables import create_summary_table

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def holdout_accuracy(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Evaluate every model on the same holdout set; return no rows if there is no training data."""
    experiment = build_experiment(purchases, settings)
    models = run_concurrently(experiment.spark, experiment.train, MODEL_NAMES)
    return validation_table(
        experiment.spark, [model for model in models if model.train_customers]
    )


def gain_by_decile(scored: DataFrame) -> DataFrame:
    """Compute cumulative gains per decile of labelled customers, by descending ``probability``.

    ``gain`` is the share of all buyers reached by contacting customers up to and including that
    decile. Ranking is distributed; the unpartitioned windows only process the ten decile rows.
    """
    sort_keys = [desc("probability"), CUSTOMER_KEY_COL]
    ranked, row_count = number_rows(
        scored.select(CUSTOMER_KEY_COL, "probability", LABEL), sort_keys
    )
    decile_index = call_function(
        "div", 10 * (col(POSITION) - 1), lit(max(row_count, 1))
    )
    deciles = ranked.groupBy((decile_index + 1).cast("int").alias("decile")).agg(
        count("*").alias("customers"),
        F.sum(LABEL).alias("buyers"),
        avg(LABEL).alias("buy_rate"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    cumulative_window = Window.orderBy("decile")
    global_window = Window.partitionBy()
    gain = try_divide(
        F.sum("buyers").over(cumulative_window), F.sum("buyers").over(global_window)
    )
    return deciles.withColumns(
        {"contacted": F.sum("customers").over(cumulative_window), "gain": gain}
    )


def _score_holdout(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Fit a random forest and return the holdout customers with their label and probability."""
    experiment = build_experiment(purchases, settings)
    holdout = experiment.split.filter(isnull(FOLD) & (col("train_customers") > 0))
    return experiment.fit(RANDOM_FOREST).predict(holdout)


def forest_gain_by_decile(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Return a random forest's holdout ``gain_by_decile``, or no rows if there is no training data."""
    return gain_by_decile(_score_holdout(purchases, settings))


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the observed purchase rate of labelled customers per equal-width ``probability`` bin.

    Bins include their lower bound, and the last bin also includes 1. Empty bins are omitted.
    ``rate_low`` and ``rate_high`` bound the rate's 95% Wilson interval; a ``mean_probability``
    outside it indicates statistically significant miscalibration.
    """
    bin_start = (
        least(floor(col("probability") * num_bins), lit(num_bins - 1)) / num_bins
    )
    binned = scored.groupBy(bin_start.alias("band_from")).agg(
        count("*").alias("customers"),
        F.sum(LABEL).alias("buyers"),
        avg("probability").alias("mean_probability"),
        avg(LABEL).alias("buy_rate"),
    )
    buyers = col("buyers")
    adjusted_count = col("customers") + _Z_95**2
    centre = (buyers + _Z_95**2 / 2) / adjusted_count
    margin = (
        _Z_95 * sqrt(buyers * (1 - col("buy_rate")) + _Z_95**2 / 4) / adjusted_count
    )
    return binned.withColumns(
        {"rate_low": centre - margin, "rate_high": centre + margin}
    )


def forest_calibration(
    purchases: DataFrame, settings: Settings = DOCUMENTED_SETTINGS
) -> DataFrame:
    """Return a random forest's holdout ``calibration``, or no rows if there is no training data."""
    return calibration(_score_holdout(purchases, settings))


def compare_feature_sets(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compare random forest holdout accuracy for each feature set and label rule on a shared split."""
    spark = purchases.sparkSession
    columns = []
    for name in VARIANTS:
        variant = replace(
            settings, feature_set=name, label_rule=name, include_key=False
        )
        columns += [
            *feature_columns(variant),
            labels.label(variant).alias(f"label_{name}"),
        ]
    history = history_at(extract_visits(purchases), settings.cutoff)
    split = assign_folds(history.select(CUSTOMER_KEY_COL, *columns), settings)

    def evaluate(combination: tuple[str, str]) -> tuple:
        feature_set, label_rule = combination
        experiment = Experiment(
            split, FEATURE_NAMES[feature_set], settings, f"label_{label_rule}"
        )
        forest = experiment.train(RANDOM_FOREST)
        return (
            feature_set,
            label_rule,
            forest.customers,
            forest.positives,
            forest.accuracy,
        )

    schema = """
        feature_set string, label_rule string, customers bigint, positives bigint, accuracy double
    """
    return create_summary_table(
        spark, run_concurrently(spark, evaluate, product(VARIANTS, VARIANTS)), schema
    )


def key_as_input_comparison(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Run model selection without and with the customer key as a feature, on the same folds.

    The key is large-magnitude noise, and the result shows how much it degrades each model.
    This may not generalize to other solvers: MLlib standardizes features when fitting a logistic
    regression, so that model is unaffected here, whereas a solver without scaling would fit poorly.
    """
    spark = purchases.sparkSession
    history = history_at(extract_visits(purchases), settings.cutoff)
    split = assign_folds(
        examples(history, replace(settings, include_key=True)), settings
    )

    def run_model_selection(include_key: bool) -> DataFrame:
        features = feature_names(replace(settings, include_key=include_key))
        scores = selection_table(
            spark, Experiment(split, features, settings).cross_validate()
        )
        return scores.select(lit(include_key).alias("key_as_input"), "*")

    without_key, with_key = run_concurrently(spark, run_model_selection, (False, True))
    return without_key.unionByName(with_key)


def frozen_model_backtest(
    purchases: DataFrame,
    feed: DataFrame,
    cutoffs: Sequence[date],
    settings: Settings = CODED_SETTINGS,
) -> DataFrame:
    """Train a random forest once on the log alone and backtest it at each later cutoff on all data."""
    training_view = View(settings.cutoff, known_until=datetime.min)
    backtest_views = [View(cutoff) for cutoff in cutoffs if cutoff > settings.cutoff]
    history = materialize(
        histories_for_views(
            extract_visits(purchases, feed), [training_view, *backtest_views]
        )
    )
    experiment = Experiment.from_history(history.filter(col("view") == 0), settings)

    outcomes = history.filter(col("view") > 0).select(
        "cutoff", *feature_columns(settings), labels.label(settings).alias(LABEL)
    )
    counts = count_examples(outcomes, ["cutoff", *experiment.features])
    metrics = (
        experiment.fit(RANDOM_FOREST)
        .predict(counts)
        .groupBy("cutoff")
        .agg(
            F.sum(col("negatives") + col("positives")).alias("customers"),
            F.sum("positives").alias("positives"),
            *confusion_counts(),
        )
    )
    accuracy = (col("true_positives") + col("true_negatives")) / col("customers")
    return metrics.withColumn("accuracy", accuracy).drop(
        "true_negatives", "false_negatives"
    )
