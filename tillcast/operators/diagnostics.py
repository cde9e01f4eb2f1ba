"""Model-independent diagnostics for labels, features and feature stability."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    get,
    inline,
    isnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillcast.functions.expressions import typed_literal
from tillcast.functions.gaps import (
    GAP_SIGNALS,
    coded_features,
    purchase_gap_days,
    documented_features,
    fill_missing_features,
)
from tillcast.functions.labels import gap_label, label, week_label
from tillcast.functions.times import date_literal
from tillcast.operators.features import LABEL
from tillcast.operators.history import View, histories_for_views
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.settings import CODED_SETTINGS, Settings

DRIFT_FEATURES = ("recency_days", *GAP_SIGNALS)


def label_definition_comparison(
    history: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Cross-tabulate customers by gap label and week label, with the agreement rate per cutoff."""
    gap_positive = gap_label(settings) == 1
    week_positive = week_label(settings) == 1
    counts = history.groupBy("cutoff").agg(
        count("*").alias("customers"),
        count_if(gap_positive & week_positive).alias("both_labels"),
        count_if(gap_positive & ~week_positive).alias("gap_only"),
        count_if(~gap_positive & week_positive).alias("week_only"),
        count_if(~gap_positive & ~week_positive).alias("neither_label"),
    )
    agreement_count = col("both_labels") + col("neither_label")
    return counts.withColumn("agreement", agreement_count / col("customers"))


def baseline_rule_backtest(
    history: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute the confusion matrix and accuracy of three baseline rules per cutoff."""
    days, actual = col("days"), label(settings) == 1
    rules = {
        "nobody": lit(False),
        "bought_last_week": datediff("cutoff", get(days, 0)) <= 7,
        "short_gap": coalesce(purchase_gap_days(days, 0, 1) <= 7, lit(False)),
    }
    scores = (
        struct(
            lit(name).alias("rule_name"),
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
            count_if(~predicted & actual).alias("false_negatives"),
            (count_if(predicted == actual) / count("*")).alias("accuracy"),
        )
        for name, predicted in rules.items()
    )
    per_cutoff = history.groupBy("cutoff").agg(array(*scores).alias("scores"))
    return per_cutoff.select("cutoff", inline("scores"))


def prediction_outcomes(
    predictions: DataFrame, history: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Count the customers who went on to purchase, per ``score_date`` and ``prediction``.

    ``history`` holds their histories at those dates, built from all available data. ``buyers``
    purchased within the horizon of the score date, ``positives`` within that of their prior purchase.
    """
    count_cols = ("customers", "buyers", "positives")
    outcomes = history.select(
        CUSTOMER_KEY_COL,
        col("cutoff").alias("score_date"),
        (week_label(settings) == 1).alias("buyers"),
        (gap_label(settings) == 1).alias("positives"),
    )
    with_outcomes = predictions.join(outcomes, [CUSTOMER_KEY_COL, "score_date"], "left")

    def count_class_outcomes(predicted_class: int) -> Column:
        counts = (
            count_if((col("prediction") == predicted_class) & col(n)).alias(n)
            for n in count_cols
        )
        return struct(lit(predicted_class).alias("prediction"), *counts)

    by_week = with_outcomes.withColumn("customers", lit(True)).groupBy("score_date")
    class_counts = by_week.agg(
        array(count_class_outcomes(0), count_class_outcomes(1)).alias("classes")
    )
    week_window = Window.partitionBy("score_date")
    return class_counts.select("score_date", inline("classes")).select(
        "*",
        try_divide("buyers", "customers").alias("buy_rate"),
        *(F.sum(name).over(week_window).alias(f"week_{name}") for name in count_cols),
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def feature_profile(
    history: DataFrame, settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Profile each ``as_documented`` feature.

    Reports nulls, observed values equal to the fill value, range, mean and label correlation.
    """
    features = documented_features(col("days"), col("cutoff"))
    feature_values = history.select(
        week_label(settings).alias(LABEL),
        *(value.cast("double").alias(name) for name, value in features.items()),
    )
    fill_value = lit(settings.missing_gap)
    profiles = (
        struct(
            lit(name).alias("feature"),
            count_if(isnull(name)).alias("missing"),
            count_if(F.abs(col(name) - fill_value) <= 1e-9).alias("real_99"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
            _correlation(coalesce(name, fill_value), col(LABEL)).alias(
                "label_correlation"
            ),
        )
        for name in features
    )
    return feature_values.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def feature_drift(
    visits: DataFrame, cutoffs: Sequence[date], settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between each cutoff and ``settings.cutoff``.

    Features are whole days, so the distance is exact and histogram size is bounded by the date range.
    """
    days = col("days")
    features = documented_features(days, col("cutoff")) | coded_features(days)
    drift_cols = fill_missing_features(
        {name: features[name] for name in DRIFT_FEATURES}, settings.missing_gap
    )
    histogram = (
        histories_for_views(
            visits, [View(cutoff) for cutoff in sorted({settings.cutoff, *cutoffs})]
        )
        .select(col("cutoff").alias("taken_at"), *drift_cols)
        .unpivot("taken_at", None, "feature", "value")
        .groupBy("taken_at", "feature", "value")
        .count()
    )
    # Replicate the baseline histogram for each cutoff.
    is_baseline = col("taken_at") == date_literal(settings.cutoff)
    comparison_cutoffs = when(
        is_baseline, typed_literal(list(cutoffs), "array<date>")
    ).otherwise(array("taken_at"))
    paired_counts = histogram.withColumn(
        "cutoff", explode(comparison_cutoffs)
    ).withColumns(
        {
            "own": when(col("taken_at") == col("cutoff"), col("count")).otherwise(0),
            "baseline": when(is_baseline, col("count")).otherwise(0),
        }
    )
    window = Window.partitionBy("cutoff", "feature")

    def empirical_cdf(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col).over(window.orderBy("value")),
            F.sum(count_col).over(window),
        )

    return (
        paired_counts.withColumn(
            "apart", F.abs(empirical_cdf("own") - empirical_cdf("baseline"))
        )
        .groupBy("cutoff", "feature")
        .agg(
            F.sum("own").alias("customers"),
            try_divide(F.sum(col("own") * col("value")), F.sum("own")).alias(
                "mean_value"
            ),
            F.max("apart").alias("distance"),
        )
        .filter(col("customers") > 0)
    )


def late_row_restatement(
    visits: DataFrame, runs: Sequence[View], settings: Settings = CODED_SETTINGS
) -> DataFrame:
    """Count the training rows per run that late-arriving deliveries would have added or changed."""
    restated_views = [View(run.cutoff) for run in runs]
    features = coded_features(col("days"))
    gap_features = {name: features[name] for name in GAP_SIGNALS}
    training_rows = histories_for_views(visits, [*runs, *restated_views]).select(
        CUSTOMER_KEY_COL,
        "cutoff",
        "view",
        *fill_missing_features(gap_features, settings.missing_gap),
        label(settings).alias(LABEL),
    )
    # Histories are already partitioned by customer, so comparing the two views needs no shuffle.
    customers = training_rows.groupBy(CUSTOMER_KEY_COL, "cutoff").agg(
        (F.min("view") < len(runs)).alias("known"),
        *(
            (F.min(name) != F.max(name)).alias(f"{name}_differs")
            for name in (*gap_features, LABEL)
        ),
    )
    features_changed = col("day_difference_differs") | col("day_difference_2_differs")
    all_cutoffs = visits.sparkSession.range(1, numPartitions=1).select(
        explode(typed_literal([run.cutoff for run in runs], "array<date>")).alias(
            "cutoff"
        )
    )
    return (
        customers.unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("cutoff")
        .agg(
            count_if("known").alias("known_customers"),
            count_if(~col("known")).alias("missed_customers"),
            count_if(features_changed).alias("changed_features"),
            count_if("label_differs").alias("changed_labels"),
        )
    )
