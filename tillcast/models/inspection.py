"""Report model parameters and feature importances as DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log1p, var_pop

from tillcast.models.classifiers import LOGISTIC_REGRESSION, Classifier, fit_classifier
from tillcast.models.tally import Tally
from tillcast.operators.features import LABEL
from tillcast.sources.tables import create_summary_table

# Naive Bayes adds this fraction of the largest feature variance to every variance.
VARIANCE_SMOOTHING = 1e-9


def logistic_weights(train_set: Tally) -> DataFrame:
    """Fit a logistic regression and return its weights and L2-regularised loss.

    The result is empty unless both classes are present, as the loss otherwise has no minimum.
    """
    spark = train_set.counts.sparkSession
    schema = "term string, weight double, customers bigint, objective double"
    if not (train_set.positives and train_set.negatives):
        return create_summary_table(spark, [], schema)
    if model := fit_classifier(LOGISTIC_REGRESSION, train_set).model:
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
    else:
        weights = [0.0] * len(train_set.features)
        intercept = math.log(train_set.positives / train_set.negatives)

    terms = dict(zip(train_set.features, weights, strict=True))
    margin = sum((col(name) * weight for name, weight in terms.items()), lit(intercept))
    # Numerically stable form of log(1 + exp(margin)) that avoids overflow.
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    loss = F.sum(col("negatives") * softplus + col("positives") * (softplus - margin))
    objective = (
        train_set.counts.agg(loss).first()[0] + sum(weight**2 for weight in weights) / 2
    )
    terms["intercept"] = intercept
    rows = [
        (term, weight, train_set.examples, objective) for term, weight in terms.items()
    ]
    return create_summary_table(spark, rows, schema)


def gaussian_parameters(examples_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Compute the Gaussian naive Bayes prior, mean and variance per label and feature.

    These closed-form values match the MLlib model's parameters, without the rounding error that
    its sums of squares introduce for a constant feature.
    """
    moments_df = (
        examples_df.unpivot(LABEL, list(features), "feature", "value")
        .groupBy(LABEL, "feature")
        .agg(
            count("*").alias("customers"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
    )
    feature_window = Window.partitionBy("feature")
    prior = col("prior")
    mean = col("mean")
    variance = col("variance")
    # Total variance is the within-class variance plus the between-class variance.
    pooled_df = (
        moments_df.withColumn(
            "prior", col("customers") / F.sum("customers").over(feature_window)
        )
        .withColumn("offset", mean - F.sum(prior * mean).over(feature_window))
        .withColumn(
            "pooled",
            F.sum(prior * (variance + F.pow("offset", 2))).over(feature_window),
        )
    )
    smoothing = VARIANCE_SMOOTHING * F.max("pooled").over(Window.partitionBy())
    return pooled_df.select(
        LABEL,
        "feature",
        "customers",
        "prior",
        "mean",
        (variance + smoothing).alias("variance"),
    )


def feature_importances(spark: SparkSession, forest: Classifier) -> DataFrame:
    """Rank a random forest's features by normalised Gini importance."""
    importances = [0.0] * len(forest.features)
    if forest.model:
        importances = forest.model.featureImportances.toArray().tolist()
    ranked = sorted(
        zip(forest.features, importances, strict=True), key=lambda pair: -pair[1]
    )
    rows = [(*pair, position) for position, pair in enumerate(ranked, start=1)]
    return create_summary_table(
        spark, rows, "feature string, importance double, position int"
    )
