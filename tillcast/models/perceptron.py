"""A multilayer perceptron that is warm-started from previous weights instead of retrained."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, stddev_pop

from tillcast.models.classifiers import Classifier, feature_vector, fit_without_summary
from tillcast.models.metrics import log_loss
from tillcast.models.tally import Tally
from tillcast.operators.features import LABEL

PERCEPTRON = "perceptron"
HIDDEN_UNITS = 8
FIRST_FIT_ITERATIONS = 50
FINE_TUNING_ITERATIONS = 15


class FineTuningResult(NamedTuple):
    """A perceptron and its mean training log loss before and after fine-tuning."""

    classifier: Classifier
    start_loss: float | None
    end_loss: float | None


def _build_estimator(
    features: Sequence[str], **params
) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=[len(features), HIDDEN_UNITS, 2], **params
    )


def _init_classifier(
    examples_df: DataFrame, features: tuple[str, ...], seed: int
) -> Classifier:
    """Initialise random weights and compute the feature scaling reused by all later fits."""
    moments = examples_df.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    scaling = [(mean or 0.0, max(stddev or 0.0, 1.0)) for mean, stddev in moments]
    # With maxIter=0, MLlib returns its initial weights. The dummy row only supplies the input shape.
    dummy_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(lit([0.0] * len(features))).alias("features"),
        lit(0).alias(LABEL),
    )
    model = fit_without_summary(
        _build_estimator(features, maxIter=0, seed=seed), dummy_df
    )
    return Classifier(PERCEPTRON, features, model=model, scaling=scaling)


def fine_tune(
    previous: Classifier | None, examples_df: DataFrame, train_set: Tally, seed: int
) -> FineTuningResult:
    """Train on ``examples_df``, starting from ``previous`` or from random weights.

    ``train_set`` holds the same examples in aggregated form. MLlib's perceptron does not support
    sample weights, so it is the only model trained on the unaggregated examples.
    """
    initial = previous or _init_classifier(examples_df, train_set.features, seed)
    if not train_set.examples:
        return FineTuningResult(initial, None, None)
    estimator = _build_estimator(
        initial.features,
        initialWeights=initial.model.weights,
        maxIter=FINE_TUNING_ITERATIONS if previous else FIRST_FIT_ITERATIONS,
    )
    train_df = examples_df.select(
        feature_vector(initial.features, initial.scaling), LABEL
    )
    tuned = replace(initial, model=fit_without_summary(estimator, train_df))
    start_loss = log_loss(initial, train_set.counts)
    end_loss = log_loss(tuned, train_set.counts)
    # MLlib averages over blocks of unequal size, so its optimum can have a slightly higher loss here.
    if end_loss > start_loss:
        return FineTuningResult(initial, start_loss, start_loss)
    return FineTuningResult(tuned, start_loss, end_loss)
