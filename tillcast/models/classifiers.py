"""Logistic regression, naive Bayes and random forest classifiers, selected by name."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from tillcast.models.tally import WEIGHT, Tally
from tillcast.operators.features import LABEL
from tillcast.settings import CODED_SETTINGS, Settings

LOGISTIC_REGRESSION = "logistic_regression"
NAIVE_BAYES = "naive_bayes"
RANDOM_FOREST = "random_forest"

TREES = 100
# The maximum tree depth that MLlib supports.
MAX_DEPTH = 30
# Every forest task keeps statistics for all active tree nodes, so small tasks are inefficient.
ROWS_PER_FOREST_TASK = 25_000

Scaling = Sequence[tuple[float, float]]


def feature_vector(features: Sequence[str], scaling: Scaling | None = None) -> Column:
    """Assemble the MLlib ``features`` vector, standardised by (mean, stddev) pairs if given."""
    values = [col(name).cast("double") for name in features]
    if scaling:
        pairs = zip(values, scaling, strict=True)
        values = [(value - mean) / stddev for value, (mean, stddev) in pairs]
    metadata = {"ml_attr": {"num_attrs": len(values)}}
    return array_to_vector(array(*values)).alias("features", metadata=metadata)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature names.

    If the training data was degenerate, ``model`` is None and ``base_rate`` is the predicted
    probability for every row.
    """

    name: str
    features: tuple[str, ...]
    base_rate: float = 0.0
    model: Model | None = None
    scaling: Scaling | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1, and ``prediction``: 1 if it exceeds 0.5, else 0."""
        if self.model is None:
            scored_df = df.withColumn("probability", lit(self.base_rate))
        else:
            input_df = df.select("*", feature_vector(self.features, self.scaling))
            probability = vector_to_array(col("probability"))[1].alias("probability")
            scored_df = self.model.transform(input_df).select(*df.columns, probability)
        return scored_df.withColumn(
            "prediction", (col("probability") > 0.5).cast("int")
        )


def fit_without_summary(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    The summary references the SparkSession. It would be sent to the executors with every prediction
    task, and cannot be serialised at all once the session has used an ``Observation``.
    """
    model = estimator.fit(df)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def _to_mllib_input(
    df: DataFrame, features: Sequence[str], *extra_cols: str
) -> DataFrame:
    # Declaring the two classes saves MLlib a pass to count them.
    label = col(LABEL).alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    return df.select(feature_vector(features), label, *extra_cols)


def _fit_logistic_regression(tally: Tally, settings: Settings) -> Model:
    """Fit logistic regression with an L2 penalty (C = 1) on unscaled features.

    MLlib averages the loss, so ``regParam`` is 1 / the number of examples.
    """
    estimator = LogisticRegression(
        regParam=1 / tally.examples,
        standardization=False,
        maxIter=100,
        tol=1e-9,
        weightCol=WEIGHT,
    )
    return fit_without_summary(
        estimator, _to_mllib_input(tally.weighted(), tally.features, WEIGHT)
    )


def _fit_naive_bayes(tally: Tally, settings: Settings) -> Model:
    """Fit Gaussian naive Bayes with the observed class frequencies as priors."""
    estimator = NaiveBayes(modelType="gaussian", smoothing=0.0, weightCol=WEIGHT)
    return fit_without_summary(
        estimator, _to_mllib_input(tally.weighted(), tally.features, WEIGHT)
    )


class _ForestModel(RandomForestClassificationModel):
    # PySpark finds a model's parameters by reading all its attributes except plain properties.
    # As a cached property, this one would wrap every tree after every fit, which takes seconds.
    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def _prepare_forest_input(tally: Tally, settings: Settings) -> DataFrame:
    """Sample the forest's training rows, with deterministic partitioning and ordering."""
    sample_df = tally.sample(settings.max_training_rows, settings.seed)
    num_partitions = math.ceil(settings.max_training_rows / ROWS_PER_FOREST_TASK)
    return sample_df.repartition(
        num_partitions, *sample_df.columns
    ).sortWithinPartitions(*sample_df.columns)


def _fit_random_forest(tally: Tally, settings: Settings) -> Model:
    """Fit fully grown, bootstrapped Gini trees that consider sqrt(num_features) per split."""
    estimator = _Forest(
        numTrees=TREES,
        maxDepth=MAX_DEPTH,
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(math.isqrt(len(tally.features))),
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return fit_without_summary(
        estimator,
        _to_mllib_input(_prepare_forest_input(tally, settings), tally.features),
    )


_FIT_FUNCTIONS: dict[str, Callable[[Tally, Settings], Model]] = {
    LOGISTIC_REGRESSION: _fit_logistic_regression,
    NAIVE_BAYES: _fit_naive_bayes,
    RANDOM_FOREST: _fit_random_forest,
}
# Ties between models are broken in favour of the one listed first.
MODEL_NAMES = tuple(_FIT_FUNCTIONS)


def require_model_name(name: str) -> str:
    """Return ``name`` if valid; otherwise raise a ValueError listing the available models."""
    if name not in _FIT_FUNCTIONS:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
        )
    return name


def fit_classifier(
    name: str, tally: Tally, settings: Settings = CODED_SETTINGS
) -> Classifier:
    """Fit the named model.

    With only one class or one distinct feature vector, every model reduces to the base rate. MLlib
    is skipped in both cases, because its naive Bayes gives incorrect results for them.
    """
    fit_fn = _FIT_FUNCTIONS[require_model_name(name)]
    is_trainable = tally.negatives > 0 and tally.positives > 0 and tally.vectors > 1
    base_rate = tally.positives / max(tally.examples, 1)
    return Classifier(
        name,
        tally.features,
        base_rate,
        fit_fn(tally, settings) if is_trainable else None,
    )
