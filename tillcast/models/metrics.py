"""Classification metrics computed from aggregated example counts."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when

from tillcast.functions.amounts import sum_or_zero
from tillcast.models.classifiers import Classifier

_PROBABILITY_EPSILON = 1e-15


class ConfusionMatrix(NamedTuple):
    """Example counts by prediction and label. Ratios are None if there are no examples."""

    true_positives: int
    false_positives: int
    true_negatives: int
    false_negatives: int

    @property
    def customers(self) -> int:
        return sum(self)

    @property
    def positives(self) -> int:
        return self.true_positives + self.false_negatives

    @property
    def correct(self) -> int:
        return self.true_positives + self.true_negatives

    @property
    def accuracy(self) -> float | None:
        return self.correct / self.customers if self.customers else None

    @property
    def majority_share(self) -> float | None:
        """Baseline accuracy of always predicting the majority class."""
        majority_count = max(self.positives, self.customers - self.positives)
        return majority_count / self.customers if self.customers else None


def confusion_counts() -> list[Column]:
    """Build an aggregate per ``ConfusionMatrix`` field for example counts with a ``prediction``."""
    cells = ((1, "positives"), (1, "negatives"), (0, "negatives"), (0, "positives"))
    return [
        sum_or_zero(when(col("prediction") == prediction, col(count_col))).alias(name)
        for name, (prediction, count_col) in zip(
            ConfusionMatrix._fields, cells, strict=True
        )
    ]


def compute_confusion_matrix(
    classifier: Classifier, counts_df: DataFrame
) -> ConfusionMatrix:
    """Evaluate a classifier on aggregated example counts."""
    return ConfusionMatrix(
        *classifier.predict(counts_df).agg(*confusion_counts()).first()
    )


def mean_accuracy(folds: Sequence[ConfusionMatrix]) -> float | None:
    """Return the unweighted mean accuracy of non-empty folds, summed exactly to preserve ties."""
    accuracies = [
        Fraction(fold.correct, fold.customers) for fold in folds if fold.customers
    ]
    return float(sum(accuracies) / len(accuracies)) if accuracies else None


def log_loss(classifier: Classifier, counts_df: DataFrame) -> float | None:
    """Compute the mean negative log likelihood from aggregated example counts."""

    def clipped_neg_log(probability: Column) -> Column:
        return -log(greatest(probability, lit(_PROBABILITY_EPSILON)))

    probability, positives, negatives = map(
        col, ("probability", "positives", "negatives")
    )
    loss = F.sum(
        positives * clipped_neg_log(probability)
        + negatives * clipped_neg_log(1 - probability)
    )
    return (
        classifier.predict(counts_df)
        .agg(loss / F.sum(positives + negatives))
        .first()[0]
    )
