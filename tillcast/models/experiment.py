"""Train, cross-validate and evaluate classifiers on a single train/holdout split."""

import logging
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tillcast.models.classifiers import MODEL_NAMES, Classifier, fit_classifier
from tillcast.models.metrics import (
    ConfusionMatrix,
    compute_confusion_matrix,
    mean_accuracy,
)
from tillcast.models.tally import Tally, count_examples
from tillcast.operators.features import LABEL, examples, feature_names
from tillcast.operators.sampling import FOLD, assign_folds
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import materialize, run_concurrently
from tillcast.settings import Settings

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """A fitted classifier with its training set counts and holdout confusion matrix."""

    classifier: Classifier
    train_customers: int
    train_positives: int
    holdout: ConfusionMatrix

    @property
    def customers(self) -> int:
        return self.train_customers + self.holdout.customers

    @property
    def positives(self) -> int:
        return self.train_positives + self.holdout.positives

    @property
    def accuracy(self) -> float | None:
        """Holdout accuracy, or None if the training or holdout set is empty."""
        return self.holdout.accuracy if self.train_customers else None


class CrossValidationResult(NamedTuple):
    """Per-fold confusion matrices, keyed by model name in model order."""

    folds: dict[str, list[ConfusionMatrix]]

    @property
    def winner(self) -> str:
        """Name of the model with the highest mean accuracy. Ties go to the first model."""
        return max(
            self.folds,
            key=lambda model_name: mean_accuracy(self.folds[model_name]) or 0,
        )


class Experiment:
    """Fits and evaluates models on examples with a ``fold`` column from ``assign_folds``.

    The examples are scanned once and aggregated by fold and feature vector. Holdout customers
    have a null fold; they are excluded from training and scored only by ``validate``.
    """

    def __init__(
        self,
        split_df: DataFrame,
        features: Sequence[str],
        settings: Settings,
        label_col: str = LABEL,
    ) -> None:
        self.spark = split_df.sparkSession
        self.split = split_df
        self.features = features
        self.settings = settings
        self.counts = materialize(
            count_examples(split_df, [FOLD, *features], label_col)
        )

    @classmethod
    def from_history(cls, history_df: DataFrame, settings: Settings) -> "Experiment":
        """Build examples from the purchase history for one cutoff and assign folds."""
        split_df = assign_folds(examples(history_df, settings), settings)
        return cls(split_df, feature_names(settings), settings)

    def training_side(self, excluded_fold: int | None = None) -> Tally:
        """Return the aggregated training set, optionally excluding one fold."""
        is_training = (
            isnotnull(FOLD) if excluded_fold is None else col(FOLD) != excluded_fold
        )
        return Tally.of_counts(self.counts.filter(is_training), self.features)

    def fit(self, model_name: str) -> Classifier:
        """Fit the named model on the training set."""
        return fit_classifier(model_name, self.training_side(), self.settings)

    def validate(self, classifier: Classifier) -> ConfusionMatrix:
        """Evaluate a classifier on the holdout set."""
        return compute_confusion_matrix(classifier, self.counts.filter(isnull(FOLD)))

    def train(self, model_name: str) -> TrainingResult:
        """Fit the named model on the training set and evaluate it, without refitting afterwards."""
        train_set = self.training_side()
        classifier = fit_classifier(model_name, train_set, self.settings)
        result = TrainingResult(
            classifier,
            train_set.examples,
            train_set.positives,
            self.validate(classifier),
        )
        log.info(
            "%s at %s: hold-out accuracy %s",
            model_name,
            self.settings.cutoff,
            result.accuracy,
        )
        return result

    def _fit_folds(self) -> dict[tuple[str, int], Classifier]:
        """Fit every model once per fold, training on the remaining folds."""
        folds = range(self.settings.folds)
        train_sets = list(run_concurrently(self.spark, self.training_side, folds))
        model_fold_pairs = list(product(MODEL_NAMES, folds))

        def fit_fold(model_and_fold: tuple[str, int]) -> Classifier:
            model_name, fold = model_and_fold
            return fit_classifier(model_name, train_sets[fold], self.settings)

        return dict(
            zip(
                model_fold_pairs,
                run_concurrently(self.spark, fit_fold, model_fold_pairs),
                strict=True,
            )
        )

    def cross_validate(self) -> CrossValidationResult:
        """Run k-fold cross-validation for every model."""
        classifiers = self._fit_folds()

        def evaluate_fold(model_and_fold: tuple[str, int]) -> ConfusionMatrix:
            fold_counts_df = self.counts.filter(col(FOLD) == model_and_fold[1])
            return compute_confusion_matrix(classifiers[model_and_fold], fold_counts_df)

        results = {model_name: [] for model_name in MODEL_NAMES}
        for (model_name, _), result in zip(
            classifiers,
            run_concurrently(self.spark, evaluate_fold, classifiers),
            strict=True,
        ):
            results[model_name].append(result)
        return CrossValidationResult(results)

    def out_of_fold_predictions(self) -> DataFrame:
        """Return each example's out-of-fold prediction per model, or null for holdout examples."""
        classifiers = self._fit_folds()
        result_df = self.split.filter(isnull(FOLD))
        for fold in range(self.settings.folds):
            fold_df = self.split.filter(col(FOLD) == fold)
            for model_name in MODEL_NAMES:
                predictions_df = classifiers[model_name, fold].predict(fold_df)
                fold_df = predictions_df.select(
                    *fold_df.columns, col("prediction").alias(model_name)
                )
            result_df = result_df.unionByName(fold_df, allowMissingColumns=True)
        return result_df.select(CUSTOMER_KEY_COL, LABEL, FOLD, *MODEL_NAMES)
