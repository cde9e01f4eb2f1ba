"""Summary tables of validation results, with one row per model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.experiment import CrossValidationResult, TrainingResult
from tillcast.models.metrics import mean_accuracy
from tillcast.sources.tables import create_summary_table


def validation_table(
    spark: SparkSession, results: Iterable[TrainingResult]
) -> DataFrame:
    """Summarise each model's holdout confusion matrix, accuracy and majority-class baseline."""
    schema = """
        model string, train_customers bigint, validation_customers bigint,
        true_positives bigint, false_positives bigint, true_negatives bigint,
        false_negatives bigint, accuracy double, majority_share double
    """
    rows = (
        (
            classifier.name,
            train_customers,
            holdout.customers,
            *holdout,
            holdout.accuracy,
            holdout.majority_share,
        )
        for classifier, train_customers, _, holdout in results
    )
    return create_summary_table(spark, rows, schema)


def selection_table(spark: SparkSession, results: CrossValidationResult) -> DataFrame:
    """Summarise each model's per-fold and mean accuracy, and flag the best model."""
    fold_count = len(results.folds[results.winner])
    accuracy_fields = ", ".join(f"accuracy_{fold} double" for fold in range(fold_count))
    schema = f"""
        model string, model_order int, train_customers bigint, {accuracy_fields},
        mean_accuracy double, is_best boolean
    """
    rows = (
        (
            model_name,
            model_order,
            sum(fold.customers for fold in folds),
            *(fold.accuracy for fold in folds),
            mean_accuracy(folds),
            model_name == results.winner,
        )
        for model_order, (model_name, folds) in enumerate(
            results.folds.items(), start=1
        )
    )
    return create_summary_table(spark, rows, schema)
