"""Pipelines that predict which customers will buy next week.

A prediction job writes ``predictions`` (semicolon-delimited text), ``validation`` (holdout
metrics) and, if it ran model selection, ``selection`` (per-fold accuracy) to its output folder.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillcast.functions.times import date_literal
from tillcast.models.classifiers import RANDOM_FOREST, Classifier, require_model_name
from tillcast.models.experiment import Experiment, TrainingResult
from tillcast.models.store import load_model, save_model
from tillcast.models.summaries import selection_table, validation_table
from tillcast.operators.cleaning import filter_before, extract_visits, with_clean_keys
from tillcast.operators.exports import (
    STANDARD_FORMAT,
    CheckedExports,
    ExportFormat,
    ExportValidationError,
)
from tillcast.operators.features import feature_columns
from tillcast.operators.history import histories_at, history_at
from tillcast.plans.loading import quarantine_bad_records
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.session import materialize, run_concurrently
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources.exports import read_exports
from tillcast.sources.predictions import write_ordered_file, write_predictions
from tillcast.sources.tables import write_table

log = logging.getLogger(__name__)

# Sentinel model name: select the best model by cross-validation.
BEST = "best"


class PredictionResult(NamedTuple):
    """Predictions and the trained model that produced them."""

    predictions: DataFrame
    trained: TrainingResult


def score(
    classifier: Classifier,
    history: DataFrame,
    settings: Settings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's key, ``keep`` columns, features, ``probability`` and ``prediction``."""
    return classifier.predict(
        history.select(CUSTOMER_KEY_COL, *keep, *feature_columns(settings))
    )


def build_experiment(
    purchases: DataFrame, settings: Settings = CODED_SETTINGS
) -> Experiment:
    """Build labelled examples from the purchase log at the cutoff and split them for training."""
    return Experiment.from_history(
        history_at(extract_visits(purchases), settings.cutoff), settings
    )


def select_model(experiment: Experiment, output: str) -> tuple[str, DataFrame]:
    """Cross-validate the models, write their scores, and return the best model's name and the scores."""
    cv_results = experiment.cross_validate()
    log.info("Cross-validation picked %s", cv_results.winner)
    return cv_results.winner, write_table(
        selection_table(experiment.spark, cv_results), output
    )


def read_selected_model_name(spark: SparkSession, path: str) -> str:
    """Read the best model's name from the ``select_model`` output at ``path``."""
    return spark.read.parquet(path).filter("is_best").first()["model"]


def predict(
    purchases: DataFrame,
    output: str,
    settings: Settings = CODED_SETTINGS,
    model_name: str = RANDOM_FOREST,
    num_files: int | None = None,
    strict: bool = False,
) -> PredictionResult:
    """Train at the cutoff, validate, and predict for every customer at the scoring date.

    ``num_files`` sets the number of prediction files. If ``strict``, an invalid key fails the job
    before anything is written.
    """
    _validate_model_choice(model_name)
    if strict:
        with_clean_keys(purchases, strict=True).agg(F.max(CUSTOMER_KEY_COL)).collect()
    histories = training_and_scoring_histories(extract_visits(purchases), settings)
    scored, trained = train_and_score(histories, output, settings, model_name)
    return PredictionResult(
        write_predictions(scored, f"{output}/predictions", num_files), trained
    )


def predict_from_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    settings: Settings = CODED_SETTINGS,
    model_name: str = RANDOM_FOREST,
    num_files: int | None = None,
    strict: bool = False,
    export_format: ExportFormat = STANDARD_FORMAT,
) -> PredictionResult:
    """Run the ``predict`` pipeline on the valid records of the export files.

    Bad records go to ``output/quarantine``. If ``strict``, any validation error fails the job instead.
    """
    _validate_model_choice(model_name)
    with read_exports(spark, folder, export_format).parsed_once(
        CUSTOMER_KEY_COL, PURCHASE_TIME_COL
    ) as exports:
        if strict:
            exports.require_loadable()
        quarantine_bad_records(exports, f"{output}/quarantine")
        histories = training_and_scoring_histories(
            extract_visits(exports.good_records()), settings
        )
    scored, trained = train_and_score(histories, output, settings, model_name)
    return PredictionResult(
        write_predictions(scored, f"{output}/predictions", num_files), trained
    )


def deliver(
    exports: CheckedExports, output: str, settings: Settings = CODED_SETTINGS
) -> PredictionResult:
    """Write a single sorted predictions file, or fail before writing on any validation error.

    Customers are sorted by first purchase time. If the training set is empty, none are written.
    """
    exports.require_loadable()
    first_purchase = F.min(PURCHASE_TIME_COL).alias("first_purchase_at")
    histories = training_and_scoring_histories(
        extract_visits(exports.good_records()), settings, first_purchase
    )
    scored, trained = train_and_score(
        histories, output, settings, keep=["first_purchase_at"]
    )
    scored = scored.filter(lit(trained.train_customers > 0))
    lines = write_ordered_file(
        scored, f"{output}/predictions", "first_purchase_at", CUSTOMER_KEY_COL
    )
    return PredictionResult(lines, trained)


def deliver_faultless(
    exports: CheckedExports, output: str, settings: Settings = CODED_SETTINGS
) -> PredictionResult:
    """Run ``deliver`` on all exports, falling back to only the valid files if validation fails.

    ``output/left_out`` holds the validation results of the rejected files.
    """
    validation_results = materialize(exports.verdicts())
    try:
        result = deliver(exports, output, settings)
    except ExportValidationError as error:
        log.warning("Going on with the faultless files only: %s", error)
        result = deliver(
            exports.only(validation_results.filter("loadable")), output, settings
        )
    write_table(validation_results.filter("NOT loadable"), f"{output}/left_out")
    return result


def _validate_model_choice(model_name: str) -> None:
    if model_name != BEST:
        require_model_name(model_name)


def training_and_scoring_histories(
    visits: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Materialize the training and scoring histories with one scan and one shuffle of the visits."""
    return materialize(
        histories_at(visits, [settings.cutoff, settings.scoring_date], *extra_aggs)
    )


def train_and_score(
    histories: DataFrame,
    output: str,
    settings: Settings,
    model_name: str = RANDOM_FOREST,
    keep: Sequence[str] = (),
) -> PredictionResult:
    """Train, write holdout metrics and score, given the output of ``training_and_scoring_histories``."""
    training_history = histories.filter(col("cutoff") == date_literal(settings.cutoff))
    scoring_history = histories.filter(
        col("cutoff") == date_literal(settings.scoring_date)
    )
    experiment = Experiment.from_history(training_history, settings)
    if model_name == BEST:
        model_name, _ = select_model(experiment, f"{output}/selection")
    trained = experiment.train(model_name)
    write_table(validation_table(experiment.spark, [trained]), f"{output}/validation")
    return PredictionResult(
        score(trained.classifier, scoring_history, settings, keep), trained
    )


def train_and_save(
    purchases: DataFrame,
    models_path: str,
    model_names: Iterable[str],
    settings: Settings = CODED_SETTINGS,
) -> list[TrainingResult]:
    """Train the named models on the same split and save each to ``models_path/<name>``."""
    model_names = [require_model_name(name) for name in model_names]
    experiment = build_experiment(purchases, settings)

    def train(name: str) -> TrainingResult:
        trained = experiment.train(name)
        save_model(
            experiment.spark, f"{models_path}/{name}", trained.classifier, settings
        )
        return trained

    return list(run_concurrently(experiment.spark, train, model_names))


def score_with_saved_models(
    visits: DataFrame,
    models_path: str,
    model_names: Iterable[str],
    as_of: date,
    output: str,
) -> dict[str, DataFrame]:
    """Score the customers in ``visits`` as of a date, using previously saved models.

    Each model's predictions overwrite ``output/<name>``. Returns the scored rows by model name.
    """
    spark = visits.sparkSession
    model_names = [require_model_name(name) for name in model_names]
    paths = [f"{models_path}/{name}" for name in model_names]
    saved_models = list(
        run_concurrently(spark, lambda path: load_model(spark, path), paths)
    )
    history = materialize(history_at(filter_before(visits, as_of), as_of))

    def score_and_write(model: tuple[Classifier, Settings]) -> DataFrame:
        classifier, settings = model
        scored = materialize(score(classifier, history, settings))
        write_predictions(scored, f"{output}/{classifier.name}")
        return scored

    return dict(
        zip(
            model_names,
            run_concurrently(spark, score_and_write, saved_models),
            strict=True,
        )
    )
