"""Weekly model training and publishing jobs.

A run is an ``View`` over the log and the feed records received before it started. Each job
records a run in its ``runs`` table as the final step, so on restart it skips recorded runs and
retries the rest. The log is shuffled once, regardless of how many runs are pending.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.times import date_literal
from tillcast.models.classifiers import RANDOM_FOREST, fit_classifier
from tillcast.models.experiment import Experiment, TrainingResult
from tillcast.models.metrics import compute_confusion_matrix
from tillcast.models.perceptron import fine_tune
from tillcast.models.store import SavedModel, load_model, save_model
from tillcast.models.tally import Tally, count_examples
from tillcast.operators.diagnostics import prediction_outcomes
from tillcast.operators.features import examples, feature_names, feature_schema
from tillcast.operators.history import View, histories_for_views
from tillcast.operators.sampling import is_in_stable_holdout
from tillcast.plans.prediction import PredictionResult, score
from tillcast.schema import CUSTOMER_KEY_COL
from tillcast.session import materialize, run_concurrently
from tillcast.settings import CODED_SETTINGS, Settings
from tillcast.sources.batch_table import UpsertTable
from tillcast.sources.predictions import publish_predictions
from tillcast.sources.tables import divided, create_summary_table, write_partitions


class ModelRejectedError(RuntimeError):
    """Raised when a model's holdout accuracy is too low to publish its predictions."""


@contextmanager
def _materialize_view_histories(
    known: DataFrame, views: Sequence[View]
) -> Iterator[dict[View, DataFrame]]:
    """Compute all views' histories in one pass, partitioned by view so each can be read separately."""
    if not views:
        yield {}
        return
    views = list(dict.fromkeys(views))
    with divided(histories_for_views(known, views), "view") as histories:
        yield {
            view: histories.filter(col("view") == index)
            for index, view in enumerate(views)
        }


class _WeeklyJob:
    """Base class for jobs that store models and a table of completed ``runs``, one row per cutoff."""

    RUNS_SCHEMA = """
        cutoff date, customers bigint, positives bigint,
        validation_customers bigint, accuracy double
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = CODED_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.runs = UpsertTable(
            spark, f"{folder}/runs", self.RUNS_SCHEMA, key=["cutoff"]
        )

    def model_path(self, cutoff: date) -> str:
        """Return the path of the model for ``cutoff``."""
        return f"{self.folder}/models/cutoff={cutoff}"

    def finished(self) -> set[date]:
        """Return the cutoffs of the completed runs."""
        return {row.cutoff for row in self.runs.read("cutoff").collect()}

    def _due(self, runs: Sequence[View], again: bool = False) -> list[View]:
        finished = set() if again else self.finished()
        return [run for run in sorted(runs) if run.cutoff not in finished]

    def _each_run(
        self, runs: Sequence[View], prepare: Callable, commit: Callable
    ) -> None:
        """Prepare the runs concurrently and commit them sequentially, in order."""
        with closing(run_concurrently(self.spark, prepare, runs)) as results:
            for run, result in zip(runs, results, strict=True):
                commit(run, result)

    def _record(self, *values) -> None:
        self.runs.upsert(create_summary_table(self.spark, [values], self.RUNS_SCHEMA))

    def _record_forest(self, run: View, forest: TrainingResult) -> None:
        holdout_size = forest.holdout.customers
        self._record(
            run.cutoff,
            forest.customers,
            forest.positives,
            holdout_size,
            forest.accuracy,
        )

    def _train_forest(self, run: View, history: DataFrame) -> TrainingResult:
        return Experiment.from_history(history, self.settings.at(run.cutoff)).train(
            RANDOM_FOREST
        )


class WeeklyRetraining(_WeeklyJob):
    """Trains and saves a new random forest for every run and records its holdout accuracy."""

    def run(
        self, known: DataFrame, runs: Sequence[View], again: bool = False
    ) -> DataFrame:
        """Execute the pending runs, or all given runs if ``again``, and return the runs table."""
        pending = self._due(runs, again)
        with _materialize_view_histories(known, pending) as histories:
            self._each_run(
                pending,
                lambda run: self._train(run, histories[run]),
                self._record_forest,
            )
        return self.runs.read()

    def _train(self, run: View, history: DataFrame) -> TrainingResult:
        forest = self._train_forest(run, history)
        settings = self.settings.at(run.cutoff)
        save_model(self.spark, self.model_path(run.cutoff), forest.classifier, settings)
        return forest


class WeeklyPublishing(_WeeklyJob):
    """Trains, validates, scores and publishes predictions for each week.

    ``predictions/score_date=<date>`` holds each week's semicolon-delimited files, ``scores`` the
    same rows with their features, and ``current`` the latest prediction for each customer.
    """

    CURRENT_SCHEMA = "contact_key string, score_date date, prediction int"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = CODED_SETTINGS,
        min_accuracy: float = 0,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.min_accuracy = min_accuracy
        self.current = UpsertTable(
            spark,
            f"{folder}/current",
            self.CURRENT_SCHEMA,
            key=[CUSTOMER_KEY_COL],
            precedence=["score_date"],
        )

    def run(
        self, known: DataFrame, runs: Sequence[View], again: bool = False
    ) -> DataFrame:
        """Publish the pending runs, or all given runs if ``again``, and return all scores."""
        pending = self._due(runs, again)
        with _materialize_view_histories(
            known, [*pending, *map(self._scoring_view, pending)]
        ) as histories:
            self._each_run(
                pending,
                lambda run: self._train_and_score(run, histories),
                self._publish,
            )
        return self.scores()

    def score_dates(self) -> list[date]:
        """Return the dates for which predictions have been published."""
        return [
            self.settings.at(cutoff).scoring_date for cutoff in sorted(self.finished())
        ]

    def report_outcomes(
        self, known: DataFrame, score_date: date | None = None
    ) -> DataFrame:
        """Compare published predictions with subsequent visits, for all weeks or only ``score_date``.

        Does not retrain or rescore. Only the selected weeks' ``outcomes`` partitions are overwritten.
        """
        weeks = [week for week in self.score_dates() if score_date in (None, week)]
        if score_date and not weeks:
            raise FileNotFoundError(
                f"{self.folder} has no predictions for {score_date}"
            )
        actuals = histories_for_views(known, [View(week) for week in weeks])
        published = self.scores().filter(col("score_date").isin(weeks))
        outcomes = prediction_outcomes(published, actuals, self.settings)
        return write_partitions(
            outcomes, f"{self.folder}/outcomes", "score_date", weeks
        )

    def scores(self) -> DataFrame:
        """Return every published prediction with its ``score_date``, features and probability."""
        feature_fields = feature_schema(self.settings)
        prediction_fields = "probability double, prediction int"
        schema = f"contact_key string, {feature_fields}, {prediction_fields}, score_date date"
        published_dates = self.score_dates()
        if not published_dates:
            return create_summary_table(self.spark, [], schema)
        stored_scores = self.spark.read.schema(schema).parquet(f"{self.folder}/scores")
        return stored_scores.filter(col("score_date").isin(published_dates))

    def _scoring_view(self, run: View) -> View:
        return View(self.settings.at(run.cutoff).scoring_date, run.known_until)

    def _train_and_score(
        self, run: View, histories: dict[View, DataFrame]
    ) -> PredictionResult:
        forest = self._train_forest(run, histories[run])
        if (forest.accuracy or 0) < self.min_accuracy:
            raise ModelRejectedError(
                f"The forest of {run.cutoff} has a hold-out accuracy of {forest.accuracy}, "
                f"under the required {self.min_accuracy}"
            )
        scored = score(
            forest.classifier, histories[self._scoring_view(run)], self.settings
        )
        return PredictionResult(materialize(scored), forest)

    def _publish(self, run: View, result: PredictionResult) -> None:
        score_date = self._scoring_view(run).cutoff
        scored = result.predictions.withColumn("score_date", date_literal(score_date))
        write_partitions(scored, f"{self.folder}/scores", "score_date", [score_date])
        publish_predictions(scored, f"{self.folder}/predictions", score_date)
        self.current.upsert(scored)
        self._record_forest(run, result.trained)


class _Challenger(NamedTuple):
    """A run's newly trained random forest and the holdout example counts used to evaluate it."""

    forest: TrainingResult
    held_out: DataFrame


class WeeklyPromotion(_WeeklyJob):
    """Trains a challenger random forest per run and promotes it only if it beats the live model.

    Both are evaluated on the run's holdout set. Holdout assignment is stable across runs, so those
    customers never leak into training. A model goes live when its run is recorded, after it is saved.
    """

    RUNS_SCHEMA = """
        cutoff date, customers bigint, positives bigint, validation_customers bigint,
        new_correct bigint, live_correct bigint, live_cutoff date
    """

    def run(self, known: DataFrame, runs: Sequence[View]) -> DataFrame:
        """Execute the pending runs in order and return the table of promotion decisions."""
        pending = self._due(runs)
        with _materialize_view_histories(known, pending) as histories:
            self._each_run(
                pending, lambda run: self._train(run, histories[run]), self._decide
            )
        return self.runs.read()

    def live_cutoff(self, before: date = date.max) -> date | None:
        """Return the live model's cutoff, now or prior to ``before``, or None if there is none."""
        decisions = self.runs.read("cutoff", "live_cutoff").collect()
        prior_decisions = [
            decision for decision in decisions if decision.cutoff < before
        ]
        return max(prior_decisions).live_cutoff if prior_decisions else None

    def live_model(self) -> SavedModel:
        """Load the model currently being served."""
        if cutoff := self.live_cutoff():
            return load_model(self.spark, self.model_path(cutoff))
        raise FileNotFoundError(f"No forest has gone live in {self.folder}")

    def _train(self, run: View, history: DataFrame) -> _Challenger:
        settings = self.settings.at(run.cutoff)
        features = feature_names(self.settings)
        dataset = examples(history, settings)
        is_holdout = is_in_stable_holdout(settings)
        tally = Tally.of_examples(dataset.filter(~is_holdout), features)
        holdout = materialize(count_examples(dataset.filter(is_holdout), features))
        forest = fit_classifier(RANDOM_FOREST, tally, settings)
        if tally.examples:
            save_model(self.spark, self.model_path(run.cutoff), forest, settings)
        trained = TrainingResult(
            forest,
            tally.examples,
            tally.positives,
            compute_confusion_matrix(forest, holdout),
        )
        return _Challenger(trained, holdout)

    def _decide(self, run: View, challenger: _Challenger) -> None:
        forest, holdout = challenger
        live_cutoff = self.live_cutoff(before=run.cutoff)
        live_correct = None
        if live_cutoff:
            live_classifier = load_model(
                self.spark, self.model_path(live_cutoff)
            ).classifier
            live_correct = compute_confusion_matrix(live_classifier, holdout).correct
        new_correct = forest.holdout.correct if forest.train_customers else None
        if new_correct is not None and (
            live_correct is None or new_correct > live_correct
        ):
            live_cutoff = run.cutoff
        counts = forest.customers, forest.positives, forest.holdout.customers
        self._record(run.cutoff, *counts, new_correct, live_correct, live_cutoff)


class WeeklyFineTuning(_WeeklyJob):
    """Fine-tunes a perceptron across runs, warm-starting each from the previously saved weights."""

    RUNS_SCHEMA = """
        cutoff date, customers bigint, positives bigint, warm_start boolean,
        start_loss double, end_loss double, accuracy double
    """

    def run(self, known: DataFrame, runs: Sequence[View]) -> DataFrame:
        """Execute the pending runs in order and return the runs table."""
        finished = self.finished()
        with _materialize_view_histories(known, self._due(runs)) as histories:
            for (cutoff, _), history in histories.items():
                if not history.isEmpty():
                    previous_cutoff = max(
                        (day for day in finished if day < cutoff), default=None
                    )
                    self._tune(
                        cutoff, examples(history, self.settings), previous_cutoff
                    )
                    finished.add(cutoff)
        return self.runs.read()

    def _tune(
        self, cutoff: date, dataset: DataFrame, previous_cutoff: date | None
    ) -> None:
        features = feature_names(self.settings)
        is_holdout = is_in_stable_holdout(self.settings)
        base_model = (
            load_model(self.spark, self.model_path(previous_cutoff)).classifier
            if previous_cutoff
            else None
        )

        training = dataset.filter(~is_holdout)
        tally = Tally.of_examples(training, features)
        perceptron, start_loss, end_loss = fine_tune(
            base_model, training, tally, self.settings.seed
        )
        holdout_metrics = compute_confusion_matrix(
            perceptron, count_examples(dataset.filter(is_holdout), features)
        )

        save_model(
            self.spark, self.model_path(cutoff), perceptron, self.settings.at(cutoff)
        )
        customers = tally.examples + holdout_metrics.customers
        positives = tally.positives + holdout_metrics.positives
        is_warm_start = previous_cutoff is not None
        self._record(
            cutoff,
            customers,
            positives,
            is_warm_start,
            start_loss,
            end_loss,
            holdout_metrics.accuracy,
        )
