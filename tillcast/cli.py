"""The command line: ``python -m tillcast <command>``, or this file through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.classifiers import MODEL_NAMES, RANDOM_FOREST
from tillcast.models.summaries import validation_table
from tillcast.operators.cleaning import filter_before, extract_visits
from tillcast.operators.exports import STANDARD_FORMAT, ExportFormat
from tillcast.operators.features import training_table
from tillcast.operators.history import View, history_at
from tillcast.plans import datasets, loading, prediction, upkeep, weekly
from tillcast.plans.corrections import CorrectedFeatures
from tillcast.plans.forecast import forecast_sales, report_accuracy
from tillcast.plans.reports import REPORTS, write_report
from tillcast.plans.sales_refresh import WeeklySalesReport
from tillcast.queries.catalog import QUERIES
from tillcast.schema import (
    FEED_SCHEMA,
    CUSTOMER_KEY_COL,
    REQUESTS_SCHEMA,
    PURCHASE_TIME_COL,
)
from tillcast.session import build_session
from tillcast.settings import CODED_SETTINGS, DOCUMENTED_SETTINGS, VARIANTS, Settings
from tillcast.sources.exports import read_exports, stream_export_lines
from tillcast.sources.feed import read_parquet_stream
from tillcast.sources.predictions import write_predictions
from tillcast.sources.purchase_log import PurchaseLog
from tillcast.sources.tables import weekly_runs, write_table
from tillcast.streaming import feed, requests
from tillcast.streaming.exports import ExportLoader
from tillcast.streaming.job import StreamJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

INPUT_FORMATS = {
    "parquet": "a Parquet table of purchases",
    "exports": "semicolon files, whose bad records are left out",
    "loaded": "the output of load or stream-exports",
    "merged": "the output of merge-feed",
}

OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "the folder to write"},
    "input-format": {
        "choices": INPUT_FORMATS,
        "default": "parquet",
        "help": "; ".join(
            f"{name}: {meaning}" for name, meaning in INPUT_FORMATS.items()
        ),
    },
    "feed": {"required": True, "help": "the Parquet table or folder of deliveries"},
    "with-feed": {"help": "a Parquet table of deliveries to add to the input"},
    "requests": {
        "required": True,
        "help": "the folder in which Parquet files of requests arrive",
    },
    "date-format": {"help": "a Spark datetime pattern, for exports without ISO dates"},
    "null-tokens": {"nargs": "+", "default": STANDARD_FORMAT.null_tokens},
    "extra-columns": {
        "nargs": "+",
        "default": (),
        "help": "further export columns to keep",
    },
    "keep-all-columns": {
        "action": "store_true",
        "help": "keep any other columns in a map",
    },
    "strict": {
        "action": "store_true",
        "help": "fail at any flaw instead of leaving rows out",
    },
    "skip-faulty": {
        "action": "store_true",
        "help": "leave out whole files instead of failing",
    },
    "parts": {
        "type": int,
        "help": "write this many prediction files instead of one per task",
    },
    "corrections": {
        "required": True,
        "help": "the Parquet table of corrected receipts",
    },
    "score-date": {
        "type": date.fromisoformat,
        "help": "do only the week that starts then",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "where history ends",
    },
    "first-cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first Monday",
    },
    "as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the date to score at",
    },
    "horizon-days": {
        "type": int,
        "default": CODED_SETTINGS.horizon_days,
        "help": "the label period",
    },
    "feature-set": {"choices": VARIANTS, "default": CODED_SETTINGS.feature_set},
    "label-rule": {"choices": VARIANTS, "default": CODED_SETTINGS.label_rule},
    "include-key": {
        "action": "store_true",
        "help": "give the models the customer key too",
    },
    "missing-gap": {
        "type": int,
        "default": CODED_SETTINGS.missing_gap,
        "help": "filler for absent gaps",
    },
    "holdout-ratio": {"type": float, "default": CODED_SETTINGS.holdout_ratio},
    "folds": {"type": int, "default": CODED_SETTINGS.folds},
    "seed": {"type": int, "default": CODED_SETTINGS.seed},
    "max-training-rows": {
        "type": int,
        "default": CODED_SETTINGS.max_training_rows,
        "help": "the most examples that a forest learns from",
    },
    "max-bins": {
        "type": int,
        "default": CODED_SETTINGS.max_bins,
        "help": "a tree's thresholds per feature",
    },
    "model": {"default": RANDOM_FOREST, "help": f"one of {', '.join(MODEL_NAMES)}"},
    "models": {"required": True, "help": "the folder of saved models"},
    "selection": {
        "help": "the output of select, whose winner is used instead of --model"
    },
    "name": {"required": True, "choices": REPORTS},
    "query": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": ", ".join(QUERIES),
    },
    "data": {
        "required": True,
        "help": "the folder with purchases.parquet and the other tables",
    },
    "calendar": {
        "required": True,
        "help": "the Parquet table of cutoffs and start times",
    },
    "run": {
        "type": date.fromisoformat,
        "help": "do only this cutoff, even if it is finished",
    },
    "min-accuracy": {
        "type": float,
        "default": 0.0,
        "help": "publish nothing below this",
    },
    "known-until": {"type": datetime.fromisoformat, "required": True},
    "known-before": {
        "type": datetime.fromisoformat,
        "help": "the previous --known-until",
    },
    "every": {
        "help": "keep watching at this interval, such as '1 minute', instead of stopping"
    },
}
EXPORT_OPTIONS = (
    "input",
    "date-format",
    "null-tokens",
    "extra-columns",
    "keep-all-columns",
)
PURCHASE_OPTIONS = (*EXPORT_OPTIONS, "input-format")
METHOD_OPTIONS = (
    "horizon-days",
    "feature-set",
    "label-rule",
    "include-key",
    "missing-gap",
)
VALIDATION_OPTIONS = ("holdout-ratio", "folds", "seed", "max-training-rows", "max-bins")
WEEKLY_OPTIONS = (
    *PURCHASE_OPTIONS,
    "feed",
    "calendar",
    "output",
    *METHOD_OPTIONS,
    *VALIDATION_OPTIONS,
)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Offer a function as the command of the same name, with some of the ``OPTIONS``."""

    def register(function: Command) -> Command:
        COMMANDS[function.__name__.replace("_", "-")] = function, options
        return function

    return register


def _build_settings(args: Arguments, defaults: Settings = CODED_SETTINGS) -> Settings:
    given = (field.name for field in fields(Settings) if field.name in args)
    return replace(defaults, **{name: getattr(args, name) for name in given})


def _build_export_format(args: Arguments) -> ExportFormat:
    null_tokens = tuple(args.null_tokens)
    extra_columns = tuple(args.extra_columns)
    return ExportFormat(
        null_tokens, args.date_format, extra_columns, args.keep_all_columns
    )


def _read_purchases(spark: SparkSession, args: Arguments) -> DataFrame:
    match args.input_format:
        case "exports":
            return read_exports(
                spark, args.input, _build_export_format(args)
            ).good_records()
        case "loaded":
            return ExportLoader(spark, args.input).read()
        case "merged":
            return PurchaseLog(spark, args.input).read()
    return spark.read.parquet(args.input)


def _read_visits(spark: SparkSession, args: Arguments) -> DataFrame:
    delivered = spark.read.parquet(args.with_feed) if args.with_feed else None
    return extract_visits(_read_purchases(spark, args), delivered)


def _read_visits_and_runs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, list[View]]:
    """The log with the feed, and the runs whose start time has come or the one asked for."""
    calendar = weekly_runs(spark.read.parquet(args.calendar))
    if wanted := getattr(args, "run", None):
        runs = [run for run in calendar if run.cutoff == wanted]
        if not runs:
            raise ValueError(f"The calendar has no run with the cutoff {wanted}")
    else:
        runs = [run for run in calendar if run.known_until <= datetime.now()]
    return (
        extract_visits(_read_purchases(spark, args), spark.read.parquet(args.feed)),
        runs,
    )


def _run_feed_stream(job: StreamJob, args: Arguments) -> None:
    job.run(read_parquet_stream(job.spark, args.feed, FEED_SCHEMA), args.every)


@register_command(*EXPORT_OPTIONS, "output")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Report which export files would pass a strict load."""
    exports = read_exports(spark, args.input, _build_export_format(args))
    loading.write_validation_report(exports, args.output)


@register_command(*EXPORT_OPTIONS, "output")
def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Set aside the bad records of export files, replacing their earlier entries."""
    exports = read_exports(spark, args.input, _build_export_format(args))
    loading.quarantine_bad_records(exports, args.output)


@register_command(*EXPORT_OPTIONS, "output", "strict")
def load(spark: SparkSession, args: Arguments) -> None:
    """Load new export files into a typed purchase table."""
    loading.load_new_files(
        spark, args.input, args.output, _build_export_format(args), args.strict
    )


@register_command("input", "null-tokens", "output")
def catalog(spark: SparkSession, args: Arguments) -> None:
    """Store every column of the export files, and list each with its fill and likely type."""
    export_format = ExportFormat(tuple(args.null_tokens), keep_all_columns=True)
    loading.catalog_columns(read_exports(spark, args.input, export_format), args.output)


@register_command("name", *PURCHASE_OPTIONS, "output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Write a report on the purchase log."""
    write_report(args.name, _read_purchases(spark, args), args.output)


@register_command(*PURCHASE_OPTIONS, "output", "cutoff", "as-of")
def slices(spark: SparkSession, args: Arguments) -> None:
    """Store the past, future, scoring and undated slices of the log."""
    datasets.write_slices(
        _read_purchases(spark, args), args.output, args.cutoff, args.as_of
    ).show()


@register_command(*PURCHASE_OPTIONS, "output", "cutoff", *METHOD_OPTIONS)
def build_training_table(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled training table of one cutoff."""
    datasets.write_training_table(
        _read_purchases(spark, args), args.output, _build_settings(args)
    )


@register_command(*PURCHASE_OPTIONS, "output", "cutoff", *METHOD_OPTIONS)
def build_scoring_table(spark: SparkSession, args: Arguments) -> None:
    """Write every customer's features at the end of a cutoff's label period."""
    datasets.write_scoring_table(
        _read_purchases(spark, args), args.output, _build_settings(args)
    )


@register_command(
    *PURCHASE_OPTIONS, "output", "first-cutoff", "cutoff", *METHOD_OPTIONS
)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the training tables of a range of Mondays."""
    purchases = _read_purchases(spark, args)
    datasets.backfill_training_tables(
        purchases, args.output, args.first_cutoff, _build_settings(args)
    )


@register_command(
    *PURCHASE_OPTIONS, "output", "cutoff", *METHOD_OPTIONS, "holdout-ratio", "seed"
)
def split(spark: SparkSession, args: Arguments) -> None:
    """Write the training table as a training side and a validation side."""
    settings = _build_settings(args)
    datasets.write_split(
        training_table(_read_purchases(spark, args), settings), args.output, settings
    )


@register_command(
    *PURCHASE_OPTIONS,
    "output",
    "cutoff",
    "model",
    "parts",
    "strict",
    *METHOD_OPTIONS,
    *VALIDATION_OPTIONS,
)
def predict(spark: SparkSession, args: Arguments) -> None:
    """Train, validate and write who will buy next week; --model best cross-validates first."""
    job = (args.output, _build_settings(args), args.model, args.parts, args.strict)
    if args.input_format == "exports":
        result = prediction.predict_from_exports(
            spark, args.input, *job, _build_export_format(args)
        )
    else:
        result = prediction.predict(_read_purchases(spark, args), *job)
    validation_table(spark, [result.trained]).show()


@register_command(
    *EXPORT_OPTIONS,
    "output",
    "cutoff",
    "skip-faulty",
    *METHOD_OPTIONS,
    *VALIDATION_OPTIONS,
)
def deliver(spark: SparkSession, args: Arguments) -> None:
    """Turn faultless export files into one ordered predictions file, or fail and write nothing."""
    job = prediction.deliver_faultless if args.skip_faulty else prediction.deliver
    with read_exports(spark, args.input, _build_export_format(args)).parsed_once(
        CUSTOMER_KEY_COL, PURCHASE_TIME_COL
    ) as exports:
        validation_table(
            spark, [job(exports, args.output, _build_settings(args)).trained]
        ).show()


@register_command(*PURCHASE_OPTIONS, "output", "cutoff", *VALIDATION_OPTIONS)
def forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast the buyers and revenue of the week after the label week, per customer and in all."""
    forecast_sales(
        _read_purchases(spark, args),
        args.output,
        _build_settings(args, DOCUMENTED_SETTINGS),
    ).totals.show()


@register_command(*PURCHASE_OPTIONS, "output")
def check_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Add to the output of forecast how each stored week compares with what was then bought."""
    report_accuracy(_read_purchases(spark, args), args.output).show()


@register_command(
    *PURCHASE_OPTIONS, "output", "cutoff", *METHOD_OPTIONS, *VALIDATION_OPTIONS
)
def select(spark: SparkSession, args: Arguments) -> None:
    """Cross-validate the models and record their scores and the winner."""
    experiment = prediction.build_experiment(
        _read_purchases(spark, args), _build_settings(args)
    )
    _, scores = prediction.select_model(experiment, args.output)
    scores.show()


@register_command(
    *PURCHASE_OPTIONS,
    "models",
    "cutoff",
    "model",
    "selection",
    *METHOD_OPTIONS,
    *VALIDATION_OPTIONS,
)
def train(spark: SparkSession, args: Arguments) -> None:
    """Fit a model and save it with its cutoff and feature names."""
    name = (
        prediction.read_selected_model_name(spark, args.selection)
        if args.selection
        else args.model
    )
    purchases = _read_purchases(spark, args)
    settings = _build_settings(args)
    trained = prediction.train_and_save(purchases, args.models, [name], settings)
    validation_table(spark, trained).show()


@register_command(*PURCHASE_OPTIONS, "with-feed", "models", "model", "as-of", "output")
def score(spark: SparkSession, args: Arguments) -> None:
    """Write the predictions of a saved model at a date."""
    known = _read_visits(spark, args)
    prediction.score_with_saved_models(
        known, args.models, [args.model], args.as_of, args.output
    )


@register_command(*WEEKLY_OPTIONS, "run")
def retrain(spark: SparkSession, args: Arguments) -> None:
    """Fit and keep a forest for every weekly run that is due."""
    job = weekly.WeeklyRetraining(spark, args.output, _build_settings(args))
    job.run(*_read_visits_and_runs(spark, args), again=bool(args.run))


@register_command(*WEEKLY_OPTIONS, "run", "min-accuracy")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Train, score and publish every weekly run that is due."""
    job = weekly.WeeklyPublishing(
        spark, args.output, _build_settings(args), args.min_accuracy
    )
    job.run(*_read_visits_and_runs(spark, args), again=bool(args.run))


@register_command(*PURCHASE_OPTIONS, "feed", "output", "score-date", "horizon-days")
def report_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Add to the output of publish what the customers of each predicted class then did."""
    job = weekly.WeeklyPublishing(spark, args.output, _build_settings(args))
    if not job.score_dates():
        raise FileNotFoundError(f"Nothing has been published in {args.output}")
    known = extract_visits(_read_purchases(spark, args), spark.read.parquet(args.feed))
    job.report_outcomes(known, args.score_date).show()


@register_command(*WEEKLY_OPTIONS)
def promote(spark: SparkSession, args: Arguments) -> None:
    """Fit a forest for every weekly run that is due, and serve it if it beats the live one."""
    weekly.WeeklyPromotion(spark, args.output, _build_settings(args)).run(
        *_read_visits_and_runs(spark, args)
    )


@register_command(*PURCHASE_OPTIONS, "with-feed", "models", "as-of", "output", "parts")
def score_live(spark: SparkSession, args: Arguments) -> None:
    """Write the predictions, at a date, of the forest that promote has made live."""
    forest, settings = weekly.WeeklyPromotion(spark, args.models).live_model()
    history = history_at(
        filter_before(_read_visits(spark, args), args.as_of), args.as_of
    )
    write_predictions(
        prediction.score(forest, history, settings), args.output, args.parts
    )


@register_command(*WEEKLY_OPTIONS)
def fine_tune(spark: SparkSession, args: Arguments) -> None:
    """Fine-tune the perceptron on every weekly run that is due."""
    weekly.WeeklyFineTuning(spark, args.output, _build_settings(args)).run(
        *_read_visits_and_runs(spark, args)
    )


@register_command(*PURCHASE_OPTIONS, "feed", "output")
def merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Merge new weeks of the feed into the stored log."""
    upkeep.merge_feed(
        _read_purchases(spark, args), spark.read.parquet(args.feed), args.output
    )


@register_command("output")
def compact_log(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the output of merge-feed as one snapshot that reads without a join."""
    PurchaseLog(spark, args.output).compact()


@register_command(*PURCHASE_OPTIONS, "feed", "output")
def update_features(spark: SparkSession, args: Arguments) -> None:
    """Fold new weeks of the feed into the stored features."""
    upkeep.update_features(
        _read_purchases(spark, args), spark.read.parquet(args.feed), args.output
    )


@register_command(*PURCHASE_OPTIONS, "feed", "corrections", "output")
def apply_corrections(spark: SparkSession, args: Arguments) -> None:
    """Keep stored features current from deliveries and corrections that replace receipts."""
    updates = spark.read.parquet(args.feed), spark.read.parquet(args.corrections)
    CorrectedFeatures(spark, args.output).update(_read_purchases(spark, args), *updates)


@register_command("input", "output")
def refresh_sales(spark: SparkSession, args: Arguments) -> None:
    """Revise the stored weekly sales from the batches that merge-feed has added to its log."""
    WeeklySalesReport(spark, args.output).refresh(PurchaseLog(spark, args.input))


@register_command(
    *PURCHASE_OPTIONS,
    "feed",
    "output",
    "cutoff",
    "horizon-days",
    "known-until",
    "known-before",
)
def roll_forward(spark: SparkSession, args: Arguments) -> None:
    """Move the stored training table from a cutoff to the next, starting it if need be."""
    table = upkeep.RollingTrainingTable(spark, args.output)
    settings = _build_settings(args)
    purchases = _read_purchases(spark, args)
    delivered = spark.read.parquet(args.feed)
    if not table.has(settings.cutoff) and not args.known_before:
        table.start(purchases, settings)
    table.move_on(purchases, delivered, args.known_until, settings, args.known_before)


@register_command(*EXPORT_OPTIONS, "output", "every")
def stream_exports(spark: SparkSession, args: Arguments) -> None:
    """Load each export file that arrives in a folder exactly once."""
    job = ExportLoader(spark, args.output, _build_export_format(args))
    job.run(stream_export_lines(spark, args.input), args.every)


@register_command("feed", "output", "every")
def stream_sales(spark: SparkSession, args: Arguments) -> None:
    """Keep running weekly totals of the feed."""
    _run_feed_stream(feed.LiveWeeklySales(spark, args.output), args)


@register_command("feed", "output", "every")
def stream_activity(spark: SparkSession, args: Arguments) -> None:
    """Keep each customer's purchase count, mean quantity and span live."""
    _run_feed_stream(feed.LiveCustomerActivity(spark, args.output), args)


@register_command("feed", "output", "every")
def stream_purchases(spark: SparkSession, args: Arguments) -> None:
    """Turn the feed into clean purchases without re-sends."""
    _run_feed_stream(feed.PurchaseDeduplicator(spark, args.output), args)


@register_command("feed", "output", "every", "horizon-days")
def stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Fill in the labels of each week's buyers as purchases arrive."""
    _run_feed_stream(
        feed.LiveWeeklyLabels(spark, args.output, _build_settings(args)), args
    )


@register_command(*PURCHASE_OPTIONS, "feed", "output", "every")
def stream_features(spark: SparkSession, args: Arguments) -> None:
    """Start every customer's features from the log and keep them current from the feed."""
    job = feed.LiveFeatures(spark, args.output)
    job.features.start(_read_purchases(spark, args))
    _run_feed_stream(job, args)


@register_command("requests", "models", "model", "output", "every")
def stream_answers(spark: SparkSession, args: Arguments) -> None:
    """Answer each arriving request once with a saved model."""
    job = requests.RequestScorer(spark, args.output, f"{args.models}/{args.model}")
    job.run(read_parquet_stream(spark, args.requests, REQUESTS_SCHEMA), args.every)


@register_command("requests", "feed", "output", "every")
def stream_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Record whether each customer asked about bought within seven days."""
    both = requests.union_requests_and_purchases(
        read_parquet_stream(spark, args.requests, REQUESTS_SCHEMA),
        read_parquet_stream(spark, args.feed, FEED_SCHEMA),
    )
    requests.RequestOutcomes(spark, args.output).run(both, args.every)


@register_command("query", "data", "output")
def run(spark: SparkSession, args: Arguments) -> None:
    """Run any job or analysis on a data folder with the standard settings, and store its result."""
    write_table(QUERIES[args.query](spark, args.data), args.output).show()


def build_parser() -> argparse.ArgumentParser:
    """One subcommand for each entry of ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "tillcast", description="Repeat-purchase analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (function, options) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    args.function(build_session(), args)


if __name__ == "__main__":
    main()
