"""End-to-end tests for every CLI command."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests import odd_tables
from tests.odd_tables import HEADER, RUNS_SCHEMA, make_export_line
from tests.support import (
    at,
    make_delivery,
    make_active_and_lapsed_purchases,
    write_rows,
)
from tillcast import cli
from tillcast.operators.exports import ExportValidationError
from tillcast.schema import FEED_SCHEMA, PURCHASES_SCHEMA, REQUESTS_SCHEMA
from tillcast.sources.predictions import read_predictions

PURCHASE_LOG = make_active_and_lapsed_purchases(30)
WEEKLY_ARGS = "--input {log} --feed {feed} --calendar {calendar}"
CUTOFF_ARGS = "--input {log} --cutoff 2021-12-27"

# Each scenario lists commands to run in order and a glob for the last command's expected output.
CLI_SCENARIOS = [
    (["validate --input {exports} --output {out}"], "*.parquet"),
    (["quarantine --input {exports} --output {out}"], "**/reason=bad_shape/*.parquet"),
    (["catalog --input {exports} --output {out}"], "catalog/*.parquet"),
    (
        [f"forecast {CUTOFF_ARGS} --max-training-rows 9 --output {{out}}"],
        "totals/week=2022-01-03/*",
    ),
    (
        [
            f"forecast {CUTOFF_ARGS} --output {{out}}",
            "check-forecasts --input {log} --output {out}",
        ],
        "accuracy/*.parquet",
    ),
    (
        [
            "apply-corrections --input {log} --feed {feed} --output {out} "
            "--corrections {data}/purchase_corrections.parquet"
        ],
        "features/version=2/*/_SUCCESS",
    ),
    (
        [
            "load --input {exports} --output {out}-log",
            "stream-exports --input {exports} --output {out}-log",
            "report --name purchase_log_quality --input {out}-log --input-format loaded "
            "--output {out}",
        ],
        "*.parquet",
    ),
    (
        [f"slices {CUTOFF_ARGS} --as-of 2022-01-03 --output {{out}}"],
        "period=past/*.parquet",
    ),
    (
        [f"build-training-table {CUTOFF_ARGS} --output {{out}}"],
        "cutoff=2021-12-27/*.parquet",
    ),
    (
        [f"build-scoring-table {CUTOFF_ARGS} --horizon-days 3 --output {{out}}"],
        "*=2021-12-30/*",
    ),
    (
        [f"backfill {CUTOFF_ARGS} --first-cutoff 2021-12-20 --output {{out}}"],
        "*=2021-12-20/*",
    ),
    ([f"split {CUTOFF_ARGS} --seed 3 --output {{out}}"], "split=validation/*.parquet"),
    (
        [
            f"select {CUTOFF_ARGS} --folds 2 --output {{out}}-selection",
            f"train {CUTOFF_ARGS} --selection {{out}}-selection --models {{out}}",
        ],
        "*/version=1/card.json",
    ),
    (
        [
            f"train {CUTOFF_ARGS} --model naive_bayes --feature-set as_documented --include-key "
            "--models {out}-m",
            "stream-answers --requests {requests} --models {out}-m --model naive_bayes "
            "--output {out}-a",
            "score --input {log} --with-feed {feed} --models {out}-m --model naive_bayes "
            "--as-of 2022-01-10 --output {out}",
        ],
        "naive_bayes/*.csv",
    ),
    (
        [f"retrain {WEEKLY_ARGS} --run 2021-12-27 --output {{out}}"],
        "models/*=2021-12-27/*/card.json",
    ),
    (
        [f"publish {WEEKLY_ARGS} --output {{out}}"],
        "predictions/score_date=2022-01-03/*.csv",
    ),
    (
        [
            f"publish {WEEKLY_ARGS} --output {{out}}",
            "report-outcomes --input {log} --feed {feed} --output {out}",
        ],
        "outcomes/score_date=2022-01-03/*.parquet",
    ),
    (
        [
            f"promote {WEEKLY_ARGS} --output {{out}}-m",
            "score-live --input {log} --models {out}-m --as-of 2022-01-10 --output {out}",
        ],
        "*.csv",
    ),
    ([f"fine-tune {WEEKLY_ARGS} --output {{out}}"], "models/*=2021-12-27/*/card.json"),
    (
        [
            "merge-feed --input {exports} --input-format exports --feed {feed} --output {out}-log",
            "compact-log --output {out}-log",
            "report --name weekly_channel_mix --input {out}-log --input-format merged "
            "--output {out}",
        ],
        "*.parquet",
    ),
    (
        ["update-features --input {log} --feed {feed} --output {out}"],
        "version=2/*/_SUCCESS",
    ),
    (
        [
            "merge-feed --input {log} --feed {feed} --output {out}-log",
            "refresh-sales --input {out}-log --output {out}",
        ],
        "version=2/*/_SUCCESS",
    ),
    (
        [
            f"roll-forward {CUTOFF_ARGS} --feed {{feed}} --known-until 2022-01-12 --output {{out}}"
        ],
        "cutoff=2022-01-03/*.parquet",
    ),
    (["run --query feature_drift --data {data} --output {out}"], "*.parquet"),
    (["stream-sales --feed {feed} --output {out}"], "weeks/*/*/*.parquet"),
    (["stream-activity --feed {feed} --output {out}"], "customers/*/*/*.parquet"),
    (["stream-purchases --feed {feed} --output {out}"], "purchases/*/*/*.parquet"),
    (["stream-labels --feed {feed} --output {out}"], "labels/*/*/*.parquet"),
    (
        ["stream-features --input {log} --feed {feed} --output {out}"],
        "*/version=2/*/_SUCCESS",
    ),
    (
        ["stream-outcomes --requests {requests} --feed {feed} --output {out}"],
        "outcomes/*/*/*.parquet",
    ),
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_rows(input_dir / "log/0.parquet", PURCHASE_LOG, PURCHASES_SCHEMA)
    write_rows(
        input_dir / "feed/0.parquet",
        [make_delivery(1, "2022-01-06", 1, "2022-01-06")],
        FEED_SCHEMA,
    )
    write_rows(input_dir / "requests/0.parquet", odd_tables.requests(), REQUESTS_SCHEMA)
    runs = [
        (date(2021, 12, 27), at("2022-01-05")),
        (date(2999, 1, 7), at("2999-01-16")),
    ]
    write_rows(input_dir / "calendar/0.parquet", runs, RUNS_SCHEMA)
    odd_tables.write(input_dir / "data")
    (input_dir / "exports").mkdir()
    records = (make_export_line(key, time=time) for key, _, time, *_ in PURCHASE_LOG)
    (input_dir / "exports/good.csv").write_text("\n".join([HEADER, *records]))
    (input_dir / "exports/flawed.csv").write_text(
        f"{HEADER}\na line made up to be broken\n"
    )
    return {path.name: path for path in input_dir.iterdir()}


def run(command, **paths):
    cli.main([arg.format(**paths) for arg in command.split()])


def test_predict_writes_predictions_from_export_files(spark, inputs, tmp_path):
    command = "predict --input {exports} --input-format exports --cutoff 2021-12-27 --output {out}"
    run(f"{command} --holdout-ratio 0.3", out=tmp_path, **inputs)
    predictions = sorted(
        read_predictions(spark, str(tmp_path / "predictions")).collect()
    )
    assert [row.prediction for row in predictions] == [1, 0] * 15
    (report,) = spark.read.parquet(str(tmp_path / "validation")).collect()
    assert (report.model, report.validation_customers, report.accuracy) == (
        "random_forest",
        9,
        1.0,
    )
    assert list(tmp_path.glob("quarantine/**/reason=bad_shape"))


def read_prediction_files(output_dir):
    return {
        file.name: file.read_text() for file in output_dir.glob("predictions/*.csv")
    }


def test_strict_load_round_trips_and_failed_runs_preserve_predictions(inputs, tmp_path):
    paths = inputs | {"loaded": tmp_path / "loaded", "out": tmp_path / "out"}
    predict_command = "predict --cutoff 2021-12-27 --model naive_bayes --parts 1 --output {out} --input"
    for _ in range(2):
        run("load --input {exports}/good.csv --strict --output {loaded}", **paths)
    assert len(list(tmp_path.glob("loaded/purchases/version=*"))) == 1
    run(predict_command + " {loaded} --input-format loaded", **paths)
    prediction_files = read_prediction_files(paths["out"])
    assert [len(text.splitlines()) for text in prediction_files.values()] == [31]

    for invalid_args, error_type, error_pattern in (
        ("{loaded}-mistyped --input-format loaded", FileNotFoundError, "mistyped"),
        (
            "{exports} --input-format exports --strict",
            ExportValidationError,
            "flawed.csv",
        ),
        ("{data}/purchases.parquet --strict", PySparkException, "key"),
    ):
        with pytest.raises(error_type, match=error_pattern):
            run(f"{predict_command} {invalid_args}", **paths)
        assert read_prediction_files(paths["out"]) == prediction_files


def test_deliver_writes_single_sorted_file_and_preserves_it_on_failure(
    spark, inputs, tmp_path
):
    deliver_command = "deliver --input {exports} --cutoff 2021-12-27 --output {out}"
    run(f"{deliver_command} --skip-faulty", out=tmp_path, **inputs)
    prediction_files = read_prediction_files(tmp_path)
    keys_by_first_purchase = dict.fromkeys(
        row[0] for row in sorted(PURCHASE_LOG, key=lambda r: (r[2], r[0]))
    )
    expected_lines = [
        f"{uuid.UUID(key)};{1 - int(key, 16) % 2}" for key in keys_by_first_purchase
    ]
    assert [text.splitlines() for text in prediction_files.values()] == [
        ["contact_key;prediction", *expected_lines]
    ]
    (skipped_row,) = spark.read.parquet(str(tmp_path / "left_out")).collect()
    assert skipped_row.file_name == "flawed.csv"

    with pytest.raises(ExportValidationError, match="flawed.csv has a bad_shape"):
        run(deliver_command, out=tmp_path, **inputs)
    assert read_prediction_files(tmp_path) == prediction_files


def test_remaining_commands_write_expected_output(inputs, tmp_path):
    def run_scenario(index):
        commands, output_glob = CLI_SCENARIOS[index]
        for command in commands:
            run(command, out=tmp_path / str(index), **inputs)
        assert list((tmp_path / str(index)).glob(output_glob)), commands

    covered_commands = {
        command.split()[0] for commands, _ in CLI_SCENARIOS for command in commands
    }
    assert covered_commands | {"predict", "deliver"} == set(cli.COMMANDS)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_scenario, range(len(CLI_SCENARIOS))))
    assert not list(tmp_path.glob("**/*=2999-*"))


def test_rejects_run_missing_from_calendar(inputs, tmp_path):
    with pytest.raises(ValueError, match="no run with the cutoff 2020-01-06"):
        run(
            f"retrain {WEEKLY_ARGS} --run 2020-01-06 --output {{out}}",
            out=tmp_path,
            **inputs,
        )
