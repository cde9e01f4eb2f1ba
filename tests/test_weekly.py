"""Test that weekly model jobs resume after a failure and isolate each week's output."""

from datetime import date

import pytest

from tests.support import (
    Stop,
    assert_rows_equal,
    at,
    customer,
    make_delivery,
    create_df,
    make_active_and_lapsed_purchases,
    inject_failure_at_call,
)
from tillcast.models.classifiers import Classifier
from tillcast.models.experiment import Experiment
from tillcast.models.store import load_model
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.history import View
from tillcast.plans import weekly
from tillcast.schema import FEED_SCHEMA
from tillcast.sources.batch_table import UpsertTable

RUNS = [
    View(date(2021, 12, 20), at("2021-12-29")),
    View(date(2021, 12, 27), at("2022-01-05")),
]
SCORE_DATES = [date(2021, 12, 27), date(2022, 1, 3)]
LATE_ARRIVING_CUSTOMER = 999


@pytest.fixture(scope="module")
def known():
    """Return visits for 40 customers, plus a late-arriving one visible only to the second run."""
    feed = create_df(
        [make_delivery(1, "2021-12-29", LATE_ARRIVING_CUSTOMER, "2021-11-01")],
        FEED_SCHEMA,
    )
    return extract_visits(create_df(make_active_and_lapsed_purchases(40)), feed)


def list_part_files(directory):
    return sorted(path for path in directory.rglob("part-*"))


def test_retraining_retries_only_incomplete_run(spark, known, tmp_path, monkeypatch):
    job = weekly.WeeklyRetraining(spark, str(tmp_path))
    inject_failure_at_call(monkeypatch, UpsertTable, "upsert", 2)
    with pytest.raises(Stop):
        job.run(known, RUNS)
    first_model_files = list_part_files(tmp_path / "models/cutoff=2021-12-20")

    expected = [(RUNS[0].cutoff, 40, 20, 8), (RUNS[1].cutoff, 41, 20, 9)]
    assert_rows_equal(job.run(known, RUNS).drop("accuracy"), expected)
    assert list_part_files(tmp_path / "models/cutoff=2021-12-20") == first_model_files
    assert (
        load_model(spark, job.model_path(RUNS[0].cutoff)).settings.cutoff
        == RUNS[0].cutoff
    )

    assert_rows_equal(job.run(known, RUNS[:1], again=True).drop("accuracy"), expected)
    inject_failure_at_call(monkeypatch, Experiment, "train")
    assert_rows_equal(job.run(known, RUNS).drop("accuracy"), expected)


def test_publishing_resumes_and_keeps_newer_predictions(
    spark, known, tmp_path, monkeypatch
):
    job = weekly.WeeklyPublishing(spark, str(tmp_path))
    inject_failure_at_call(monkeypatch, weekly, "publish_predictions", 2)
    with pytest.raises(Stop):
        job.run(known, RUNS)
    (partition_dir,) = tmp_path.glob("predictions/score_date=*")
    assert partition_dir.name == "score_date=2021-12-27"
    assert_rows_equal(
        job.scores().groupBy("score_date").count(), [(SCORE_DATES[0], 40)]
    )

    job.run(known, RUNS)
    latest_files = list_part_files(tmp_path / "predictions/score_date=2022-01-03")
    scores = job.run(known, RUNS[:1], again=True)
    assert_rows_equal(scores.groupBy("score_date").count(), zip(SCORE_DATES, (40, 41)))
    assert (
        list_part_files(tmp_path / "predictions/score_date=2022-01-03") == latest_files
    )
    assert all(
        file.read_text().startswith("contact_key;prediction\n") for file in latest_files
    )

    latest_scores = scores.filter(scores.score_date == SCORE_DATES[1]).select(
        *job.current.columns
    )
    assert_rows_equal(job.current.read(), latest_scores)
    assert customer(LATE_ARRIVING_CUSTOMER) in {
        row.contact_key for row in latest_scores.collect()
    }


def test_outcomes_use_published_predictions(spark, known, tmp_path, monkeypatch):
    job = weekly.WeeklyPublishing(spark, str(tmp_path))
    job.run(known, RUNS)
    inject_failure_at_call(monkeypatch, Classifier, "predict")
    # The 20 active customers purchase in the first week, and the log ends before the second.
    first_week = [(0, 20, 0, 0, 0.0, 40, 20, 20), (1, 20, 20, 20, 1.0, 40, 20, 20)]
    second_week = [(0, 21, 0, 0, 0.0, 41, 0, 0), (1, 20, 0, 0, 0.0, 41, 0, 0)]
    assert_rows_equal(
        job.report_outcomes(known).drop("score_date"), first_week + second_week
    )

    reactivation_feed = create_df(
        [make_delivery(2, "2022-01-05", 1, "2022-01-04")], FEED_SCHEMA
    )
    job.report_outcomes(
        known.union(extract_visits(create_df([]), reactivation_feed)), SCORE_DATES[1]
    )
    second_week = [(0, 21, 1, 0, 1 / 21, 41, 1, 0), (1, 20, 0, 0, 0.0, 41, 1, 0)]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "outcomes")).drop("score_date"),
        first_week + second_week,
    )


def test_random_forest_is_promoted_only_if_it_outperforms_live_model(
    spark, tmp_path, monkeypatch
):
    # The first label week has no purchases. Active customers buy in the other two, so those models tie.
    cutoffs = [date(2021, 12, 6), date(2021, 12, 20), date(2021, 12, 27)]
    log = [
        row
        for row in make_active_and_lapsed_purchases(60)
        if not "2021-12-03" < str(row[2]) < "2021-12-13"
    ]
    visits = extract_visits(create_df(log))
    runs = [View(cutoff) for cutoff in cutoffs]
    job = weekly.WeeklyPromotion(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        job.live_model()
    inject_failure_at_call(monkeypatch, UpsertTable, "upsert", 2)
    with pytest.raises(Stop):
        job.run(visits, runs)
    assert job.live_model().settings.cutoff == cutoffs[0]

    first, second, third = decisions = sorted(job.run(visits, runs).collect())
    assert first.live_correct is None and second.new_correct > second.live_correct
    assert third.new_correct == third.live_correct == third.validation_customers
    assert [row.live_cutoff for row in decisions] == [
        cutoffs[0],
        cutoffs[1],
        cutoffs[1],
    ]
    assert job.live_model().settings.cutoff == cutoffs[1]
    inject_failure_at_call(monkeypatch, weekly, "fit_classifier")
    assert_rows_equal(job.run(visits, runs), decisions)


def test_failed_model_validation_blocks_publishing(spark, known, tmp_path):
    job = weekly.WeeklyPublishing(spark, str(tmp_path), min_accuracy=1.01)
    with pytest.raises(weekly.ModelRejectedError):
        job.run(known, RUNS[:1])
    assert not list(tmp_path.iterdir())


def test_fine_tuning_resumes_from_saved_weights(spark, known, tmp_path, monkeypatch):
    uninterrupted_df = weekly.WeeklyFineTuning(spark, str(tmp_path / "unbroken")).run(
        known, RUNS
    )
    job = weekly.WeeklyFineTuning(spark, str(tmp_path / "stopped"))
    inject_failure_at_call(monkeypatch, weekly, "fine_tune", 2)
    with pytest.raises(Stop):
        job.run(known, RUNS)
    resumed_df = weekly.WeeklyFineTuning(spark, job.folder).run(known, RUNS)
    assert_rows_equal(resumed_df, uninterrupted_df)
    assert [row.warm_start for row in sorted(resumed_df.collect())] == [False, True]

    first_model, second_model = (
        load_model(spark, job.model_path(run.cutoff)).classifier for run in RUNS
    )
    assert first_model.scaling == second_model.scaling
