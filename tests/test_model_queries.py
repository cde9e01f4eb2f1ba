"""Tests for model queries against reference models, SQL counts and actual customer outcomes."""

import math
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest

from tests import plain_models
from tests.support import assert_rows_equal, connect_duckdb
from tillcast.models.classifiers import MODEL_NAMES
from tillcast.queries import common_sql, models, streams
from tillcast.queries.common_sql import ALL_VISITS, SCORING_DATE, history_sql
from tillcast.queries.diagnostics_sql import KNOWN_HISTORY
from tillcast.queries.exports_sql import FILE_VERDICTS, RECORDS
from tillcast.queries.upkeep_sql import MERGED_LOG
from tillcast.settings import CODED_SETTINGS

QUERIES = [
    models.key_as_input_comparison,
    models.warm_start_mlp,
    models.weekly_prediction_publish,
    models.weekly_retrain,
    models.published_prediction_outcomes,
    models.promote_weekly_model,
    models.strict_prediction_job,
    models.forecast_next_week_sales,
    models.forecast_accuracy,
    models.probability_calibration,
    models.forest_gain_by_decile,
    models.predict_next_week_job,
    models.predict_documented_job,
    models.select_train_and_score_job,
    models.write_predictions_csv,
    models.predict_next_week,
    models.train_model_by_name,
    models.score_with_saved_model,
    models.fit_logistic_regression,
    models.fit_random_forest,
    models.forest_feature_importance,
    models.cross_validate,
    models.select_best_model,
    models.holdout_accuracy,
    models.compare_feature_sets,
    models.frozen_model_backtest,
    streams.stream_score_requests,
]
EXPORT_VISITS = f"(FROM {RECORDS} WHERE reason IS NULL AND date_key IS NOT NULL)"


def rows_of(query, spark, data_dir):
    return query(spark, data_dir).collect()


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Yield a lookup for query results. Queries run concurrently because one fit uses few cores."""
    pool = ThreadPoolExecutor(3)
    futures = {
        query: pool.submit(rows_of, query, spark, sample_dir) for query in QUERIES
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sql(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        yield lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def table(sql):
    """Return a function mapping each customer in a history query to five features and a label."""

    def load_examples(history_query=history_sql()):
        rows = sql(
            f"SELECT contact_key, {common_sql.CODED_FEATURES}, gap_label FROM {history_query}"
        )
        return {row[0]: (row[1:6], row[6]) for row in rows}

    return load_examples


@pytest.fixture(scope="module")
def training_side(result, table):
    examples = table()
    split_rows = result(models.fit_random_forest)
    return to_training_arrays(
        examples[row.contact_key] for row in split_rows if row.split == "train"
    )


def to_training_arrays(examples):
    features, labels = zip(*examples)
    return np.array(features, float), np.array(labels)


def index_by_clean_key(rows):
    assert all(row.contact_key == str(uuid.UUID(row.contact_key)) for row in rows)
    predictions = {uuid.UUID(row.contact_key).hex: row.prediction for row in rows}
    assert len(predictions) == len(rows)
    return predictions


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_predicts_majority_label(examples, scored_examples):
    """Assert that identical features get the same prediction, usually their clear majority label."""
    labels = group_by_key(examples)
    predictions = group_by_key(scored_examples)
    assert all(len(set(group)) == 1 for group in predictions.values())
    for label in (0, 1):
        frequent_keys = (
            key for key, group_labels in labels.items() if len(group_labels) >= 5
        )
        majority_keys = [
            key
            for key in frequent_keys
            if labels[key].count(label) >= 0.8 * len(labels[key])
        ]
        matches = [
            prediction == label
            for key in majority_keys
            for prediction in predictions[key]
        ]
        assert matches and np.mean(matches) >= 0.9


def majority_class_share(row):
    return max(row.positives, row.customers - row.positives) / row.customers


def test_main_job_scores_all_customers_in_exports(result, table):
    predictions = index_by_clean_key(result(models.predict_next_week_job))
    scoring_set = table(history_sql(SCORING_DATE, EXPORT_VISITS))
    assert predictions.keys() == scoring_set.keys()
    scored_examples = (
        (scoring_set[key][0], prediction) for key, prediction in predictions.items()
    )
    assert_predicts_majority_label(
        table(history_sql(rows=EXPORT_VISITS)).values(), scored_examples
    )


def test_documented_job_predicts_actual_purchases(result, table, sql):
    predictions = index_by_clean_key(result(models.predict_documented_job))
    actuals = dict(
        sql(
            f"SELECT contact_key, week_label FROM {history_sql(SCORING_DATE, ALL_VISITS)}"
        )
    )
    assert predictions.keys() == table(history_sql(SCORING_DATE)).keys()
    assert (
        np.mean([prediction == actuals[key] for key, prediction in predictions.items()])
        >= 0.8
    )


def test_selection_job_scores_with_best_model(result, table):
    rows = result(models.select_train_and_score_job)
    scoring_set = table(history_sql(SCORING_DATE))
    best_models = {row.model for row in result(models.select_best_model) if row.is_best}
    assert {row.model for row in rows} == best_models
    predictions = index_by_clean_key(rows)
    assert predictions.keys() == scoring_set.keys()
    is_frequent_buyer = {
        key: features[1] <= 14 for key, (features, _) in scoring_set.items()
    }
    assert (
        np.mean(
            [
                prediction == is_frequent_buyer[key]
                for key, prediction in predictions.items()
            ]
        )
        >= 0.8
    )


def test_saved_naive_bayes_predictions_match_closed_form(result, table, training_side):
    predictions = index_by_clean_key(result(models.write_predictions_csv))
    scoring_set = table(history_sql(SCORING_DATE))
    expected = plain_models.naive_bayes(
        *training_side, to_training_arrays(scoring_set.values())[0]
    )
    assert predictions == dict(zip(scoring_set, expected))


def test_forest_predictions_match_reference_model(result, table, training_side):
    rows = result(models.predict_next_week)
    scoring_set = table(history_sql(SCORING_DATE))
    assert sorted(row.contact_key for row in rows) == sorted(scoring_set)
    expected = plain_models.random_forest(
        *training_side, to_training_arrays(scoring_set[row[0]] for row in rows)[0]
    )
    assert np.mean(expected == [row.prediction for row in rows]) >= 0.95


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_saved_models_score_a_later_week(result, table, training_side, name):
    scoring_set = table(history_sql("DATE '2022-01-10'", ALL_VISITS))
    rows = [row for row in result(models.score_with_saved_model) if row.model == name]
    assert_rows_equal(
        [row[1:4] for row in rows],
        [(key, *x[:2]) for key, (x, _) in scoring_set.items()],
    )
    expected = plain_models.MODELS[name](
        *training_side, to_training_arrays(scoring_set[row[1]] for row in rows)[0]
    )
    assert np.mean(expected == [row.prediction for row in rows]) >= 0.95


def test_logistic_weights_minimize_objective(result, table):
    rows, (x, y) = result(models.fit_logistic_regression), to_training_arrays(
        table().values()
    )
    objective = plain_models.logistic_objective(
        x, y, np.array([row.weight for row in rows])
    )
    min_objective = plain_models.logistic_objective(
        x, y, plain_models.fit_logistic_weights(x, y)
    )
    assert objective == pytest.approx(min_objective, rel=1e-6)
    assert all(
        row.customers == len(y) and row.objective == pytest.approx(objective)
        for row in rows
    )


def test_forest_probabilities_match_label_rates_for_frequent_features(result, table):
    rows = result(models.fit_random_forest)
    examples = table()
    assert {row.contact_key: row.label for row in rows} == {
        k: y for k, (_, y) in examples.items()
    }
    assert all(row.prediction == (row.probability > 0.5) for row in rows)

    groups = group_by_key(
        (examples[row[0]][0], row) for row in rows if row.split == "train"
    ).values()
    large_groups = [group for group in groups if len(group) >= 20]
    errors = [
        abs(row.probability - np.mean([r.label for r in g]))
        for g in large_groups
        for row in g
    ]
    assert errors and np.mean(errors) < 0.05

    holdout_matches = [
        row.prediction == row.label for row in rows if row.split == "validation"
    ]
    assert (
        len(holdout_matches) == math.ceil(len(rows) / 5)
        and np.mean(holdout_matches) >= 0.78
    )


@pytest.mark.parametrize(
    ("name", "agreement"), list(zip(MODEL_NAMES, (0.995, 1, 0.93)))
)
def test_out_of_fold_predictions_match_reference_models(result, table, name, agreement):
    rows = result(models.cross_validate)
    examples = table()
    matches = []
    assert sorted(row.contact_key for row in rows) == sorted(examples)
    assert all((row.fold is None) == (row[name] is None) for row in rows)
    for fold in range(3):
        train_arrays = to_training_arrays(
            examples[row[0]] for row in rows if row.fold not in (fold, None)
        )
        fold_rows = [row for row in rows if row.fold == fold]
        expected = plain_models.MODELS[name](
            *train_arrays, to_training_arrays(examples[row[0]] for row in fold_rows)[0]
        )
        matches += list(expected == [row[name] for row in fold_rows])
    assert np.mean(matches) >= agreement


def test_selection_scores_match_out_of_fold_accuracy(result):
    predictions = result(models.cross_validate)
    scores = result(models.select_best_model)
    assert sorted((row.model_order, row.model) for row in scores) == list(
        enumerate(MODEL_NAMES, 1)
    )
    for row in scores:
        matches_by_fold = group_by_key(
            (pred.fold, pred[row.model] == pred.label) for pred in predictions
        )
        accuracies = [np.mean(matches_by_fold[fold]) for fold in range(3)]
        assert row[3:7] == pytest.approx([*accuracies, np.mean(accuracies)])
        assert row.train_customers == len(predictions) - len(matches_by_fold[None])
    (best,) = (row for row in scores if row.is_best)
    assert best.mean_accuracy == max(row.mean_accuracy for row in scores)
    assert best.mean_accuracy >= 0.15 + np.mean([row.label == 0 for row in predictions])


def test_holdout_metrics_match_validation_predictions(result):
    scores = {row.model: row for row in result(models.holdout_accuracy)}
    split_rows = result(models.fit_random_forest)
    holdout = [
        (row.prediction, row.label) for row in split_rows if row.split == "validation"
    ]
    confusion_cells = [(1, 1), (1, 0), (0, 0), (0, 1)]
    assert scores["random_forest"][3:7] == tuple(map(holdout.count, confusion_cells))
    assert result(models.train_model_by_name) == [scores["random_forest"]]
    for name, min_accuracy in zip(MODEL_NAMES, (0.78, 0.65, 0.78)):
        row = scores[name]
        assert sum(row[3:7]) == row.validation_customers == len(holdout)
        assert (
            row.accuracy
            == (row.true_positives + row.true_negatives) / len(holdout)
            >= min_accuracy
        )
        assert row.majority_share == np.mean([label == 0 for _, label in holdout])


def test_every_feature_set_and_label_beats_majority_baseline(result, sql):
    counts_sql = (
        f"SELECT count(*), sum(gap_label), sum(week_label) FROM {history_sql()}"
    )
    ((num_customers, gap_positives, week_positives),) = sql(counts_sql)
    positives = {"as_coded": gap_positives, "as_documented": week_positives}
    rows = result(models.compare_feature_sets)
    expected = [
        (x, y, num_customers, positives[y]) for x in positives for y in positives
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(row.accuracy >= majority_class_share(row) + 0.1 for row in rows)


def test_feature_importances_are_normalized_and_ranked(result):
    rows = sorted(
        result(models.forest_feature_importance), key=lambda row: -row.importance
    )
    assert [row.position for row in rows] == [1, 2, 3, 4, 5, 6]
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert "recency_days" in (rows[0].feature, rows[1].feature)


def test_key_as_feature_degrades_naive_bayes_to_majority_baseline(result):
    rows = result(models.key_as_input_comparison)
    assert_rows_equal(
        [row[1:] for row in rows if not row.key_as_input],
        result(models.select_best_model),
    )
    accuracy_with_key = {
        row.model: row.mean_accuracy for row in rows if row.key_as_input
    }
    train_rows = [row for row in result(models.cross_validate) if row.fold is not None]
    baseline = np.mean([row.label == 0 for row in train_rows])
    assert accuracy_with_key["naive_bayes"] == pytest.approx(baseline, abs=0.02)
    assert accuracy_with_key["random_forest"] > baseline + 0.1


def test_frozen_forest_is_backtested_on_each_later_week(result, sql):
    rows = result(models.frozen_model_backtest)
    counts_sql = f"""
        SELECT cutoff, count(*), sum(gap_label) FROM {history_sql("weekly_runs", ALL_VISITS)}
        WHERE cutoff > {common_sql.CUTOFF} GROUP BY cutoff
    """
    assert_rows_equal([row[:3] for row in rows], sql(counts_sql))
    for row in rows:
        num_errors = row.false_positives + row.positives - row.true_positives
        assert row.accuracy == pytest.approx(1 - num_errors / row.customers)
        assert row.accuracy >= majority_class_share(row) + 0.1


KNOWN_COUNTS_SQL = (
    f"SELECT cutoff, count(*), sum(gap_label) FROM {KNOWN_HISTORY} GROUP BY cutoff"
)


def test_weekly_retraining_uses_point_in_time_data(result, sql):
    rows = result(models.weekly_retrain)
    assert_rows_equal([row[:3] for row in rows], sql(KNOWN_COUNTS_SQL))
    assert all(row.validation_customers == math.ceil(row.customers / 5) for row in rows)
    assert all(row.accuracy >= majority_class_share(row) + 0.05 for row in rows)


def test_fine_tuning_warm_starts_and_reduces_loss_each_week(result, sql):
    first_run, *later_runs = rows = sorted(result(models.warm_start_mlp))
    assert_rows_equal([row[:3] for row in rows], sql(KNOWN_COUNTS_SQL))
    assert not first_run.warm_start and first_run.start_loss > 0.5
    assert all(row.warm_start and row.start_loss < 0.5 for row in later_runs)
    assert all(row.end_loss < row.start_loss for row in rows)
    assert all(row.accuracy > majority_class_share(row) for row in rows)


def test_weekly_publish_covers_customers_known_at_run_start(result, table, sql):
    rows_by_week = group_by_key(
        (row.score_date, row) for row in result(models.weekly_prediction_publish)
    )
    for cutoff, started_at in sql("SELECT cutoff, started_at FROM weekly_runs"):
        rows = rows_by_week.pop(cutoff + timedelta(days=CODED_SETTINGS.horizon_days))
        as_of_filter = f"received_at IS NULL OR received_at < '{started_at}'"
        scoring_set = table(
            history_sql(f"DATE '{cutoff}' + 7", ALL_VISITS, as_of_filter)
        )
        expected = [
            (str(uuid.UUID(key)), *x[:2]) for key, (x, _) in scoring_set.items()
        ]
        assert_rows_equal([row[1:4] for row in rows], expected)
        examples = table(
            history_sql(f"DATE '{cutoff}'", ALL_VISITS, as_of_filter)
        ).values()
        scored_examples = (
            (scoring_set[key][0], prediction)
            for key, prediction in index_by_clean_key(rows).items()
        )
        assert_predicts_majority_label(examples, scored_examples)
    assert not rows_by_week


def test_published_prediction_outcomes_match_actual_purchases(result, sql):
    history_query = history_sql(
        "unnest((SELECT list(cutoff + 7) FROM weekly_runs))", ALL_VISITS
    )
    outcomes = sql(
        f"SELECT cutoff, contact_key, 1, week_label, gap_label FROM {history_query}"
    )
    actuals = {
        (cutoff, str(uuid.UUID(key))): counts for cutoff, key, *counts in outcomes
    }
    published = result(models.weekly_prediction_publish)
    groups = group_by_key(
        ((row.score_date, row.prediction), actuals[row[:2]]) for row in published
    )
    rows = result(models.published_prediction_outcomes)
    assert_rows_equal(
        [row[:5] for row in rows], [(*k, *map(sum, zip(*v))) for k, v in groups.items()]
    )
    for negative, positive in group_by_key(
        (row.score_date, row) for row in sorted(rows)
    ).values():
        assert positive.buy_rate >= negative.buy_rate + 0.5
        assert (
            negative[6:] == positive[6:] == tuple(np.add(negative[2:5], positive[2:5]))
        )


def test_model_promotion_follows_holdout_accuracy(result, sql):
    rows = sorted(result(models.promote_weekly_model))
    live_cutoff = None
    assert_rows_equal([row[:3] for row in rows], sql(KNOWN_COUNTS_SQL))
    for row in rows:
        assert (row.live_correct is None) == (live_cutoff is None)
        live_cutoff = (
            row.cutoff
            if live_cutoff is None or row.new_correct > row.live_correct
            else live_cutoff
        )
        assert (
            row.live_cutoff == live_cutoff
            and row.new_correct >= 0.75 * row.validation_customers
        )


def test_strict_job_outputs_customers_from_valid_files_in_order(result, table, sql):
    valid_visits_sql = f"(FROM {EXPORT_VISITS} JOIN ({FILE_VERDICTS}) USING (file_name) WHERE loadable)"
    ordered_keys_sql = f"""
        SELECT contact_key FROM {valid_visits_sql} GROUP BY contact_key
        HAVING min(date_key) < {SCORING_DATE} ORDER BY min(date_key), contact_key
    """
    rows = result(models.strict_prediction_job)
    expected = [
        (line, str(uuid.UUID(key)))
        for line, (key,) in enumerate(sql(ordered_keys_sql), start=2)
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    scoring_set = table(history_sql(SCORING_DATE, valid_visits_sql))
    scored_examples = (
        (scoring_set[key][0], prediction)
        for key, prediction in index_by_clean_key(rows).items()
    )
    assert_predicts_majority_label(
        table(history_sql(rows=valid_visits_sql)).values(), scored_examples
    )


def test_forecast_weights_weekly_revenue_by_calibrated_probability(result, sql):
    revenue_sql = f"""
        SELECT contact_key, {common_sql.REVENUE}::DOUBLE / count(DISTINCT {common_sql.WEEK})
        FROM {common_sql.LOG_VISITS} WHERE date_key < {SCORING_DATE} GROUP BY contact_key
    """
    rows = result(models.forecast_next_week_sales)
    assert_rows_equal(
        [(row.contact_key, row.weekly_revenue) for row in rows], sql(revenue_sql)
    )
    assert all(
        row.expected_revenue == row.probability * row.weekly_revenue for row in rows
    )
    actuals = dict(
        sql(
            f"SELECT contact_key, week_label FROM {history_sql(SCORING_DATE, ALL_VISITS)}"
        )
    )
    assert (
        np.mean([(row.probability - actuals[row.contact_key]) ** 2 for row in rows])
        < 0.15
    )


def test_forecast_is_evaluated_against_merged_log(result, sql):
    revenue_sql = f"""
        SELECT contact_key, {common_sql.REVENUE} FROM {common_sql.visits_sql(f"({MERGED_LOG})")}
        WHERE {common_sql.WEEK} = {SCORING_DATE} GROUP BY contact_key
    """
    probabilities = {
        row.contact_key: row.probability
        for row in result(models.forecast_next_week_sales)
    }
    revenues = [revenue for key, revenue in sql(revenue_sql) if key in probabilities]
    (metrics,) = result(models.forecast_accuracy)
    assert (metrics.customers, metrics.buyers) == (len(probabilities), len(revenues))
    assert (metrics.expected_buyers, metrics.revenue) == pytest.approx(
        (sum(probabilities.values()), sum(revenues))
    )


def test_calibration_bins_cover_holdout_and_match_observed_rates(result):
    buckets = result(models.probability_calibration)
    holdout_count = sum(
        row.split == "validation" for row in result(models.fit_random_forest)
    )
    assert sum(bucket.customers for bucket in buckets) == holdout_count
    total_abs_error = sum(
        abs(bucket.buyers - bucket.customers * bucket.mean_probability)
        for bucket in buckets
    )
    assert total_abs_error / holdout_count < 0.15


def test_gain_deciles_match_holdout_ranking(result):
    holdout = [
        row for row in result(models.fit_random_forest) if row.split == "validation"
    ]
    ranked = sorted(holdout, key=lambda row: (-row.probability, row.contact_key))
    deciles = group_by_key(
        (1 + 10 * rank // len(ranked), row.label) for rank, row in enumerate(ranked)
    )
    rows = sorted(result(models.forest_gain_by_decile))
    assert [row[:3] for row in rows] == [
        (n, len(labels), sum(labels)) for n, labels in deciles.items()
    ]
    assert rows[4].gain >= 0.8


def test_each_request_is_scored_once_from_its_own_timestamps(result, table, sql):
    rows = result(streams.stream_score_requests)
    expected = set()
    for request_id, requested_at, timestamps in sql(
        "SELECT * EXCLUDE contact_key FROM score_requests"
    ):
        days = sorted(
            {t.date() for t in timestamps or [] if t and t < requested_at}, reverse=True
        )
        gaps = [(days[0] - day).days for day in days[1:3]] + [99, 99]
        expected.add((request_id, len(days), *gaps[:2]))
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all((row.prediction is None) == (row.purchase_days == 0) for row in rows)
    scored_examples = ((row[2:4], row.prediction) for row in rows if row.purchase_days)
    assert_predicts_majority_label(
        ((x[:2], y) for x, y in table().values()), scored_examples
    )


def test_queries_succeed_without_scores_on_empty_input(spark, empty_dir):
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(QUERIES, pool.map(lambda q: rows_of(q, spark, empty_dir), QUERIES))
        )
    assert {query.__name__: len(rows) for query, rows in results.items() if rows} == {
        "key_as_input_comparison": 6,
        "weekly_retrain": 4,
        "promote_weekly_model": 4,
        "train_model_by_name": 1,
        "forest_feature_importance": 6,
        "select_best_model": 3,
        "compare_feature_sets": 4,
    }
    fields = (
        item
        for rows in results.values()
        for row in rows
        for item in row.asDict().items()
    )
    assert all(value is None for name, value in fields if "accuracy" in name)
