"""Queries for classifier training, evaluation and scoring."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.functions.gaps import FEATURE_NAMES, GAP_SIGNALS
from tillcast.functions.keys import display_key
from tillcast.models import inspection
from tillcast.models.classifiers import MODEL_NAMES, NAIVE_BAYES, RANDOM_FOREST
from tillcast.models.summaries import validation_table
from tillcast.models.tally import Tally
from tillcast.operators.cleaning import extract_visits
from tillcast.operators.features import LABEL, scoring_table
from tillcast.operators.sampling import split_column
from tillcast.plans import forecast, prediction, studies, upkeep, weekly
from tillcast.queries.exports import restored_exports
from tillcast.queries.features import feature_target_projection
from tillcast.schema import CUSTOMER_KEY_COL, PURCHASE_TIME_COL
from tillcast.session import new_scratch_path
from tillcast.settings import AS_CODED, CODED_SETTINGS, DOCUMENTED_SETTINGS
from tillcast.sources.exports import read_exports
from tillcast.sources.tables import read_feed, read_purchases, read_weekly_runs


def _read_log_and_feed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_visits(read_purchases(spark, data_dir), read_feed(spark, data_dir))


def predict_next_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main pipeline: read the export files and write next week's purchase predictions."""
    export_dir = restored_exports(spark, data_dir)
    output_path = new_scratch_path(spark, "prediction")
    return prediction.predict_from_exports(spark, export_dir, output_path).predictions


def strict_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject exports that fail validation and write one sorted predictions file from the rest."""
    export_dir = restored_exports(spark, data_dir)
    output_path = new_scratch_path(spark, "prediction")
    with read_exports(spark, export_dir).parsed_once(
        CUSTOMER_KEY_COL, PURCHASE_TIME_COL
    ) as exports:
        return prediction.deliver_faultless(exports, output_path).predictions


def forecast_next_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's next-week purchase probability, weekly spend and expected revenue."""
    output_path = new_scratch_path(spark, "forecast")
    return forecast.forecast_sales(
        read_purchases(spark, data_dir), output_path
    ).customers


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write next week's forecast, merge the feed, and compare the forecast with actual sales."""
    purchases = read_purchases(spark, data_dir)
    output_path = new_scratch_path(spark, "forecast")
    forecast.forecast_sales(purchases, output_path)
    purchase_log = upkeep.merge_feed(
        purchases, read_feed(spark, data_dir), new_scratch_path(spark, "log")
    )
    return forecast.report_accuracy(purchase_log.read(), output_path)


def predict_documented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and save next week's buyers with the documented features and label."""
    output_path = new_scratch_path(spark, "prediction")
    return prediction.predict(
        read_purchases(spark, data_dir), output_path, DOCUMENTED_SETTINGS
    ).predictions


def select_train_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the three models, then score with the best one and save its predictions."""
    purchases = read_purchases(spark, data_dir)
    output_path = new_scratch_path(spark, "prediction")
    predictions, best_model = prediction.predict(
        purchases, output_path, model_name=prediction.BEST
    )
    return predictions.select(
        CUSTOMER_KEY_COL, lit(best_model.classifier.name).alias("model"), "prediction"
    )


def write_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions to CSV and read them back, using naive Bayes for speed."""
    purchases = read_purchases(spark, data_dir)
    output_path = new_scratch_path(spark, "prediction")
    return prediction.predict(
        purchases, output_path, model_name=NAIVE_BAYES
    ).predictions


def predict_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's random forest probability and prediction as of the scoring date."""
    purchases = read_purchases(spark, data_dir)
    model = prediction.build_experiment(purchases).fit(RANDOM_FOREST)
    return model.predict(scoring_table(purchases)).select(
        CUSTOMER_KEY_COL, "probability", "prediction"
    )


def train_model_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model named ``random_forest``, save it, and return its holdout metrics."""
    purchases = read_purchases(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    return validation_table(
        spark, prediction.train_and_save(purchases, model_dir, [RANDOM_FOREST])
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model, then score a week after the scoring date without refitting."""
    model_dir = new_scratch_path(spark, "models")
    output_path = new_scratch_path(spark, "prediction")
    prediction.train_and_save(read_purchases(spark, data_dir), model_dir, MODEL_NAMES)
    as_of = CODED_SETTINGS.scoring_date + timedelta(days=7)
    visits = _read_log_and_feed_visits(spark, data_dir)
    predictions_by_model = prediction.score_with_saved_models(
        visits, model_dir, MODEL_NAMES, as_of, output_path
    )
    prediction_dfs = (
        df.select(
            lit(name).alias("model"), CUSTOMER_KEY_COL, *GAP_SIGNALS, "prediction"
        )
        for name, df in predictions_by_model.items()
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the full training table and return its weights."""
    example_counts = Tally.of_examples(
        feature_target_projection(spark, data_dir), FEATURE_NAMES[AS_CODED]
    )
    return inspection.logistic_weights(example_counts)


def fit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Gaussian naive Bayes priors, means and variances from the full training table."""
    examples = feature_target_projection(spark, data_dir)
    return inspection.gaussian_parameters(examples, FEATURE_NAMES[AS_CODED])


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return predictions for both the training and holdout splits."""
    experiment = prediction.build_experiment(read_purchases(spark, data_dir))
    predictions = experiment.fit(RANDOM_FOREST).predict(experiment.split)
    return predictions.select(
        CUSTOMER_KEY_COL, LABEL, split_column(), "probability", "prediction"
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recency and gap features by random forest feature importance."""
    experiment = prediction.build_experiment(
        read_purchases(spark, data_dir), DOCUMENTED_SETTINGS
    )
    return inspection.feature_importances(spark, experiment.fit(RANDOM_FOREST))


def forest_gain_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout purchase rate per score decile to decide how many customers to contact."""
    return studies.forest_gain_by_decile(read_purchases(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout purchase rate per predicted probability bin to assess calibration."""
    return studies.forest_calibration(read_purchases(spark, data_dir))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's out-of-fold predictions for error analysis and model comparison."""
    return prediction.build_experiment(
        read_purchases(spark, data_dir)
    ).out_of_fold_predictions()


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three models' cross-validated accuracy on the training split and flag the best."""
    experiment = prediction.build_experiment(read_purchases(spark, data_dir))
    _, scores = prediction.select_model(
        experiment, new_scratch_path(spark, "selection")
    )
    return scores


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts and accuracy on the holdout split."""
    return studies.holdout_accuracy(read_purchases(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results for the documented and as-coded feature and label definitions."""
    return studies.compare_feature_sets(read_purchases(spark, data_dir))


def key_as_input_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether using the customer key as a feature changes which model performs best."""
    return studies.key_as_input_comparison(read_purchases(spark, data_dir))


def frozen_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest on later weeks without retraining to measure model decay."""
    purchases = read_purchases(spark, data_dir)
    feed = read_feed(spark, data_dir)
    cutoffs = [run.cutoff for run in read_weekly_runs(spark, data_dir)]
    return studies.frozen_model_backtest(purchases, feed, cutoffs)


def weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the random forest on the data available at each weekly run and report its accuracy."""
    job = weekly.WeeklyRetraining(spark, new_scratch_path(spark, "retraining"))
    return job.run(
        _read_log_and_feed_visits(spark, data_dir), read_weekly_runs(spark, data_dir)
    )


def weekly_prediction_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score and publish for each weekly run, then return all published predictions."""
    job = weekly.WeeklyPublishing(spark, new_scratch_path(spark, "publishing"))
    predictions = job.run(
        _read_log_and_feed_visits(spark, data_dir), read_weekly_runs(spark, data_dir)
    )
    return predictions.select(
        "score_date",
        display_key(CUSTOMER_KEY_COL).alias(CUSTOMER_KEY_COL),
        *GAP_SIGNALS,
        "prediction"
    )


def published_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each week's predictions, then count actual buyers by predicted class."""
    job = weekly.WeeklyPublishing(spark, new_scratch_path(spark, "publishing"))
    visits = _read_log_and_feed_visits(spark, data_dir)
    job.run(visits, read_weekly_runs(spark, data_dir))
    return job.report_outcomes(visits)


def promote_weekly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each week's challenger forest if it outperforms the champion; return the decisions."""
    job = weekly.WeeklyPromotion(spark, new_scratch_path(spark, "promotion"))
    return job.run(
        _read_log_and_feed_visits(spark, data_dir), read_weekly_runs(spark, data_dir)
    )


def warm_start_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune a warm-started MLP in each weekly run and report its loss before and after."""
    job = weekly.WeeklyFineTuning(spark, new_scratch_path(spark, "fine-tuning"))
    return job.run(
        _read_log_and_feed_visits(spark, data_dir), read_weekly_runs(spark, data_dir)
    )
