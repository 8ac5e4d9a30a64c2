"""Queries that train, evaluate and explain models."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.models import explanation, smoothing, validation
from liftcast.models.cold_start import forecast_first_sessions
from liftcast.models.examples import Examples
from liftcast.models.forest import VolumeModel
from liftcast.models.intervals import IntervalModel, holdout_intervals
from liftcast.models.muscle_classifier import predict_muscle_groups
from liftcast.models.personal import PERSONAL_METRICS_SCHEMA
from liftcast.models.registry import RUN_RESULTS_SCHEMA, ModelRegistry
from liftcast.models.ridge import ridge_coefficients
from liftcast.plans import training as jobs
from liftcast.queries import inputs
from liftcast.sources.tables import read_rules
from liftcast.sources.versions import get_feature_store


def train_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and training jobs, and return the run's metrics and train/test split statistics."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    result = jobs.train_model(spark, workspace.features, workspace.models)
    return result.rows.select("model_version", *RUN_RESULTS_SCHEMA.fieldNames())


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new registry with last week's and today's runs, and return the verified run records."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    runs = jobs.backfill_models(
        spark, workspace.features, workspace.models, days_ago=[7, 0]
    ).rows
    return runs.select(
        "run_no",
        "model_version",
        "is_latest",
        "reloads_equal",
        *RUN_RESULTS_SCHEMA.fieldNames()
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three random forest depths on a validation period and evaluate the best on the test set."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    return jobs.select_model(spark, workspace.features, workspace.models).rows


def per_athlete_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest per athlete, and return their metrics."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    result = jobs.train_personal_models(spark, workspace.features, workspace.models)
    return result.rows.select(*PERSONAL_METRICS_SCHEMA.fieldNames())


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test session with the model reloaded from the registry."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    _, test = Examples.of(get_feature_store(spark, workspace.features).read()).split()
    return validation.holdout_predictions(
        test, ModelRegistry(spark, workspace.models).load()
    )


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's test error with the naive baseline for each segment."""
    train, test = inputs.load_examples(spark, data_dir).split()
    return validation.errors_by_segment(test, VolumeModel.fit(train))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation over three consecutive 30-day periods."""
    return validation.walk_forward_validate(inputs.load_examples(spark, data_dir))


def top_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten encoded features with the highest random forest importance."""
    train, _ = inputs.load_examples(spark, data_dir).split()
    return explanation.top_importances(spark, VolumeModel.fit(train))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in test error when each of the 16 features is permuted."""
    train, test = inputs.load_examples(spark, data_dir).split()
    return explanation.permutation_importance(test, VolumeModel.fit(train))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval for the volume of each test session."""
    train, test = inputs.load_examples(spark, data_dir).split()
    return holdout_intervals(test, IntervalModel.fit(train))


def ridge_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on volume and return its coefficients."""
    train, _ = inputs.load_examples(spark, data_dir).split()
    return ridge_coefficients(train)


def smoothed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exercise's exponentially smoothed volume over its full history."""
    return smoothing.smoothed_volume(inputs.sessions(spark, data_dir))


def cold_start_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first session of each exercise that an athlete started in the last 30 days."""
    return forecast_first_sessions(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def learn_muscle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the muscle group of each exercise name from the other classified names."""
    return predict_muscle_groups(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )
