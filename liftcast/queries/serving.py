"""Queries that serve and audit prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.models.forest import VolumeModel
from liftcast.plans import prediction as jobs
from liftcast.plans.daily import daily_update
from liftcast.plans.features import publish_serving_state
from liftcast.plans.releases import deploy_release
from liftcast.plans.training import train_personal_models
from liftcast.queries import inputs
from liftcast.runtime import new_scratch_dir
from liftcast.schemas import FEATURES, REQUEST_ID_COLUMNS
from liftcast.serving import answers, audit, batches, planning
from liftcast.serving.features import (
    compute_full_history_features,
    compute_features_as_of,
    filter_to_requested_athletes,
)
from liftcast.serving.requests import summarize_histories
from liftcast.sources.tables import read_rules, read_table, table_path
from liftcast.sources.versions import get_feature_store


def serving_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each exercise's last session and recent volume statistics from the latest snapshot."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    return publish_serving_state(
        spark, workspace.features, workspace.forecasts
    ).rows.drop("recent")


def next_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 features of each requested session from the latest snapshot."""
    snapshot = get_feature_store(
        spark, inputs.create_workspace_with_features(spark, data_dir).features
    ).read()
    features_df = compute_full_history_features(
        inputs.load_planned_requests(spark, data_dir), snapshot
    )
    return features_df.select(
        *REQUEST_ID_COLUMNS, "planned_at", "status", "missing", *FEATURES
    )


def next_session_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 point-in-time features of each request, using only history before its planned time."""
    features_df = compute_features_as_of(
        inputs.load_planned_requests(spark, data_dir),
        inputs.load_classified_sessions(spark, data_dir),
    )
    return features_df.select(*REQUEST_ID_COLUMNS, "planned_at", "status", *FEATURES)


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between latest-session features and the point-in-time features used in training."""
    requests = inputs.load_planned_requests(spark, data_dir)
    sessions = inputs.load_classified_sessions(spark, data_dir)
    athlete_sessions = filter_to_requested_athletes(requests, sessions)
    latest_features = compute_full_history_features(
        requests, athlete_sessions, is_narrowed=True
    )
    return audit.compute_serving_skew(
        latest_features,
        compute_features_as_of(requests, athlete_sessions, is_narrowed=True),
    )


def baseline_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribe weight, sets and reps for each servable request from the mean volume of the last three sessions."""
    requests = inputs.load_planned_requests(spark, data_dir)
    sessions = inputs.load_classified_sessions(spark, data_dir)
    return answers.build_baseline_prescriptions(
        compute_full_history_features(requests, sessions)
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return a response for every request."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    requests_path = table_path(data_dir, "prediction_requests")
    result = jobs.predict_requests(
        spark, requests_path, workspace.features, workspace.models, workspace.forecasts
    )
    return result.rows.drop("features_used")


def personal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per athlete and use it to score that athlete's requests."""
    workspace = inputs.create_workspace_with_features(spark, data_dir)
    requests_path = table_path(data_dir, "prediction_requests")
    train_personal_models(spark, workspace.features, workspace.models)
    result = jobs.predict_personally(
        spark, requests_path, workspace.features, workspace.models, workspace.forecasts
    )
    return result.rows.drop("features_used")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and decompose each forecast into the contributions of the 16 features."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    requests_path = table_path(data_dir, "prediction_requests")
    return jobs.explain_requests(
        spark, requests_path, workspace.features, workspace.models, workspace.forecasts
    ).rows


def predict_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score every batch request that is not rejected."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    requests_path = table_path(data_dir, "batch_requests")
    result = jobs.predict_batches(
        spark, requests_path, workspace.features, workspace.models, workspace.forecasts
    )
    return result.rows.drop("features_used")


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch is rejected, fails or is served, and which exercises caused errors."""
    histories = summarize_histories(inputs.load_classified_sessions(spark, data_dir))
    return batches.compute_expected_outcomes(
        read_table(spark, data_dir, "batch_requests"), histories
    ).drop("reason")


def forecast_recent_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and forecast each athlete's 30 most recently trained exercises."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    paths = workspace.features, workspace.models, workspace.forecasts
    return jobs.forecast_recent_exercises(spark, *paths, inputs.PLANNED_AT).rows.drop(
        "error", "features_used"
    )


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline from the export pages, and return a forecast for every exercise history."""
    pages_path = table_path(data_dir, "workout_pages")
    output_dir = new_scratch_dir(spark, "daily")
    forecasts = daily_update(
        spark, pages_path, output_dir, read_rules(spark, data_dir)
    ).rows
    return forecasts.drop("error", "features_used")


def deploy_serving_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and deploy a model, and summarize the release contents and request replay results per athlete."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    requests_path = table_path(data_dir, "prediction_requests")
    return deploy_release(
        spark, workspace.features, workspace.models, requests_path, workspace.releases
    ).rows


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weekly sessions per servable exercise, feeding each prediction back as a completed session."""
    train, _ = inputs.load_examples(spark, data_dir).split()
    sessions = inputs.load_classified_sessions(spark, data_dir)
    return planning.forecast_ahead(sessions, VolumeModel.fit(train), inputs.PLANNED_AT)


def requested_exercise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ordered history of every exercise that an athlete has requested."""
    requests = read_table(spark, data_dir, "prediction_requests")
    return audit.get_requested_histories(requests, inputs.sessions(spark, data_dir))


def unknown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested exercise names that have no history, each with its closest logged name."""
    single_requests = read_table(spark, data_dir, "prediction_requests")
    batch_requests = read_table(spark, data_dir, "batch_requests")
    return audit.find_unknown_names(
        single_requests, batch_requests, inputs.sessions(spark, data_dir)
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the session that followed it."""
    return audit.match_request_outcomes(
        read_table(spark, data_dir, "prediction_requests"),
        inputs.sessions(spark, data_dir),
    )


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts for past requests against actual volume, grouped by request week."""
    train, _ = inputs.load_examples(spark, data_dir).split()
    requests = inputs.load_planned_requests(spark, data_dir)
    sessions = inputs.load_classified_sessions(spark, data_dir)
    return audit.backtest_requests(
        requests, sessions, VolumeModel.fit(train), trained_through=train.last_date
    )
