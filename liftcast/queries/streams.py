"""Queries that replay a stored table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.queries import inputs
from liftcast.runtime import new_scratch_dir
from liftcast.schemas import FEATURE_TABLE, FEATURES, SESSION_SUMMARY_COLUMNS
from liftcast.sources.tables import read_rules, table_path
from liftcast.sources.versions import (
    get_feature_store,
    get_serving_state_table,
    session_table,
)
from liftcast.streaming import features, ingest, requests
from liftcast.streaming.batches import replay_as_stream


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export pages and return the resulting feature store."""
    pages = _replay_table(spark, data_dir, "workout_pages")
    store_dir = new_scratch_dir(spark, "features")
    features.stream_feature_refresh(
        pages, store_dir, read_rules(spark, data_dir)
    ).awaitTermination()
    return (
        get_feature_store(spark, store_dir)
        .read_or_empty(FEATURE_TABLE)
        .select(*SESSION_SUMMARY_COLUMNS, *FEATURES)
    )


def stream_serving_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sessions and return the resulting serving state."""
    sessions = _replay_table(spark, data_dir, "exercise_sessions")
    output_dir = new_scratch_dir(spark, "state")
    features.stream_serving_state(
        sessions, output_dir, read_rules(spark, data_dir)
    ).awaitTermination()
    return get_serving_state_table(spark, output_dir).read().drop("recent")


def stream_webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all webhook events and return the resulting session table."""
    webhooks = _replay_table(spark, data_dir, "workout_webhooks")
    output_dir = new_scratch_dir(spark, "sessions")
    ingest.stream_webhook_ingest(
        webhooks, table_path(data_dir, "workouts"), output_dir
    ).awaitTermination()
    return session_table(spark, output_dir).read()


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all workout documents and return each athlete's daily volume."""
    output_dir = new_scratch_dir(spark, "daily")
    ingest.stream_daily_volume(
        _replay_table(spark, data_dir, "workouts"), output_dir
    ).awaitTermination()
    return ingest.get_daily_volume_table(spark, output_dir).read()


def stream_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all webhook events and workout documents, and return the delay from each event to its fetch."""
    webhooks = _replay_table(spark, data_dir, "workout_webhooks")
    documents = _replay_table(spark, data_dir, "workouts")
    output_dir = new_scratch_dir(spark, "delays")
    ingest.stream_fetch_delays(webhooks, documents, output_dir).awaitTermination()
    return ingest.get_fetch_delay_table(spark, output_dir).read()


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return their responses, using one feature snapshot and one model."""
    workspace = inputs.create_workspace_with_model(spark, data_dir)
    request_stream = _replay_table(spark, data_dir, "prediction_requests")
    requests.stream_predictions(
        request_stream, workspace.features, workspace.models, workspace.forecasts
    ).awaitTermination()
    return requests.read_streamed_responses(spark, workspace.forecasts).drop(
        "features_used"
    )


def stream_request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests and return hourly request counts, in total and by status."""
    request_stream = _replay_table(spark, data_dir, "prediction_requests")
    output_dir = new_scratch_dir(spark, "traffic")
    sessions_path = table_path(data_dir, "exercise_sessions")
    requests.stream_request_traffic(
        request_stream, sessions_path, output_dir, read_rules(spark, data_dir)
    ).awaitTermination()
    return requests.get_traffic_table(spark, output_dir).read()


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(spark, table_path(data_dir, table), table)
