"""Jobs that serve prediction requests from the latest feature snapshot and a saved model."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.insights.exercises import rank_exercises_by_recency
from liftcast.models.explanation import forecast_contributions
from liftcast.models.forest import PREDICTION, VolumeModel
from liftcast.models.personal import personal_model_table, score_with_personal_models
from liftcast.models.registry import ModelRegistry
from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import JobResult, publish, build_job_result, set_aside
from liftcast.runtime import materialize
from liftcast.schemas import BATCH_REQUESTS, FEATURES, REQUEST_ID_COLUMNS
from liftcast.serving.answers import predict_responses, build_responses
from liftcast.serving.batches import (
    BATCH_METADATA_COLUMNS,
    ITEM_ID_COLUMNS,
    filter_accepted_responses,
    explode_batches,
    aggregate_batch_outcomes,
)
from liftcast.serving.index import with_latest_features
from liftcast.serving.planning import DEFAULT_RECENT_EXERCISE_COUNT, forecast_recent
from liftcast.serving.requests import NO_MODEL, is_ok, with_planned_at
from liftcast.sources.tables import read_input
from liftcast.sources.versions import get_feature_store


class Unanswerable(ValueError):
    """Raised when a request is rejected or none of its exercises can be scored."""


def predict_requests(
    spark: SparkSession,
    requests: str,
    store: str,
    models: str,
    output: str,
    model_version: str | None = None,
) -> JobResult:
    """Forecast each requested session's volume and suggest weight, sets and reps, or report a failure status."""
    model = ModelRegistry(spark, models).load(model_version)
    responses_df = predict_responses(
        _load_request_features(spark, requests, store), model, *REQUEST_ID_COLUMNS
    )
    return publish(responses_df, output, "answers", model_version=model.version)


def predict_personally(
    spark: SparkSession, requests: str, store: str, models: str, output: str
) -> JobResult:
    """Score each request with its athlete's personal model, or report a failure status.

    Otherwise valid requests get the status ``no_model`` if the athlete has no model.
    """
    model_table = personal_model_table(spark, models)
    version = model_table.version()
    features_df = _load_request_features(spark, requests, store)
    inputs_df = features_df.select(
        *REQUEST_ID_COLUMNS, "status", "missing", "prev_session_start_time", *FEATURES
    )
    status = F.when(is_ok() & F.isnull(PREDICTION), NO_MODEL).otherwise(F.col("status"))
    scored_df = score_with_personal_models(
        inputs_df, model_table.read(version.name)
    ).withColumn("status", status)
    responses_df = build_responses(scored_df, version.name, *REQUEST_ID_COLUMNS)
    return publish(responses_df, output, "personal_answers", model_version=version.name)


def explain_requests(
    spark: SparkSession,
    requests: str,
    store: str,
    models: str,
    output: str,
    model_version: str | None = None,
) -> JobResult:
    """Decompose the forecast for each scorable request into the contributions of its 16 features."""
    registry = ModelRegistry(spark, models)
    model = registry.load(model_version)
    scorable_df = _load_request_features(spark, requests, store).where(is_ok())
    contributions_df = forecast_contributions(
        scorable_df,
        REQUEST_ID_COLUMNS,
        model.encoding,
        registry.load_trees(model.version),
    )
    return publish(
        contributions_df, output, "explanations", model_version=model.version
    )


def predict_batches(
    spark: SparkSession,
    batches: str,
    store: str,
    models: str,
    output: str,
    model_version: str | None = None,
) -> JobResult:
    """Score batches of exercises in request order, quarantining rejected and failed batches with a reason."""
    model = ModelRegistry(spark, models).load(model_version)
    items_df = _predict_items(
        read_input(spark, batches, "batch_requests"), store, model
    )
    unanswered_count = set_aside(
        aggregate_batch_outcomes(items_df).where(F.col("answered") == 0),
        output,
        "unanswered_batches",
    )
    report = {"model_version": model.version, "unanswered_batches": unanswered_count}
    return publish(
        filter_accepted_responses(items_df), output, "batch_answers", **report
    )


def forecast_recent_exercises(
    spark: SparkSession,
    store: str,
    models: str,
    output: str,
    planned_at: datetime | None = None,
    model_version: str | None = None,
) -> JobResult:
    """Forecast each athlete's 30 most recently trained exercises for ``planned_at`` (default: the current time)."""
    model = ModelRegistry(spark, models).load(model_version)
    forecasts_df = forecast_recent(
        get_feature_store(spark, store).read(), model, planned_at or datetime.now(UTC)
    )
    return publish(
        forecasts_df, output, "recent_forecasts", model_version=model.version
    )


def list_exercises(
    spark: SparkSession,
    store: str,
    athlete_id: int,
    count: int = DEFAULT_RECENT_EXERCISE_COUNT,
) -> JobResult:
    """List one athlete's most recently trained exercises without writing any output."""
    athlete_features_df = (
        get_feature_store(spark, store).read().where(F.col("athlete_id") == athlete_id)
    )
    recent_df = (
        rank_exercises_by_recency(athlete_features_df)
        .orderBy("recency")
        .limit(count)
        .select("exercise_name", "last_trained")
    )
    return build_job_result(recent_df, last_trained=dict(recent_df.collect()))


def ask(
    spark: SparkSession,
    store: str,
    models: str,
    athlete_id: int,
    exercises: Sequence[str],
    planned_at: datetime | None = None,
    model_version: str | None = None,
) -> JobResult:
    """Score one athlete's exercises on demand without writing any output.

    Raises ``Unanswerable`` if the request is rejected or no exercise can be scored.
    """
    model = ModelRegistry(spark, models).load(model_version)
    planned_time = (planned_at or datetime.now(UTC)).isoformat()
    request = {
        "batch_id": 0,
        "athlete_id": athlete_id,
        "exercises": list(exercises),
        "planned_time": planned_time,
    }
    items_df = _predict_items(
        records_to_df(spark, [request], BATCH_REQUESTS),
        store,
        model,
        F.col("athlete_id") == athlete_id,
    )
    outcome = aggregate_batch_outcomes(items_df).first()
    if not outcome.answered:
        raise Unanswerable(outcome.reason)
    responses_df = (
        filter_accepted_responses(items_df)
        .orderBy("item_pos")
        .drop("batch_id", "item_pos")
    )
    return build_job_result(
        responses_df,
        answers=[row.asDict(recursive=True) for row in responses_df.collect()],
        skipped=outcome.reason,
    )


def _load_request_features(spark: SparkSession, requests: str, store: str) -> DataFrame:
    return with_latest_features(
        with_planned_at(read_input(spark, requests, "prediction_requests")), store
    )


def _predict_items(
    batches: DataFrame,
    store: str,
    model: VolumeModel,
    snapshot_filter: Column | str = "true",
) -> DataFrame:
    items_df = with_latest_features(explode_batches(batches), store, snapshot_filter)
    return materialize(
        predict_responses(items_df, model, *ITEM_ID_COLUMNS, *BATCH_METADATA_COLUMNS)
    )
