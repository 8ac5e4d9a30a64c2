"""Serving releases: a model bundled with its serving tables, validated and published as one version."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features.workload import daily_totals, roll_up_daily_totals
from liftcast.functions.columns import alias_columns
from liftcast.functions.numbers import sum_kg
from liftcast.models.encoding import FeatureEncoding
from liftcast.models.forest import VolumeModel
from liftcast.models.registry import ModelRegistry
from liftcast.plans.outputs import JobResult, publish, build_job_result
from liftcast.runtime import written
from liftcast.schemas import REQUEST_ID_COLUMNS
from liftcast.serving.answers import predict_responses
from liftcast.serving.index import PublishedIndex
from liftcast.serving.requests import is_ok, with_planned_at
from liftcast.sources.tables import read_input
from liftcast.sources.versions import VersionedTable, VersionStore, get_feature_store


class ReplayFailedError(RuntimeError):
    """Raised when a replay on a new release has a row count mismatch or leaves scorable requests without a forecast."""


@dataclass(frozen=True)
class Release:
    """A directory containing the model pipeline, the serving index, both daily rollups and the replayed responses."""

    spark: SparkSession
    path: str
    facts: dict[str, Any]

    @classmethod
    def current(cls, spark: SparkSession, releases: str) -> Self:
        version = release_store(spark, releases).version()
        return cls(spark, version.path, version.facts)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def index(self) -> PublishedIndex:
        return PublishedIndex(self.spark, self.path)

    def table(self, kind: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path, kind)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score requests using only this release's artifacts."""
        pipeline = PipelineModel.load(f"{self.path}/pipeline")
        encoding = FeatureEncoding.from_dict(self.facts["encoding"])
        model = VolumeModel(pipeline, encoding, self.facts["model_version"])
        return predict_responses(
            self.index.features(with_planned_at(requests)), model, *REQUEST_ID_COLUMNS
        )


def release_store(spark: SparkSession, root: str) -> VersionStore:
    return VersionStore(spark, root, "release")


def deploy_release(
    spark: SparkSession,
    store: str,
    models: str,
    requests: str,
    releases: str,
    model_version: str | None = None,
) -> JobResult:
    """Publish a model and the latest snapshot's serving tables as one release and return a per-athlete summary.

    Logged requests are first replayed against the written release, which becomes current only if the replay passes.
    Earlier releases are retained, so an interrupted or failed deployment leaves the current one in use.
    """
    feature_store = get_feature_store(spark, store)
    logged_requests_df = read_input(spark, requests, "prediction_requests")
    snapshot_name = feature_store.version().name
    model = ModelRegistry(spark, models).load(model_version)
    lineage = {"snapshot": snapshot_name, "model_version": model.version}
    features_df = feature_store.read(snapshot_name)

    def write_release(path: str) -> dict[str, Any]:
        release = Release(
            spark, path, {**lineage, "encoding": model.encoding.to_dict()}
        )
        model.pipeline.save(f"{path}/pipeline")
        muscle_totals_df = written(
            daily_totals(features_df, "muscle_group"), "daily-totals"
        )
        release.index.publish(features_df, muscle_totals_df)
        release.table("daily_volume").publish(roll_up_daily_totals(muscle_totals_df))
        release.table("daily_muscle_volume").publish(
            muscle_totals_df.where(F.isnotnull("muscle_group"))
        )
        _validate_replay(release, logged_requests_df)
        return release.facts

    version = release_store(spark, releases).create(write_release)
    return build_job_result(
        _summarize_release(Release(spark, version.path, version.facts)),
        release=version.name,
        **lineage,
    )


def serve_requests(
    spark: SparkSession, requests: str, releases: str, output: str
) -> JobResult:
    """Score requests with the current release, without reading the session table or any feature snapshot."""
    release = Release.current(spark, releases)
    responses_df = release.answer(read_input(spark, requests, "prediction_requests"))
    return publish(responses_df, output, "answers", release=release.name)


def _validate_replay(release: Release, logged_requests_df: DataFrame) -> None:
    has_forecast = F.abs("predicted_volume_kg") < float("inf")
    unanswered_count = F.count_if(is_ok() & ~has_forecast.eqNullSafe(True))
    metrics = (
        release.table("replayed_answers")
        .publish(release.answer(logged_requests_df), unanswered=unanswered_count)
        .facts
    )
    if metrics["unanswered"] or metrics["rows"] != logged_requests_df.count():
        raise ReplayFailedError(
            f"{release.path} gave {metrics['rows']} answers, {metrics['unanswered']} without a forecast"
        )


def _summarize_release(release: Release) -> DataFrame:
    replay_metrics = {
        "requests": F.count("*"),
        "answered": F.count_if(is_ok()),
        "served_previous_kg": sum_kg("features_used.prev_session_volume"),
        "served_muscle_7d_kg": sum_kg("features_used.rolling_7d_volume_same_muscle"),
        "served_total_28d_kg": sum_kg("features_used.rolling_28d_total_volume"),
        "predicted_volume_kg": sum_kg("predicted_volume_kg"),
    }
    summary_df = (
        release.index.state.read()
        .groupBy("athlete_id")
        .agg(F.count("*").alias("histories"))
    )
    for table_name, metrics in [
        (
            "daily_volume",
            {"training_dates": F.count("*"), "volume_kg": sum_kg("total_volume_kg")},
        ),
        ("daily_muscle_volume", {"muscle_dates": F.count("*")}),
        ("replayed_answers", replay_metrics),
    ]:
        athlete_metrics_df = (
            release.table(table_name)
            .read()
            .groupBy("athlete_id")
            .agg(*alias_columns(metrics))
        )
        summary_df = summary_df.join(athlete_metrics_df, "athlete_id", "full")
    return summary_df.fillna(0).select(
        "athlete_id",
        "histories",
        "training_dates",
        "muscle_dates",
        "volume_kg",
        *replay_metrics,
        F.lit(release.name).alias("release_name"),
        F.lit(release.facts["model_version"]).alias("model_version"),
    )
