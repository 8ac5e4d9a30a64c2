"""Streaming queries that serve prediction requests and monitor request traffic."""

from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftcast.features.definitions import get_dated_sessions
from liftcast.features.muscles import MuscleRules
from liftcast.models.forest import VolumeModel
from liftcast.models.registry import ModelRegistry
from liftcast.runtime import materialize, new_scratch_dir
from liftcast.schemas import (
    HISTORY_KEY,
    INSTANT,
    LONG,
    REQUEST_ID_COLUMNS,
    build_struct,
)
from liftcast.serving.answers import predict_responses
from liftcast.serving.index import PublishedIndex, get_snapshot_index
from liftcast.serving.requests import (
    STATUSES,
    summarize_histories,
    with_planned_at,
    with_status,
)
from liftcast.sources.files import HadoopPath
from liftcast.sources.tables import read_input
from liftcast.sources.versions import AppendLog, VersionedTable, get_feature_store
from liftcast.streaming.batches import for_each_batch, get_state_dir

_TRAFFIC_COUNT_COLUMNS = ["requests", "athletes", *STATUSES]
HOURLY_TRAFFIC_SCHEMA = build_struct(
    hour_start=INSTANT, **dict.fromkeys(_TRAFFIC_COUNT_COLUMNS, LONG)
)


def read_streamed_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses committed by ``stream_predictions``."""
    return answer_log(spark, output).read().drop("snapshot")


def answer_log(spark: SparkSession, output: str) -> AppendLog:
    """Return a stream's response log, which records the feature ``snapshot`` used for each response."""
    return AppendLog(spark, output, "answer_log")


def get_traffic_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, output, "hourly_traffic")


def stream_predictions(
    requests: DataFrame,
    store: str,
    models: str,
    output: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Serve incoming requests with the latest feature snapshot and model as of the stream's first start.

    Both versions are pinned in the state directory, so a restart reuses them even if newer ones have been published.
    An invalid request produces a regular response row that reports the error.
    """
    spark = requests.sparkSession
    state_dir = get_state_dir(output, "predictions")
    versions_path = HadoopPath(spark, f"{state_dir}/versions.json")
    if not versions_path.exists():
        model_version = ModelRegistry(spark, models).version()
        snapshot_version = get_feature_store(spark, store).version()
        versions_path.write_json(
            {"model_version": model_version.name, "snapshot": snapshot_version.name}
        )
    return _start_prediction_stream(
        requests,
        versions_path.read_json,
        store,
        models,
        output,
        state_dir,
        keep_running,
    )


def stream_latest_predictions(
    requests: DataFrame,
    store: str,
    models: str,
    output: str,
    keep_running: bool = False,
) -> StreamingQuery:
    """Serve incoming requests, switching to each newly registered model between micro-batches.

    Features come from the training snapshot named in the model's run metadata. The model and snapshot therefore
    switch together, and a newer snapshot is not used until its model is ready.
    """
    registry = ModelRegistry(requests.sparkSession, models)
    state_dir = get_state_dir(output, "latest_predictions")
    return _start_prediction_stream(
        requests,
        lambda: registry.version().facts["run"],
        store,
        models,
        output,
        state_dir,
        keep_running,
    )


def stream_request_traffic(
    requests: DataFrame,
    sessions: str,
    output: str,
    rules: MuscleRules,
    keep_running: bool = False,
) -> StreamingQuery:
    """Maintain an hourly table of request counts, exact distinct athlete counts and request counts by status.

    A stateful aggregation counts requests per athlete and hour. An athlete is new to an hour when their count in the
    current micro-batch equals that running total.
    """
    state_dir = get_state_dir(output, "request_traffic")
    group_key = ["hour_start", "athlete_id"]
    dated_sessions = get_dated_sessions(
        read_input(requests.sparkSession, sessions, "exercise_sessions")
    )
    history_table = VersionedTable(
        requests.sparkSession,
        new_scratch_dir(requests.sparkSession, "lookup"),
        "histories",
    )
    history_table.publish_bucketed(
        summarize_histories(rules.classify(dated_sessions)), HISTORY_KEY
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        events = materialize(batch_df)
        new_requests = events.where(F.isnull("so_far"))
        totals = events.dropna(subset="so_far").select(*group_key, "so_far")
        status_counts = [
            F.count_if(F.col("status") == status).alias(status) for status in STATUSES
        ]
        changes = (
            with_status(
                with_planned_at(new_requests), history_table.read_near(new_requests)
            )
            .groupBy(*group_key)
            .agg(F.count("*").alias("requests"), *status_counts)
            .join(totals, group_key)
            .withColumn("athletes", (F.col("requests") == F.col("so_far")).cast("long"))
            .select(*HOURLY_TRAFFIC_SCHEMA.fieldNames())
        )
        get_traffic_table(batch_df.sparkSession, output).update(
            _sum_hourly_counts(changes), ["hour_start"], _sum_hourly_counts, run_id
        )

    requests_with_hour = requests.withColumn(
        "hour_start", F.date_trunc("hour", "received_at")
    )
    running_counts = requests_with_hour.groupBy(*group_key).agg(
        F.count("*").alias("so_far")
    )
    return for_each_batch(
        requests_with_hour.unionByName(running_counts, allowMissingColumns=True),
        process_batch,
        state_dir,
        keep_running,
    )


def _sum_hourly_counts(*counts: DataFrame) -> DataFrame:
    grouped_by_hour = reduce(DataFrame.union, counts).groupBy("hour_start")
    return grouped_by_hour.agg(
        *[F.sum(name).alias(name) for name in _TRAFFIC_COUNT_COLUMNS]
    )


def _start_prediction_stream(
    requests: DataFrame,
    get_versions: Callable[[], dict[str, str]],
    store: str,
    models: str,
    output: str,
    state_dir: str,
    keep_running: bool,
) -> StreamingQuery:
    """Score each micro-batch with the ``model_version`` and ``snapshot`` that ``get_versions`` returns at that time."""
    spark = requests.sparkSession

    @lru_cache(maxsize=1)
    def load_model_and_index(
        model_version: str, snapshot: str
    ) -> tuple[VolumeModel, PublishedIndex]:
        index = get_snapshot_index(spark, store, snapshot)
        if not index.exists():
            index = get_snapshot_index(spark, state_dir, snapshot).publish(
                get_feature_store(spark, store).read(snapshot)
            )
        return ModelRegistry(spark, models).load(model_version), index

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        versions = get_versions()
        model, index = load_model_and_index(
            versions["model_version"], versions["snapshot"]
        )
        responses = predict_responses(
            index.features(with_planned_at(batch_df)), model, *REQUEST_ID_COLUMNS
        )
        answer_log(spark, output).append(
            responses.withColumn("snapshot", F.lit(versions["snapshot"])), run_id
        )

    return for_each_batch(requests, process_batch, state_dir, keep_running)
