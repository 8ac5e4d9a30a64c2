"""Jobs that publish feature snapshots and serving state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features.muscles import MuscleRules
from liftcast.features.sessions import (
    recompute_features_after_edits,
    compute_session_features,
)
from liftcast.operators.joins import anti_join
from liftcast.plans.outputs import (
    JobResult,
    build_published_result,
    build_job_result,
    set_aside,
)
from liftcast.serving.index import get_snapshot_index
from liftcast.serving.state import build_history_states, serving_state
from liftcast.sources.session_csv import CsvTable
from liftcast.sources.tables import read_input
from liftcast.sources.versions import get_feature_store, get_serving_state_table


def publish_features(
    spark: SparkSession,
    sessions: str,
    store: str,
    rules: MuscleRules,
    run_id: str | None = None,
    sessions_version: str | None = None,
) -> JobResult:
    """Compute features for every session and publish them as a new snapshot.

    Sessions with a null ``start_time`` cannot be ordered within a history, so they are quarantined.
    """
    sessions_df = read_input(spark, sessions, "exercise_sessions", sessions_version)
    undated_count = set_aside(
        sessions_df.where(F.isnull("start_time")), store, "undated_sessions", run_id
    )
    return _publish_snapshot(
        compute_session_features(sessions_df, rules),
        store,
        run_id,
        undated_sessions=undated_count,
    )


def refresh_features(
    spark: SparkSession,
    workouts: str,
    store: str,
    rules: MuscleRules,
    run_id: str | None = None,
) -> JobResult:
    """Merge workouts into the latest snapshot and publish a new one, recomputing only the affected athletes."""
    edits_df = read_input(spark, workouts, "workouts")
    previous_df = get_feature_store(spark, store).read()
    refreshed_df = anti_join(previous_df, edits_df, ["athlete_id"]).unionByName(
        recompute_features_after_edits(previous_df, edits_df, rules)
    )
    return _publish_snapshot(refreshed_df, store, run_id)


def export_features(spark: SparkSession, store: str, output: str) -> JobResult:
    """Write the latest snapshot as CSV for other tools."""
    table = CsvTable(spark, output, "features_csv")
    return build_published_result(
        table, table.publish(get_feature_store(spark, store).read())
    )


def publish_serving_state(spark: SparkSession, store: str, output: str) -> JobResult:
    """Rebuild the serving state table (each exercise's last session and recent volume) from the latest snapshot."""
    table = get_serving_state_table(spark, output)
    return build_published_result(
        table,
        table.publish(
            serving_state(build_history_states(get_feature_store(spark, store).read()))
        ),
    )


def publish_serving_index(
    spark: SparkSession, store: str, snapshot: str | None = None
) -> JobResult:
    """Index a snapshot, unless already indexed, so that batch and streaming prediction read only the buckets needed."""
    feature_store = get_feature_store(spark, store)
    snapshot = feature_store.version(snapshot).name
    index = get_snapshot_index(spark, store, snapshot).publish(
        feature_store.read(snapshot)
    )
    return build_job_result(index.state.read(), snapshot=snapshot)


def _publish_snapshot(
    features_df: DataFrame, store: str, run_id: str | None, **report: int
) -> JobResult:
    feature_store = get_feature_store(features_df.sparkSession, store)
    # collect_set is safe here because the rule tables bound the number of distinct muscle groups.
    metrics = {
        "muscle_groups": F.array_size(F.collect_set("muscle_group")),
        "unmapped_rows": F.count_if(F.isnull("muscle_group")),
    }
    version = feature_store.publish(features_df, run_id=run_id, **metrics)
    metric_values = {name: version.facts[name] for name in metrics}
    return build_published_result(
        feature_store,
        version,
        columns=len(features_df.columns),
        **metric_values,
        **report
    )
