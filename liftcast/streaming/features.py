"""Streaming jobs that keep the feature store, serving state and model up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liftcast.features.definitions import get_dated_sessions
from liftcast.features.muscles import MuscleRules
from liftcast.features.sessions import (
    recompute_features_after_edits,
    compute_session_features,
)
from liftcast.ingest.documents import flatten, get_newer_documents
from liftcast.ingest.exports import (
    audit_exports,
    get_latest_usable_exports,
    summarize_pages,
    extract_export_workouts,
)
from liftcast.models.forest import ForestSettings
from liftcast.operators.joins import semi_join
from liftcast.plans.training import train_model
from liftcast.runtime import materialize
from liftcast.schemas import DOCUMENT_KEY, EXPORT_KEY, HISTORY_KEY, PAGE_KEY
from liftcast.serving.state import merge_states, build_history_states, serving_state
from liftcast.sources.versions import (
    AppendLog,
    VersionedTable,
    get_feature_store,
    get_serving_state_table,
)
from liftcast.streaming.batches import for_each_batch, get_state_dir


def stream_feature_refresh(
    pages: DataFrame, store: str, rules: MuscleRules, keep_running: bool = False
) -> StreamingQuery:
    """Publish a new feature snapshot whenever incoming pages complete an athlete's latest export.

    Pages are buffered until the export is complete. It then replaces all of that athlete's rows, which handles
    late, edited and deleted workouts. Only that athlete's rows are written.
    """
    state_dir = get_state_dir(store, "feature_refresh")

    def process_batch(batch: DataFrame, run_id: str) -> None:
        spark = batch.sparkSession
        page_log = AppendLog(spark, state_dir, "pages")
        summary_table = VersionedTable(spark, state_dir, "page_summaries")
        log_version = page_log.append(batch, run_id).name
        new_pages = page_log.added_by([log_version])
        new_summaries = summarize_pages(new_pages).withColumn(
            "delivery", F.lit(log_version)
        )
        summary_table.upsert(new_summaries, PAGE_KEY, run_id, bucket_by=["athlete_id"])

        athlete_summaries = materialize(
            semi_join(summary_table.read_near(new_pages), new_pages, ["athlete_id"])
        )
        batch_summaries = athlete_summaries.where(F.col("delivery") == log_version)
        completed_exports = materialize(
            get_latest_usable_exports(audit_exports(athlete_summaries)).join(
                batch_summaries, EXPORT_KEY, "left_semi"
            )
        )
        if (
            log_versions := athlete_summaries.join(
                completed_exports, EXPORT_KEY, "left_semi"
            )
            .agg(F.collect_set("delivery"))
            .first()[0]
        ):
            sessions = materialize(
                flatten(
                    extract_export_workouts(
                        page_log.added_by(log_versions), completed_exports
                    )
                )
            )
            get_feature_store(spark, store).upsert(
                compute_session_features(sessions, rules),
                ["athlete_id"],
                run_id,
                completed_exports,
            )

    return for_each_batch(pages, process_batch, state_dir, keep_running)


def stream_retraining(
    documents: DataFrame,
    store: str,
    models: str,
    rules: MuscleRules,
    settings: ForestSettings = ForestSettings(),
    keep_running: bool = False,
) -> StreamingQuery:
    """Merge incoming documents into an existing feature store, and train a model on each new snapshot."""
    state_dir = get_state_dir(store, "retraining")

    def process_batch(batch: DataFrame, run_id: str) -> None:
        spark = batch.sparkSession
        merged_fetches = VersionedTable(spark, state_dir, "merged_fetches")
        feature_store = get_feature_store(spark, store)
        fetch_columns = [*DOCUMENT_KEY, "fetched_at"]
        edits = materialize(
            get_newer_documents(
                batch,
                merged_fetches.read_near(batch, batch.select(*fetch_columns).schema),
            )
        )
        if edits.isEmpty():
            return
        updated_features = recompute_features_after_edits(
            feature_store.read_near(edits), edits, rules
        )
        snapshot = feature_store.upsert(
            updated_features, ["athlete_id"], run_id, remove=edits
        ).name
        train_model(spark, store, models, settings, run_id=run_id, snapshot=snapshot)
        merged_fetches.upsert(edits.select(*fetch_columns), DOCUMENT_KEY, run_id)

    return for_each_batch(documents, process_batch, state_dir, keep_running)


def stream_serving_state(
    sessions: DataFrame, output: str, rules: MuscleRules, keep_running: bool = False
) -> StreamingQuery:
    """Incrementally update each exercise's serving state as sessions arrive in any order.

    Each row stores its five latest sessions in ``recent``, which is enough to merge a late-arriving session. If the
    batch job has published a state under ``output``, the stream continues from it.
    """

    def process_batch(batch: DataFrame, run_id: str) -> None:
        new_states = build_history_states(rules.classify(batch))
        get_serving_state_table(batch.sparkSession, output).update(
            new_states, HISTORY_KEY, merge_serving_state, run_id
        )

    def merge_serving_state(
        existing_states: DataFrame, new_states: DataFrame
    ) -> DataFrame:
        return serving_state(merge_states(existing_states, new_states))

    # Column pruning does not cross foreachBatch, so the large text columns must be dropped here.
    dated_sessions = get_dated_sessions(sessions).drop("set_details", "workout_title")
    return for_each_batch(
        dated_sessions,
        process_batch,
        get_state_dir(output, "serving_state"),
        keep_running,
    )
