"""Check that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from liftcast.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    models,
    models_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.ingest_exports: ingest_sql.INGESTED_SESSIONS,
    ingest.read_workout_pages: ingest_sql.LISTED_WORKOUTS,
    ingest.export_completeness: ingest_sql.EXPORT_COMPLETENESS,
    ingest.export_changes: ingest_sql.EXPORT_CHANGES,
    ingest.archive_raw_workouts: ingest_sql.DOCUMENT_SUMMARIES,
    ingest.validate_workouts: ingest_sql.VIOLATIONS,
    ingest.ingest_stats: ingest_sql.INGEST_STATS,
    ingest.workouts_by_id: ingest_sql.WEBHOOK_WORKOUTS,
    ingest.workout_version_history: ingest_sql.VERSION_HISTORY,
    ingest.flatten_workouts: ingest_sql.FLATTENED_WORKOUTS,
    ingest.set_log: ingest_sql.SET_LOG,
    ingest.merge_workouts_into_sessions: ingest_sql.MERGED_SESSIONS,
    ingest.export_sessions_csv: ingest_sql.SESSIONS_AFTER_CSV,
    features.classify_exercises: features_sql.CLASSIFIED_NAMES,
    features.muscle_rule_usage: features_sql.KEYWORD_USAGE,
    features.daily_workload: features_sql.DAILY_WORKLOAD,
    features.daily_muscle_volume: features_sql.DAILY_MUSCLE_VOLUME,
    features.session_features: features_sql.SESSION_FEATURES,
    features.refresh_features_after_merge: features_sql.REFRESHED_FEATURES,
    features.backfill_feature_versions: features_sql.FEATURE_CHANGES,
    features.feature_coverage: features_sql.FEATURE_COVERAGE,
    features.chronological_preview: features_sql.EARLIEST_FEATURES,
    training.training_set: training_sql.TRAINING_SET,
    training.split_summary: training_sql.SPLIT_SUMMARY,
    training.encode_features: training_sql.ENCODED_FEATURES,
    training.baseline_metrics: training_sql.BASELINE_METRICS,
    training.feature_drift: training_sql.FEATURE_DRIFT,
    training.feature_correlations: training_sql.FEATURE_CORRELATIONS,
    models.smoothed_volume: models_sql.SMOOTHED_VOLUME,
    serving.serving_state: serving_sql.SERVING_STATE,
    serving.next_session_features: serving_sql.NEXT_SESSION_FEATURES,
    serving.next_session_features_as_of: serving_sql.FEATURES_AS_OF,
    serving.serving_skew: serving_sql.SERVING_SKEW,
    serving.baseline_prescriptions: serving_sql.BASELINE_PRESCRIPTIONS,
    serving.batch_outcomes: serving_sql.BATCH_OUTCOMES,
    serving.requested_exercise_history: serving_sql.REQUESTED_HISTORIES,
    serving.request_outcomes: serving_sql.REQUEST_OUTCOMES,
    streams.stream_feature_refresh: streams_sql.EXPORTED_FEATURES,
    streams.stream_serving_state: serving_sql.SERVING_STATE,
    streams.stream_webhook_ingest: streams_sql.WEBHOOK_SESSIONS,
    streams.stream_daily_volume: streams_sql.DAILY_VOLUME,
    streams.stream_fetch_delays: streams_sql.FETCH_DELAYS,
    streams.stream_request_traffic: streams_sql.HOURLY_TRAFFIC,
    insights.top_exercises: insights_sql.TOP_EXERCISES,
    insights.recent_exercises: insights_sql.RECENT_EXERCISES,
    insights.exercise_sequences: insights_sql.EXERCISE_SEQUENCES,
    insights.exercise_aliases: insights_sql.EXERCISE_ALIASES,
    insights.personal_records: insights_sql.PERSONAL_RECORDS,
    insights.progress_trends: insights_sql.PROGRESS_TRENDS,
    insights.weight_outliers: insights_sql.WEIGHT_OUTLIERS,
    insights.weekly_muscle_balance: insights_sql.WEEKLY_MUSCLE_BALANCE,
    insights.training_streaks: insights_sql.TRAINING_STREAKS,
    insights.overlapping_workouts: insights_sql.OVERLAPPING_WORKOUTS,
    insights.cardio_totals: insights_sql.CARDIO_TOTALS,
    insights.approx_frequent_exercises: insights_sql.FREQUENT_EXERCISES,
}
SPLITTING_QUERIES = [
    ingest.export_changes,
    ingest.workout_version_history,
    features.session_features,
    training.feature_drift,
    models.smoothed_volume,
    serving.next_session_features_as_of,
    serving.requested_exercise_history,
    serving.request_outcomes,
    streams.stream_fetch_delays,
    insights.recent_exercises,
    insights.exercise_sequences,
    insights.personal_records,
    insights.weight_outliers,
    insights.overlapping_workouts,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_realistic_tables(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(REFERENCE_SQL[query], data_dir))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    expected = run_sql(REFERENCE_SQL[query], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(REFERENCE_SQL[query], empty_dir))


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("query", SPLITTING_QUERIES)
def test_matches_sql_when_skewed_groups_are_split(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(REFERENCE_SQL[query], awkward_dir)
    )
