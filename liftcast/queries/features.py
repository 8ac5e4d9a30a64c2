"""Queries on muscle groups, daily workload and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features import muscles, sessions, workload
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.plans.backfill import backfill_features
from liftcast.plans.features import publish_features, refresh_features
from liftcast.queries import inputs
from liftcast.runtime import new_scratch_dir
from liftcast.schemas import FEATURES, SESSION_SUMMARY_COLUMNS
from liftcast.sources.tables import read_rules, read_table, table_path


def classify_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged exercise name with its muscle group and the rule that assigned it."""
    return muscles.classify_exercise_names(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def muscle_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keyword rules are applied, overridden or shadowed by a higher-priority rule."""
    return muscles.summarize_keyword_usage(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day workload and frequency metrics per athlete and training date."""
    return workload.compute_daily_workload(inputs.sessions(spark, data_dir))


def daily_muscle_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume per athlete, date and muscle group, with the group's rolling 7-day volume."""
    return workload.daily_muscle_volume(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the published snapshot."""
    sessions_path = table_path(data_dir, "exercise_sessions")
    store = new_scratch_dir(spark, "features")
    return publish_features(
        spark, sessions_path, store, read_rules(spark, data_dir)
    ).rows


def refresh_features_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot, refresh it with the fetched workouts and flag the affected athletes as ``touched``."""
    store = inputs.create_workspace_with_features(spark, data_dir).features
    refresh_result = refresh_features(
        spark, table_path(data_dir, "workouts"), store, read_rules(spark, data_dir)
    )
    affected_athletes_df = (
        read_table(spark, data_dir, "workouts")
        .select("athlete_id", F.lit(True).alias("edited"))
        .distinct()
    )
    flagged_df = lookup_join(
        refresh_result.rows, broadcast_if_small(affected_athletes_df), ["athlete_id"]
    )
    return flagged_df.select(
        *SESSION_SUMMARY_COLUMNS, F.isnotnull("edited").alias("touched"), *FEATURES
    )


def backfill_feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for every archived export and count the rows each one added, removed and restated."""
    pages_path = table_path(data_dir, "workout_pages")
    output_dir = new_scratch_dir(spark, "backfill")
    return backfill_features(
        spark, pages_path, output_dir, read_rules(spark, data_dir)
    ).rows


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each athlete's sessions are classified and usable for model training."""
    return sessions.compute_feature_coverage(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def chronological_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's ten earliest feature rows."""
    return sessions.compute_earliest_features(
        inputs.sessions(spark, data_dir), read_rules(spark, data_dir)
    )
