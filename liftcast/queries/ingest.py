"""Queries on exports, workout documents, webhook notifications and session files."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.ingest import documents, exports, notices, quality
from liftcast.plans import ingest as jobs
from liftcast.runtime import new_scratch_dir
from liftcast.sources.tables import read_rules, read_table, table_path


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and return the sessions from each account's latest complete export."""
    return jobs.ingest_exports(
        spark, table_path(data_dir, "workout_pages"), new_scratch_dir(spark, "ingested")
    ).rows


def read_workout_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents from all valid export pages, with source metadata."""
    return jobs.read_pages(
        spark, table_path(data_dir, "workout_pages"), new_scratch_dir(spark, "pages")
    ).rows


def export_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's failed pages, missing pages and duplicate workouts, and whether it is the active export."""
    return exports.build_completeness_report(
        read_table(spark, data_dir, "workout_pages")
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workouts added, edited and deleted between consecutive complete exports."""
    return exports.build_change_feed(read_table(spark, data_dir, "workout_pages"))


def archive_raw_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the documents as JSON and summarize the documents read back from the snapshot."""
    archive_result = jobs.archive_workouts(
        spark, table_path(data_dir, "workouts"), new_scratch_dir(spark, "archive")
    )
    return documents.summarize_documents(archive_result.rows)


def validate_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rule violations for each fetched document."""
    return jobs.validate_workouts(
        spark, table_path(data_dir, "workouts"), new_scratch_dir(spark, "violations")
    ).rows


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest statistics per athlete: workout, session and distinct exercise counts, and the time range."""
    return quality.compute_ingest_stats(read_table(spark, data_dir, "workouts"))


def workouts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest document for the workout referenced by each webhook notification."""
    deliveries_df = read_table(spark, data_dir, "workout_webhooks")
    return notices.resolve_notices(
        deliveries_df, read_table(spark, data_dir, "workouts")
    )


def workout_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workout's versions with their validity intervals (SCD Type 2)."""
    return documents.build_version_history(read_table(spark, data_dir, "workouts"))


def flatten_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched documents into the session table."""
    return jobs.flatten_workouts(
        spark, table_path(data_dir, "workouts"), new_scratch_dir(spark, "sessions")
    ).rows


def set_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest document of each workout into one row per performed set."""
    return documents.explode_sets(read_table(spark, data_dir, "workouts"))


def merge_workouts_into_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched workouts into the stored session table and return the result."""
    sessions_path = table_path(data_dir, "exercise_sessions")
    workouts_path = table_path(data_dir, "workouts")
    return jobs.merge_workouts(
        spark, sessions_path, workouts_path, new_scratch_dir(spark, "sessions")
    ).rows


def load_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the session CSV files, with typed columns, workout dates and muscle groups."""
    files_path = table_path(data_dir, "session_files")
    output_dir = new_scratch_dir(spark, "sessions")
    return jobs.load_session_files(
        spark, files_path, output_dir, read_rules(spark, data_dir)
    ).rows.drop("exercise_pos")


def export_sessions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table as CSV and return the rows read back from it."""
    return jobs.export_sessions(
        spark, table_path(data_dir, "exercise_sessions"), new_scratch_dir(spark, "csv")
    ).rows
