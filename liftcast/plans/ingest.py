"""Jobs that ingest workouts and maintain the session table."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features.muscles import MuscleRules
from liftcast.functions.columns import content_digest
from liftcast.functions.times import utc_date
from liftcast.ingest import exports
from liftcast.ingest.documents import flatten, merge_into_sessions
from liftcast.ingest.notices import with_workout_id
from liftcast.ingest.quality import find_violations
from liftcast.insights.exercises import DEFAULT_TOP_EXERCISES
from liftcast.operators.reports import records_to_df
from liftcast.plans.outputs import (
    JobResult,
    publish,
    build_published_result,
    build_job_result,
    set_aside,
)
from liftcast.runtime import materialize, materialize_with_metrics
from liftcast.schemas import EXPORT_KEY, SESSIONS, TEXT
from liftcast.sources.archive import RawArchive, read_document_arrays
from liftcast.sources.service import (
    WORKOUTS_PER_PAGE,
    WorkoutService,
    fetch_workouts,
    poll_accounts,
    summarize_poll_outcomes,
)
from liftcast.sources.session_csv import (
    bad_records,
    get_valid_records,
    parse_session_files,
    read_session_files,
    get_session_csv_table,
)
from liftcast.sources.tables import read_input
from liftcast.sources.versions import AppendLog

_SESSION_TABLE = "exercise_sessions"


def fetch_accounts(
    spark: SparkSession,
    accounts: str,
    service: WorkoutService,
    output: str,
    callers: int | None = None,
    exported_at: datetime | None = None,
    page_size: int = WORKOUTS_PER_PAGE,
) -> JobResult:
    """Poll the service for every account, archive the documents from complete polls and report each poll's status.

    All responses are appended to the page table under ``output``. Failed and skipped accounts produce no documents
    and are quarantined with a reason.
    """
    poll_result = poll_into_pages(
        spark, accounts, service, output, callers, exported_at, page_size
    )
    version_name = poll_result.report["version"]
    complete_df = poll_result.rows.where(F.col("status") == "complete")
    set_aside(
        poll_result.rows.dropna(subset="error"), output, "failed_accounts", version_name
    )
    if not poll_result.report["complete"]:
        return poll_result
    pages_df = AppendLog(spark, output, "workout_pages").added_by([version_name])
    documents_df = exports.extract_export_documents(
        pages_df, complete_df.select(*EXPORT_KEY, "expected_pages"), TEXT
    )
    raw_version = RawArchive(spark, f"{output}/polled").add_listed(
        documents_df, version_name
    )
    return build_job_result(
        poll_result.rows,
        **poll_result.report,
        raw_snapshot=raw_version.name,
        workouts=raw_version.facts["rows"],
    )


def poll_into_pages(
    spark: SparkSession,
    accounts: str,
    service: WorkoutService,
    output: str,
    callers: int | None,
    exported_at: datetime | None,
    page_size: int,
) -> JobResult:
    """Poll every account and append the responses to the page table.

    The append is skipped if the previous poll returned identical responses for the same ``exported_at``.
    """
    exported_at = (
        exported_at.replace(tzinfo=exported_at.tzinfo or UTC)
        if exported_at
        else datetime.now(UTC)
    )
    callers = callers or spark.sparkContext.defaultParallelism
    accounts_df = read_input(spark, accounts, "accounts")
    pages_df = poll_accounts(accounts_df, service, exported_at, callers, page_size)
    page_table = AppendLog(spark, output, "workout_pages")
    version = page_table.append(
        pages_df, run_id=pages_df.agg(content_digest(pages_df.columns)).first()[0]
    )
    status_metrics = {
        status: F.count_if(F.col("status") == status)
        for status in ("complete", "empty", "failed", "skipped")
    }
    outcomes_df = summarize_poll_outcomes(
        accounts_df, page_table.added_by([version.name]), exported_at
    )
    outcomes_df, counts = materialize_with_metrics(
        outcomes_df, accounts=F.count("*"), **status_metrics
    )
    return build_job_result(outcomes_df, version=version.name, **counts)


def fetch_noticed_workouts(
    spark: SparkSession,
    notices: str,
    accounts: str,
    service: WorkoutService,
    output: str,
    callers: int | None = None,
) -> JobResult:
    """Fetch the workouts referenced by webhook notifications into a new raw snapshot, quarantining failed calls."""
    notifications_df = with_workout_id(read_input(spark, notices, "workout_webhooks"))
    callers = callers or spark.sparkContext.defaultParallelism
    responses_df = fetch_workouts(
        notifications_df, read_input(spark, accounts, "accounts"), service, callers
    )
    failed_count = set_aside(
        responses_df.where(F.isnull("document")).drop("document"),
        output,
        "failed_calls",
    )
    fetched_at = F.lit(datetime.now(UTC)).alias("fetched_at")
    workouts_df = responses_df.where(F.isnotnull("document")).select(
        "athlete_id", "document.*", fetched_at
    )
    return _archive_workouts(workouts_df, output, failed_calls=failed_count)


def ingest_exports(
    spark: SparkSession, pages: str, output: str, run_id: str | None = None
) -> JobResult:
    """Ingest each account's latest complete export into a raw JSON snapshot and a new CSV session table.

    Incomplete exports are quarantined with a reason. If no export contains a workout, neither the snapshot nor
    the session table is written, so the previous versions stay in use.
    """
    pages_df = read_input(spark, pages, "workout_pages")
    audit_df, export_counts = materialize_with_metrics(
        exports.audit_exports(materialize(exports.summarize_pages(pages_df))),
        usable_exports=F.count_if("usable"),
        incomplete_exports=F.count_if(~F.col("complete")),
    )
    if export_counts["incomplete_exports"] or export_counts["usable_exports"]:
        set_aside(
            exports.incomplete_exports(audit_df), output, "incomplete_exports", run_id
        )
    if not export_counts["usable_exports"]:
        return build_job_result(
            records_to_df(spark, [], SESSIONS), **export_counts, workouts=0, sessions=0
        )

    archive = RawArchive(spark, output)
    raw_version = archive.add_listed(
        exports.extract_export_documents(
            pages_df, exports.get_latest_usable_exports(audit_df), TEXT
        ),
        run_id,
    )
    sessions_df = materialize(flatten(archive.read(raw_version.name)))
    sessions_version = get_session_csv_table(spark, output).publish(
        sessions_df, run_id=run_id
    )
    version_names = {
        "raw_snapshot": raw_version.name,
        "session_table": sessions_version.name,
    }
    row_counts = {
        "workouts": raw_version.facts["rows"],
        "sessions": sessions_version.facts["rows"],
    }
    return build_job_result(
        sessions_df,
        **version_names,
        **export_counts,
        **row_counts,
        **_summarize_sessions(sessions_df),
    )


def read_pages(spark: SparkSession, pages: str, output: str) -> JobResult:
    """List the documents on all valid pages, quarantining error responses and malformed pages with a reason."""
    pages_df = read_input(spark, pages, "workout_pages")
    parsed_df = materialize(
        exports.parse_pages(pages_df, exports.WORKOUT_SUMMARY_SCHEMA)
    )
    invalid_count = set_aside(
        exports.faulty_pages(pages_df, parsed_df), output, "faulty_pages"
    )
    return publish(
        exports.get_listed_workouts(parsed_df),
        output,
        "listed_workouts",
        faulty_pages=invalid_count,
    )


def import_documents(
    spark: SparkSession, files: str, athlete_id: int, output: str
) -> JobResult:
    """Archive one athlete's JSON files, each an array of workout documents, as a new raw snapshot."""
    return _archive_workouts(read_document_arrays(spark, files, athlete_id), output)


def archive_workouts(spark: SparkSession, workouts: str, output: str) -> JobResult:
    """Archive the raw documents as a new JSON snapshot, skipping the write if the input is empty."""
    return _archive_workouts(read_input(spark, workouts, "workouts"), output)


def validate_workouts(spark: SparkSession, workouts: str, output: str) -> JobResult:
    """Validate workout documents against the data model and publish a report of all violations."""
    return publish(
        find_violations(read_input(spark, workouts, "workouts")), output, "violations"
    )


def flatten_workouts(spark: SparkSession, workouts: str, output: str) -> JobResult:
    """Replace the session table with the flattened exercise entries of all workout documents."""
    return publish(
        flatten(read_input(spark, workouts, "workouts")), output, _SESSION_TABLE
    )


def merge_workouts(
    spark: SparkSession, sessions: str, workouts: str, output: str
) -> JobResult:
    """Upsert new, late-arriving and edited workouts into the session table, which may be the one under ``output``."""
    merged_df = merge_into_sessions(
        read_input(spark, sessions, _SESSION_TABLE),
        read_input(spark, workouts, "workouts"),
    )
    return publish(merged_df, output, _SESSION_TABLE)


def load_session_files(
    spark: SparkSession,
    files: str,
    output: str,
    rules: MuscleRules,
    athlete_id: int | None = None,
) -> JobResult:
    """Load session CSV files into the session table, adding dates and muscle groups and quarantining invalid records.

    ``files`` points to a table with one file per row or, if ``athlete_id`` is given, to that athlete's CSV files.
    """
    if athlete_id is None:
        files_df = read_input(spark, files, "session_files")
    else:
        files_df = read_session_files(spark, files, athlete_id)
    parsed_df = materialize(parse_session_files(files_df))
    invalid_count = set_aside(bad_records(parsed_df), output, "bad_records")
    sessions_df = rules.classify(
        get_valid_records(parsed_df).withColumn("workout_date", utc_date("start_time"))
    )
    return publish(sessions_df, output, _SESSION_TABLE, bad_records=invalid_count)


def export_sessions(spark: SparkSession, sessions: str, output: str) -> JobResult:
    """Replace the CSV copy of the session table."""
    table = get_session_csv_table(spark, output)
    return build_published_result(
        table, table.publish(read_input(spark, sessions, _SESSION_TABLE))
    )


def _archive_workouts(workouts: DataFrame, output: str, **report: Any) -> JobResult:
    archive = RawArchive(workouts.sparkSession, output)
    if version := archive.add_workouts(workouts):
        return build_published_result(archive, version, **report)
    return build_job_result(workouts, rows_written=0, **report)


def _summarize_sessions(sessions: DataFrame) -> dict[str, Any]:
    """Return the distinct exercise count, UTC start time range and most frequent exercises of the sessions."""
    exercise_stats_df, metrics = materialize_with_metrics(
        sessions.groupBy("exercise_name").agg(
            F.count("*").alias("sessions"),
            F.min("start_time").alias("first"),
            F.max("start_time").alias("last"),
        ),
        distinct_names=F.count("*"),
        first_start=F.min("first").cast("string"),
        last_start=F.max("last").cast("string"),
    )
    top_exercises = exercise_stats_df.orderBy(F.desc("sessions"), "exercise_name").take(
        DEFAULT_TOP_EXERCISES
    )
    return metrics | {
        "top_exercises": {row.exercise_name: row.sessions for row in top_exercises}
    }
