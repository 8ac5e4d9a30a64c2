"""Daily pipeline: poll accounts, ingest exports, publish features, train a model and generate forecasts."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.features.definitions import has_all_features
from liftcast.features.muscles import MuscleRules
from liftcast.functions.columns import content_digest, alias_columns, coalesce_to_zero
from liftcast.functions.numbers import sum_kg
from liftcast.functions.times import utc_datetime
from liftcast.models.forest import ForestSettings
from liftcast.models.registry import ModelRegistry
from liftcast.plans.features import publish_features
from liftcast.plans.ingest import ingest_exports, poll_into_pages
from liftcast.plans.outputs import JobResult, Workspace, publish, set_aside
from liftcast.plans.training import train_model
from liftcast.serving.planning import forecast_histories
from liftcast.serving.requests import is_ok
from liftcast.sources.archive import RawArchive
from liftcast.sources.service import WORKOUTS_PER_PAGE, WorkoutService
from liftcast.sources.tables import read_input
from liftcast.sources.versions import VersionedTable, get_feature_store


def daily_update(
    spark: SparkSession,
    pages: str,
    output: str,
    rules: MuscleRules,
    settings: ForestSettings = ForestSettings(),
    source_commit: str | None = None,
    run_id: str | None = None,
) -> JobResult:
    """Run the pipeline on the stored pages and forecast every exercise history as of the latest export.

    Each stage reads the version published by its upstream stage, and a failed stage leaves earlier versions in
    use. Outputs are tagged with ``run_id``, which by default is derived from the pages, rules and settings.
    Rerunning with the same inputs resumes without publishing duplicates, and any change produces new versions.
    """
    pages_df = read_input(spark, pages, "workout_pages")
    workspace = Workspace(output)
    latest_export_micros, pages_digest = pages_df.agg(
        F.unix_micros(F.max("exported_at")), content_digest(pages_df.columns)
    ).first()
    run_id = run_id or _resolve_run_id(
        spark, workspace, pages_digest, rules.digest(), settings, source_commit
    )

    ingest_report = ingest_exports(spark, pages, workspace.ingested, run_id).report
    sessions_version = ingest_report.get("session_table")
    features_report = publish_features(
        spark, workspace.ingested, workspace.features, rules, run_id, sessions_version
    ).report
    training_paths = workspace.features, workspace.models
    training_report = train_model(
        spark,
        *training_paths,
        settings,
        source_commit,
        run_id,
        snapshot=features_report["version"],
    ).report

    model = ModelRegistry(spark, workspace.models).load(
        training_report["model_version"]
    )
    snapshot_df = get_feature_store(spark, workspace.features).read(
        features_report["version"]
    )
    run_report = {
        "run": run_id,
        "ingest": ingest_report,
        "features": features_report,
        "training": training_report,
    }
    forecasts_df = forecast_histories(
        snapshot_df, model, utc_datetime(latest_export_micros)
    )
    return publish(forecasts_df, workspace.forecasts, "forecasts", run_id, **run_report)


def daily_poll(
    spark: SparkSession,
    accounts: str,
    service: WorkoutService,
    pages: str,
    output: str,
    rules: MuscleRules,
    settings: ForestSettings = ForestSettings(),
    page_size: int = WORKOUTS_PER_PAGE,
    callers: int | None = None,
    exported_at: datetime | None = None,
    source_commit: str | None = None,
) -> JobResult:
    """Poll every account into the page table, run the daily update on the full table and report per athlete.

    An account whose poll is skipped, failed or empty keeps its previous workout log. Skipped and failed accounts
    are quarantined with a reason. To resume an interrupted run, pass the same ``exported_at`` again.
    """
    poll_result = poll_into_pages(
        spark, accounts, service, pages, callers, exported_at, page_size
    )
    set_aside(
        poll_result.rows.dropna(subset="error"),
        output,
        "failed_accounts",
        poll_result.report["version"],
    )
    update_result = daily_update(spark, pages, output, rules, settings, source_commit)
    athletes_df = (
        read_input(spark, pages, "workout_pages").select("athlete_id").distinct()
    )
    report_df = _build_athlete_report(
        athletes_df, poll_result.rows, update_result, Workspace(output)
    )
    return publish(
        report_df,
        output,
        "daily_report",
        update_result.report["run"],
        poll=poll_result.report,
        update=update_result.report,
    )


def _resolve_run_id(spark: SparkSession, workspace: Workspace, *inputs: object) -> str:
    """Reuse the last completed run's ID if the inputs match, or derive a new ID from the inputs and that run."""
    digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]
    latest_version = VersionedTable(spark, workspace.forecasts, "forecasts").latest()
    if latest_version is None:
        return digest
    return (
        latest_version.facts["run_id"]
        if latest_version.facts["run_id"].startswith(digest)
        else f"{digest} after {latest_version.name}"
    )


def _build_athlete_report(
    athletes_df: DataFrame,
    polls_df: DataFrame,
    update_result: JobResult,
    workspace: Workspace,
) -> DataFrame:
    """Summarize each athlete's poll status, current export, sample counts and forecasts."""
    spark = athletes_df.sparkSession
    training_report = update_result.report["training"]
    archive_df = RawArchive(spark, workspace.ingested).read(
        update_result.report["ingest"].get("raw_snapshot")
    )
    is_train = F.col("workout_date") <= F.to_date(
        F.lit(training_report["train_end_date"])
    )
    sample_metrics = {
        "sessions": F.count("*"),
        "train_samples": F.count_if(has_all_features() & is_train),
        "test_samples": F.count_if(has_all_features() & ~is_train),
    }
    forecast_metrics = {
        "forecasts": F.count_if(is_ok()),
        "predicted_volume_kg": sum_kg("predicted_volume_kg"),
    }
    report_df = athletes_df.join(
        polls_df.select("athlete_id", "status", "exported_at"), "athlete_id", "full"
    )
    for df, metrics in [
        (archive_df, {"log_exported_at": F.max("fetched_at")}),
        (
            get_feature_store(spark, workspace.features).read(
                training_report["snapshot"]
            ),
            sample_metrics,
        ),
        (update_result.rows, forecast_metrics),
    ]:
        report_df = report_df.join(
            df.groupBy("athlete_id").agg(*alias_columns(metrics)), "athlete_id", "left"
        )
    is_fresh = (F.col("status") == "complete") & (
        F.col("exported_at") == F.col("log_exported_at")
    )
    return report_df.select(
        "athlete_id",
        F.coalesce("status", F.lit("not_listed")).alias("poll_status"),
        "log_exported_at",
        is_fresh.eqNullSafe(True).alias("fresh"),
        *[
            coalesce_to_zero(name).alias(name)
            for name in [*sample_metrics, "forecasts"]
        ],
        "predicted_volume_kg",
        F.lit(training_report["model_version"]).alias("model_version"),
    )
