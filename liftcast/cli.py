"""Command-line interface with one subcommand per job and options generated from the job's parameters."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liftcast.features.muscles import MuscleRules
from liftcast.models.examples import NotEnoughHistory
from liftcast.models.forest import ForestSettings
from liftcast.models.registry import NotAVolumeModel
from liftcast.plans import (
    backfill,
    daily,
    features,
    handover,
    ingest,
    prediction,
    releases,
    training,
    upkeep,
)
from liftcast.queries.catalogue import QUERIES, run_query
from liftcast.runtime import create_session_builder
from liftcast.sources.service import HttpService
from liftcast.sources.tables import read_rules
from liftcast.streaming import features as feature_streams
from liftcast.streaming import ingest as ingest_streams
from liftcast.streaming import requests as request_streams
from liftcast.streaming.batches import read_file_stream

JOBS = [
    daily.daily_poll,
    daily.daily_update,
    ingest.fetch_accounts,
    ingest.fetch_noticed_workouts,
    ingest.ingest_exports,
    ingest.read_pages,
    ingest.import_documents,
    ingest.archive_workouts,
    ingest.validate_workouts,
    ingest.flatten_workouts,
    ingest.merge_workouts,
    ingest.load_session_files,
    ingest.export_sessions,
    features.publish_features,
    features.refresh_features,
    features.export_features,
    features.publish_serving_state,
    features.publish_serving_index,
    handover.push_snapshots,
    handover.restore_snapshots,
    upkeep.rebuild_hints,
    backfill.backfill_features,
    training.train_model,
    training.select_model,
    training.backfill_models,
    training.train_personal_models,
    prediction.list_exercises,
    prediction.ask,
    prediction.predict_requests,
    prediction.predict_personally,
    prediction.predict_batches,
    prediction.explain_requests,
    prediction.forecast_recent_exercises,
    releases.deploy_release,
    releases.serve_requests,
    ingest_streams.stream_webhook_ingest,
    ingest_streams.stream_daily_volume,
    ingest_streams.stream_fetch_delays,
    feature_streams.stream_feature_refresh,
    feature_streams.stream_serving_state,
    feature_streams.stream_retraining,
    request_streams.stream_predictions,
    request_streams.stream_latest_predictions,
    request_streams.stream_request_traffic,
    run_query,
]

_OPTIONS: dict[str, dict[str, Any]] = {
    "accounts": {"help": "table of athlete_id and api_key"},
    "service": {"help": "base URL of the workout service", "type": HttpService},
    "callers": {"help": "most calls to the service at a time", "type": int},
    "exported_at": {
        "help": "UTC time to record for the export; now by default",
        "type": datetime.fromisoformat,
    },
    "page_size": {
        "help": "workouts to ask for per page; %(default)s by default",
        "type": int,
    },
    "pages": {"help": "location of the export pages"},
    "workouts": {"help": "location of the workout documents"},
    "documents": {"help": "folder in which workout documents arrive"},
    "notices": {"help": "location of the webhook notices"},
    "files": {"help": "location of the files"},
    "sessions": {"help": "location of the session table"},
    "requests": {"help": "location of the single requests"},
    "batches": {"help": "location of the batch requests"},
    "rules": {
        "help": "folder of the two muscle rule tables; the built-in rules by default",
        "required": False,
    },
    "store": {"help": "folder of the feature snapshots"},
    "remote": {"help": "folder of the remote copy of the snapshots"},
    "models": {"help": "folder of the saved models"},
    "releases": {"help": "folder of the serving releases"},
    "output": {"help": "folder to publish in"},
    "run_id": {"help": "name of the run; repeating it publishes nothing twice"},
    "source_commit": {"help": "commit to name in the run record"},
    "model_version": {"help": "saved model to use; the latest by default"},
    "snapshot": {"help": "feature snapshot to use; the latest by default"},
    "sessions_version": {
        "help": "published version of the session table to use; the latest by default"
    },
    "trees": {"help": "number of trees; %(default)s by default"},
    "max_depth": {"help": "greatest depth of a tree; %(default)s by default"},
    "max_bins": {
        "help": "most ranges into which a feature is cut to find splits; %(default)s by default"
    },
    "seed": {"help": "seed of the bootstrap draws; %(default)s by default"},
    "holdout_days": {"help": "how many of the last dates to test on", "type": int},
    "days_ago": {
        "help": "days before the latest session, one per run",
        "type": int,
        "nargs": "+",
    },
    "athlete_id": {"help": "the athlete concerned", "type": int},
    "exercises": {"help": "exact exercise names", "nargs": "+"},
    "planned_at": {
        "help": "clock time of the session, read as UTC; now by default",
        "type": datetime.fromisoformat,
    },
    "count": {"help": "how many to list", "type": int},
    "keep_running": {
        "help": "wait for further files instead of stopping once caught up",
        "action": "store_true",
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
    },
    "data_dir": {"help": "folder of the input tables"},
}
# Maps each DataFrame parameter of a streaming job to the table it reads as a file stream.
_STREAMED_TABLES = {
    "pages": "workout_pages",
    "documents": "workouts",
    "notices": "workout_webhooks",
    "sessions": "exercise_sessions",
    "requests": "prediction_requests",
}
_EXPECTED_ERRORS = (
    FileNotFoundError,
    NotEnoughHistory,
    NotAVolumeModel,
    prediction.Unanswerable,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report as JSON."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = create_session_builder().getOrCreate()
    job = options["job"]
    try:
        result = job(
            **{
                parameter.name: _resolve_argument(spark, parameter, options)
                for parameter in _get_job_parameters(job)
            }
        )
    except _EXPECTED_ERRORS as error:
        print(f"liftcast: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        print(
            json.dumps(
                {
                    "stream": result.id,
                    "last_batch": result.lastProgress
                    and result.lastProgress["batchId"],
                }
            )
        )
    else:
        print(json.dumps(result.report, indent=2, default=str, ensure_ascii=False))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftcast", description="Jobs on strength-training logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        help_text = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=help_text.splitlines()[0],
            description=help_text,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is ForestSettings:
        for setting in fields(ForestSettings):
            option_kwargs = _OPTIONS[setting.name]
            subparser.add_argument(
                f"--{_to_kebab_case(setting.name)}",
                type=int,
                default=setting.default,
                **option_kwargs,
            )
    elif parameter.annotation is not SparkSession:
        base_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            **base_kwargs | _OPTIONS[parameter.name],
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
) -> Any:
    value = options.get(parameter.name)
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is DataFrame:
        return read_file_stream(spark, value, _STREAMED_TABLES[parameter.name])
    if parameter.annotation is MuscleRules:
        return read_rules(spark, value) if value else MuscleRules.default(spark)
    if parameter.annotation is ForestSettings:
        return ForestSettings(
            **{
                setting.name: options[setting.name]
                for setting in fields(ForestSettings)
            }
        )
    return value


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
