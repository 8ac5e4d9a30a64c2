"""Planned time parsing and status validation for next-session prediction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import MIN_SESSIONS_FOR_TREND
from liftcast.functions.times import parse_wall_clock
from liftcast.operators.joins import lookup_join
from liftcast.schemas import HISTORY_KEY
from liftcast.serving.state import count_history_sessions

STATUSES = INVALID, NO_HISTORY, MISSING_FEATURES, OK = (
    "invalid",
    "no_history",
    "missing_features",
    "ok",
)
# Only used with per-athlete models: the request is otherwise OK, but the athlete has no model.
NO_MODEL = "no_model"


def with_planned_at(requests: DataFrame) -> DataFrame:
    """Add ``planned_at``: the wall-clock ``planned_time`` read as UTC, defaulting to ``received_at``.

    The result is null if ``planned_time`` cannot be parsed.
    """
    planned_at = F.when(F.isnull("planned_time"), F.col("received_at")).otherwise(
        parse_wall_clock("planned_time")
    )
    return requests.withColumn("planned_at", planned_at)


def build_status_columns(
    muscle_group: Column, session_count: Column
) -> dict[str, Column]:
    """Build a request's ``status`` and ``missing`` (feature names) columns from the history available to it."""
    missing_conditions = {
        "muscle_group": muscle_group.isNull(),
        "volume_trend": session_count < MIN_SESSIONS_FOR_TREND,
    }
    missing = F.concat_ws(
        ", ",
        *[F.when(is_missing, name) for name, is_missing in missing_conditions.items()]
    )
    status = (
        F.when(F.isnull("exercise_name") | F.isnull("planned_at"), INVALID)
        .when(session_count.isNull() | (session_count == 0), NO_HISTORY)
        .when(missing != "", MISSING_FEATURES)
        .otherwise(OK)
    )
    return {"status": status, "missing": F.when(status == MISSING_FEATURES, missing)}


def summarize_histories(sessions: DataFrame) -> DataFrame:
    """Return each history's muscle group and session count, as required by ``with_status``."""
    return count_history_sessions(sessions, "muscle_group")


def with_status(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Add ``status`` and ``missing`` from the output of ``summarize_histories``, without computing features."""
    joined = lookup_join(requests, histories, HISTORY_KEY)
    return joined.withColumns(
        build_status_columns(F.col("muscle_group"), F.col("sessions"))
    )


def is_ok() -> Column:
    return F.col("status") == OK


def error_message() -> Column:
    """Return the error message for a request's status, or null if it is OK."""
    status = F.col("status")
    return (
        F.when((status == INVALID) & F.isnull("exercise_name"), "No exercise is named")
        .when(status == INVALID, "The planned time is not an ISO 8601 date and time")
        .when(status == NO_HISTORY, "The athlete has no dated session of this exercise")
        .when(
            status == MISSING_FEATURES, F.concat(F.lit("Missing features: "), "missing")
        )
        .when(
            status == NO_MODEL,
            "The athlete has too short a history for a personal model",
        )
    )
