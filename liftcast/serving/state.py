"""Per-exercise serving state: each history's session count and last five sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import (
    LOOKBACK_SESSIONS,
    build_session_struct,
    build_volume_features,
)
from liftcast.operators.ordered import top_n_per_group
from liftcast.schemas import HISTORY_KEY, HISTORY_ORDER

_CLASSIFIED_HISTORY_KEY = [*HISTORY_KEY, "muscle_group"]


def build_history_tails(sessions: DataFrame) -> DataFrame:
    """Return one row per history with its ``muscle_group`` and ``recent`` sessions, newest first."""
    latest_sessions = top_n_per_group(
        sessions,
        HISTORY_KEY,
        [F.desc(name) for name in HISTORY_ORDER],
        LOOKBACK_SESSIONS,
    )
    session_struct = build_session_struct("workout_id", "exercise_pos")
    return latest_sessions.groupBy(*_CLASSIFIED_HISTORY_KEY).agg(
        F.sort_array(F.collect_list(session_struct), asc=False).alias("recent")
    )


def count_history_sessions(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    return sessions.groupBy(*HISTORY_KEY, *extra_keys).agg(
        F.count("*").alias("sessions")
    )


def build_history_states(sessions: DataFrame) -> DataFrame:
    """Return the output of ``build_history_tails`` with each history's session count."""
    return build_history_tails(sessions).join(
        count_history_sessions(sessions), HISTORY_KEY
    )


def merge_states(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the states built from two sets of sessions. The result does not depend on their arrival order."""
    columns = [*_CLASSIFIED_HISTORY_KEY, "recent", "sessions"]
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    return (
        left.select(*columns)
        .union(right.select(*columns))
        .groupBy(*_CLASSIFIED_HISTORY_KEY)
        .agg(
            F.slice(newest_first, 1, LOOKBACK_SESSIONS).alias("recent"),
            F.sum("sessions").alias("sessions"),
        )
    )


def serving_state(states: DataFrame) -> DataFrame:
    """Add last-session and volume statistic columns. The result is still valid input to ``merge_states``."""
    last_session = F.get("recent", 0)
    volume_features = build_volume_features("recent")
    return states.select(
        *_CLASSIFIED_HISTORY_KEY,
        "sessions",
        last_session["workout_id"].alias("last_workout_id"),
        last_session["start_time"].alias("last_start_time"),
        last_session["total_sets"].alias("last_sets"),
        last_session["total_reps"].alias("last_reps"),
        last_session["total_volume_kg"].alias("last_volume_kg"),
        last_session["avg_weight_kg"].alias("last_avg_weight_kg"),
        volume_features["rolling_3s_avg_volume"].alias("mean_last_3"),
        volume_features["rolling_5s_avg_volume"].alias("mean_last_5"),
        volume_features["volume_trend"].alias("volume_trend"),
        "recent",
    )
