"""Model feature definitions, shared by training and serving to prevent training-serving skew."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_zero
from liftcast.functions.numbers import to_hundredths, to_kg
from liftcast.functions.times import days_between, utc_date, utc_hour, utc_weekday
from liftcast.schemas import FEATURES

# Calendar windows exclude both endpoints: the session's own date and the date 7 or 28 days earlier.
WEEK_LOOKBACK_DAYS = 6
FOUR_WEEK_LOOKBACK_DAYS = 27

# Maximum number of previous sessions used by any history feature.
LOOKBACK_SESSIONS = 5
MIN_SESSIONS_FOR_TREND = 2
_TREND_WINDOW_SIZE = 3


def get_dated_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions with a start time, adding the UTC ``workout_date`` and replacing null names with ``""``."""
    return sessions.where(F.isnotnull("start_time")).withColumns(
        {
            "exercise_name": coalesce_to_empty_string("exercise_name"),
            "workout_date": utc_date("start_time"),
        }
    )


def filter_named_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("exercise_name") != "")


def filter_weighted_sessions(sessions: DataFrame) -> DataFrame:
    """Return named sessions with a positive average weight, which excludes bodyweight, cardio and assisted work."""
    return filter_named_sessions(sessions).where(F.col("avg_weight_kg") > 0)


def build_session_struct(*tiebreakers: str) -> Column:
    """Build a struct of the fields needed for history features. It sorts by start time, then by ``tiebreakers``."""
    return F.struct(
        "start_time",
        *tiebreakers,
        "total_sets",
        "total_reps",
        "total_volume_kg",
        "avg_weight_kg",
    )


def build_history_features(
    recent_sessions: Column | str, start_time: Column | str
) -> dict[str, Column]:
    """Build features at ``start_time`` from an array of earlier ``build_session_struct`` values, newest first."""
    previous = F.get(recent_sessions, 0)
    return {
        "prev_session_start_time": previous["start_time"],
        "days_since_last_exercise": days_between(previous["start_time"], start_time),
        "prev_session_volume": previous["total_volume_kg"],
        "prev_session_avg_weight": previous["avg_weight_kg"],
        "prev_session_total_sets": previous["total_sets"],
        "prev_session_total_reps": previous["total_reps"],
        **build_volume_features(recent_sessions),
    }


def build_volume_features(recent_sessions: Column | str) -> dict[str, Column]:
    """Build rolling mean volumes over up to three and five sessions, and the mean of up to three successive deltas."""
    hundredths = [
        to_hundredths(F.get(recent_sessions, i)["total_volume_kg"])
        for i in range(LOOKBACK_SESSIONS)
    ]
    # Windows longer than the available history are null, so coalesce picks the longest complete one.
    means = [
        to_kg(total) / count
        for count, total in enumerate(accumulate(hundredths), start=1)
    ]
    trends = [
        to_kg(hundredths[0] - hundredths[lag]) / lag
        for lag in range(1, _TREND_WINDOW_SIZE + 1)
    ]
    return {
        "rolling_3s_avg_volume": F.coalesce(*reversed(means[:3])),
        "rolling_5s_avg_volume": F.coalesce(*reversed(means)),
        "volume_trend": F.coalesce(*reversed(trends)),
    }


def build_calendar_features(
    volume: Callable[[int], Column],
    muscle_volume: Callable[[int], Column],
    dates: Callable[[int], Column],
) -> dict[str, Column]:
    """Build rolling volume and frequency features from the athlete's preceding days.

    Each argument maps a lookback in days to an aggregate: ``volume`` to the total volume, ``muscle_volume`` to the
    volume of the row's muscle group (both in hundredths of a kg), and ``dates`` to the number of distinct training
    dates. Null aggregates default to 0, and unmapped exercises are not treated as a muscle group.
    """

    def to_kg_or_zero(hundredths: Column) -> Column:
        return coalesce_to_zero(to_kg(hundredths))

    return {
        "rolling_7d_volume_same_muscle": to_kg_or_zero(
            F.when(F.isnotnull("muscle_group"), muscle_volume(WEEK_LOOKBACK_DAYS))
        ),
        "rolling_7d_total_volume": to_kg_or_zero(volume(WEEK_LOOKBACK_DAYS)),
        "rolling_28d_total_volume": to_kg_or_zero(volume(FOUR_WEEK_LOOKBACK_DAYS)),
        "workouts_last_7d": coalesce_to_zero(dates(WEEK_LOOKBACK_DAYS)).cast("long"),
        "workouts_last_28d": coalesce_to_zero(dates(FOUR_WEEK_LOOKBACK_DAYS)).cast(
            "long"
        ),
    }


def build_time_features(start_time: Column | str) -> dict[str, Column]:
    return {"day_of_week": utc_weekday(start_time), "hour_of_day": utc_hour(start_time)}


def has_all_features() -> Column:
    """Check that all 16 features are non-null, which requires a mapped exercise with two earlier sessions."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))
