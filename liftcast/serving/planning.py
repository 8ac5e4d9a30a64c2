"""Forecasts that nobody has asked for yet: of recent exercises, of whole logs and of the coming weeks."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import (
    FOUR_WEEK_LOOKBACK_DAYS,
    LOOKBACK_SESSIONS,
    build_session_struct,
)
from liftcast.features.workload import daily_totals
from liftcast.functions.numbers import round_exact
from liftcast.functions.times import utc_date, wall_clock_literal
from liftcast.models.forest import PREDICTION, VolumeModel
from liftcast.operators.ordered import top_n_per_group
from liftcast.runtime import materialize
from liftcast.schemas import DAY_KEY, HISTORY_KEY
from liftcast.serving.answers import predict_responses
from liftcast.serving.features import build_training_calendar, with_planned_features
from liftcast.serving.requests import is_ok
from liftcast.serving.state import build_history_states, build_history_tails

DEFAULT_RECENT_EXERCISE_COUNT = 30
_CALENDAR_INPUT_COLUMNS = [*DAY_KEY, "muscle_group", "total_volume_kg"]
_OUTPUT_FEATURES = [
    "prev_session_volume",
    "rolling_3s_avg_volume",
    "rolling_28d_total_volume",
]


def forecast_recent(
    classified: DataFrame,
    model: VolumeModel,
    planned_at: datetime,
    count: int = DEFAULT_RECENT_EXERCISE_COUNT,
) -> DataFrame:
    """Answers for each athlete's ``count`` most recently trained exercises, numbered by ``recency``."""
    latest_first = [F.get("recent", 0)["start_time"].desc(), "exercise_name"]
    recent = top_n_per_group(
        build_history_tails(classified),
        ["athlete_id"],
        latest_first,
        count,
        place="recency",
    )
    return predict_responses(
        _build_planned_features(recent, classified, planned_at),
        model,
        *HISTORY_KEY,
        "recency",
    )


def forecast_histories(
    classified: DataFrame, model: VolumeModel, planned_at: datetime
) -> DataFrame:
    """Answers for every exercise of every athlete, with the number of ``sessions`` and the load behind each."""
    planned = _build_planned_features(
        build_history_states(classified), classified, planned_at
    )
    return predict_responses(
        planned,
        model,
        *HISTORY_KEY,
        "sessions",
        "rolling_3s_avg_volume",
        "rolling_28d_total_volume",
    )


def forecast_ahead(
    classified: DataFrame,
    model: VolumeModel,
    first_at: datetime,
    steps: int = 4,
    interval: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Forecast every answerable history ``steps`` times, treating each forecast as performed before the next."""
    histories = build_history_tails(classified)
    relevant = classified.where(F.col("workout_date") >= _lookback_start_date(first_at))
    trained = materialize(
        daily_totals(relevant, "muscle_group").select(*_CALENDAR_INPUT_COLUMNS)
    )
    forecasts = []
    for step in range(1, steps + 1):
        planned = _build_planned_features(
            histories, trained, first_at + interval * (step - 1)
        ).where(is_ok())
        performed = materialize(
            _append_forecast_session(model.score(planned)).withColumn(
                "step", F.lit(step)
            )
        )
        histories = performed.select(*HISTORY_KEY, "muscle_group", "recent")
        trained = trained.union(performed.select(*_CALENDAR_INPUT_COLUMNS))
        forecasts.append(performed)
    return reduce(DataFrame.union, forecasts).select(
        *HISTORY_KEY,
        "step",
        "planned_at",
        *_OUTPUT_FEATURES,
        F.col("total_volume_kg").alias("predicted_volume_kg"),
    )


def _build_planned_features(
    histories: DataFrame, trained: DataFrame, planned_at: datetime
) -> DataFrame:
    """Features for one planned time, whose calendar needs only the four weeks before it."""
    relevant = trained.where(
        F.col("workout_date").between(
            _lookback_start_date(planned_at), planned_at.date()
        )
    )
    planned = histories.withColumn("planned_at", wall_clock_literal(planned_at))
    return with_planned_features(planned, build_training_calendar(relevant))


def _lookback_start_date(planned_at: datetime) -> Column:
    return F.lit(planned_at.date() - timedelta(days=FOUR_WEEK_LOOKBACK_DAYS))


def _append_forecast_session(scored: DataFrame) -> DataFrame:
    """Put a session with the forecast volume and unchanged sets and reps at the end of each history."""
    reps = F.col("prev_session_total_reps")
    volume = F.col("total_volume_kg")
    session = scored.withColumn(
        "total_volume_kg", round_exact(F.col(PREDICTION), 2)
    ).withColumns(
        {
            "start_time": F.col("planned_at"),
            "workout_date": utc_date("planned_at"),
            "workout_id": F.lit(None).cast("string"),
            "exercise_pos": F.lit(0),
            "total_sets": F.col("prev_session_total_sets"),
            "total_reps": reps,
            "avg_weight_kg": F.when(reps > 0, volume / reps).otherwise(0.0),
        }
    )
    extended = F.concat(
        F.array(build_session_struct("workout_id", "exercise_pos")), "recent"
    )
    return session.select(
        *_CALENDAR_INPUT_COLUMNS,
        "exercise_name",
        "planned_at",
        *_OUTPUT_FEATURES,
        F.slice(extended, 1, LOOKBACK_SESSIONS).alias("recent"),
    )
