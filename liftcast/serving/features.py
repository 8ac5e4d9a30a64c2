"""Compute the 16 model features for planned sessions.

Requests are never aggregated or fanned out. Each joins to one history row and one calendar row, so a
high-volume account does not skew a single task and the same plan works for batch and streaming.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import (
    FOUR_WEEK_LOOKBACK_DAYS,
    LOOKBACK_SESSIONS,
    WEEK_LOOKBACK_DAYS,
    build_calendar_features,
    build_time_features,
    build_history_features,
    build_session_struct,
)
from liftcast.features.workload import daily_totals
from liftcast.functions.columns import coalesce_to_zero
from liftcast.functions.numbers import to_hundredths
from liftcast.functions.times import utc_date
from liftcast.operators.joins import lookup_join, prefilter_by_keys
from liftcast.operators.ordered import OrderedGroups
from liftcast.schemas import HISTORY_KEY, HISTORY_ORDER
from liftcast.serving.requests import MISSING_FEATURES, OK, build_status_columns
from liftcast.serving.state import build_history_tails

CALENDAR_KEY = ["athlete_id", "period"]


@dataclass(frozen=True)
class ServingIndex:
    """Lookup tables for serving: the latest sessions of each history and the training calendar."""

    histories: DataFrame
    calendar: DataFrame

    @classmethod
    def of(cls, sessions: DataFrame) -> Self:
        """Build the index from dated sessions with a ``muscle_group`` column, such as a feature snapshot."""
        return cls(build_history_tails(sessions), build_training_calendar(sessions))

    def features(self, requests: DataFrame) -> DataFrame:
        """Add status and features, treating each request as the next session after its full history.

        This applies even if ``planned_at`` precedes the last session, making ``days_since_last_exercise`` negative.
        """
        return with_planned_features(
            lookup_join(requests, self.histories, HISTORY_KEY), self.calendar
        )


def filter_to_requested_athletes(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter sessions to the requesting athletes if there are few of them; otherwise return all sessions.

    Feature computations that reuse the result with ``is_narrowed=True`` share its calendar shuffles.
    """
    return prefilter_by_keys(sessions, requests, ["athlete_id"])


def compute_full_history_features(
    requests: DataFrame, sessions: DataFrame, is_narrowed: bool = False
) -> DataFrame:
    """Run ``ServingIndex.features`` on an ad hoc index, limited to the requesting athletes if there are few."""
    return ServingIndex.of(
        sessions if is_narrowed else filter_to_requested_athletes(requests, sessions)
    ).features(requests)


def compute_features_as_of(
    requests: DataFrame,
    sessions: DataFrame,
    planned_after: date | None = None,
    is_narrowed: bool = False,
) -> DataFrame:
    """Add status and point-in-time features, using only sessions that start before ``planned_at``.

    Requests are unioned into their history's timeline. Their workout columns are null, so they sort before
    sessions with the same start time. If all requests are known to be planned after a given date, pass it as
    ``planned_after`` to limit the calendar to their lookback window.
    """
    sessions = (
        sessions if is_narrowed else filter_to_requested_athletes(requests, sessions)
    )
    session_rows = sessions.select(
        *HISTORY_KEY,
        *HISTORY_ORDER,
        build_session_struct("muscle_group").alias("facts"),
    )
    timeline = requests.withColumn("start_time", F.col("planned_at")).unionByName(
        session_rows, allowMissingColumns=True
    )
    with_recent = OrderedGroups.of(timeline, HISTORY_KEY, HISTORY_ORDER).look_back(
        "facts", LOOKBACK_SESSIONS, "recent"
    )
    requests_with_history = with_recent.where(F.isnull("facts")).select(
        *requests.columns,
        F.array_compact("recent").alias("recent"),
        F.get("recent", 0)["muscle_group"].alias("muscle_group"),
    )
    if planned_after is not None:
        sessions = sessions.where(
            F.col("workout_date")
            > F.date_sub(F.lit(planned_after), FOUR_WEEK_LOOKBACK_DAYS)
        )
    return with_planned_features(
        requests_with_history, build_training_calendar(sessions)
    )


def build_training_calendar(sessions: DataFrame) -> DataFrame:
    """Build one row per athlete and 27-day ``period``, with the daily totals of its lookback range in ``trained``.

    A row holds at most 53 dates, regardless of the session count. An athlete's daily totals are also bounded
    by the number of dates, so a single repartition by athlete serves both subsequent aggregations.
    """
    day = F.col("day")
    volume_hundredths = to_hundredths("total_volume_kg")
    muscle_volumes = F.collect_list(
        F.when(F.isnotnull("muscle_group"), F.struct("muscle_group", volume_hundredths))
    )
    return (
        daily_totals(sessions, "muscle_group")
        .repartition("athlete_id")
        .groupBy("athlete_id", F.unix_date("workout_date").alias("day"))
        .agg(
            F.sum(volume_hundredths).alias("hundredths"),
            F.map_from_entries(muscle_volumes).alias("by_muscle"),
        )
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    _period_index(day + 1), _period_index(day + FOUR_WEEK_LOOKBACK_DAYS)
                )
            ),
        )
        .groupBy("athlete_id", "period")
        .agg(F.collect_list(F.struct(day, "hundredths", "by_muscle")).alias("trained"))
    )


def with_planned_features(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``status``, ``missing`` and the features to requests already joined to their recent sessions.

    All features are null for requests that are invalid or have no history.
    """
    day = F.col("planned_day")
    window_columns = {FOUR_WEEK_LOOKBACK_DAYS: "four_weeks", WEEK_LOOKBACK_DAYS: "week"}

    def filter_to_window(column: str, days: int) -> Column:
        return F.filter(
            column, lambda entry: (entry["day"] < day) & (entry["day"] >= day - days)
        )

    def sum_over_window(days: int, get_value: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            window_columns[days], F.lit(0.0), lambda acc, entry: acc + get_value(entry)
        )

    features = {"muscle_group": F.col("muscle_group")}
    features |= build_history_features("recent", "planned_at") | build_time_features(
        "planned_at"
    )
    features |= build_calendar_features(
        volume=lambda days: sum_over_window(days, lambda entry: entry["hundredths"]),
        muscle_volume=lambda days: sum_over_window(
            days,
            lambda entry: coalesce_to_zero(entry["by_muscle"][F.col("muscle_group")]),
        ),
        dates=lambda days: F.array_size(window_columns[days]),
    )
    has_history = F.col("status").isin(OK, MISSING_FEATURES)
    return (
        lookup_join(with_period(requests), calendar, CALENDAR_KEY)
        .withColumn("four_weeks", filter_to_window("trained", FOUR_WEEK_LOOKBACK_DAYS))
        .withColumn("week", filter_to_window("four_weeks", WEEK_LOOKBACK_DAYS))
        .withColumns(
            build_status_columns(F.col("muscle_group"), F.array_size("recent"))
        )
        .withColumns(
            {name: F.when(has_history, feature) for name, feature in features.items()}
        )
        .drop("planned_day", "period", "trained", *window_columns.values())
    )


def with_period(requests: DataFrame) -> DataFrame:
    """Add ``planned_day`` and ``period``, the join key of the calendar row that covers its lookback window."""
    day = F.unix_date(utc_date("planned_at"))
    return requests.withColumns({"planned_day": day, "period": _period_index(day)})


def _period_index(day: Column) -> Column:
    return F.floor(day / FOUR_WEEK_LOOKBACK_DAYS)
