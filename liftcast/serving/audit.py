"""Request log audits: requested histories, unknown exercise names, backtests and feature skew."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions
from liftcast.functions.numbers import snap_to_zero
from liftcast.functions.times import hours_interval, utc_date
from liftcast.models.forest import PREDICTION, VolumeModel
from liftcast.models.metrics import NAIVE_FORECAST, error_metrics
from liftcast.operators.joins import semi_join, lookup_join, prefilter_by_keys
from liftcast.operators.ordered import (
    OrderedGroups,
    over_preceding,
    over_following,
    over_group,
    so_far,
)
from liftcast.operators.reports import aggregate_each
from liftcast.operators.spelling import find_nearest_spellings
from liftcast.runtime import materialize, written
from liftcast.schemas import (
    HISTORY_KEY,
    HISTORY_ORDER,
    NUMERIC_FEATURES,
    REQUEST_ID_COLUMNS,
)
from liftcast.serving.features import compute_features_as_of
from liftcast.serving.requests import is_ok

MAX_EDIT_DISTANCE = 3
OUTCOME_WINDOW_HOURS = 168

_REPLAY_COLUMNS = [
    "workout_date",
    "muscle_group",
    "total_sets",
    "total_reps",
    "total_volume_kg",
    "avg_weight_kg",
]


def get_requested_histories(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the sessions of every requested history, numbered chronologically."""
    dated_sessions = get_dated_sessions(sessions).select(
        *HISTORY_KEY,
        *HISTORY_ORDER,
        "total_sets",
        "total_reps",
        "total_volume_kg",
        "avg_weight_kg",
    )
    histories = OrderedGroups.of(
        semi_join(dated_sessions, requests, HISTORY_KEY),
        HISTORY_KEY,
        HISTORY_ORDER,
        derived_from=dated_sessions,
    )
    numbered = histories.scan(
        session_no=so_far(F.sum, F.lit(1)), sessions=over_group(F.sum, F.lit(1))
    )
    return numbered.rows.select(
        *HISTORY_KEY,
        "session_no",
        "workout_id",
        "exercise_pos",
        "start_time",
        "total_sets",
        "total_reps",
        "total_volume_kg",
        "avg_weight_kg",
        (F.col("session_no") == F.col("sessions")).alias("is_last"),
    )


def find_unknown_names(
    requests: DataFrame, batches: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return requested exercise names that have no history, with the closest logged name by edit distance."""
    single_requests = requests.select(*HISTORY_KEY, F.lit(True).alias("is_single"))
    batch_items = batches.select("athlete_id", F.explode("exercises"), F.lit(False))
    request_counts = (
        single_requests.union(batch_items)
        .where(F.isnotnull("exercise_name"))
        .groupBy(*HISTORY_KEY)
        .agg(
            F.count_if("is_single").alias("single_asks"),
            F.count_if(~F.col("is_single")).alias("batch_asks"),
        )
    )
    logged_names = materialize(
        get_dated_sessions(sessions).select(*HISTORY_KEY).distinct()
    )
    unknown_names = materialize(
        request_counts.join(logged_names, HISTORY_KEY, "left_anti")
    )
    known_athletes = logged_names.select(
        "athlete_id", F.lit(True).alias("known")
    ).distinct()
    matches = find_nearest_spellings(
        unknown_names,
        logged_names.where(F.col("exercise_name") != ""),
        ["athlete_id"],
        "exercise_name",
        MAX_EDIT_DISTANCE,
    )
    return lookup_join(
        unknown_names.join(matches, HISTORY_KEY, "left"), known_athletes, ["athlete_id"]
    ).select(
        *unknown_names.columns,
        F.isnotnull("known").alias("athlete_known"),
        F.col("nearest").alias("nearest_name"),
        "edits",
    )


def match_request_outcomes(
    requests: DataFrame, sessions: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Match each request to the next session within a week and to the previous session's volume.

    A request sorts before any session that starts exactly at its ``received_at``.
    """
    session = F.struct(*HISTORY_ORDER, "total_volume_kg")
    relevant_sessions = prefilter_by_keys(
        get_dated_sessions(sessions), requests, HISTORY_KEY
    )
    session_rows = relevant_sessions.select(
        *HISTORY_KEY, *HISTORY_ORDER, session.alias("session")
    )
    request_rows = requests.select(
        *REQUEST_ID_COLUMNS,
        *passthrough_columns,
        F.col("received_at").alias("start_time"),
    )
    timeline = OrderedGroups.of(
        request_rows.unionByName(session_rows, allowMissingColumns=True),
        HISTORY_KEY,
        HISTORY_ORDER,
    )
    with_neighbors = timeline.scan(
        before=over_preceding(F.max, "session"), after=over_following(F.min, "session")
    ).rows
    outcome = F.when(
        F.col("after.start_time")
        < F.col("start_time") + hours_interval(OUTCOME_WINDOW_HOURS),
        F.col("after"),
    )
    return with_neighbors.where(F.isnull("session")).select(
        *REQUEST_ID_COLUMNS,
        outcome["workout_id"].alias("workout_id"),
        outcome["start_time"].alias("start_time"),
        outcome["total_volume_kg"].alias("actual_volume_kg"),
        F.col("before.total_volume_kg").alias("previous_volume_kg"),
        *passthrough_columns,
    )


def backtest_requests(
    requests: DataFrame, sessions: DataFrame, model: VolumeModel, trained_through: date
) -> DataFrame:
    """Compute weekly error metrics for requests received after the training cutoff and followed by a session.

    Each request is scored with point-in-time features as of ``received_at``. ``baseline_mae`` is the error of
    the three-session mean on the same requests. Feature computation and outcome matching both scan the
    classified sessions several times, so they are materialized once up front.
    """
    sessions = written(
        sessions.select(*HISTORY_KEY, *HISTORY_ORDER, *_REPLAY_COLUMNS), "classified"
    )
    request_date = utc_date("received_at")
    holdout = requests.where(request_date > trained_through).withColumn(
        "planned_at", F.col("received_at")
    )
    scored = model.score(
        compute_features_as_of(holdout, sessions, planned_after=trained_through).where(
            is_ok()
        )
    )
    passthrough_columns = ["week_start", PREDICTION, NAIVE_FORECAST]
    predictions = scored.withColumn("week_start", F.trunc(request_date, "week")).select(
        *REQUEST_ID_COLUMNS, "received_at", *passthrough_columns
    )
    metrics = error_metrics(PREDICTION, "actual_volume_kg")
    return (
        match_request_outcomes(materialize(predictions), sessions, *passthrough_columns)
        .groupBy("week_start")
        .agg(
            F.count("*").alias("answered"),
            F.count("actual_volume_kg").alias("followed"),
            *[metrics[name].alias(name) for name in ("bias", "mae", "rmse")],
            error_metrics(NAIVE_FORECAST, "actual_volume_kg")["mae"].alias(
                "baseline_mae"
            ),
        )
    )


def compute_serving_skew(latest: DataFrame, as_of: DataFrame) -> DataFrame:
    """Compare the latest and point-in-time values of each numeric feature, over requests that are OK in both."""

    def select_features(df: DataFrame, alias: str) -> DataFrame:
        return df.where(is_ok()).select(
            "request_id", F.struct(*NUMERIC_FEATURES).alias(alias)
        )

    def abs_diff(feature: str) -> Column:
        return snap_to_zero(
            F.abs(F.col("latest")[feature] - F.col("as_of")[feature])
        ).alias(feature)

    diffs = (
        select_features(latest, "latest")
        .join(select_features(as_of, "as_of"), "request_id")
        .select(*map(abs_diff, NUMERIC_FEATURES))
    )
    metrics = {
        feature: {
            "compared": F.count("*"),
            "differing": F.count_if(F.col(feature) > 0),
            "mean_abs_difference": F.avg(feature),
            "max_abs_difference": F.max(feature),
        }
        for feature in NUMERIC_FEATURES
    }
    return aggregate_each(diffs, "feature", metrics)
