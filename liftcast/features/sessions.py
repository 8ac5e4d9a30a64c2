"""The feature table: one row per dated session, with 16 point-in-time features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import (
    LOOKBACK_SESSIONS,
    MIN_SESSIONS_FOR_TREND,
    build_time_features,
    get_dated_sessions,
    build_history_features,
    has_all_features,
    build_session_struct,
)
from liftcast.features.muscles import MuscleRules
from liftcast.features.workload import daily_totals, with_calendar_features
from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_zero
from liftcast.functions.numbers import sum_kg
from liftcast.ingest.documents import merge_into_sessions
from liftcast.operators.joins import broadcast_if_small, semi_join, lookup_join
from liftcast.operators.ordered import OrderedGroups, top_n_per_group
from liftcast.operators.skew import SkewSample
from liftcast.runtime import materialize, estimate_task_count, written
from liftcast.schemas import DAY_KEY, FEATURE_TABLE, HISTORY_KEY, HISTORY_ORDER

SESSIONS_PER_TASK_SETTING = "spark.liftcast.sessionsPerTask"
DEFAULT_SESSIONS_PER_TASK = 100_000

# Sliding windows buffer their rows in memory, so larger accounts count as skewed regardless of cluster size.
_SKEW_THRESHOLD_SESSIONS = 250_000


def compute_session_features(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Compute features for every dated session. Later sessions and other athletes never affect a row.

    Non-skewed accounts need a single shuffle by athlete, shared by all windows. Skewed accounts, such as one
    used by a whole gym, are split across multiple tasks. One sample provides both the hot keys and their split
    points, and the skewed rows are materialised once, so the input is scanned at most three times.

    Each window sorts its entire partition, so on both paths the task count scales with the number of sessions.
    """
    dated_df = get_dated_sessions(sessions)
    sample = SkewSample.of(dated_df.select(*HISTORY_KEY, *HISTORY_ORDER)).stored()
    hot_keys = sample.hot_values("athlete_id", at_most=_SKEW_THRESHOLD_SESSIONS)
    classified_df = rules.classify(dated_df)
    if hot_keys:
        is_hot_key = F.col("athlete_id").isin(hot_keys)
        skewed_features_df = _compute_features_by_block(
            written(classified_df.where(is_hot_key), "large-accounts"),
            sample.where(is_hot_key),
        )
        non_skewed_df = _repartition_by_athlete(
            classified_df.where(~is_hot_key), sample.where(~is_hot_key)
        )
        features_df = _compute_features_by_athlete(
            non_skewed_df, HISTORY_ORDER
        ).unionByName(skewed_features_df)
    else:
        features_df = _compute_features_by_athlete(
            _repartition_by_athlete(classified_df, sample), HISTORY_ORDER
        )
    return features_df.withColumns(build_time_features("start_time")).select(
        *FEATURE_TABLE.fieldNames()
    )


def recompute_features_after_edits(
    existing_df: DataFrame, workouts: DataFrame, rules: MuscleRules
) -> DataFrame:
    """Merge ``workouts`` into ``existing_df`` and return all recomputed feature rows for the affected athletes.

    An edit affects the next five sessions of the same exercise, however much later they occur. No date range
    bounds that effect, so each affected athlete's full history is recomputed.
    """
    merged_df = merge_into_sessions(
        semi_join(existing_df, workouts, ["athlete_id"]), workouts
    )
    return compute_session_features(materialize(merged_df), rules)


def compute_earliest_features(
    sessions: DataFrame, rules: MuscleRules, limit: int = 10
) -> DataFrame:
    """Compute each athlete's first ``limit`` feature rows. Features only look back, so later rows are not needed."""
    earliest_df = top_n_per_group(
        get_dated_sessions(sessions),
        ["athlete_id"],
        HISTORY_ORDER,
        limit,
        place="place",
    )
    return _compute_features_by_athlete(rules.classify(earliest_df), ["place"]).select(
        "athlete_id",
        "place",
        "exercise_name",
        "start_time",
        "total_volume_kg",
        "rolling_7d_volume_same_muscle",
        "days_since_last_exercise",
        "prev_session_volume",
        "rolling_3s_avg_volume",
        "rolling_7d_total_volume",
        "workouts_last_7d",
    )


def compute_feature_coverage(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Count each athlete's sessions that are usable for training, and the unusable ones by reason.

    The session count per exercise determines how many rows are complete, so no features need to be computed.
    """
    session_counts_df = sessions.groupBy(
        "athlete_id", coalesce_to_empty_string("exercise_name").alias("exercise_name")
    ).agg(
        F.count("start_time").alias("dated"),
        F.count_if(F.isnull("start_time")).alias("undated"),
    )
    dated_count = F.col("dated")
    muscle_group = F.col("muscle_group")
    no_trend_count = F.least(dated_count, F.lit(MIN_SESSIONS_FOR_TREND))
    return (
        rules.classify(session_counts_df)
        .groupBy("athlete_id")
        .agg(
            F.sum(dated_count).alias("feature_rows"),
            F.sum("undated").alias("undated_rows"),
            F.count_distinct(F.when(dated_count > 0, muscle_group)).alias(
                "muscle_groups"
            ),
            coalesce_to_zero(F.sum(F.when(muscle_group.isNull(), dated_count))).alias(
                "unmapped_rows"
            ),
            F.count_if(dated_count > 0).alias("no_previous_rows"),
            F.sum(no_trend_count).alias("no_trend_rows"),
            coalesce_to_zero(
                F.sum(F.when(muscle_group.isNotNull(), dated_count - no_trend_count))
            ).alias("complete_rows"),
        )
    )


def summarize_snapshot(features_df: DataFrame, snapshot_name: str) -> DataFrame:
    """Return per-athlete summary statistics for a feature snapshot."""
    return features_df.groupBy("athlete_id").agg(
        F.lit(snapshot_name).alias("snapshot"),
        F.count("*").alias("sessions"),
        F.count_if(has_all_features()).alias("complete_rows"),
        F.max("workout_date").alias("last_date"),
        sum_kg("total_volume_kg").alias("volume_kg"),
    )


def _get_sessions_per_task(sample: SkewSample) -> int:
    return int(
        sample.rows.sparkSession.conf.get(
            SESSIONS_PER_TASK_SETTING, str(DEFAULT_SESSIONS_PER_TASK)
        )
    )


def _estimate_task_count(sample: SkewSample) -> int | None:
    """Estimate the required task count from the sample, or return None if all sessions fit in one task."""
    num_sessions = sample.estimated_rows()
    sessions_per_task = _get_sessions_per_task(sample)
    return (
        estimate_task_count(sample.rows.sparkSession, num_sessions, sessions_per_task)
        if num_sessions > sessions_per_task
        else None
    )


def _repartition_by_athlete(classified_df: DataFrame, sample: SkewSample) -> DataFrame:
    num_tasks = _estimate_task_count(sample)
    return (
        classified_df.repartition(num_tasks, "athlete_id")
        if num_tasks
        else classified_df
    )


def _compute_features_by_athlete(
    classified_df: DataFrame, order_cols: list[str]
) -> DataFrame:
    with_calendar_df = with_calendar_features(classified_df).withColumn(
        "facts", build_session_struct()
    )
    return _with_history_features(
        OrderedGroups(with_calendar_df, HISTORY_KEY, order_cols)
    )


def _compute_features_by_block(
    classified_df: DataFrame, sample: SkewSample
) -> DataFrame:
    """Compute features for skewed accounts, splitting histories into blocks and joining daily calendar features."""
    with_struct_df = classified_df.withColumn("facts", build_session_struct())
    histories = OrderedGroups.of(
        with_struct_df,
        HISTORY_KEY,
        HISTORY_ORDER,
        sample=sample,
        max_block_rows=_get_sessions_per_task(sample),
    )
    if num_tasks := _estimate_task_count(sample):
        histories = histories.in_tasks(num_tasks)
    daily_df = with_calendar_features(daily_totals(classified_df, "muscle_group"))
    group_key = coalesce_to_empty_string("muscle_group")
    calendar_df = daily_df.withColumn("_group", group_key).drop(
        "muscle_group", "sessions", "total_volume_kg"
    )
    history_df = _with_history_features(histories).withColumn("_group", group_key)
    return lookup_join(
        history_df, broadcast_if_small(calendar_df), [*DAY_KEY, "_group"]
    ).drop("_group")


def _with_history_features(histories: OrderedGroups) -> DataFrame:
    df = histories.look_back("facts", LOOKBACK_SESSIONS, into="recent")
    return df.withColumns(build_history_features("recent", "start_time"))
