"""Training habit reports: muscle balance, streaks, cardio totals and overlapping workouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftcast.features.definitions import WEEK_LOOKBACK_DAYS, get_dated_sessions
from liftcast.features.muscles import MuscleRules
from liftcast.features.workload import daily_totals
from liftcast.functions.columns import (
    with_pushdown_barrier,
    coalesce_to_empty_string,
    coalesce_to_zero,
)
from liftcast.functions.numbers import sum_kg, to_hundredths, to_kg
from liftcast.functions.times import DAYS_PER_WEEK, parse_instant, utc_date
from liftcast.ingest.documents import get_latest_documents
from liftcast.operators.joins import lookup_join
from liftcast.operators.ordered import OrderedGroups, over_preceding, so_far
from liftcast.runtime import materialize
from liftcast.schemas import WORKOUT_KEY


def compute_weekly_muscle_balance(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Compute sets and volume per athlete, week and muscle group, including groups not trained that week."""
    classified = rules.classify(get_dated_sessions(sessions)).where(
        F.isnotnull("muscle_group")
    )
    week_start = F.trunc("workout_date", "week").alias("week_start")
    totals = F.struct(
        F.sum("total_sets").alias("sets"),
        F.sum(to_hundredths("total_volume_kg")).alias("hundredths"),
    )
    group_totals = classified.groupBy("athlete_id", week_start, "muscle_group").agg(
        totals.alias("work")
    )
    totals_map = F.map_from_entries(F.collect_list(F.struct("muscle_group", "work")))
    week_window = Window.partitionBy("athlete_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == DAYS_PER_WEEK
    )
    # The number of weeks per athlete is bounded, so one shuffle by athlete serves the aggregation and the window.
    weekly_totals = (
        group_totals.repartition("athlete_id")
        .groupBy("athlete_id", "week_start")
        .agg(totals_map.alias("this_week"), F.sum("work.sets").alias("all_sets"))
        .withColumn(
            "last_week",
            F.when(is_consecutive_week, F.lag("this_week").over(week_window)),
        )
    )

    def get_metric(week_col: str, metric: str) -> Column:
        return coalesce_to_zero(
            F.try_element_at(week_col, F.col("muscle_group"))[metric]
        )

    return weekly_totals.withColumn(
        "muscle_group", F.explode(F.lit(rules.groups()).cast("array<string>"))
    ).select(
        "athlete_id",
        "week_start",
        "muscle_group",
        get_metric("this_week", "sets").alias("total_sets"),
        to_kg(get_metric("this_week", "hundredths")).alias("volume_kg"),
        F.try_divide(get_metric("this_week", "sets"), F.col("all_sets")).alias(
            "set_share"
        ),
        to_kg(
            get_metric("this_week", "hundredths")
            - get_metric("last_week", "hundredths")
        ).alias("volume_change_kg"),
    )


def find_training_streaks(sessions: DataFrame) -> DataFrame:
    """Return each athlete's training streaks. A new streak starts after six or more consecutive rest days."""
    date_window = Window.partitionBy("athlete_id").orderBy("workout_date")
    rest_days = F.datediff("workout_date", F.lag("workout_date").over(date_window)) - 1
    streak_start = F.when(
        F.isnull("rest") | (F.col("rest") >= WEEK_LOOKBACK_DAYS), F.col("workout_date")
    )
    return (
        daily_totals(get_dated_sessions(sessions))
        .withColumn("rest", rest_days)
        .withColumn("start_date", F.max(streak_start).over(date_window))
        .groupBy("athlete_id", "start_date")
        .agg(
            F.max("workout_date").alias("end_date"),
            F.count("*").alias("training_dates"),
            sum_kg("total_volume_kg").alias("volume_kg"),
            F.min_by("rest", "workout_date").alias("layoff_days"),
        )
    )


def find_overlapping_workouts(sessions: DataFrame) -> DataFrame:
    """Return workouts that overlap another of the same athlete, clustered by transitive overlap.

    Ordered by start time, a workout starts a new cluster if all earlier ones have ended. This avoids a self-join.
    """
    timed_sessions = sessions.where(F.col("end_time") > F.col("start_time"))
    workouts = timed_sessions.groupBy(*WORKOUT_KEY).agg(
        F.min("start_time").alias("start"), F.max("end_time").alias("end")
    )
    new_cluster_start = F.when(
        F.isnull("busy_until") | (F.col("start") >= F.col("busy_until")), F.col("start")
    )
    clustered = materialize(
        OrderedGroups.of(
            workouts,
            ["athlete_id"],
            ["start", "workout_id"],
            derived_from=timed_sessions,
        )
        .scan(busy_until=over_preceding(F.max, "end"))
        .scan(cluster_start=so_far(F.max, new_cluster_start))
        .rows.select(*WORKOUT_KEY, "cluster_start", "end")
    )
    cluster_key = ["athlete_id", "cluster_start"]
    clusters = clustered.groupBy(*cluster_key).agg(
        F.max("end").alias("cluster_end"), F.count("*").alias("cluster_size")
    )
    return lookup_join(
        clustered.drop("end"),
        clusters.where(F.col("cluster_size") > 1),
        cluster_key,
        "inner",
    )


def aggregate_cardio_totals(workouts: DataFrame) -> DataFrame:
    """Aggregate distance and duration from the latest documents per athlete, month and exercise."""

    def get_cardio_metrics(logged_set: Column) -> list[Column]:
        return [
            F.greatest(logged_set[name], F.lit(0))
            for name in ("distance_meters", "duration_seconds")
        ]

    def is_cardio_set(logged_set: Column) -> Column:
        return F.greatest(*get_cardio_metrics(logged_set)) > 0

    # Most exercises have no cardio sets, so drop them before the deduplication shuffle.
    pruned = workouts.withColumn(
        "exercises",
        F.filter(
            "exercises", lambda exercise: F.exists(exercise["sets"], is_cardio_set)
        ),
    )
    cardio_sets = (
        get_latest_documents(pruned)
        .withColumn(
            "month_start",
            with_pushdown_barrier(
                F.trunc(utc_date(parse_instant("start_time")), "month")
            ),
        )
        .withColumn("entry", F.explode("exercises"))
        .withColumn("logged", F.explode("entry.sets"))
        .where(F.isnotnull("month_start") & is_cardio_set(F.col("logged")))
    )
    meters, seconds = get_cardio_metrics(F.col("logged"))
    has_pace = (meters > 0) & (seconds > 0)
    return cardio_sets.groupBy(
        "athlete_id",
        "month_start",
        coalesce_to_empty_string("entry.title").alias("exercise_name"),
    ).agg(
        F.count("*").alias("set_count"),
        F.sum(meters).alias("distance_meters"),
        F.sum(seconds).alias("duration_seconds"),
        (F.sum(F.when(has_pace, meters)) / F.sum(F.when(has_pace, seconds))).alias(
            "meters_per_second"
        ),
    )
