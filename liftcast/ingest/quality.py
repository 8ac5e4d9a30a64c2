"""Ingestion statistics and data quality checks against the documented data model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import (
    coalesce_to_empty_string,
    coalesce_to_empty_array,
    coalesce_to_zero,
)
from liftcast.functions.times import parse_instant
from liftcast.ingest.documents import count_exercises, sum_array
from liftcast.schemas import WORKOUT_KEY

LOWEST_EFFORT, HIGHEST_EFFORT = 1, 10
_NON_NEGATIVE_FIELDS = ("weight_kg", "reps", "distance_meters", "duration_seconds")


def find_violations(workouts: DataFrame) -> DataFrame:
    """Return one row per fetched document and violated rule, with the violation count."""
    start = F.col("start_time")
    end = F.col("end_time")
    rules = {
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "end_before_start": end < start,
        "no_exercises": count_exercises() == 0,
        "unnamed_exercise": _count_where(
            "exercises",
            lambda exercise: coalesce_to_empty_string(exercise["title"]) == "",
        ),
        "no_sets": _count_where(
            "exercises",
            lambda exercise: coalesce_to_zero(F.array_size(exercise["sets"])) == 0,
        ),
        "negative_value": _count_sets_where(
            lambda logged_set: F.least(
                *[logged_set[name] for name in _NON_NEGATIVE_FIELDS]
            )
            < 0
        ),
        "rpe_out_of_range": _count_sets_where(
            lambda logged_set: ~logged_set["rpe"].between(LOWEST_EFFORT, HIGHEST_EFFORT)
        ),
    }
    violation_counts = workouts.withColumns(
        {"start_time": parse_instant(start), "end_time": parse_instant(end)}
    ).select(
        "athlete_id",
        F.col("id").alias("workout_id"),
        "fetched_at",
        *[count.cast("long").alias(rule) for rule, count in rules.items()],
    )
    counts_by_rule = violation_counts.unpivot(
        [*WORKOUT_KEY, "fetched_at"], list(rules), "rule_name", "violations"
    )
    return counts_by_rule.where(F.col("violations") > 0).distinct()


def compute_ingest_stats(workouts: DataFrame) -> DataFrame:
    """Return each athlete's counts of fetched workouts, sessions and distinct exercises, and their time range."""
    documents = workouts.select(
        "athlete_id",
        "id",
        count_exercises().alias("entries"),
        parse_instant("start_time").alias("start"),
    )
    trained_at = F.when(F.col("entries") > 0, F.col("start"))
    totals = documents.groupBy("athlete_id").agg(
        F.count("*").alias("workouts"),
        F.count_distinct("id").alias("distinct_workouts"),
        F.count_if(F.col("entries") == 0).alias("empty_workouts"),
        F.count_if(F.col("start").isNull()).alias("undated_workouts"),
        F.sum("entries").alias("sessions"),
        F.min(trained_at).alias("first_start"),
        F.max(trained_at).alias("last_start"),
    )
    exercise_counts = (
        workouts.select("athlete_id", F.explode("exercises.title").alias("title"))
        .groupBy("athlete_id")
        .agg(F.count_distinct(coalesce_to_empty_string("title")).alias("names"))
    )
    return totals.join(exercise_counts, "athlete_id", "left").select(
        "athlete_id",
        "workouts",
        "distinct_workouts",
        "empty_workouts",
        "undated_workouts",
        "sessions",
        coalesce_to_zero("names").alias("distinct_exercises"),
        "first_start",
        "last_start",
    )


def _count_where(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(coalesce_to_empty_array(array), predicate))


def _count_sets_where(predicate: Callable[[Column], Column]) -> Column:
    return sum_array(
        "exercises", lambda exercise: _count_where(exercise["sets"], predicate)
    )
