"""Statistics across all athletes. Map-side partial aggregation prevents skew from popular exercise names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions, filter_weighted_sessions
from liftcast.features.muscles import MuscleRules, count_sessions_by_name
from liftcast.operators.reports import explode_percentiles

WEIGHT_PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_weight_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the average weight per exercise."""
    quantiles = [percentile / 100 for percentile in WEIGHT_PERCENTILES]
    aggregated = (
        filter_weighted_sessions(sessions)
        .groupBy("exercise_name")
        .agg(
            F.count("*").alias("sessions"),
            F.percentile_approx("avg_weight_kg", quantiles, _PERCENTILE_ACCURACY).alias(
                "weight_kg"
            ),
        )
    )
    exploded = explode_percentiles(aggregated, "weight_kg", WEIGHT_PERCENTILES)
    return exploded.select("exercise_name", "percentile", "sessions", "weight_kg")


def estimate_active_athletes(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Estimate distinct athletes and workouts per month and muscle group, with ``all`` totals for each dimension.

    Each session is sketched once, in its month and muscle group. The totals are unions of those HLL sketches.
    """
    month = F.trunc("workout_date", "month")
    segment = F.coalesce("muscle_group", F.lit("unmapped"))
    sketches = (
        rules.classify(get_dated_sessions(sessions))
        .groupBy(month.alias("month"), segment.alias("segment"))
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg("athlete_id", _HLL_LG_CONFIG_K).alias("athletes"),
            F.hll_sketch_agg(
                F.xxhash64("athlete_id", "workout_id"), _HLL_LG_CONFIG_K
            ).alias("workouts"),
        )
    )
    totals = sketches.cube("month", "segment").agg(
        F.sum("sessions").alias("sessions"),
        *[
            _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
            for name in ("athletes", "workouts")
        ],
    )
    return totals.select(
        F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
        F.coalesce("segment", F.lit("all")).alias("segment"),
        "sessions",
        "athletes",
        "workouts",
    )


def find_frequent_exercises(
    sessions: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the exercise names that account for at least ``1 / support_denominator`` of all sessions.

    Each task shuffles only one partial count per name, so exact counts are cheap enough.
    """
    total_sessions = sessions.agg(F.count("*")).scalar()
    name_counts = count_sessions_by_name(sessions).withColumn(
        "total_sessions", total_sessions
    )
    return name_counts.where(
        F.col("sessions") * support_denominator >= F.col("total_sessions")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
