"""Reports on athletes and exercises."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.insights import (
    exercises,
    habits,
    population,
    progress,
    segments,
    strength,
)
from liftcast.queries.inputs import sessions
from liftcast.sources.tables import read_rules, read_table


def top_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's five most frequent exercises."""
    return exercises.top_exercises(sessions(spark, data_dir))


def recent_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each athlete's exercises, most recently trained first."""
    return exercises.rank_exercises_by_recency(sessions(spark, data_dir))


def exercise_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive exercises in a workout, and how many occur within a superset."""
    return exercises.compute_exercise_transitions(sessions(spark, data_dir))


def exercise_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map exercise names to a canonical name, following renames and spelling variants transitively."""
    return exercises.resolve_exercise_aliases(sessions(spark, data_dir))


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which an athlete set a new weight record for an exercise."""
    return progress.find_personal_records(sessions(spark, data_dir))


def progress_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-term volume trends and plateau metrics per athlete and exercise."""
    return progress.compute_progress_trends(sessions(spark, data_dir))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with outlier weights that are likely data entry errors."""
    return progress.find_weight_outliers(sessions(spark, data_dir))


def weekly_muscle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each athlete's weekly sets and volume across muscle groups."""
    return habits.compute_weekly_muscle_balance(
        sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def training_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's training streaks and the gaps between them."""
    return habits.find_training_streaks(sessions(spark, data_dir))


def overlapping_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workouts from the same account whose time intervals overlap."""
    return habits.find_overlapping_workouts(sessions(spark, data_dir))


def cardio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and duration, which the volume metric excludes, per athlete, month and exercise."""
    return habits.aggregate_cardio_totals(read_table(spark, data_dir, "workouts"))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate working weight percentiles per exercise across all athletes."""
    return population.compute_weight_percentiles(sessions(spark, data_dir))


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete and workout counts per month and muscle group, with totals."""
    return population.estimate_active_athletes(
        sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def approx_frequent_exercises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exercise names that account for at least 0.5% of all sessions."""
    return population.find_frequent_exercises(sessions(spark, data_dir))


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five segments by their training distribution across muscle groups."""
    return segments.cluster_athletes(
        sessions(spark, data_dir), read_rules(spark, data_dir)
    )


def athlete_strength_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strength scores that are comparable across athletes who perform different exercises."""
    return strength.compute_strength_scores(sessions(spark, data_dir))
