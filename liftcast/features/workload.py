"""Daily session rollups and rolling training load.

A rollup has at most one row per athlete, date and muscle group, so window size is bounded by the date range
regardless of how many sessions an account logs.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftcast.features.definitions import (
    FOUR_WEEK_LOOKBACK_DAYS,
    WEEK_LOOKBACK_DAYS,
    build_calendar_features,
    get_dated_sessions,
)
from liftcast.features.muscles import MuscleRules
from liftcast.functions.columns import coalesce_to_zero
from liftcast.functions.numbers import sum_kg, to_hundredths
from liftcast.schemas import DAY_KEY


def daily_totals(dated_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``sessions`` and ``total_volume_kg`` by athlete, date and ``group_cols``."""
    return dated_df.groupBy(*DAY_KEY, *group_cols).agg(
        F.count("*").alias("sessions"),
        sum_kg("total_volume_kg").alias("total_volume_kg"),
    )


def roll_up_daily_totals(totals_df: DataFrame) -> DataFrame:
    """Roll up finer-grained ``daily_totals`` output to one row per athlete and date."""
    return totals_df.groupBy(*DAY_KEY).agg(
        coalesce_to_zero(F.sum("sessions")).alias("sessions"),
        sum_kg("total_volume_kg").alias("total_volume_kg"),
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the calendar features to classified sessions or their daily rollup."""
    epoch_day = F.unix_date("workout_date")
    hundredths = to_hundredths("total_volume_kg")

    def trailing_window(days: int, *partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy("athlete_id", *partition_cols)
            .orderBy("_day")
            .rangeBetween(-days, -1)
        )

    features = build_calendar_features(
        volume=lambda days: F.sum("_hundredths").over(trailing_window(days)),
        muscle_volume=lambda days: F.sum("_hundredths").over(
            trailing_window(days, "muscle_group")
        ),
        dates=lambda days: F.bit_count(
            F.bit_or("_date_bit").over(trailing_window(days))
        ),
    )
    # Any 64 consecutive days map to distinct bits, so a bitmask counts distinct dates in constant memory.
    date_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, 64)
    )
    temp_cols = {"_day": epoch_day, "_hundredths": hundredths, "_date_bit": date_bit}
    return df.withColumns(temp_cols).withColumns(features).drop(*temp_cols)


def compute_daily_workload(sessions: DataFrame) -> DataFrame:
    """Compute rolling load and frequency for each athlete and training date.

    ``load_ratio`` is the average daily volume over the past week divided by that over the past four weeks.
    """
    daily_df = daily_totals(get_dated_sessions(sessions)).withColumn(
        "muscle_group", F.lit(None).cast("string")
    )
    volume_7d = F.col("rolling_7d_total_volume")
    volume_28d = F.col("rolling_28d_total_volume")
    return with_calendar_features(daily_df).select(
        *DAY_KEY,
        "sessions",
        F.col("total_volume_kg").alias("volume_kg"),
        volume_7d,
        volume_28d,
        "workouts_last_7d",
        "workouts_last_28d",
        F.when(
            volume_28d > 0,
            (volume_7d / WEEK_LOOKBACK_DAYS) / (volume_28d / FOUR_WEEK_LOOKBACK_DAYS),
        ).alias("load_ratio"),
    )


def daily_muscle_volume(sessions: DataFrame, rules: MuscleRules) -> DataFrame:
    """Compute volume per athlete, date and muscle group, with the group's rolling volume over the past week."""
    daily_df = daily_totals(
        rules.classify(get_dated_sessions(sessions)), "muscle_group"
    )
    return with_calendar_features(daily_df.where(F.isnotnull("muscle_group"))).select(
        *DAY_KEY,
        "muscle_group",
        "sessions",
        F.col("total_volume_kg").alias("volume_kg"),
        "rolling_7d_volume_same_muscle",
    )
