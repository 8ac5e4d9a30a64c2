"""Cold-start forecasts for an athlete's first session of an exercise, where the forest has no history to use.

The forecast is the exercise's mean volume across other athletes, scaled by this athlete's relative volume in
the exercises they have done. Estimates with few samples are shrunk towards a prior: an exercise towards its
muscle group mean, a muscle group towards the global mean, and an athlete's scaling factor towards 1.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions, filter_named_sessions
from liftcast.features.muscles import MuscleRules
from liftcast.functions.columns import coalesce_to_empty_string, coalesce_to_zero
from liftcast.functions.text import normalize_name
from liftcast.functions.times import utc_date
from liftcast.models.examples import HOLDOUT_DAYS
from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize, materialize_with_metrics
from liftcast.schemas import HISTORY_KEY, HISTORY_ORDER

# Prior weights, expressed as pseudo-counts of athletes and exercises.
_PRIOR_ATHLETES = 0.5
_PRIOR_EXERCISES = 3


def forecast_first_sessions(
    sessions: DataFrame, rules: MuscleRules, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast the first session of each history that starts in the holdout period, using only earlier sessions."""
    named_df = get_dated_sessions(filter_named_sessions(sessions))
    last_date = named_df.agg(F.max("workout_date")).first()[0]
    is_train = F.col("workout_date") <= F.lit(
        last_date and last_date - timedelta(days=holdout_days)
    )
    histories_df = named_df.groupBy(*HISTORY_KEY).agg(
        F.avg(F.when(is_train, F.col("total_volume_kg"))).alias("usual_kg"),
        F.min(F.when(~is_train, F.struct(*HISTORY_ORDER, "total_volume_kg"))).alias(
            "first"
        ),
    )
    classified_df = rules.classify(histories_df).withColumns(
        {
            "muscle_group": coalesce_to_empty_string("muscle_group"),
            "spelling": normalize_name("exercise_name"),
        }
    )
    histories_df, global_stats = materialize_with_metrics(
        classified_df,
        usual_kg=coalesce_to_zero(F.avg("usual_kg")),
        size_kg=coalesce_to_zero(F.avg(F.abs("usual_kg"))),
    )
    train_df = histories_df.where(F.isnotnull("usual_kg"))
    baseline_df = materialize(
        _with_typical_volume(histories_df, train_df, global_stats["usual_kg"])
    )

    prior_kg = _PRIOR_EXERCISES * global_stats["size_kg"]
    athlete_factors_df = (
        baseline_df.where(F.isnotnull("usual_kg"))
        .groupBy("athlete_id")
        .agg(
            F.try_divide(
                F.sum(F.abs("usual_kg")) + prior_kg,
                F.sum(F.abs("typical_kg")) + prior_kg,
            ).alias("factor")
        )
    )
    seen_names_df = train_df.select(
        "exercise_name", F.lit(True).alias("seen")
    ).distinct()
    cold_start_df = baseline_df.where(F.isnull("usual_kg"))
    return lookup_join(
        lookup_join(cold_start_df, athlete_factors_df, ["athlete_id"]),
        seen_names_df,
        ["exercise_name"],
    ).select(
        *HISTORY_KEY,
        utc_date("first.start_time").alias("first_date"),
        F.isnotnull("seen").alias("name_seen"),
        F.col("first.total_volume_kg").alias("actual_volume_kg"),
        (F.col("typical_kg") * F.coalesce("factor", F.lit(1.0))).alias(
            "predicted_volume_kg"
        ),
    )


def _with_typical_volume(
    histories_df: DataFrame, train_df: DataFrame, global_mean_kg: float
) -> DataFrame:
    """Add ``typical_kg`` using hierarchical shrinkage: global mean, then muscle group, then exercise."""
    df = histories_df.withColumn("typical_kg", F.lit(global_mean_kg))
    for group_key in ("muscle_group", "spelling"):
        stats_df = train_df.groupBy(group_key).agg(
            F.sum("usual_kg").alias("total_kg"), F.count("*").alias("athletes")
        )
        df = (
            lookup_join(df, stats_df, [group_key])
            .withColumn("typical_kg", _shrunk_mean())
            .drop("total_kg", "athletes")
        )
    return df


def _shrunk_mean() -> Column:
    return (coalesce_to_zero("total_kg") + _PRIOR_ATHLETES * F.col("typical_kg")) / (
        coalesce_to_zero("athletes") + _PRIOR_ATHLETES
    )
