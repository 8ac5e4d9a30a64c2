"""Strength scores that are comparable across athletes who do different exercises.

The log of an athlete's average weight in an exercise is modelled as the global mean plus an athlete effect
plus an exercise effect, with a ridge penalty on all effects. Given the athlete effects, the exercise effects
have a closed form. Eliminating them leaves a symmetric positive definite system in the athlete effects, which
is solved with the preconditioned conjugate gradient variant of Chronopoulos and Gear (1989). Each iteration
needs one pass over the athlete-exercise pairs and collects only three aggregates to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import filter_weighted_sessions
from liftcast.functions.columns import coalesce_to_zero
from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize, materialize_with_metrics
from liftcast.schemas import HISTORY_KEY

# Maximum absolute error of any effect, compared with the exact solution.
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def compute_strength_scores(sessions: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each athlete's number of ``exercises`` and ``strength``, where 1 is typical and 2 is twice as strong."""
    log_weights = (
        filter_weighted_sessions(sessions)
        .groupBy(*HISTORY_KEY)
        .agg(F.log(F.avg("avg_weight_kg")).alias("level"))
    )
    pairs, metrics = materialize_with_metrics(
        log_weights, level=coalesce_to_zero(F.avg("level"))
    )
    athletes = _sum_residuals(
        pairs.withColumn("value", F.col("level") - metrics["level"]), penalty
    )
    effects = _solve_athlete_effects(
        materialize(athletes.withColumnRenamed("unexplained", "residual")),
        pairs,
        penalty,
    )
    return effects.select("athlete_id", "exercises", F.exp("effect").alias("strength"))


def _sum_residuals(pair_values: DataFrame, penalty: float) -> DataFrame:
    """Fit exercise effects to each pair's ``value`` and sum the residuals per athlete."""
    exercise_effects = pair_values.groupBy("exercise_name").agg(
        (F.sum("value") / (F.count("*") + penalty)).alias("explained")
    )
    return (
        lookup_join(pair_values, exercise_effects, ["exercise_name"])
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("exercises"),
            F.sum(F.col("value") - F.col("explained")).alias("unexplained"),
        )
    )


def _solve_athlete_effects(
    athletes: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Solve for each athlete's ``effect``, given the initial ``residual`` with all athlete effects set to zero."""
    residual = F.col("residual")
    value = F.col("value")
    state = athletes.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    )
    step_size = previous_fit = None
    for _ in range(_MAX_ITERATIONS):
        state = state.withColumn("value", residual / (F.col("exercises") + penalty))
        pair_values = lookup_join(
            pairs, state.select("athlete_id", "value"), ["athlete_id"]
        )
        joined = state.join(
            _sum_residuals(pair_values, penalty).drop("exercises"), "athlete_id"
        )
        state, metrics = materialize_with_metrics(
            joined.withColumn("image", F.col("unexplained") + penalty * value).drop(
                "unexplained"
            ),
            fit=F.sum(residual * value),
            curvature=F.sum(F.col("image") * value),
            worst=coalesce_to_zero(F.max(F.abs(residual))),
        )
        # The system is diagonally dominant by a margin of the penalty, so this ratio bounds the remaining error.
        if metrics["worst"] / penalty <= _TOLERANCE:
            return state
        momentum = metrics["fit"] / previous_fit if previous_fit else 0.0
        step_size = metrics["fit"] / (
            metrics["curvature"]
            - (momentum * metrics["fit"] / step_size if step_size else 0.0)
        )
        previous_fit = metrics["fit"]
        direction = value + momentum * F.col("direction")
        direction_image = F.col("image") + momentum * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_image,
            }
        )
    raise RuntimeError(
        f"The strength scores did not converge in {_MAX_ITERATIONS} steps"
    )
