"""Exponential smoothing of volume over full histories.

The level is a recurrence, so it must be computed in order. Each history is split into *runs* just long
enough for the weight of all earlier sessions to underflow to zero. The level after a full run then
depends only on that run, so all runs of a history can be processed in parallel.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import get_dated_sessions
from liftcast.functions.numbers import snap_to_zero
from liftcast.operators.ordered import OrderedGroups
from liftcast.schemas import HISTORY_KEY, HISTORY_ORDER


def smoothed_volume(sessions: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Return each history's final smoothed level and the mean absolute error of its one-step-ahead forecasts.

    The level is initialized to the first volume. Each later session updates it by ``alpha`` times the forecast error.
    """
    if not 0 < alpha < 1:
        raise ValueError("The smoothing rate lies strictly between 0 and 1")
    run_length = math.ceil(math.log(math.ulp(0.0), 1 - alpha))
    volumes = get_dated_sessions(sessions).select(
        *HISTORY_KEY, *HISTORY_ORDER, "total_volume_kg"
    )
    runs = (
        OrderedGroups.of(volumes, HISTORY_KEY, HISTORY_ORDER)
        .numbered("number")
        .rows.groupBy(*HISTORY_KEY, F.ceil(F.col("number") / run_length).alias("run"))
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "total_volume_kg")))[
                "total_volume_kg"
            ].alias("volumes")
        )
    )

    # Each full run emits a second row that carries its final level over to the next run.
    is_full = F.array_size("volumes") == run_length
    is_carryover = F.col("ahead") == 1
    initialized_runs = (
        runs.withColumn("ahead", F.explode(F.sequence(F.lit(0), is_full.cast("int"))))
        .groupBy(*HISTORY_KEY, (F.col("run") + F.col("ahead")).alias("run"))
        .agg(
            F.first(F.when(~is_carryover, F.col("volumes")), ignorenulls=True).alias(
                "volumes"
            ),
            F.max(
                F.when(is_carryover, _fold_volumes(F.get("volumes", 0), alpha)["level"])
            ).alias("entry_level"),
        )
        .where(F.isnotnull("volumes"))
    )
    session_count = F.sum(F.array_size("volumes"))
    return (
        initialized_runs.withColumn(
            "folded",
            _fold_volumes(F.coalesce("entry_level", F.get("volumes", 0)), alpha),
        )
        .groupBy(*HISTORY_KEY)
        .agg(
            session_count.alias("sessions"),
            snap_to_zero(F.max_by("folded.level", "run")).alias("level_kg"),
            snap_to_zero(F.try_divide(F.sum("folded.missed"), session_count - 1)).alias(
                "mae_kg"
            ),
        )
    )


def _fold_volumes(initial_level: Column, alpha: float) -> Column:
    """Smooth a run's volumes, returning a struct of the final ``level`` and the total absolute error (``missed``)."""

    def update_state(state: Column, volume: Column) -> Column:
        error = volume - state["level"]
        level = state["level"] + alpha * error
        total_abs_error = state["missed"] + F.abs(error)
        return F.struct(level.alias("level"), total_abs_error.alias("missed"))

    return F.aggregate(
        "volumes",
        F.struct(initial_level.alias("level"), F.lit(0.0).alias("missed")),
        update_state,
    )
