"""Forecast evaluation metrics and the naive baselines that models are compared against."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import as_column
from liftcast.functions.numbers import round_exact
from liftcast.operators.reports import aggregate_each
from liftcast.schemas import LABEL

NAIVE_FORECAST = "rolling_3s_avg_volume"
BASELINES = ["prev_session_volume", NAIVE_FORECAST, "rolling_5s_avg_volume"]
TEST_METRICS = ["test_rmse", "test_mae", "test_r2"]
METRIC_PLACES = 4


def error_metrics(prediction: Column | str, label: str = LABEL) -> dict[str, Column]:
    """Return aggregate expressions for the ``bias``, ``mae``, ``rmse`` and ``r2`` of a prediction.

    R-squared is null for fewer than two rows. For constant labels it is 1 if the prediction is perfect, otherwise 0.
    """
    error = as_column(prediction) - F.col(label)
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    r2 = (
        F.when(F.count(error) < 2, None)
        .when(F.min(label) == F.max(label), (mae == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(label)))
    )
    # When all errors have the same magnitude, floating-point rounding could put RMSE slightly below MAE.
    return {
        "bias": F.avg(error),
        "mae": mae,
        "rmse": F.greatest(F.sqrt(mse), mae),
        "r2": r2,
    }


def holdout_metric_aggregates(prediction: Column | str) -> dict[str, Column]:
    """Return the unrounded aggregate expressions for ``TEST_METRICS``."""
    metrics = error_metrics(prediction)
    return {name: metrics[name.removeprefix("test_")] for name in TEST_METRICS}


def baseline_metrics(test_df: DataFrame) -> DataFrame:
    """Evaluate each naive baseline per muscle group and overall."""
    segmented_df = test_df.withColumn(
        "segment", F.explode(F.array("muscle_group", F.lit("all")))
    )
    aggregates = {
        name: {"samples": F.count("*"), **holdout_metric_aggregates(name)}
        for name in BASELINES
    }
    return aggregate_each(segmented_df, "baseline", aggregates, by=["segment"]).select(
        "baseline",
        "segment",
        "samples",
        *[round_exact(F.col(name), METRIC_PLACES).alias(name) for name in TEST_METRICS],
    )
