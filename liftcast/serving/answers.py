"""Convert volume forecasts into responses that prescribe weight, sets and reps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import round_exact
from liftcast.functions.times import utc_date
from liftcast.models.forest import PREDICTION, VolumeModel
from liftcast.schemas import FEATURES, REQUEST_ID_COLUMNS
from liftcast.serving.requests import error_message, is_ok

PRESCRIPTION_COLUMNS = [
    "predicted_volume_kg",
    "estimated_weight_kg",
    "estimated_sets",
    "estimated_reps_per_set",
    "last_session_date",
    "last_session_volume_kg",
]
_ROUNDED_COLUMNS = [
    "predicted_volume_kg",
    "estimated_weight_kg",
    "estimated_reps_per_set",
    "last_session_volume_kg",
]


def with_prescription(features_df: DataFrame, forecast_col: str) -> DataFrame:
    """Add the last session's sets and reps, with the weight needed to reach the volume in ``forecast_col``.

    The added columns are null unless the request status is ``ok``. Values are rounded to one decimal place.
    """
    sets = F.col("prev_session_total_sets")
    reps = F.col("prev_session_total_reps")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.when(
            (reps > 0) & (denominator > 0),
            F.nullif(F.try_divide(numerator, denominator), F.lit(0.0)),
        )

    prescription_exprs = {
        "predicted_volume_kg": F.col(forecast_col),
        "estimated_weight_kg": safe_divide(F.col(forecast_col), denominator=reps),
        "estimated_sets": sets,
        "estimated_reps_per_set": safe_divide(reps, denominator=sets),
        "last_session_date": utc_date("prev_session_start_time").cast("string"),
        "last_session_volume_kg": F.col("prev_session_volume"),
    }
    unrounded_df = features_df.withColumns(
        {name: F.when(is_ok(), value) for name, value in prescription_exprs.items()}
    )
    return unrounded_df.withColumns(
        {name: round_exact(F.col(name), 1) for name in _ROUNDED_COLUMNS}
    )


def predict_responses(
    features_df: DataFrame, model: VolumeModel, *id_columns: str
) -> DataFrame:
    """Score request features and return, for each request, a prescription with its ``features_used`` or an error."""
    return build_responses(model.score(features_df), model.version, *id_columns)


def build_responses(
    scored_df: DataFrame, model_version: str | None, *id_columns: str
) -> DataFrame:
    """Build responses for requests that already have a ``prediction`` column."""
    return with_prescription(scored_df, PREDICTION).select(
        *id_columns,
        "status",
        error_message().alias("error"),
        *PRESCRIPTION_COLUMNS,
        F.when(is_ok(), F.lit(model_version).cast("string")).alias("model_version"),
        F.when(is_ok(), F.struct(*FEATURES)).alias("features_used"),
    )


def build_baseline_prescriptions(features_df: DataFrame) -> DataFrame:
    """Build prescriptions without a model, using the mean volume of the last three sessions as the forecast."""
    return with_prescription(
        features_df.where(is_ok()), "rolling_3s_avg_volume"
    ).select(*REQUEST_ID_COLUMNS, *PRESCRIPTION_COLUMNS)
