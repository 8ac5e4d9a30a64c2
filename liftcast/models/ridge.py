"""Ridge regression as an interpretable challenger model to the forest."""

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import snap_to_zero
from liftcast.models.encoding import INPUT_VECTOR, FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.operators.reports import records_to_df
from liftcast.schemas import DOUBLE, LABEL, TEXT, build_struct

INTERCEPT = "intercept"


def ridge_coefficients(train: Examples, penalty: float = 0.01) -> DataFrame:
    """Return the coefficients that minimize the mean squared error plus ``penalty`` times their squared L2 norm.

    The intercept is not penalized. The result is empty if there are no training rows.
    """
    coefficients = _fit_ridge(train, penalty) if train.samples else {}
    records = [
        {"term": term, "coefficient": value} for term, value in coefficients.items()
    ]
    coefficients_df = records_to_df(
        train.rows.sparkSession, records, build_struct(term=TEXT, coefficient=DOUBLE)
    )
    return coefficients_df.withColumn("coefficient", snap_to_zero(F.col("coefficient")))


def _fit_ridge(train: Examples, penalty: float) -> dict[str, float]:
    encoding = FeatureEncoding.fit(train)
    defaults = {INTERCEPT: encoding.label.centre} | dict.fromkeys(encoding.names, 0.0)
    # Drop constant features: their coefficient is 0, and including them makes Spark fall back from the exact solver.
    non_constant_slots = [
        slot
        for slot, feature in enumerate(encoding.sources)
        if encoding.varies(feature)
    ]
    if encoding.label.is_constant or not non_constant_slots:
        return defaults
    slicer = VectorSlicer(
        inputCol=INPUT_VECTOR, outputCol="features", indices=non_constant_slots
    )
    # Spark divides regParam by the label's standard deviation, so scale the penalty to compensate.
    regression = LinearRegression(
        labelCol=LABEL,
        solver="normal",
        standardization=False,
        regParam=penalty * encoding.label.deviation,
    )
    model = regression.fit(slicer.transform(encoding.pipeline().transform(train.rows)))
    names = [encoding.names[slot] for slot in non_constant_slots]
    return (
        defaults
        | {INTERCEPT: model.intercept}
        | dict(zip(names, model.coefficients.toArray().tolist()))
    )
