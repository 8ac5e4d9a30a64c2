"""Split conformal prediction intervals (Lei et al., 2018), calibrated separately per band of predicted volume."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.models.examples import Examples
from liftcast.models.forest import PREDICTION, ForestSettings, VolumeModel
from liftcast.runtime import materialize
from liftcast.schemas import LABEL, SESSION_KEY

_FIT_FRACTION = 0.8
_MAX_BANDS = 10
_MIN_BAND_ROWS = 150


@dataclass(frozen=True)
class IntervalModel:
    """A forest with the upper bounds of its prediction bands and an error margin for each band.

    Errors grow with volume, so a single global margin would be too wide for curls and too narrow for squats.
    """

    model: VolumeModel
    band_ends: list[float]
    margins: list[float]

    @classmethod
    def fit(
        cls,
        train: Examples,
        settings: ForestSettings = ForestSettings(),
        coverage: float = 0.9,
    ) -> Self:
        """Fit on 80% of the training sessions and calibrate the margins on the absolute residuals of the rest.

        With a single session there is no calibration data, so the margin falls back to that session's volume.
        """
        fit_set, calibration_set = _calibration_split(
            train.required("train on"), settings.seed
        )
        model = VolumeModel.fit(fit_set, settings)
        if not calibration_set.samples:
            return cls(model, [], [abs(model.encoding.label.mean)])
        abs_error = F.abs(F.col(LABEL) - F.col(PREDICTION))
        residuals_df = materialize(
            model.score(calibration_set.rows).select(
                PREDICTION, abs_error.alias("miss")
            )
        )

        num_bands = min(_MAX_BANDS, math.ceil(calibration_set.samples / _MIN_BAND_ROWS))
        probabilities = [band / num_bands for band in range(1, num_bands + 1)]
        # Every bound is an observed prediction, so no band is empty. The last band has no upper bound.
        *band_ends, _ = sorted(
            set(
                residuals_df.agg(
                    F.percentile_approx(PREDICTION, probabilities)
                ).first()[0]
            )
        )
        quantile_level = min(1.0, coverage * (1 + num_bands / calibration_set.samples))
        margins = (
            residuals_df.groupBy(_band_index(band_ends))
            .agg(F.percentile_approx("miss", quantile_level))
            .collect()
        )
        return cls(model, band_ends, [margin for _, margin in sorted(margins)])

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` and its bounds ``lower_kg`` and ``upper_kg``."""
        prediction = F.col(PREDICTION)
        margin = F.get(F.lit(self.margins), _band_index(self.band_ends))
        return self.model.score(df).withColumns(
            {"lower_kg": prediction - margin, "upper_kg": prediction + margin}
        )


def holdout_intervals(test: Examples, interval_model: IntervalModel) -> DataFrame:
    """Return each test row's prediction and interval, and whether the interval ``covered`` the actual volume."""
    return interval_model.score(test.rows).select(
        *SESSION_KEY,
        LABEL,
        F.col(PREDICTION).alias("predicted_volume_kg"),
        "lower_kg",
        "upper_kg",
        F.col(LABEL).between(F.col("lower_kg"), F.col("upper_kg")).alias("covered"),
    )


def _calibration_split(train: Examples, seed: int) -> tuple[Examples, Examples]:
    """Split into fit and calibration sets by a hash of the session key, so that duplicates stay together.

    Both sets are non-empty given at least two distinct sessions.
    """
    session_hash = F.xxhash64(F.lit(seed), *SESSION_KEY)
    min_hash, max_hash = train.rows.agg(
        F.min(session_hash), F.max(session_hash)
    ).first()
    in_fit_set = session_hash <= max(
        min_hash, min(int((_FIT_FRACTION - 0.5) * 2**64), max_hash - 1)
    )
    return Examples.of(train.rows.where(in_fit_set)), Examples.of(
        train.rows.where(~in_fit_set)
    )


def _band_index(band_ends: list[float]) -> Column:
    return sum(
        ((F.col(PREDICTION) > end).cast("int") for end in band_ends), F.lit(0)
    ).alias("band")
