"""The rows that models learn from and are tested on, and their split by time."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import has_all_features
from liftcast.operators.reports import records_to_df
from liftcast.runtime import materialize
from liftcast.schemas import (
    DATE,
    FEATURES,
    FLAG,
    LABEL,
    LONG,
    SESSION_KEY,
    TEXT,
    build_struct,
)

HOLDOUT_DAYS = 30
MIN_TEST_SAMPLES = 30
TRAIN, TEST = "train", "test"

_COLUMNS = [*SESSION_KEY, "exercise_name", "workout_date", LABEL, *FEATURES]
_SUMMARY_SCHEMA = build_struct(
    split=TEXT,
    samples=LONG,
    athletes=LONG,
    distinct_dates=LONG,
    start_date=DATE,
    end_date=DATE,
    too_small=FLAG,
)


class NotEnoughHistory(ValueError):
    """A side of a split that must have rows has none."""


@dataclass(frozen=True)
class Examples:
    """Feature rows with all 16 features, and how many of them each date has.

    The counts, which the calendar keeps few, give the size and range of any split without another job.
    """

    rows: DataFrame
    per_date: dict[date, int]

    @classmethod
    def of(cls, features: DataFrame, stored: bool = True) -> Self:
        """The complete rows of a feature table. Unless that is ``stored``, they are computed once and kept."""
        complete = features.where(has_all_features()).select(*_COLUMNS)
        rows = complete if stored else materialize(complete)
        return cls(rows, dict(rows.groupBy("workout_date").count().collect()))

    @property
    def samples(self) -> int:
        return sum(self.per_date.values())

    @property
    def first_date(self) -> date | None:
        return min(self.per_date, default=None)

    @property
    def last_date(self) -> date | None:
        return max(self.per_date, default=None)

    def cutoff(self, days: int = HOLDOUT_DAYS) -> date | None:
        """The date that has the last ``days`` dates after it; None without rows."""
        return self.last_date and self.last_date - timedelta(days=days)

    def split(self, days: int = HOLDOUT_DAYS) -> tuple[Self, Self]:
        """The rows before the last ``days`` dates, and the rows on them."""
        return self.split_at(self.cutoff(days))

    def split_at(self, cutoff: date | None) -> tuple[Self, Self]:
        """The rows through ``cutoff``, and those after it."""
        through = {day: count for day, count in self.per_date.items() if day <= cutoff}
        after = {day: count for day, count in self.per_date.items() if day > cutoff}
        is_through = _is_on_or_before(cutoff)
        return type(self)(self.rows.where(is_through), through), type(self)(
            self.rows.where(~is_through), after
        )

    def labelled(self, days: int = HOLDOUT_DAYS) -> DataFrame:
        """All rows, with the side that ``split`` puts them on."""
        return self.rows.withColumn(
            "split", F.when(_is_on_or_before(self.cutoff(days)), TRAIN).otherwise(TEST)
        )

    def required(self, purpose: str) -> Self:
        """These examples, provided that there are any."""
        if not self.per_date:
            raise NotEnoughHistory(f"There are no complete feature rows to {purpose}")
        return self


def build_training_set(examples: Examples, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Label and features as a model takes them, numbers as doubles, with each row's side of the split."""
    inputs = [
        name if name == "muscle_group" else F.col(name).cast("double")
        for name in FEATURES
    ]
    return examples.labelled(days).select(
        *SESSION_KEY, "workout_date", "split", LABEL, *inputs
    )


def summarize_split(examples: Examples, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Size and date range of both sides, and whether a side is ``too_small`` to train or to judge on."""
    by_side = (
        examples.labelled(days).groupBy("split").agg(F.count_distinct("athlete_id"))
    )
    athletes = dict(by_side.collect())
    train, test = examples.split(days)
    records = [
        {
            "split": name,
            "samples": side.samples,
            "athletes": athletes.get(name, 0),
            "distinct_dates": len(side.per_date),
            "start_date": side.first_date,
            "end_date": side.last_date,
            "too_small": side.samples < least,
        }
        for name, side, least in [(TRAIN, train, 1), (TEST, test, MIN_TEST_SAMPLES)]
    ]
    return records_to_df(examples.rows.sparkSession, records, _SUMMARY_SCHEMA)


def _is_on_or_before(cutoff: date | None) -> Column:
    return F.col("workout_date") <= F.lit(cutoff)
