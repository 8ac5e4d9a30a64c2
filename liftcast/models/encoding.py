"""Encode features as model inputs: one-hot categories seen in training, followed by standardised numeric features."""

from dataclasses import asdict, dataclass, fields
from typing import Any, Self

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import snap_to_zero
from liftcast.functions.text import sql_text
from liftcast.models.examples import Examples
from liftcast.schemas import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    SESSION_KEY,
    VARIABLES,
)

INPUT_VECTOR = "_inputs"

_CATEGORY_AGGREGATES = [
    f"sort_array(collect_set({name})) AS {name}" for name in CATEGORICAL_FEATURES
]


@dataclass(frozen=True)
class VariableStats:
    """Mean, population standard deviation and range of one variable."""

    mean: float
    deviation: float
    lowest: float
    highest: float

    @property
    def is_constant(self) -> bool:
        return self.lowest == self.highest

    @property
    def centre(self) -> float:
        return self.lowest if self.is_constant else self.mean

    @property
    def scale(self) -> float:
        return 1.0 if self.is_constant else self.deviation


@dataclass(frozen=True)
class FeatureEncoding:
    """Categories and summary statistics of the numeric features and label, fitted on the training set.

    Unseen categories are encoded as all zeros.
    """

    categories: dict[str, list[Any]]
    spreads: dict[str, VariableStats]

    @classmethod
    def fit(cls, train: Examples) -> Self:
        """Fit the encoding on all rows. Cardinality is bounded by the rule tables and the days of the week.

        Spark only uses codegen for narrow aggregations without collect functions. Two such passes are faster
        than a single pass with ``encoding_aggregate``.
        """
        train_df = train.required("train on").rows
        moments_df = train_df.selectExpr(
            *_format_per_variable(
                "avg({0}) AS {0}_mean", "stddev_pop({0}) AS {0}_deviation"
            )
        )
        ranges_df = train_df.groupBy(*CATEGORICAL_FEATURES).agg(
            *map(
                F.expr,
                _format_per_variable(
                    "double(min({0})) AS {0}_lowest", "double(max({0})) AS {0}_highest"
                ),
            )
        )
        domains_df = ranges_df.selectExpr(
            *_CATEGORY_AGGREGATES,
            *_format_per_variable(
                "min({0}_lowest) AS {0}_lowest", "max({0}_highest) AS {0}_highest"
            ),
        )
        summary = moments_df.crossJoin(domains_df).first()
        stats = {
            name: VariableStats(
                *[summary[f"{name}_{field.name}"] for field in fields(VariableStats)]
            )
            for name in VARIABLES
        }
        return cls({name: summary[name] for name in CATEGORICAL_FEATURES}, stats)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Self:
        return cls(
            data["categories"],
            {name: VariableStats(**stats) for name, stats in data["spreads"].items()},
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def label(self) -> VariableStats:
        return self.spreads[LABEL]

    @property
    def indicators(self) -> list[tuple[str, Any]]:
        """The (feature, category) pair for each one-hot column."""
        return [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in self.categories[name]
        ]

    @property
    def names(self) -> list[str]:
        """A name for each input, such as ``muscle_group=Chest`` or ``volume_trend``."""
        return [f"{name}={value}" for name, value in self.indicators] + NUMERIC_FEATURES

    @property
    def sources(self) -> list[str]:
        """The source feature of each model input."""
        return [name for name, _ in self.indicators] + NUMERIC_FEATURES

    def varies(self, feature: str) -> bool:
        if feature in self.categories:
            return len(self.categories[feature]) > 1
        return not self.spreads[feature].is_constant

    def pipeline(self) -> PipelineModel:
        """Build a pipeline that adds ``INPUT_VECTOR``. It uses only built-in stages, so it loads without custom code."""
        input_exprs = [
            f"double({name} = {_sql_literal(value)})" for name, value in self.indicators
        ]
        input_exprs += map(self._standardised_sql, NUMERIC_FEATURES)
        input_cols = [f"_input_{index}" for index in range(len(input_exprs))]
        projection = ", ".join(
            f"{expr} AS {column}" for expr, column in zip(input_exprs, input_cols)
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
                VectorAssembler(
                    inputCols=input_cols, outputCol=INPUT_VECTOR, handleInvalid="keep"
                ),
            ]
        )

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        """Encode a task-local pandas DataFrame as a model input matrix."""
        inputs = self.unscaled(pdf)
        numeric_stats = [self.spreads[name] for name in NUMERIC_FEATURES]
        inputs[:, -len(numeric_stats) :] -= [stats.centre for stats in numeric_stats]
        inputs[:, -len(numeric_stats) :] /= [stats.scale for stats in numeric_stats]
        return inputs

    def unscaled(self, pdf: pd.DataFrame) -> np.ndarray:
        """Encode rows like ``matrix``, but without standardising the numeric features."""
        one_hot = [pdf[name].to_numpy() == value for name, value in self.indicators]
        return np.column_stack([*one_hot, pdf[NUMERIC_FEATURES].to_numpy(float)])

    def describe(self, split_df: DataFrame) -> DataFrame:
        """Return encoded rows in readable form: active one-hot indices and standardised numeric features."""
        return split_df.select(
            *SESSION_KEY,
            "split",
            self._slot("muscle_group").alias("muscle_slot"),
            self._slot("day_of_week").alias("weekday_slot"),
            F.lit(len(self.names)).alias("width"),
            *[
                snap_to_zero(self.standardised(name)).alias(f"z_{name}")
                for name in NUMERIC_FEATURES
            ],
        )

    def standardised(self, name: str) -> Column:
        return F.expr(self._standardised_sql(name))

    def _standardised_sql(self, name: str) -> str:
        stats = self.spreads[name]
        return f"({name} - {_sql_literal(stats.centre)}) / {_sql_literal(stats.scale)}"

    def _slot(self, feature: str) -> Column:
        index_exprs = [
            F.when(F.col(name) == value, index)
            for index, (name, value) in enumerate(self.indicators)
            if name == feature
        ]
        return F.coalesce(*index_exprs, F.lit(None).cast("int"))


# Has no categories and passes numeric features through unchanged.
UNFITTED_ENCODING = FeatureEncoding(
    dict.fromkeys(CATEGORICAL_FEATURES, []),
    dict.fromkeys(VARIABLES, VariableStats(0.0, 0.0, 0.0, 0.0)),
)


def encoding_aggregate() -> Column:
    """Return an aggregate that fits a ``FeatureEncoding`` per group, as a struct in the ``to_dict`` format."""
    categories_sql = ", ".join(_CATEGORY_AGGREGATES)
    stats_sql = ", ".join(
        f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation,"
        f" double(min({name})) AS lowest, double(max({name})) AS highest) AS {name}"
        for name in VARIABLES
    )
    return F.expr(
        f"struct(struct({categories_sql}) AS categories, struct({stats_sql}) AS spreads)"
    )


def _format_per_variable(*templates: str) -> list[str]:
    return [template.format(name) for name in VARIABLES for template in templates]


def _sql_literal(value: str | float) -> str:
    return sql_text(value) if isinstance(value, str) else f"double('{value!r}')"
