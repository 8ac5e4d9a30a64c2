"""The volume model: a Spark ML pipeline that applies a random forest regressor to the encoded features."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.definitions import has_all_features
from liftcast.functions.columns import alias_columns
from liftcast.models.encoding import INPUT_VECTOR, FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.models.histograms import FeatureBins, grow_nodes
from liftcast.models.metrics import (
    NAIVE_FORECAST,
    error_metrics,
    holdout_metric_aggregates,
)
from liftcast.models.saved_forest import to_spark_forest
from liftcast.operators.copies import number_duplicates
from liftcast.schemas import FEATURES, LABEL

PREDICTION = "prediction"

_HISTOGRAM_MB_PER_TASK = 64
_MAX_ROWS_PER_TASK = 300_000
_TASKS_PER_SQRT_ROWS = 1 / 32
# Use multiples of 12 equally sized tasks so that no core sits idle on most small clusters.
_TASKS_PER_STEP = 12
_LARGE_DATASET_ROWS = (_TASKS_PER_STEP / _TASKS_PER_SQRT_ROWS) ** 2
_RECENT_VOLUME_COLUMN = "rolling_5s_avg_volume"


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every split considers all features, and each level of depth costs a pass over the data."""

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class VolumeModel:
    """A fitted pipeline of encoding, scaling and random forest. ``version`` is set once the model is registered."""

    pipeline: PipelineModel
    encoding: FeatureEncoding
    version: str | None = None

    @classmethod
    def fit(cls, train: Examples, settings: ForestSettings = ForestSettings()) -> Self:
        """Fit on all rows. Spark ML re-aggregates every row at each level, so large datasets use ``grow_nodes``."""
        encoding = FeatureEncoding.fit(train)
        encoder = encoding.pipeline()
        regressor = RandomForestRegressor(
            featuresCol=INPUT_VECTOR,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            featureSubsetStrategy="all",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            maxMemoryInMB=_HISTOGRAM_MB_PER_TASK,
        )
        if train.samples > _LARGE_DATASET_ROWS:
            bins = FeatureBins.fit(
                train.rows.coalesce(_count_full_size_tasks(train)),
                encoding,
                settings.max_bins,
            )
            nodes = grow_nodes(
                repartition_deterministically(train),
                bins,
                settings.trees,
                settings.max_depth,
                settings.seed,
            )
            forest = to_spark_forest(
                train.rows.sparkSession, nodes, regressor, len(encoding.names)
            )
        else:
            forest = regressor.fit(
                encoder.transform(repartition_deterministically(train))
            )
        return cls(PipelineModel([*encoder.stages, forest]), encoding)

    @property
    def forest(self) -> RandomForestRegressionModel:
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, clipped to the range of the training labels. It is null if any feature is null."""
        label_stats = self.encoding.label
        clipped = F.least(
            F.greatest(PREDICTION, F.lit(label_stats.lowest)),
            F.lit(label_stats.highest),
        )
        return self.pipeline.transform(df).select(
            *df.columns, F.when(has_all_features(), clipped).alias(PREDICTION)
        )

    def evaluate(self, test: Examples) -> dict[str, float | None]:
        """Return unrounded test metrics, plus the MAE of the naive forecast and training mean baselines."""
        metric_exprs = holdout_metric_aggregates(PREDICTION) | {
            "baseline_mae": error_metrics(NAIVE_FORECAST)["mae"],
            "mean_mae": error_metrics(F.lit(self.encoding.label.mean))["mae"],
        }
        return self.score(test.rows).agg(*alias_columns(metric_exprs)).first().asDict()

    def importances(self) -> list[tuple[str, float]]:
        """Return each model input with its share of the total variance reduction, most important first."""
        importances = zip(
            self.encoding.names, self.forest.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))


def repartition_deterministically(train: Examples) -> DataFrame:
    """Partition and sort all rows, including duplicates, so that the layout depends only on their values.

    Bootstrap sampling depends on the layout, so this makes training reproducible for a given seed.

    Every task emits one histogram per tree node regardless of its size, so large datasets are range-partitioned by
    recent volume into few partitions. Each one reaches few nodes, and empty histograms compress to almost nothing.
    """
    # Rows with similar recent volume follow similar decision paths, so sorting by it keeps the histograms in cache.
    columns = list(dict.fromkeys([_RECENT_VOLUME_COLUMN, *FEATURES, LABEL]))
    num_partitions = max(2, math.ceil(math.sqrt(train.samples) * _TASKS_PER_SQRT_ROWS))
    range_col = None
    if num_partitions > _TASKS_PER_STEP:
        num_partitions = _count_full_size_tasks(train)
        range_col = _RECENT_VOLUME_COLUMN
    return (
        number_duplicates(train.rows.select(*columns), num_partitions, range_col)
        .select(*columns)
        .sortWithinPartitions(*columns)
    )


def _count_full_size_tasks(train: Examples) -> int:
    return (
        math.ceil(train.samples / (_TASKS_PER_STEP * _MAX_ROWS_PER_TASK))
        * _TASKS_PER_STEP
    )
