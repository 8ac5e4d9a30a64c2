"""Global feature importances and per-forecast feature contributions for the random forest."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from liftcast.models.encoding import FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.models.forest import PREDICTION, VolumeModel
from liftcast.models.trees import Trees
from liftcast.operators.copies import with_permuted_columns
from liftcast.operators.reports import records_to_df
from liftcast.runtime import materialize_with_metrics, estimate_task_count
from liftcast.schemas import DOUBLE, FEATURES, INT, LABEL, LONG, TEXT, build_struct

TOP_IMPORTANCES = 10

_ROWS_PER_TASK = 200_000
_RANKING_SCHEMA = build_struct(place=INT, feature=TEXT, importance=DOUBLE)
_PERMUTATION_SCHEMA = build_struct(
    feature=TEXT, samples=LONG, base_mae=DOUBLE, permuted_mae=DOUBLE, increase=DOUBLE
)


def top_importances(
    spark: SparkSession, model: VolumeModel, top_n: int = TOP_IMPORTANCES
) -> DataFrame:
    """Return the ``top_n`` encoded features, ranked by variance reduction."""
    ranked = enumerate(model.importances()[:top_n], start=1)
    records = [
        {"place": rank, "feature": name, "importance": importance}
        for rank, (name, importance) in ranked
    ]
    return records_to_df(spark, records, _RANKING_SCHEMA)


def permutation_importance(
    test: Examples, model: VolumeModel, seed: int = 42
) -> DataFrame:
    """Compute the increase in mean absolute error when each feature is permuted on its own."""
    spark = test.rows.sparkSession
    abs_error = F.abs(F.col(PREDICTION) - F.col(LABEL))
    num_partitions = estimate_task_count(spark, test.samples, _ROWS_PER_TASK)
    permuted_df = with_permuted_columns(
        test.rows.select(LABEL, *FEATURES), FEATURES, num_partitions, seed
    )
    scored_df, base_metrics = materialize_with_metrics(
        model.score(permuted_df).withColumn("base_miss", abs_error).drop(PREDICTION),
        base_mae=F.avg("base_miss"),
    )

    def permute_if_selected(name: str) -> Column:
        return F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(
            F.col(name)
        )

    exploded_df = scored_df.withColumn("feature", F.explode(F.lit(FEATURES)))
    rescored_df = model.score(
        exploded_df.withColumns({name: permute_if_selected(name) for name in FEATURES})
    )
    mae_increases = dict(
        rescored_df.groupBy("feature")
        .agg(F.avg(abs_error - F.col("base_miss")))
        .collect()
    )
    records = [
        dict(
            base_metrics,
            feature=name,
            samples=test.samples,
            increase=mae_increases.get(name),
        )
        for name in FEATURES
    ]
    return records_to_df(spark, records, _PERMUTATION_SCHEMA).withColumn(
        "permuted_mae", F.col("base_mae") + F.col("increase")
    )


def forecast_contributions(
    df: DataFrame, id_cols: Sequence[str], encoding: FeatureEncoding, trees: Trees
) -> DataFrame:
    """Decompose the forecast of each complete row into one contribution per feature.

    Each split on a row's decision path changes the expected volume, and that change is attributed to the split
    feature, so ``base_kg`` and the 16 contributions sum to the forecast. ``place`` ranks them by absolute value.
    """
    broadcast_trees = df.sparkSession.sparkContext.broadcast(vars(trees))
    input_to_feature = np.equal.outer(encoding.sources, FEATURES)
    name_order = np.argsort(FEATURES).astype(np.int32)

    def add_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = Trees(**broadcast_trees.value)
        for batch in batches:
            contributions = (
                forest.contributions(
                    encoding.matrix(batch.select(FEATURES).to_pandas())
                )
                @ input_to_feature
            )
            ranked = name_order[
                np.argsort(-np.abs(contributions[:, name_order]), kind="stable")
            ]
            offsets = np.arange(len(contributions) + 1) * len(FEATURES)
            contributions, ranked = (
                pa.ListArray.from_arrays(offsets, matrix.ravel())
                for matrix in (contributions, ranked)
            )
            yield batch.append_column("moves", contributions).append_column(
                "ranked", ranked
            )

    input_df = df.select(*id_cols, *FEATURES)
    explained_df = input_df.mapInArrow(
        add_contributions,
        build_struct(input_df.schema, moves=ArrayType(DOUBLE), ranked=ArrayType(INT)),
    )
    forecast = F.aggregate("moves", F.lit(trees.base), lambda acc, x: acc + x)
    feature_values = F.array(*[F.col(name).cast("string") for name in FEATURES])
    forecasts_df = explained_df.withColumns(
        {"forecast": forecast, "values": feature_values}
    )
    return forecasts_df.select(
        "*", F.posexplode("ranked").alias("index", "slot")
    ).select(
        *id_cols,
        (F.col("index") + 1).alias("place"),
        F.get(F.lit(FEATURES), "slot").alias("feature"),
        F.get("values", "slot").alias("feature_value"),
        F.get("moves", "slot").alias("contribution_kg"),
        F.lit(trees.base).alias("base_kg"),
        F.col("forecast").alias("predicted_volume_kg"),
    )
