"""Train one forest per athlete and evaluate it on that athlete's last 30 days.

The same algorithm handles every account, from a few rows to one shared by a whole gym, and all models are stored in
one table. Standardization does not affect splits, so these trees keep their thresholds in the original feature units.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from liftcast.features.definitions import has_all_features
from liftcast.functions.numbers import to_hundredths
from liftcast.models.encoding import FeatureEncoding, encoding_aggregate
from liftcast.models.examples import HOLDOUT_DAYS, Examples
from liftcast.models.forest import PREDICTION, ForestSettings
from liftcast.models.growth import grow_forest, grow_forests, bootstrap_hash
from liftcast.models.metrics import error_metrics
from liftcast.models.trees import TREES_SCHEMA, Trees
from liftcast.operators.copies import COPY_COLUMN
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.runtime import materialize, estimate_task_count
from liftcast.schemas import DATE, DOUBLE, FEATURES, LABEL, LONG, TEXT, build_struct
from liftcast.sources.versions import VersionedTable

MAX_ROWS_IN_TASK = 50_000

# Memory footprint of one forest in row equivalents, used to size scoring tasks.
_ROWS_PER_MODEL = 1_000
_SCORED_ROWS_PER_TASK = 500_000

PERSONAL_METRICS_SCHEMA = build_struct(
    athlete_id=LONG,
    status=TEXT,
    cutoff_date=DATE,
    train_samples=LONG,
    test_samples=LONG,
    mean_mae=DOUBLE,
    test_rmse=DOUBLE,
    test_mae=DOUBLE,
)
_PERSONAL_MODELS_SCHEMA = build_struct(
    PERSONAL_METRICS_SCHEMA, encoding=TEXT, trees=TREES_SCHEMA
)


def personal_model_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, "personal_models")


def fit_personal_models(
    examples: Examples,
    settings: ForestSettings = ForestSettings(),
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit one model per athlete and return the ``PERSONAL_METRICS_SCHEMA`` columns, ``encoding`` and ``trees``.

    Athletes with too little history get a status but no model. ``max_rows_in_task`` controls how an account is
    distributed across tasks and does not affect its model.
    """
    cutoff = F.date_sub(F.max("workout_date"), HOLDOUT_DAYS).alias("cutoff_date")
    accounts_df = broadcast_if_small(
        examples.rows.groupBy("athlete_id").agg(cutoff, F.count("*").alias("samples"))
    )
    is_train = (F.col("workout_date") <= F.col("cutoff_date")).alias("trains")
    joined_df = lookup_join(examples.rows, accounts_df, ["athlete_id"])
    is_large = F.col("samples") > max_rows_in_task
    columns = ["athlete_id", "cutoff_date", is_train, LABEL, *FEATURES]
    small_df = joined_df.where(~is_large).select(*columns)
    large_df = joined_df.where(is_large).select(*columns)
    spark = joined_df.sparkSession
    models_df = _fit_single_task(
        small_df,
        settings,
        estimate_task_count(spark, examples.samples, MAX_ROWS_IN_TASK),
    )
    if large_samples := accounts_df.where(is_large).agg(F.sum("samples")).first()[0]:
        num_tasks = estimate_task_count(spark, large_samples, MAX_ROWS_IN_TASK)
        models_df = models_df.unionByName(
            _fit_distributed(
                materialize(large_df), settings, num_tasks, max_rows_in_task
            )
        )
    return models_df


def score_with_personal_models(
    df: DataFrame, models_df: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Add a ``prediction`` from each row's athlete model. It is null if there is no model or any feature is null.

    Each athlete's rows are salted into buckets according to their row count, and the model is replicated to every
    bucket. The random salt is materialized because a retried task could not reproduce it. The forests are larger
    than the rows, so they are shuffled only once, with a partition count that accounts for their number.
    """
    random_df = materialize(df.withColumn("draw", F.rand()))
    size_aggs = F.ceil(F.count("*") / max_rows_in_task).alias("parts"), F.count(
        "*"
    ).alias("asked")
    sizes_df = broadcast_if_small(random_df.groupBy("athlete_id").agg(*size_aggs))
    total_load = sizes_df.agg(
        F.sum(F.col("asked") + F.col("parts") * _ROWS_PER_MODEL)
    ).first()[0]
    bucket_counts_df = sizes_df.drop("asked")
    num_tasks = estimate_task_count(
        df.sparkSession, total_load or 0, _SCORED_ROWS_PER_TASK
    )
    salted_df = lookup_join(random_df, bucket_counts_df, ["athlete_id"]).withColumn(
        "part", F.floor(F.col("draw") * F.col("parts"))
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    replicas_df = models_df.where(F.isnotnull("encoding")).join(
        bucket_counts_df, "athlete_id"
    )
    replicas_df = replicas_df.select(
        F.col("athlete_id").alias("owner"), "encoding", "trees", exploded_salt
    )
    columns = df.columns
    schema = build_struct(df.schema, **{PREDICTION: DOUBLE}).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def score_bucket(bucket: pa.Table, model: pa.Table) -> pa.Table:
        predictions = pa.nulls(bucket.num_rows, pa.float64())
        if bucket.num_rows and model.num_rows:
            encoding = FeatureEncoding.from_dict(
                json.loads(model["encoding"][0].as_py())
            )
            inputs = encoding.unscaled(bucket.select(FEATURES).to_pandas())
            predictions = Trees.from_arrow(model["trees"][0]).predict(inputs)
        return pa.table(
            [*bucket.select(columns).columns, predictions], schema=arrow_schema
        )

    salted_df = salted_df.repartition(num_tasks, "athlete_id", "part")
    replicas_df = replicas_df.repartition(num_tasks, "owner", "part")
    cogrouped = (
        salted_df.toDF(*salted_df.columns)
        .groupBy("athlete_id", "part")
        .cogroup(replicas_df.groupBy("owner", "part"))
    )
    return cogrouped.applyInArrow(score_bucket, schema).withColumn(
        PREDICTION, F.when(has_all_features(), F.col(PREDICTION))
    )


def _fit_encodings(df: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("train_samples"), encoding_aggregate().alias(
        "encoding"
    )
    return materialize(df.where("trains").groupBy("athlete_id").agg(*aggregates))


def _fit_single_task(
    df: DataFrame, settings: ForestSettings, num_tasks: int
) -> DataFrame:
    """Train and evaluate each forest in the task that holds its rows.

    A forest is many times larger than its training data, so this avoids shuffling it.
    """
    arrow_schema = to_arrow_schema(_PERSONAL_MODELS_SCHEMA)

    def fit_athlete(athlete_table: pa.Table, encoding_table: pa.Table) -> pa.Table:
        pdf = athlete_table.to_pandas()
        train = pdf[pdf["trains"]]
        test = pdf[~pdf["trains"]]
        record = {
            name: athlete_table[name][0].as_py()
            for name in ("athlete_id", "cutoff_date")
        }
        record |= {
            "status": "no_training_rows",
            "train_samples": len(train),
            "test_samples": len(test),
        }
        if len(train):
            encoding_json = encoding_table["encoding"][0].as_py()
            encoding = FeatureEncoding.from_dict(json.loads(encoding_json))
            trees = grow_forest(
                encoding.unscaled(train),
                train["label"].to_numpy(),
                train["draw"].to_numpy(),
                settings,
            )
            metrics = _compute_test_errors(
                test[LABEL].to_numpy(),
                trees.predict(encoding.unscaled(test)),
                encoding.label.mean,
            )
            record |= {
                "status": "ok",
                "encoding": encoding_json,
                "trees": vars(trees),
                **metrics,
            }
        return pa.Table.from_pylist([record], arrow_schema)

    duplicates_window = Window.partitionBy(
        "athlete_id", "trains", LABEL, *FEATURES
    ).orderBy("cutoff_date")
    numbered_df = df.repartition(num_tasks, "athlete_id").withColumn(
        COPY_COLUMN, F.row_number().over(duplicates_window) - 1
    )
    hashed_df = numbered_df.withColumns(
        {"draw": bootstrap_hash(settings), "label": to_hundredths(LABEL)}
    )
    encodings_df = _fit_encodings(df).select(
        F.col("athlete_id").alias("owner"), F.to_json("encoding").alias("encoding")
    )
    cogrouped = hashed_df.groupBy("athlete_id").cogroup(
        encodings_df.repartition(num_tasks, "owner").groupBy("owner")
    )
    return cogrouped.applyInArrow(fit_athlete, _PERSONAL_MODELS_SCHEMA)


def _compute_test_errors(
    labels: np.ndarray, predictions: np.ndarray, train_mean: float
) -> dict[str, float]:
    """Compute test metrics on in-memory arrays, matching the definitions in ``error_metrics``."""
    mae = np.abs(predictions - labels).mean()
    rmse = np.sqrt(np.square(predictions - labels).mean())
    return {
        "mean_mae": np.abs(train_mean - labels).mean(),
        "test_rmse": np.maximum(rmse, mae),
        "test_mae": mae,
    }


def _fit_distributed(
    df: DataFrame, settings: ForestSettings, num_tasks: int, max_rows_in_task: int
) -> DataFrame:
    """Train and evaluate forests for accounts that are too large for a single task."""
    train_df = df.where("trains")
    test_df = df.where("NOT trains")
    encodings_df = _fit_encodings(df)
    categories_df = encodings_df.select(
        "athlete_id", "train_samples", "encoding.categories.*"
    )
    forests_df = grow_forests(
        train_df, categories_df, settings, num_tasks, max_rows_in_task
    )
    encoding_columns = {
        "mean": F.col("encoding.spreads")[LABEL]["mean"],
        "encoding": F.to_json("encoding"),
    }
    models_df = materialize(
        encodings_df.withColumns(encoding_columns).join(forests_df, "athlete_id")
    )

    means_df = models_df.select("athlete_id", "mean")
    scored_df = lookup_join(
        score_with_personal_models(test_df, models_df, max_rows_in_task),
        means_df,
        ["athlete_id"],
    )
    metrics_df = scored_df.groupBy("athlete_id", "cutoff_date").agg(
        F.count("*").alias("test_samples"),
        error_metrics("mean")["mae"].alias("mean_mae"),
        *[
            error_metrics(PREDICTION)[name].alias(f"test_{name}")
            for name in ("rmse", "mae")
        ],
    )
    return (
        metrics_df.join(models_df, "athlete_id", "left")
        .withColumn(
            "status", F.when(F.isnull("encoding"), "no_training_rows").otherwise("ok")
        )
        .fillna(0, "train_samples")
        .select(*PERSONAL_METRICS_SCHEMA.fieldNames(), "encoding", "trees")
    )
