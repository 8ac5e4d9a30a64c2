"""Spark session configuration, scratch directories and checkpointing that survives executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from liftcast.sources.files import HadoopPath

Item, Result = TypeVar("Item"), TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CONCURRENT_JOBS = 4

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, enabling predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session_builder(app_name: str = "liftcast") -> SparkSession.Builder:
    """Return a builder with the job settings and those that must be set before the session starts."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=JOB_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required job settings to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which is accessible to all executors.

    The directory is under ``spark.checkpoint.dir``. That setting is optional only in local mode, which
    falls back to a temporary directory that is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir and HadoopPath(spark, configured_dir).encloses(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="liftcast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back, so downstream reads benefit from column pruning."""
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count for compute-heavy work that keeps tasks small and uses every core."""
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool, so one can use the cluster while another waits on a stage."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
