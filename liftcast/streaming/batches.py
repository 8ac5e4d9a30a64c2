"""Helpers for reading file streams and processing micro-batches with exactly-once semantics.

A workout can be edited months after it took place, so no watermark could safely drop late rows. Running aggregates
use Spark's keyed state store, kept on disk. All other job state is stored in tables, where each batch reads only
the buckets for its own keys and writes only the changed rows.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from liftcast.runtime import configure, new_scratch_dir
from liftcast.sources.tables import TABLE_SCHEMAS

FILES_PER_BATCH = 1_000
# Keyed state never expires, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, which may be a glob, using the schema of ``table``."""
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay_as_stream(
    spark: SparkSession, location: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a plain Parquet table as a stream of about ``num_batches`` micro-batches, to backfill a streaming job.

    The file source reads whole files from a directory, so a table with a single file, or too few files, is first
    repartitioned into a scratch directory.
    """
    source = configure(spark).read.schema(TABLE_SCHEMAS[table]).parquet(location)
    num_files = len(source.inputFiles())
    if num_files == 1 or num_files < num_batches:
        location = new_scratch_dir(spark, table)
        num_files = num_batches * max(source.rdd.getNumPartitions(), 1)
        source.repartition(num_files).write.parquet(location)
    return read_file_stream(spark, location, table, math.ceil(num_files / num_batches))


def get_state_dir(output: str, job: str) -> str:
    """Return the directory for a job's checkpoint and state tables, colocated with the output they belong to."""
    return f"{output}/streams/{job}"


def start(
    writer: DataStreamWriter, state_dir: str, keep_running: bool
) -> StreamingQuery:
    """Start or resume a streaming query. Unless ``keep_running`` is set, it stops after processing available data."""
    triggered_writer = writer if keep_running else writer.trigger(availableNow=True)
    return triggered_writer.option(
        "checkpointLocation", f"{state_dir}/progress"
    ).start()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    state_dir: str,
    keep_running: bool,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a run ID that is stable when a restart replays the batch.

    Upserts are idempotent for a repeated run ID, so a job that derives changes from one of its own tables only
    needs to write that table last. For streaming aggregations, each batch contains the updated groups.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = configure(batch.sparkSession).sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}/{batch_id}")

    for key, value in STATE_STORE_SETTINGS.items():
        stream.sparkSession.conf.set(key, value)
    return start(
        stream.writeStream.outputMode("update").foreachBatch(run_batch),
        state_dir,
        keep_running,
    )
