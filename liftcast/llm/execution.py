"""Execution helpers for the corpus operators: Arrow UDFs, result columns and materialization of reused DataFrames."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from liftcast import runtime
from liftcast.functions.columns import with_pushdown_barrier, coalesce_to_empty_string
from liftcast.llm.arrays import runs

Batches = Iterator[pa.RecordBatch]

CORPUS_SETTINGS = {
    # Cap Arrow batches by bytes so their size does not depend on document length.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
    # If a retried task partitions its rows differently, rerun all consumers of its shuffle output.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TUPLES_PER_BATCH = 1024


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings required by the corpus operators."""
    for key, value in CORPUS_SETTINGS.items():
        spark.conf.set(key, value)
    return runtime.configure(spark)


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce_to_empty_string(text).cast("binary")


def apply_row_udf(
    func_factory: Callable[[], Callable[..., Any]],
    return_type: str,
    *cols: Column | str,
) -> Column:
    """Apply a Python function to each row's ``cols``, transferring the data in Arrow batches.

    ``func_factory`` runs once per task and returns the function, so it can load a model or initialize a cache.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array(
                list(map(func, *(column.to_pylist() for column in batch.flatten()))),
                arrow_type,
            )

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(process_batches(batches))

    return apply(F.struct(*cols))


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    return df.mapInArrow(lambda batches: _release_memory_after(func(batches)), schema)


def map_partition_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_arrow_batches``, but ``func`` consumes and yields tuples. Buffers only one input and one output batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        row_batches = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        output_rows = iter(func(chain.from_iterable(row_batches)))
        while chunk := list(islice(output_rows, _TUPLES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return map_arrow_batches(df, process_batches, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the returned tuples into output rows."""
    return map_partition_tuples(
        df, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )


def rebatch_by_key(batches: Batches, key_col: str) -> Batches:
    """Rebatch input sorted by the numeric ``key_col`` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        if last_group_start := runs(batch[key_col].to_numpy())[0][-1]:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def make_temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, replacing any with the same name."""
    temp_col = make_temp_column_name()
    df = df.withColumn(temp_col, with_pushdown_barrier(struct))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and let Spark clean up the upstream shuffle files."""
    return _store_with_shuffle_cleanup(df, runtime.materialize)


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``stored``, but write Parquet, which is much more compact for rows with many narrow columns."""
    return _store_with_shuffle_cleanup(
        df, lambda fresh_df: runtime.written(fresh_df, purpose)
    )


def _store_with_shuffle_cleanup(
    df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting at creation time, so create a new one.
        return store(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield ``results``, then release unused Arrow memory. Reused Python workers would otherwise stay at peak usage."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
