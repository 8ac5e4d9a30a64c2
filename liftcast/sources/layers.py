"""Keyed tables stored as LSM-style layers of Parquet directories, so write cost scales with the size of a change.

A *layer* holds the rows of upserted keys and a tombstone for each deleted key. The newest layer containing a key
takes precedence. Each change is written as a new layer and compacted with preceding layers less than twice its size.
A table of n rows therefore has at most log2(n) layers, and each row is rewritten only about log2(n) times.

Each layer is hash-partitioned by key into *buckets*, whose number scales with its row count. A key lookup reads one
bucket per layer, regardless of table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from liftcast.functions.columns import coalesce_to_zero
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.operators.reports import records_to_df
from liftcast.sources.files import HadoopPath

BUCKET_ROWS_SETTING = "spark.liftcast.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
# True for the tombstone of a deleted key; null for data rows.
TOMBSTONE_COLUMN = "_removal"

_MAX_BUCKET_BITS = 16
_LAYER_GROWTH_FACTOR = 2
_BUCKET = "key_bucket"
_HEIGHT = "_height"
_TOP = "_top"


@dataclass(frozen=True)
class Layer:
    """Layer metadata. ``folder`` is relative to the table root. ``buckets`` is a power of two, or 0 if unbucketed."""

    folder: str
    rows: int
    buckets: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        root: str,
        folder: str,
        bucket_by: Sequence[str],
        max_rows: int,
    ) -> "Layer":
        required_buckets = max_rows / int(
            df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = 2 ** min(
            math.ceil(math.log2(max(required_buckets, 1))), _MAX_BUCKET_BITS
        )
        observation = Observation()
        bucketed = df.withColumn(_BUCKET, _bucket_id(bucket_by, num_buckets)).hint(
            "rebalance", _BUCKET
        )
        bucketed.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{root}/{folder}", partitionBy=_BUCKET
        )
        return cls(folder, observation.get["rows"], num_buckets)

    def read(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        bucket_ids: set[int] | None = None,
    ) -> DataFrame:
        """Read the layer's rows and tombstones, optionally pruned to ``bucket_ids`` (modulo its bucket count)."""
        paths, read_schema = [f"{root}/{self.folder}"], StructType(
            [*schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        if self.buckets:
            requested_ids = range(self.buckets) if bucket_ids is None else bucket_ids
            requested_partitions = {
                f"{_BUCKET}={bucket_id % self.buckets}" for bucket_id in requested_ids
            }
            existing_partitions = HadoopPath(spark, paths[0]).children(f"{_BUCKET}=*")
            if self.rows and not existing_partitions:
                raise FileNotFoundError(
                    f"{paths[0]} is missing, but a later version builds on it"
                )
            paths = [
                f"{paths[0]}/{name}"
                for name in existing_partitions
                if name in requested_partitions
            ]
        return (
            spark.read.schema(read_schema).parquet(*paths)
            if paths
            else records_to_df(spark, [], read_schema)
        )


def get_bucket_ids(
    lookup_keys: DataFrame, bucket_by: Sequence[str], layers: Sequence[Layer]
) -> set[int]:
    """Return the keys' bucket IDs in the layer with the most buckets. Other layers derive theirs by modulo."""
    max_buckets = max(layer.buckets for layer in layers)
    return (
        set(
            lookup_keys.agg(F.collect_set(_bucket_id(bucket_by, max_buckets))).first()[
                0
            ]
        )
        if max_buckets > 1
        else {0}
    )


def select_retained_layers(layers: Sequence[Layer], new_row_count: int) -> list[Layer]:
    """Return the oldest layers that a write of ``new_row_count`` rows leaves intact; the rest are compacted into it."""
    retained = list(layers)
    while retained and retained[-1].rows < _LAYER_GROWTH_FACTOR * max(new_row_count, 1):
        new_row_count += retained.pop().rows
    return retained


def merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge layers, given oldest first, keeping each key's rows and tombstones from the newest layer that has it.

    A key can have any number of rows, so the changed keys are broadcast if small enough to avoid shuffling the rows.
    """
    if len(layers) == 1:
        return layers[0]
    base, *deltas = (
        layer.withColumn(_HEIGHT, F.lit(layer_index))
        for layer_index, layer in enumerate(layers)
    )
    changes = reduce(DataFrame.unionByName, deltas)
    latest_layer_by_key = broadcast_if_small(
        changes.groupBy(*keys).agg(F.max(_HEIGHT).alias(_TOP))
    )
    all_rows = changes.unionByName(base.select(*changes.columns))
    return (
        lookup_join(all_rows, latest_layer_by_key, keys)
        .where(F.col(_HEIGHT) == coalesce_to_zero(_TOP))
        .drop(_HEIGHT, _TOP)
    )


def _bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash keys to a bucket ID. Keys are cast to string so that the hash does not depend on numeric type width."""
    return F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)), F.lit(num_buckets)
    )
