"""Deterministic numbering of duplicate rows, based only on their values."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import round_to_bits
from liftcast.operators.ordered import OrderedGroups
from liftcast.operators.reports import records_to_df
from liftcast.runtime import materialize
from liftcast.schemas import DOUBLE, build_struct

COPY_COLUMN = "copy"

_COPIES_PER_RUN = 100
_LEVEL_BITS = 6
_HASH_RANGE = 2**30
_LEVEL_DISTRIBUTION_SCHEMA = build_struct(
    _level=DOUBLE, _share_below=DOUBLE, _share=DOUBLE
)


def number_duplicates(
    df: DataFrame, num_partitions: int, range_col: str | None = None
) -> DataFrame:
    """Add a 0-based ``copy`` index to each set of duplicate rows and hash-partition into ``num_partitions``.

    If ``range_col`` (numeric, never null) is given, range-partition on it into evenly sized partitions instead.
    Large sets of duplicates are shuffled as counts and spread across partitions in short runs.
    """
    run_start = F.col("_first")
    last_index = F.col("count") - 1
    run_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
    runs_df = df.groupBy(*df.columns).count().withColumn("_first", run_starts)
    run_hash = F.xxhash64(*df.columns, run_start)
    if range_col is None:
        partitioned_df = runs_df.repartition(num_partitions, run_hash)
    else:
        binned = runs_df.join(
            F.broadcast(_level_distribution(df, range_col)),
            _quantize(range_col) == F.col("_level"),
        )
        quantile = F.col("_share_below") + F.col("_share") * (
            F.pmod(run_hash, _HASH_RANGE) / _HASH_RANGE
        )
        partitioned_df = binned.repartitionById(
            num_partitions, F.floor(quantile * num_partitions).cast("int")
        )
    copy_index = F.explode(
        F.sequence(run_start, F.least(run_start + (_COPIES_PER_RUN - 1), last_index))
    )
    return partitioned_df.select(*df.columns, copy_index.alias(COPY_COLUMN))


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], num_partitions: int, seed: int
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from the row assigned by one seeded permutation of all rows.

    Rows are numbered in two hash orders and joined on row number, so ``num_partitions`` does not affect the result.
    """
    sort_keys = {
        name: F.xxhash64(F.lit(seed), F.lit(name), *df.columns, COPY_COLUMN)
        for name in ("_takes", "_gives")
    }
    hashed_df = materialize(
        number_duplicates(df, num_partitions).withColumns(
            {**sort_keys, "_all": F.lit(0)}
        )
    )
    target_df, source_df = (
        OrderedGroups.of(hashed_df, ["_all"], [key]).numbered("_seat").rows
        for key in sort_keys
    )
    permuted_df = source_df.select("_seat", F.struct(*columns).alias("donor"))
    return target_df.join(permuted_df, "_seat").select(*df.columns, "donor")


def _quantize(column: str) -> Column:
    return round_to_bits(column, _LEVEL_BITS)


def _level_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the fraction of rows at and below each quantized value. The range of a double bounds the result size."""
    histogram = (
        df.groupBy(_quantize(column).alias("_level"))
        .count()
        .orderBy("_level")
        .collect()
    )
    *counts_below, total = accumulate((count for _, count in histogram), initial=0)
    records = [
        {"_level": level, "_share_below": count_below / total, "_share": count / total}
        for (level, count), count_below in zip(histogram, counts_below)
    ]
    return records_to_df(df.sparkSession, records, _LEVEL_DISTRIBUTION_SCHEMA)
