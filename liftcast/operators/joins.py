"""Many-to-one joins that stay eligible for adaptive query execution (AQE) skew handling, and size-based broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_zero
from liftcast.runtime import materialize_with_metrics

MAX_BROADCAST_BYTES_SETTING = "spark.liftcast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, tolerating skewed join keys in ``df``. Null keys never match.

    Spark broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits skewed partitions of ``df``.
    Splitting requires both sides to come directly from a shuffle, which is not the case when a side was just
    aggregated by the same keys and its partitioning is reused. Also joining on a hash of the keys prevents
    that reuse and gives the sort a cheap, selective leading column. Equal numbers of different widths hash
    differently, so the keys on both sides are cast to their common types before hashing.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    types = [
        field.dataType
        for field in df.select(*keys).union(lookup_df.select(*keys)).schema
    ]
    left, right = (
        [F.col(name).cast(dtype) for name, dtype in zip(names, types)]
        for names in (keys, aliases.values())
    )
    join_conditions = [F.xxhash64(*left) == F.xxhash64(*right)]
    join_conditions += [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the broadcast limit.

    Spark estimates that a table derived from a large one is also large. By the time AQE has the actual
    size, it has already started shuffling the other side of the join.
    """
    materialized_df, is_small = _materialize_and_check_size(df)
    return F.broadcast(materialized_df) if is_small else materialized_df


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``other_df``."""
    return lookup_join(
        df, broadcast_if_small(other_df.select(*keys).distinct()), keys, "left_semi"
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not appear in ``other_df``."""
    return lookup_join(
        df, broadcast_if_small(other_df.select(*keys).distinct()), keys, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``other_df`` if they can be broadcast. Otherwise return all rows, with no join."""
    keys_df, is_small = _materialize_and_check_size(other_df.select(*keys).distinct())
    return lookup_join(df, F.broadcast(keys_df), keys, "left_semi") if is_small else df


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its size is within ``spark.liftcast.maxBroadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    row_bytes = (
        F.octet_length(F.struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    )
    materialized_df, metrics = materialize_with_metrics(
        df, size=coalesce_to_zero(F.sum(row_bytes))
    )
    return materialized_df, metrics["size"] <= max_bytes
