"""Compute digests of sorted value lists that may be too large for a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.llm.execution import map_partition_tuples
from liftcast.operators.ordered import OrderedGroups

VALUES_PER_CHUNK = 4096


def compute_sha256_by_key(
    df: DataFrame, key_col: str, value_col: str, chunk_values: int = VALUES_PER_CHUNK
) -> DataFrame:
    """Return ``sha256``, the hex digest of each key's non-null values, sorted ascending and joined by commas.

    Sorting and concatenation are distributed across tasks in chunks. Hashing is sequential, so all chunks of a key
    are streamed through a single task, which holds one batch in memory at a time.
    """
    ranked_df = (
        OrderedGroups.of(
            df.select(key_col, value_col).dropna(subset=value_col),
            [key_col],
            [value_col],
        )
        .numbered("_place")
        .rows
    )
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(value_col)).cast("array<string>"), ","
    )
    chunks_df = ranked_df.groupBy(
        key_col, F.ceil(F.col("_place") / chunk_values).alias("_chunk")
    ).agg(chunk_text.alias("_text"))
    sorted_df = chunks_df.repartition(key_col).sortWithinPartitions(key_col, "_chunk")
    return map_partition_tuples(
        sorted_df,
        _hash_chunks,
        f"{key_col} {df.schema[key_col].dataType.simpleString()}, sha256 string",
    )


def _hash_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
    for key, key_chunks in groupby(chunks, itemgetter(0)):
        hasher = hashlib.sha256()
        for _, chunk_number, text in key_chunks:
            hasher.update((text if chunk_number == 1 else f",{text}").encode())
        yield key, hasher.hexdigest()
