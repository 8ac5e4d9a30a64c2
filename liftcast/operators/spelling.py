"""Fuzzy string matching within a maximum edit distance, without comparing all pairs.

If a string is split into ``max_edits + 1`` segments, at least one is unchanged in any match, near its original
position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings that share a segment form a *bucket*, and only those
are compared in full. This holds for any split points, so a hot bucket, such as one for a common prefix, is split
again where its strings differ. A bucket that stays hot is salted across tasks. No match is missed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize, materialize_with_metrics

MAX_BUCKET_TEXTS = 64

_MAX_RESPLITS = 3
_TEXTS_PER_SPLIT = 256


def find_nearest_spellings(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    max_bucket_texts: int = MAX_BUCKET_TEXTS,
) -> DataFrame:
    """For each query string, return the ``nearest`` target string with the same keys and its distance in ``edits``.

    Target strings must be distinct. An edit inserts, deletes or substitutes one code point. Ties go to the
    lexicographically smallest target, and queries with no match within ``max_edits`` are omitted.
    """
    distance = F.levenshtein(text_col, "nearest", max_edits)
    return (
        generate_candidate_pairs(
            queries, targets, keys, text_col, max_edits, max_bucket_texts
        )
        .where(distance >= 0)
        .groupBy(*keys, text_col)
        .agg(F.min(F.struct(distance.alias("edits"), "nearest")).alias("best"))
        .select(*keys, text_col, "best.nearest", "best.edits")
    )


def generate_candidate_pairs(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    max_bucket_texts: int = MAX_BUCKET_TEXTS,
) -> DataFrame:
    """Return the query (``text_col``) and target (``nearest``) pairs to compare, possibly with duplicates.

    A bucket is hot if it has more than ``max_bucket_texts`` strings on both sides.
    """
    num_segments = max_edits + 1
    join_keys = [*keys, "signature"]
    even_cuts = F.array(
        *(
            F.floor(F.col("length") * segment / num_segments)
            for segment in range(num_segments + 1)
        )
    )
    init_cols = {"group": F.col("length"), "cuts": even_cuts}
    lengths = F.sequence(
        F.greatest(F.length(text_col) - max_edits, F.lit(0)),
        F.length(text_col) + max_edits,
    )
    targets = targets.select(
        *keys, F.col(text_col).alias("nearest"), F.length(text_col).alias("length")
    ).withColumns(init_cols)
    queries = queries.select(
        *keys, text_col, F.explode(lengths).alias("length")
    ).withColumns(init_cols)

    pair_dfs = []
    for resplits_left in reversed(range(_MAX_RESPLITS + 1)):
        index, probes = _index_signatures(
            targets, keys, num_segments
        ), _probe_signatures(queries, keys, text_col, max_edits)
        hot_buckets = _find_hot_buckets(index, probes, join_keys, max_bucket_texts)
        if hot_buckets is None:
            return reduce(
                DataFrame.unionByName, pair_dfs, probes.join(index, join_keys)
            )
        pair_dfs.append(
            probes.join(
                lookup_join(index, hot_buckets, join_keys, "left_anti"), join_keys
            )
        )
        hot_dfs = (
            lookup_join(df, hot_buckets, join_keys, "inner") for df in (index, probes)
        )
        targets, queries = (df.drop("signature").distinct() for df in hot_dfs)
        if resplits_left:
            cuts_df = materialize(
                _informative_split_points(targets, keys, num_segments)
            )
            targets, queries = (
                materialize(lookup_join(df, cuts_df, [*keys, "group"]))
                for df in (targets, queries)
            )
    return reduce(
        DataFrame.unionByName,
        pair_dfs,
        _chunked_cross_join(queries, targets, keys, text_col),
    )


def _signature(text_col: str, segment: Column, shift: Column | int = 0) -> Column:
    start = F.get("cuts", segment)
    end = F.get("cuts", segment + 1)
    return F.xxhash64(
        "group", segment, F.substr(text_col, start + shift + 1, end - start)
    )


def _index_signatures(
    targets: DataFrame, keys: Sequence[str], num_segments: int
) -> DataFrame:
    signatures = F.array(
        *(_signature("nearest", F.lit(segment)) for segment in range(num_segments))
    )
    return targets.select(*keys, "nearest", F.explode(signatures).alias("signature"))


def _probe_signatures(
    queries: DataFrame, keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    length_diff = F.length(text_col) - F.element_at("cuts", -1)
    positions = F.filter(
        F.lit(_probe_positions(max_edits)), lambda position: position[0] == length_diff
    )
    signatures = F.transform(
        positions, lambda position: _signature(text_col, position[1], position[2])
    )
    return queries.select(
        *keys, text_col, F.explode(F.array_distinct(signatures)).alias("signature")
    )


def _find_hot_buckets(
    index: DataFrame, probes: DataFrame, keys: list[str], limit: int
) -> DataFrame | None:
    """Return the hot buckets, or None. Buckets with the same target strings are merged into one ``group``."""
    bucket_aggs = F.count("*").alias("texts"), F.bit_xor(F.xxhash64("nearest")).alias(
        "group"
    )
    hot_index = index.groupBy(*keys).agg(*bucket_aggs).where(F.col("texts") > limit)
    hot_probes = probes.groupBy(*keys).count().where(F.col("count") > limit)
    hot_buckets, metrics = materialize_with_metrics(
        hot_index.join(hot_probes, keys, "left_semi"), buckets=F.count("*")
    )
    return hot_buckets if metrics["buckets"] else None


def _informative_split_points(
    targets: DataFrame, keys: Sequence[str], num_segments: int
) -> DataFrame:
    """Compute ``cuts`` for each group that give every segment an equal share of the strings' entropy.

    Each character position is weighted by its collision entropy, which is zero where all strings agree.
    """
    group_keys = [*keys, "group"]
    chars = targets.select(
        *group_keys, F.posexplode(F.regexp_extract_all("nearest", F.lit("(?s)."), 0))
    )
    collision_prob = F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2)
    positions = (
        chars.groupBy(*group_keys, "pos", "col").count().groupBy(*group_keys, "pos")
    )
    positions = positions.agg((1e-9 - F.log(collision_prob)).alias("worth"))
    window = Window.partitionBy(*group_keys)
    midpoint = (
        F.sum("worth").over(window.orderBy("pos")) - F.col("worth") / 2
    ) / F.sum("worth").over(window)
    cuts = F.array(
        *(F.count_if(F.col("middle") < i / num_segments) for i in range(num_segments)),
        F.count("*")
    )
    return (
        positions.withColumn("middle", midpoint)
        .groupBy(*group_keys)
        .agg(cuts.alias("cuts"))
    )


def _chunked_cross_join(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Cross join strings too similar for any split to separate, salting the targets into chunks of bounded size."""
    num_chunks = F.ceil(F.col("texts") / _TEXTS_PER_SPLIT)
    targets = targets.withColumn("split", F.pmod(F.xxhash64("nearest"), num_chunks))
    queries = queries.withColumn(
        "split", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    signature = F.xxhash64("group", "split").alias("signature")
    return queries.select(*keys, text_col, signature).join(
        targets.select(*keys, "nearest", signature), [*keys, "signature"]
    )


def _probe_positions(max_edits: int) -> list[list[int]]:
    """List every ``[length_diff, segment, shift]`` to probe in a query ``length_diff`` longer than its target.

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    return [
        [length_diff, segment, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
