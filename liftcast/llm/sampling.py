"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.operators.joins import broadcast_if_small, lookup_join

_RANK_MARGIN = 100


def stratified_sample(
    df: DataFrame, size: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``doc_id``, taking roughly the same number from each ``stratum``.

    A stratum smaller than its quota is included in full. The cutoff is computed without reading other columns.
    """
    stratified = df.withColumn(
        "_stratum", F.isnull("doc_id") if stratum is None else stratum
    )
    stratum_sizes = broadcast_if_small(
        stratified.groupBy("_stratum").agg(F.count("*").alias("_size"))
    )
    # Each stratum has about one row per unit of rank, so ranks well above the sample size can be dropped before sorting.
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("_size")
    ranked = lookup_join(stratified, stratum_sizes, ["_stratum"], "inner").withColumn(
        "_rank", rank
    )
    lowest_ranks = (
        ranked.where(F.col("_rank") <= 2 * size + _RANK_MARGIN)
        .select("_rank")
        .orderBy("_rank")
        .take(size + 1)
    )
    if not lowest_ranks:
        return df.limit(size)
    cutoff = lowest_ranks[:size][-1]
    sample = ranked.where(F.col("_rank") <= cutoff["_rank"]).select(*df.columns)
    return sample.limit(size) if cutoff in lowest_ranks[size:] else sample
