"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. A chain of any length
converges in a roughly logarithmic number of iterations and the edge list never grows. A node's neighbours
are partially aggregated to their minimum before each shuffle, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum node of its component as ``root``.

    Root nodes themselves are omitted from the result.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("neighbours")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("neighbours") > 1)).isEmpty()
