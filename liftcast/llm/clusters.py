"""Cluster near-duplicate pairs into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.llm.execution import Batches, map_arrow_batches
from liftcast.operators.components import connected_components
from liftcast.operators.joins import lookup_join


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each edge in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, from each ``node`` to its component's minimum, ``other``."""
    nodes, endpoint_indices = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from each ``node``. Edges connect ``node`` and ``other``."""
    star_edges_df = map_arrow_batches(
        edges_df.select("node", "other"),
        _contract_to_stars,
        "node bigint, other bigint",
    )
    joined_df = lookup_join(nodes_df, connected_components(star_edges_df), ["node"])
    return joined_df.withColumn("component_id", F.coalesce("root", "node")).drop("root")


def _contract_to_stars(batches: Batches) -> Batches:
    """Compress paths within each batch to reduce the number of passes over the full edge list."""
    return (
        build_star_edges(batch["node"].to_numpy(), batch["other"].to_numpy())
        for batch in batches
    )
