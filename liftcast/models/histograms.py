"""Train a regression forest on a large dataset, growing one level of all trees per pass.

Each partition is binned once and packed into a single row, with every feature value replaced by its bin index
(``cell``). At each level, the partitions aggregate their bootstrap samples into per-node histograms, Spark merges them
by node, and each node picks the best split over all features. Only the sibling with the smaller weight is aggregated;
the other is derived by histogram subtraction from the parent. All sums are integer-valued, so the subtraction is exact
and the merge order does not affect the result.

On large datasets the trees mostly choose the same splits. Nodes that cover the same *region* of bins are therefore
aggregated together: the region's rows are filtered once, and only the bootstrap weights differ between trees.

Node IDs (``place``) use heap indexing within each tree: the root is 1 and the children of node p are 2p and 2p + 1.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import to_hundredths
from liftcast.models.encoding import FeatureEncoding
from liftcast.runtime import materialize
from liftcast.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

Batches = Iterator[pa.RecordBatch]

# Histograms store one complex number per bin, weight + 1j * label sum, so a single addition updates both.
_HISTOGRAM_SCHEMA = "tree long, parent long, place long, histogram binary"
_NODE_SCHEMA = (
    "tree long, place long, cell long, gain double, weight double, total double,"
    " left_weight double, left_total double, histogram binary"
)
_SIGNIFICANT_BITS = 10
_ROWS_PER_TALLY = 2**18
_CACHE_BLOCK_ROWS = 2048
_CACHE_BLOCK_WEIGHTS = 2**16
# Minimum numbers of trees and of (row, tree) pairs at which sorting a region's rows by bin pays off.
_MIN_SHARED_TREES = 4
_MIN_SHARED_WEIGHTS = 100_000
# Inverse CDF lookup table that maps 16 uniform random bits to a Poisson(1) bootstrap count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)])),
    (np.arange(2**16) + 0.5) / 2**16,
)


@dataclass(frozen=True)
class FeatureBins:
    """Bins for all features: one per category, followed by the bins of each numeric feature.

    Each bin is also a candidate split. A categorical split sends its category right and all others left. A numeric
    split sends its bin and all lower bins left.
    """

    encoding: FeatureEncoding
    upper_bounds: dict[str, np.ndarray]

    @classmethod
    def fit(cls, rows: DataFrame, encoding: FeatureEncoding, max_bins: int) -> Self:
        """Bin each numeric feature by distinct value, or by global quantile if it has more than ``max_bins`` values.

        Values are first rounded to a few significant bits, which bounds their cardinality regardless of row count.
        """
        for name, stats in encoding.spreads.items():
            if not np.isfinite([stats.lowest, stats.highest]).all():
                raise ValueError(
                    f"A forest cannot learn from {name}, which is NaN or infinite in some rows"
                )
        partial_counts = rows.select(*NUMERIC_FEATURES).mapInArrow(
            _count_levels, "feature long, level double, count long"
        )
        value_counts = partial_counts.groupBy("feature", "level").agg(
            F.sum("count").alias("count")
        )
        upper_bounds = {}
        for feature, group in (
            value_counts.toArrow().to_pandas().sort_values("level").groupby("feature")
        ):
            values = group["level"].to_numpy()
            cum_counts = group["count"].cumsum().to_numpy()
            is_bin_end = (
                np.diff(cum_counts * max_bins // cum_counts[-1], prepend=0)[:-1] > 0
            )
            midpoints = (values[:-1] + values[1:]) / 2
            upper_bounds[NUMERIC_FEATURES[feature]] = np.append(
                midpoints[is_bin_end | (len(values) <= max_bins)], np.inf
            )
        return cls(encoding, upper_bounds)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first bin, followed by the total number of bins."""
        sizes = [len(self.encoding.categories[name]) for name in CATEGORICAL_FEATURES]
        return np.cumsum([0, *sizes, *map(len, self.upper_bounds.values())])

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.starts[-1])

    def splits(self) -> pd.DataFrame:
        """Return each bin's candidate split as a ``threshold`` on the encoded input ``feature``."""
        splits = [(slot, 0.5) for slot in range(len(self.encoding.indicators))]
        for slot, (name, bounds) in enumerate(
            self.upper_bounds.items(), start=len(splits)
        ):
            stats = self.encoding.spreads[name]
            splits += [(slot, (bound - stats.centre) / stats.scale) for bound in bounds]
        return pd.DataFrame(splits, columns=["feature", "threshold"])

    def sent_left(self, histogram: np.ndarray) -> np.ndarray:
        """Return the left child's sums for each candidate split. The last entry is the total for the whole node."""
        per_feature = np.split(histogram, self.starts[1:-1])
        num_categorical = len(CATEGORICAL_FEATURES)
        return np.concatenate(
            [
                *(sums.sum() - sums for sums in per_feature[:num_categorical]),
                *map(np.cumsum, per_feature[num_categorical:]),
            ]
        )


@dataclass(frozen=True)
class _NodeRegion:
    """The bins that reach a node: ``lowest`` to ``highest`` for each feature, minus the ``excluded`` categories."""

    lowest: tuple[int, ...]
    highest: tuple[int, ...]
    excluded: frozenset[tuple[int, int]] = frozenset()

    def sides(self, feature: int, cell: int) -> tuple[Self, Self]:
        """Return the left and right child regions from splitting ``feature`` at bin ``cell``."""

        def replace_bound(bounds: tuple[int, ...], value: int) -> tuple[int, ...]:
            return (*bounds[:feature], value, *bounds[feature + 1 :])

        up_to_bin = replace(self, highest=replace_bound(self.highest, cell))
        if feature < len(CATEGORICAL_FEATURES):
            other_categories = replace(self, excluded=self.excluded | {(feature, cell)})
            return other_categories, replace(
                up_to_bin, lowest=replace_bound(self.lowest, cell)
            )
        return up_to_bin, replace(self, lowest=replace_bound(self.lowest, cell + 1))


class _Partition:
    """The binned rows of one partition, with their bootstrap ``weights`` for each tree."""

    def __init__(
        self, stored: dict[str, Any], cells: FeatureBins, trees: int, seed: int
    ) -> None:
        self.size = cells.starts[-1]
        self.amounts = 1 + 1j * np.frombuffer(stored["labels"])
        self.by_row = np.frombuffer(stored["cells"], cells.dtype).reshape(
            len(self.amounts), -1
        )
        self.by_feature = np.ascontiguousarray(self.by_row.T)
        self.lowest, self.highest = self.by_feature.min(axis=1), self.by_feature.max(
            axis=1
        )
        self.weights = [
            _poisson_weights(seed, stored["part"], tree, len(self.amounts))
            for tree in range(trees)
        ]

    def rows_in(self, region: _NodeRegion) -> np.ndarray:
        if (self.highest < region.lowest).any() or (self.lowest > region.highest).any():
            return np.arange(0)
        mask = np.ones(len(self.amounts), bool)
        for feature in np.flatnonzero(self.lowest < region.lowest):
            mask &= self.by_feature[feature] >= region.lowest[feature]
        for feature in np.flatnonzero(self.highest > region.highest):
            mask &= self.by_feature[feature] <= region.highest[feature]
        for feature, bin_index in region.excluded:
            mask &= self.by_feature[feature] != bin_index
        return np.flatnonzero(mask)

    def histograms(self, rows: np.ndarray, trees: np.ndarray) -> list[np.ndarray]:
        """Compute one histogram per tree over the given row indices."""
        weights = [self.weights[tree].take(rows) for tree in trees]
        binned_rows = self.by_row.take(rows, axis=0)
        row_stats = self.amounts.take(rows)
        if (
            len(trees) >= _MIN_SHARED_TREES
            and len(rows) * len(trees) >= _MIN_SHARED_WEIGHTS
        ):
            return _shared_histograms(
                binned_rows,
                np.ascontiguousarray(np.transpose(weights)),
                row_stats,
                self.size,
            )
        return [
            _histogram(np.flatnonzero(w > 0), binned_rows, w, row_stats, self.size)
            for w in weights
        ]


def grow_nodes(
    rows: DataFrame, cells: FeatureBins, trees: int, max_depth: int, seed: int
) -> pd.DataFrame:
    """Grow the forest and return its nodes, keyed by ``tree`` and ``place``.

    Each node has the ``weight`` and mean label (``value``) of its bootstrap sample. Internal nodes also have a
    ``feature``, a ``threshold`` and a ``gain`` (variance reduction). Bootstrap samples depend on the partitioning and
    order of ``rows``, and each partition must fit in a task's memory. Histograms stay on the executors.
    """
    spark = rows.sparkSession
    packed_df = materialize(_pack_partitions(rows, cells))
    offsets = cells.starts
    root_region = _NodeRegion(
        tuple(offsets[:-1].tolist()), tuple((offsets[1:] - 1).tolist())
    )
    regions = {(tree, 1): root_region for tree in range(trees)}
    nodes_by_region = {root_region: list(regions)}
    levels = []
    parents_df = None
    while len(levels) < max(max_depth, 1) and nodes_by_region:
        broadcast_nodes = spark.sparkContext.broadcast(nodes_by_region)
        histograms_df = packed_df.mapInArrow(
            lambda batches: _count(batches, cells, broadcast_nodes.value, trees, seed),
            _HISTOGRAM_SCHEMA,
        )
        if parents_df is not None:
            histograms_df = histograms_df.unionByName(
                parents_df, allowMissingColumns=True
            )
        level_df = materialize(
            histograms_df.groupBy("tree", "parent").applyInArrow(
                lambda group: _find_best_splits(group, cells), _NODE_SCHEMA
            )
        )
        parents_df = level_df.where(F.col("gain") > 0).select(
            "tree", F.col("place").alias("parent"), "histogram"
        )
        levels.append(level_df.drop("histogram").toArrow().to_pandas())
        nodes_by_region = defaultdict(list)
        for node in levels[-1].query("gain > 0").itertuples():
            child_regions = regions[node.tree, node.place].sides(
                int(offsets.searchsorted(node.cell, "right")) - 1, node.cell
            )
            (
                regions[node.tree, 2 * node.place],
                regions[node.tree, 2 * node.place + 1],
            ) = child_regions
            smaller_child = node.tree, 2 * node.place + (
                2 * node.left_weight > node.weight
            )
            nodes_by_region[regions[smaller_child]].append(smaller_child)
    return _with_leaves(
        pd.concat(levels, ignore_index=True).join(cells.splits(), on="cell"), max_depth
    )


def bootstrap_sample(
    seed: int, part: int, tree: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices a tree samples from a partition, and the bootstrap weights of all the partition's rows."""
    weights = _poisson_weights(seed, part, tree, size)
    return np.flatnonzero(weights), weights


def _poisson_weights(seed: int, part: int, tree: int, size: int) -> np.ndarray:
    bits = np.random.default_rng([seed % 2**64, part, tree]).integers(
        2**16, size=size, dtype=np.uint16
    )
    return _POISSON_LOOKUP.astype(np.uint8).take(bits)


def _coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_levels(batches: Batches) -> Batches:
    """Count the occurrences of each rounded value per feature.

    Batches are coalesced first, because a single batch has barely more rows than distinct values.
    """
    for table in _coalesce_batches(batches, _ROWS_PER_TALLY):
        for feature, values in enumerate(table.columns):
            mantissas, exponents = np.frexp(values.to_numpy())
            rounded = np.ldexp(
                np.rint(mantissas * 2**_SIGNIFICANT_BITS), exponents - _SIGNIFICANT_BITS
            )
            distinct, counts = np.unique(rounded, return_counts=True)
            yield pa.record_batch(
                {
                    "feature": np.full(len(distinct), feature),
                    "level": distinct,
                    "count": counts,
                }
            )


def _pack_partitions(rows: DataFrame, cells: FeatureBins) -> DataFrame:
    """Pack each partition into one row holding its bin indices (``cells``) and its ``labels`` in hundredths."""

    def bin_features(batch: pa.RecordBatch) -> np.ndarray:
        columns = [batch[name].to_numpy() for name in CATEGORICAL_FEATURES]
        columns += [
            np.searchsorted(bounds, batch[name].to_numpy())
            for name, bounds in cells.upper_bounds.items()
        ]
        return (np.column_stack(columns) + cells.starts[:-1]).astype(cells.dtype)

    def pack_partition(batches: Batches) -> Batches:
        chunks = [
            (
                batch["part"][0].as_py(),
                bin_features(batch),
                batch[LABEL].to_numpy().copy(),
            )
            for batch in batches
        ]
        if chunks:
            (partition_id, *_), binned_rows, labels = zip(*chunks)
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "cells": [b"".join(binned_rows)],
                    "labels": [b"".join(labels)],
                }
            )

    category_indices = {
        name: F.array_position(F.lit(values), F.col(name)) - 1
        for name, values in cells.encoding.categories.items()
    }
    encoded_df = rows.withColumns(
        {
            **category_indices,
            LABEL: to_hundredths(LABEL),
            "part": F.spark_partition_id(),
        }
    )
    return encoded_df.mapInArrow(
        pack_partition, "part long, cells binary, labels binary"
    )


def _count(
    batches: Batches,
    cells: FeatureBins,
    nodes_by_region: dict[_NodeRegion, list[tuple[int, int]]],
    trees: int,
    seed: int,
) -> Batches:
    """Yield each partition's histograms for the requested (tree, node ID) pairs, skipping regions with no rows."""
    for partition in (
        _Partition(packed, cells, trees, seed)
        for batch in batches
        for packed in batch.to_pylist()
    ):
        for region, nodes in nodes_by_region.items():
            if len(row_indices := partition.rows_in(region)):
                tree_ids, node_ids = np.transpose(nodes)
                histograms = [
                    histogram.tobytes()
                    for histogram in partition.histograms(row_indices, tree_ids)
                ]
                yield pa.record_batch(
                    {
                        "tree": tree_ids,
                        "parent": node_ids // 2,
                        "place": node_ids,
                        "histogram": histograms,
                    }
                )


def _shared_histograms(
    cells: np.ndarray, weights: np.ndarray, row_stats: np.ndarray, size: int
) -> list[np.ndarray]:
    """Compute one histogram per column of ``weights``.

    Rows are sorted by bin, so one matrix product aggregates a block of same-bin rows for all trees.
    """
    num_rows, num_trees = weights.shape
    sums = np.zeros((size, 2, num_trees))
    stat_pairs = row_stats.view(float).reshape(num_rows, 2)
    block_bounds = [
        *range(0, num_rows, max(_CACHE_BLOCK_WEIGHTS // num_trees, 1)),
        num_rows,
    ]
    for bin_indices in np.ascontiguousarray(cells.T):
        order = bin_indices.argsort(kind="stable")
        sorted_bins = bin_indices.take(order)
        sorted_stats = stat_pairs.take(order, axis=0)
        boundaries = np.union1d(
            block_bounds, np.flatnonzero(sorted_bins[1:] != sorted_bins[:-1]) + 1
        )
        for start, end in pairwise(boundaries.tolist()):
            sums[sorted_bins[start]] += sorted_stats[start:end].T @ weights.take(
                order[start:end], axis=0
            ).astype(float)
    return list((sums[:, 0] + 1j * sums[:, 1]).T)


def _histogram(
    rows: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
    row_stats: np.ndarray,
    size: int,
) -> np.ndarray:
    histogram = np.zeros(size, complex)
    for start in range(0, len(rows), _CACHE_BLOCK_ROWS):
        block = rows[start : start + _CACHE_BLOCK_ROWS]
        weighted = np.repeat(
            row_stats.take(block) * weights.take(block), cells.shape[1]
        )
        np.add.at(
            histogram, cells.take(block, axis=0).ravel().astype(np.intp), weighted
        )
    return histogram


def _find_best_splits(histograms: pa.Table, cells: FeatureBins) -> pa.Table:
    """Merge a node's partial histograms and find the best split for the node and its sibling.

    The sibling's histogram is derived by subtraction from the parent's, which is the row with a null ``place``.
    """
    merged = {}
    for node_id, histogram in zip(
        histograms["place"].to_pylist(), histograms["histogram"]
    ):
        merged[node_id] = merged.get(node_id, 0) + np.frombuffer(
            histogram.as_buffer(), complex
        )
    parent = merged.pop(None, None)
    if parent is not None:
        merged |= {
            node_id ^ 1: parent - histogram for node_id, histogram in merged.items()
        }
    tree = histograms["tree"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"tree": tree, "place": node_id, **_best_split(merged[node_id], cells)}
            for node_id in merged
        ]
    )


def _best_split(histogram: np.ndarray, cells: FeatureBins) -> dict[str, Any]:
    """Return the split with the largest variance reduction, the first on ties. ``gain`` is 0 if none reduces it."""
    left = cells.sent_left(histogram)
    weight, total = left[-1].real, left[-1].imag
    weight_products = left.real * (weight - left.real)
    left_residuals = (left.imag * weight - left.real * total) / weight / 100
    gains = np.divide(
        left_residuals**2,
        weight_products,
        out=np.zeros(len(left)),
        where=weight_products > 0,
    )
    best_bin = gains.argmax()
    return {
        "cell": best_bin,
        "gain": gains[best_bin],
        "weight": weight,
        "total": total,
        "left_weight": left[best_bin].real,
        "left_total": left[best_bin].imag,
        "histogram": histogram.tobytes(),
    }


def _with_leaves(best_splits: pd.DataFrame, max_depth: int) -> pd.DataFrame:
    """Build the node table from the roots and both children of every split.

    The deepest level is derived from the splits above it, which saves a pass over the data.
    """
    internal = best_splits[
        (best_splits["gain"] > 0) & (best_splits["place"] < 2**max_depth)
    ]
    left = internal.assign(
        place=2 * internal["place"],
        weight=internal["left_weight"],
        total=internal["left_total"],
    )
    right = internal.assign(
        place=left["place"] + 1,
        **(internal[["weight", "total"]] - left[["weight", "total"]]),
    )
    nodes = pd.concat(
        [best_splits[best_splits["place"] == 1], left, right], ignore_index=True
    )
    nodes = nodes[["tree", "place", "weight"]].assign(
        value=nodes["total"] / nodes["weight"] / 100
    )
    return nodes.merge(
        internal[["tree", "place", "feature", "threshold", "gain"]],
        "left",
        ["tree", "place"],
        sort=True,
    )
