"""Train one regression forest per athlete, for all athletes in parallel.

If an athlete's rows fit in one task, all levels are trained there and no nodes are shuffled. Larger accounts are
split into *parts* of bounded size, and each Spark job grows one level of all trees: every part aggregates its rows
into a histogram per tree node, Spark merges the histograms across the athlete's parts, and each node selects the
best of the athlete's *candidate* splits.

Bootstrap weights are derived from a hash of the row and its duplicate number, and all sums are over integers, so
the trees do not depend on how the rows are partitioned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from liftcast.functions.columns import coalesce_to_empty_array
from liftcast.functions.numbers import round_to_bits, to_hundredths
from liftcast.models.forest import ForestSettings
from liftcast.models.trees import LEAF, TREES_SCHEMA, Trees
from liftcast.operators.copies import COPY_COLUMN, number_duplicates
from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize
from liftcast.schemas import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES

# Trees use binary heap indexing: the root has position 1 and the children of position p are 2p and 2p + 1.
# A node's ID is position * number of trees + tree index.
_NODE_SCHEMA = (
    "athlete_id bigint, node bigint, feature int, threshold double, value double"
)
_CELL_SCHEMA = "athlete_id bigint, node bigint, feature int, threshold double, weight double, total double"
_SIGNIFICANT_BITS = 9
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def grow_forests(
    train_df: DataFrame,
    categories_df: DataFrame,
    settings: ForestSettings,
    num_partitions: int,
    rows_per_part: int,
) -> DataFrame:
    """Train each athlete's ``trees`` on one-hot encoded categories followed by unscaled numeric features.

    ``categories_df`` holds each athlete's ``train_samples`` and the sorted values of each categorical feature.
    """
    samples_df = number_duplicates(
        train_df.select("athlete_id", LABEL, *FEATURES), num_partitions
    )
    seen_categories_df = categories_df.withColumnsRenamed(
        {name: f"seen_{name}" for name in CATEGORICAL_FEATURES}
    )
    samples_df = lookup_join(
        samples_df, seen_categories_df, ["athlete_id"], "inner"
    ).select(
        "athlete_id",
        F.ceil(F.col("train_samples") / rows_per_part).alias("parts"),
        bootstrap_hash(settings).alias("draw"),
        to_hundredths(LABEL).alias("label"),
        F.concat(
            *map(_one_hot, CATEGORICAL_FEATURES), F.array(*NUMERIC_FEATURES)
        ).alias("inputs"),
    )
    samples_df = materialize(samples_df)
    part_id = F.pmod("draw", "parts").alias("part")
    part_rows = F.collect_list(F.struct("draw", "label", "inputs")).alias("rows")
    parts_df = samples_df.groupBy("athlete_id", "parts", part_id).agg(part_rows)
    parts_df = lookup_join(
        parts_df, _candidates(samples_df, settings.max_bins), ["athlete_id"]
    )
    parts_df = materialize(
        parts_df.withColumn("candidates", coalesce_to_empty_array("candidates"))
    )

    part_key = ["athlete_id", "part"]
    part_keys_df = materialize(parts_df.select(*part_key))
    forests_df = part_keys_df.select(
        "athlete_id", F.array().cast(f"array<struct<{_NODE_SCHEMA}>>").alias("nodes")
    ).distinct()
    for depth in range(settings.max_depth + 1):
        replicated_forests_df = lookup_join(
            part_keys_df, forests_df, ["athlete_id"]
        ).repartition(num_partitions, *part_key)
        state_df = parts_df.repartition(num_partitions, *part_key).join(
            replicated_forests_df, part_key
        )
        nodes_df = _grow_next_level(state_df, settings, depth).unionByName(
            forests_df.select(F.inline("nodes"))
        )
        forests_df = materialize(
            nodes_df.groupBy("athlete_id").agg(
                F.sort_array(F.collect_list(F.struct("*"))).alias("nodes")
            )
        )
    return forests_df.select(
        "athlete_id", _to_trees_struct(settings.trees).alias("trees")
    )


def grow_forest(
    inputs: np.ndarray,
    labels: np.ndarray,
    row_hashes: np.ndarray,
    settings: ForestSettings,
) -> Trees:
    """Train one athlete's forest in memory, with the same result as ``grow_forests``. Labels are in hundredths."""
    sample_weights = _bootstrap_weights(row_hashes, settings.trees)
    candidates = _local_split_candidates(inputs, settings.max_bins)
    tree_idx, row_idx = np.nonzero(sample_weights)
    node_ids, levels = settings.trees + tree_idx, []
    while len(row_idx):
        level_candidates = _candidates_at_depth(
            *candidates, settings, depth=len(levels)
        )
        histogram = _Histogram.of_rows(
            0, inputs, labels, sample_weights, node_ids, row_idx, *level_candidates
        )
        levels.append(histogram.nodes().to_struct_array())
        node_ids, row_idx = _descend(
            inputs, node_ids, row_idx, levels[-1], settings.trees, levels=1
        )
    return _link_nodes(pa.concat_arrays(levels), settings.trees)


def bootstrap_hash(settings: ForestSettings) -> Column:
    """Hash a row and its duplicate number to seed the row's bootstrap weights."""
    return F.xxhash64(
        F.lit(settings.seed), LABEL, *FEATURES, F.col(COPY_COLUMN).cast("long")
    )


def _one_hot(feature: str) -> Column:
    return F.transform(
        f"seen_{feature}", lambda value: (F.col(feature) == value).cast("double")
    )


def _candidates(samples_df: DataFrame, max_bins: int) -> DataFrame:
    """Compute candidate split thresholds per athlete and input.

    Thresholds are midpoints between distinct values, or between quantiles if there are more than ``max_bins`` values.
    Values are first rounded to a few significant bits, which bounds their cardinality regardless of the row count.
    """
    values_df = samples_df.select(
        "athlete_id", F.posexplode("inputs").alias("feature", "value")
    )
    rounded_value = round_to_bits("value", _SIGNIFICANT_BITS).alias("level")
    value_counts_df = (
        values_df.groupBy("athlete_id", "feature", rounded_value)
        .count()
        .repartition("athlete_id")
    )

    feature_window = Window.partitionBy("athlete_id", "feature")
    ordered_window = feature_window.orderBy("level")
    running_count = F.sum("count").over(ordered_window)
    rows_per_bin = F.sum("count").over(feature_window) / max_bins
    is_bin_end = F.floor(running_count / rows_per_bin) > F.floor(
        (running_count - F.col("count")) / rows_per_bin
    )
    midpoint = (F.col("level") + F.lead("level").over(ordered_window)) / 2
    thresholds_df = value_counts_df.withColumn(
        "threshold",
        F.when(is_bin_end | (F.count("*").over(feature_window) <= max_bins), midpoint),
    ).dropna()
    return thresholds_df.groupBy("athlete_id").agg(
        F.sort_array(F.collect_list(F.struct("feature", "threshold"))).alias(
            "candidates"
        )
    )


def _local_split_candidates(
    inputs: np.ndarray, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_candidates`` in memory for one athlete, as arrays of feature indices and thresholds."""
    mantissas, exponents = np.frexp(np.where(np.isfinite(inputs), inputs, np.nan))
    rounded = np.ldexp(
        np.rint(np.ldexp(mantissas, _SIGNIFICANT_BITS + 1)),
        exponents - (_SIGNIFICANT_BITS + 1),
    )
    rows_per_bin = len(inputs) / max_bins
    thresholds = []
    for values in rounded.T:
        distinct_values, counts = np.unique(values, return_counts=True)
        is_bin_end = (
            np.diff(np.floor(np.cumsum(counts) / rows_per_bin), prepend=0)[:-1] > 0
        )
        midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
        thresholds.append(
            midpoints[
                (is_bin_end | (len(distinct_values) <= max_bins)) & ~np.isnan(midpoints)
            ]
        )
    return np.repeat(
        np.arange(len(thresholds)), list(map(len, thresholds))
    ), np.concatenate(thresholds)


def _candidates_at_depth(
    features: np.ndarray, thresholds: np.ndarray, settings: ForestSettings, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates for a node at ``depth``: the leaf option, plus all splits if ``depth < max_depth``."""
    num_splits = len(features) if depth < settings.max_depth else 0
    return np.append(LEAF, features[:num_splits]), np.append(
        np.inf, thresholds[:num_splits]
    )


def _grow_next_level(
    state_df: DataFrame, settings: ForestSettings, depth: int
) -> DataFrame:
    """Compute the nodes at ``depth`` from parts joined with their athlete's ``candidates`` and existing ``nodes``."""

    def build_histograms(
        to_batch: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_struct_array()):
            yield to_batch(_Histogram.of_part(part, settings, depth))

    def select_best_splits(cells: pa.Table) -> pa.Table:
        return pa.table(_Histogram.of_cells(cells).nodes())

    is_single_part = F.col("parts") == 1
    cells_df = state_df.where(~is_single_part).mapInArrow(
        partial(build_histograms, _Histogram.cells), _CELL_SCHEMA
    )
    merged_df = cells_df.groupBy("athlete_id", "node", "feature", "threshold").agg(
        F.sum("weight").alias("weight"), F.sum("total").alias("total")
    )
    by_tree = merged_df.withColumn("tree", F.col("node") % settings.trees).groupBy(
        "athlete_id", "tree"
    )
    single_part_nodes_df = state_df.where(is_single_part).mapInArrow(
        partial(build_histograms, _Histogram.nodes), _NODE_SCHEMA
    )
    return single_part_nodes_df.union(
        by_tree.applyInArrow(select_best_splits, _NODE_SCHEMA)
    )


@dataclass(frozen=True)
class _Histogram:
    """Total weight and weighted label sum of the left child, per candidate split and node.

    The first candidate is the leaf option (no split), so it covers all of the node's rows.
    """

    athlete_id: int
    numbers: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_part(
        cls, part: pa.StructScalar, settings: ForestSettings, depth: int
    ) -> Self:
        row_hashes, labels, inputs = part["rows"].values.flatten()
        inputs = inputs.flatten().to_numpy().reshape(len(row_hashes), -1)
        sample_weights = _bootstrap_weights(row_hashes.to_numpy(), settings.trees)
        tree_idx, row_idx = np.nonzero(sample_weights)
        node_ids, row_idx = _descend(
            inputs,
            settings.trees + tree_idx,
            row_idx,
            part["nodes"].values,
            settings.trees,
            depth,
        )
        candidates = _candidates_at_depth(
            *(field.to_numpy() for field in part["candidates"].values.flatten()),
            settings,
            depth,
        )
        return cls.of_rows(
            part["athlete_id"].as_py(),
            inputs,
            labels.to_numpy(),
            sample_weights,
            node_ids,
            row_idx,
            *candidates,
        )

    @classmethod
    def of_rows(
        cls,
        athlete_id: int,
        inputs: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        node_ids: np.ndarray,
        row_idx: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
    ) -> Self:
        """Build a histogram from parallel arrays in which row ``row_idx[i]`` is assigned to node ``node_ids[i]``."""
        weights = sample_weights[node_ids % len(sample_weights), row_idx].astype(float)
        unique_ids, node_ids = np.unique(node_ids, return_inverse=True)
        row_stats = (weights, weights * labels[row_idx])
        sums = np.empty((2, len(features), len(unique_ids)))
        for feature, start, count in zip(
            *np.unique(features, return_index=True, return_counts=True)
        ):
            cell_idx = (
                np.searchsorted(thresholds[start : start + count], inputs[:, feature])[
                    row_idx
                ]
                * len(unique_ids)
                + node_ids
            )
            for stat, stat_sums in zip(row_stats, sums):
                binned = np.bincount(
                    cell_idx, stat, (count + 1) * len(unique_ids)
                ).reshape(count + 1, len(unique_ids))
                np.cumsum(binned[:-1], axis=0, out=stat_sums[start : start + count])
        return cls(athlete_id, unique_ids, features, thresholds, *sums)

    @classmethod
    def of_cells(cls, cells: pa.Table) -> Self:
        cells = cells.sort_by(
            [(name, "ascending") for name in ("feature", "threshold", "node")]
        )
        node_ids = np.unique(cells["node"])
        features, thresholds, weights, totals = (
            cells[name].to_numpy().reshape(-1, len(node_ids))
            for name in ("feature", "threshold", "weight", "total")
        )
        return cls(
            cells["athlete_id"][0].as_py(),
            node_ids,
            features[:, 0],
            thresholds[:, 0],
            weights,
            totals,
        )

    def cells(self) -> pa.RecordBatch:
        candidate_idx, node_idx = np.indices(self.weights.shape).reshape(2, -1)
        return self._batch(
            candidate_idx,
            node_idx,
            weight=self.weights.ravel(),
            total=self.totals.ravel(),
        )

    def nodes(self) -> pa.RecordBatch:
        """Return each node's mean label in kg and best split by variance reduction. Ties go to the first candidate."""
        node_weights = self.weights[0]
        node_totals = self.totals[0]
        gains = (self.totals * node_weights - self.weights * node_totals) ** 2
        gains /= np.maximum(self.weights * (node_weights - self.weights), 1)
        return self._batch(
            gains.argmax(axis=0),
            np.arange(len(node_weights)),
            value=node_totals / node_weights / 100,
        )

    def _batch(
        self,
        candidate_idx: np.ndarray,
        node_idx: np.ndarray,
        **extra_columns: np.ndarray,
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "athlete_id": np.full(len(node_idx), self.athlete_id),
                "node": self.numbers[node_idx],
                "feature": self.features[candidate_idx].astype(np.int32),
                "threshold": self.thresholds[candidate_idx],
                **extra_columns,
            }
        )


def _bootstrap_weights(row_hashes: np.ndarray, num_trees: int) -> np.ndarray:
    """Derive Poisson bootstrap counts per tree and row from the row hashes. Every row is used by at least one tree."""
    hashes = (
        row_hashes.view(np.uint64)
        + np.arange(num_trees, dtype=np.uint64)[:, None] * _HASH_MULTIPLIER
    )
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(31)) * _HASH_MULTIPLIER
    return np.maximum(
        np.searchsorted(_POISSON_CDF, hashes / 2.0**64),
        row_hashes % num_trees == np.arange(num_trees)[:, None],
    )


def _descend(
    inputs: np.ndarray,
    node_ids: np.ndarray,
    row_idx: np.ndarray,
    nodes: pa.StructArray,
    num_trees: int,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Route (node, row) pairs down by ``levels`` levels, dropping those that stop at a leaf on the way."""
    sorted_ids, features, thresholds = (
        nodes.field(name).to_numpy() for name in ("node", "feature", "threshold")
    )
    for _ in range(levels):
        node_idx = np.searchsorted(sorted_ids, node_ids)
        is_internal = features[node_idx] != LEAF
        node_idx = node_idx[is_internal]
        row_idx = row_idx[is_internal]
        node_ids = _left_child(sorted_ids[node_idx], num_trees) + num_trees * (
            inputs[row_idx, features[node_idx]] > thresholds[node_idx]
        )
    return node_ids, row_idx


def _left_child(node_ids: np.ndarray, num_trees: int) -> np.ndarray:
    return 2 * node_ids - node_ids % num_trees


def _link_nodes(nodes: pa.StructArray, num_trees: int) -> Trees:
    arrays = {
        name: nodes.field(name).to_numpy()
        for name in ("node", "feature", "threshold", "value")
    }
    node_ids = arrays.pop("node")
    left, right = (
        np.searchsorted(node_ids, _left_child(node_ids, num_trees) + offset)
        for offset in (0, num_trees)
    )
    return Trees(
        roots=np.flatnonzero(node_ids < 2 * num_trees), left=left, right=right, **arrays
    )


def _to_trees_struct(num_trees: int) -> Column:
    """Convert an athlete's sorted ``nodes`` to a struct with the fields of ``Trees``."""

    @F.arrow_udf(TREES_SCHEMA)
    def nodes_to_trees(forests: pa.Array) -> pa.Array:
        return pa.array(
            [vars(_link_nodes(forest.values, num_trees)) for forest in forests],
            to_arrow_type(TREES_SCHEMA),
        )

    return nodes_to_trees("nodes")
