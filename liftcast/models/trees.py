"""Flat-array representation of a forest, used inside tasks to compute predictions and feature contributions."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.types import ArrayType

from liftcast.schemas import DOUBLE, INT, build_struct

LEAF = -1
_CACHE_BLOCK_ROWS = 2048
_NUMBERS = ArrayType(DOUBLE)
_POSITIONS = ArrayType(INT)
TREES_SCHEMA = build_struct(
    roots=_POSITIONS,
    feature=_POSITIONS,
    threshold=_NUMBERS,
    left=_POSITIONS,
    right=_POSITIONS,
    value=_NUMBERS,
)


@dataclass(frozen=True)
class Trees:
    """Forest node arrays. A row goes ``left`` if its ``feature`` <= ``threshold``; ``value`` is a node's mean label."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> Self:
        """Build from one row per ``tree`` and ``node``, where each tree's node IDs start from 0 at the root."""
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        offset = nodes.index - nodes["node"]
        shifted = nodes.assign(
            left=nodes["left"] + offset, right=nodes["right"] + offset
        ).fillna({"threshold": 0.0})
        return cls(
            np.unique(offset),
            *[shifted[field.name].to_numpy() for field in fields(cls)[1:]],
        )

    @classmethod
    def from_arrow(cls, struct: pa.StructScalar) -> Self:
        """Deserialize an Arrow struct matching ``TREES_SCHEMA``, the schema for storing ``vars`` of an instance."""
        return cls(**{name: array.values.to_numpy() for name, array in struct.items()})

    @property
    def base(self) -> float:
        """The base prediction before any split: the mean of the root values."""
        return float(self.value[self.roots].mean())

    def predict(self, features: np.ndarray) -> np.ndarray:
        (leaves,) = deque(self._descend(features), maxlen=1)
        return self.value[leaves].mean(axis=1)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's prediction, relative to ``base``."""
        node_contribs, max_depth = self._path_contributions(features.shape[1])
        # Both children of a leaf point back to the leaf, so it can safely test any feature.
        children = np.where(
            self.feature == LEAF, np.arange(len(self.value)), [self.right, self.left]
        ).T.ravel()
        feature_idx = self.feature.clip(min=0).astype(np.intp)
        values = features.ravel()
        contribs = np.zeros(features.shape)
        row_offsets = np.arange(len(features)) * features.shape[1]
        for start in range(0, len(features), _CACHE_BLOCK_ROWS):
            batch = slice(start, start + _CACHE_BLOCK_ROWS)
            for node in self.roots:
                for _ in range(max_depth):
                    goes_left = values.take(
                        row_offsets[batch] + feature_idx.take(node)
                    ) <= self.threshold.take(node)
                    node = children.take(2 * node + goes_left)
                contribs[batch] += node_contribs.take(node, axis=0)
        return contribs / len(self.roots)

    def _path_contributions(self, num_features: int) -> tuple[np.ndarray, int]:
        """Return the feature contributions accumulated from the root to each node, and the maximum tree depth."""
        contribs = np.zeros((len(self.value), num_features))
        level = self.roots
        depth = 0
        while len(parents := level[self.feature[level] != LEAF]):
            level = np.concatenate([self.left[parents], self.right[parents]])
            parents = np.tile(parents, 2)
            contribs[level] = contribs[parents]
            contribs[level, self.feature[parents]] += (
                self.value[level] - self.value[parents]
            )
            depth += 1
        return contribs, depth

    def _descend(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trees from the roots, yielding each row's current node in every tree at each level."""
        node = np.tile(self.roots, (len(features), 1))
        yield node
        while (is_internal := self.feature[node] != LEAF).any():
            goes_left = (
                np.take_along_axis(features, self.feature[node], axis=1)
                <= self.threshold[node]
            )
            node = np.where(
                is_internal,
                np.where(goes_left, self.left[node], self.right[node]),
                node,
            )
            yield node
