"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass

import numpy as np

from liftcast.llm.linear import sigmoid

_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("threshold", float),
        ("left", int),
        ("right", int),
        ("value", float),
    ]
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``penalty`` is the L2 penalty on leaf values and ``min_weight`` the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0
    min_weight: float = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in one node array. Leaves point to themselves, so every row can take exactly ``depth`` steps."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        settings: BoostingParams = BoostingParams(),
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss.

        The score is non-decreasing in features whose constraint is 1 and non-increasing in those whose constraint is -1.
        With no training rows, the model always predicts 0.5.
        """
        base_logit = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        if not len(labels):
            return cls(np.zeros(0, _NODE_DTYPE), np.zeros(0, int), 0, base_logit)
        builder = _TreeBuilder(features, constraints, settings)
        logits = np.full(len(labels), base_logit)
        roots = [builder.add_tree(labels, logits) for _ in range(settings.trees)]
        return cls(
            np.array(builder.nodes, _NODE_DTYPE),
            np.array(roots),
            settings.depth,
            base_logit,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, vectorised over all rows and trees."""
        node_indices = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(
                    features, self.nodes["feature"][node_indices], axis=1
                )
                <= self.nodes["threshold"][node_indices]
            )
            node_indices = np.where(
                goes_left,
                self.nodes["left"][node_indices],
                self.nodes["right"][node_indices],
            )
        return sigmoid(self.base + self.nodes["value"][node_indices].sum(axis=1))


class _TreeBuilder:
    """Builds trees on binned features. A constrained split bounds both subtrees by the midpoint of the child values."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingParams
    ) -> None:
        self.nodes: list[tuple] = []
        self._features = features
        self._directions = constraints
        self._settings = settings
        bin_edges = np.quantile(
            features, np.arange(1, settings.bins) / settings.bins, axis=0
        )
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges.T, features.T)]
        )

    def add_tree(self, labels: np.ndarray, logits: np.ndarray) -> int:
        """Fit a tree to the current residuals, add its output to ``logits`` in place, and return its root index."""
        scores = sigmoid(logits)
        gradient_stats = np.stack([labels - scores, scores * (1 - scores)])
        return self._grow(
            np.arange(len(labels)),
            gradient_stats,
            logits,
            (-np.inf, np.inf),
            self._settings.depth,
        )

    def _grow(
        self,
        rows: np.ndarray,
        gradient_stats: np.ndarray,
        logits: np.ndarray,
        bounds: tuple,
        depth: int,
    ) -> int:
        node_index = len(self.nodes)
        value = (
            self._settings.learning_rate
            * self._leaf(gradient_stats[:, rows].sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, 0.0, node_index, node_index, value))
        split = (
            self._best_split(rows, gradient_stats[:, rows], bounds) if depth else None
        )
        if split is None:
            logits[rows] += value
            return node_index
        feature, split_bin, midpoint = split
        goes_left = self._bins[rows, feature] <= split_bin
        constraint = self._directions[feature]
        child_rows = rows[goes_left], rows[~goes_left]
        child_bounds = (
            [(bounds[0], midpoint), (midpoint, bounds[1])][::constraint]
            if constraint
            else [bounds, bounds]
        )
        children = [
            self._grow(subset, gradient_stats, logits, limits, depth - 1)
            for subset, limits in zip(child_rows, child_bounds)
        ]
        threshold = (
            self._features[child_rows[0], feature].max()
            + self._features[child_rows[1], feature].min()
        ) / 2
        self.nodes[node_index] = (feature, threshold, *children, 0.0)
        return node_index

    def _best_split(
        self, rows: np.ndarray, gradient_stats: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        binned_columns = self._bins[rows].T
        left_sums = np.cumsum(
            [
                [
                    np.bincount(bins, stat, self._settings.bins)
                    for bins in binned_columns
                ]
                for stat in gradient_stats
            ],
            2,
        )
        right_sums = left_sums[..., -1:] - left_sums
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left_sums, bounds
        ), self._leaf(right_sums, bounds)
        is_valid = np.minimum(left_sums[1], right_sums[1]) >= self._settings.min_weight
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _leaf(self, sums: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction, given residual and Hessian sums."""
        residual = sums[0]
        hessian = sums[1] + self._settings.penalty
        value = np.clip(residual / hessian, *bounds)
        return value, value * (residual - hessian * value / 2)
