"""Tests for vectorized forest traversal against a loop-based reference implementation."""

import tracemalloc

import numpy as np
import pandas as pd

from liftcast.models.trees import LEAF, Trees


def test_contributions_match_reference_traversal_with_bounded_memory():
    rng = np.random.default_rng(0)
    is_split = np.tile(np.arange(41) < 20, 100)
    nodes = pd.DataFrame(
        {"tree": np.repeat(range(100), 41), "node": np.tile(range(41), 100)}
    )
    nodes["feature"] = np.where(is_split, rng.integers(5, size=len(nodes)), LEAF)
    nodes["threshold"], nodes["value"] = rng.random((2, len(nodes))).round(1)
    trees = Trees.from_nodes(
        nodes.assign(left=2 * nodes["node"] + 1, right=2 * nodes["node"] + 2)
    )
    inputs = rng.random((10_000, 5)).round(1)

    tracemalloc.start()
    actual, (_, peak_bytes) = (
        trees.contributions(inputs),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert peak_bytes < 4_000_000
    for values, contributions in zip(inputs[::333], actual[::333]):
        expected = np.zeros(5)
        for node in trees.roots:
            while (feature := trees.feature[node]) != LEAF:
                child = (
                    trees.left[node]
                    if values[feature] <= trees.threshold[node]
                    else trees.right[node]
                )
                expected[feature] += (trees.value[child] - trees.value[node]) / 100
                node = child
        assert np.allclose(contributions, expected, rtol=0, atol=1e-12)
