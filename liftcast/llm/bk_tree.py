"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, stored as flat arrays.

Nodes are stored in breadth-first order. A node's *edge* encodes its parent's index and its Hamming distance to
that parent, so edges are sorted and the children within a distance range are contiguous.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from liftcast.llm.arrays import flatten_binary_array, concat_ranges

NODE_DTYPE = np.dtype([("fingerprint", "<i8"), ("id", "<i8"), ("edge", "<i4")])

_NUM_DISTANCES = 65
# The mask at index d has one bit set for each distance from 1 to d.
_DISTANCE_MASKS = np.array(
    [2**distance - 1 for distance in range(_NUM_DISTANCES)], np.uint64
)


def grow(fingerprints: Iterable[int], ids: Iterable[int]) -> bytes:
    """Build a BK-tree from distinct fingerprints and return its serialised nodes."""
    nodes = []
    queue = deque([(0, sorted(zip(ids, fingerprints)))])
    while queue:
        edge, ((node_id, fingerprint), *descendants) = queue.popleft()
        if descendants:
            children = defaultdict(list)
            for descendant in descendants:
                children[((fingerprint ^ descendant[1]) % 2**64).bit_count()].append(
                    descendant
                )
            queue.extend(
                (len(nodes) * _NUM_DISTANCES + distance, children[distance])
                for distance in sorted(children)
            )
        nodes.append((fingerprint, node_id, edge))
    return np.array(nodes, NODE_DTYPE).tobytes()


def unpack_trees(trees: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated nodes of all trees and the offsets that delimit each tree."""
    data, byte_offsets = flatten_binary_array(trees)
    return data.view(NODE_DTYPE), byte_offsets // NODE_DTYPE.itemsize


class BKForest:
    """A collection of BK-trees with vectorised search across all of them."""

    def __init__(self, trees: pa.Array) -> None:
        nodes, tree_offsets = unpack_trees(trees)
        self.fingerprints = nodes["fingerprint"].copy()
        self.ids = nodes["id"].copy()
        self._roots = tree_offsets[:-1]
        edges = (
            nodes["edge"]
            + np.repeat(self._roots, np.diff(tree_offsets)) * _NUM_DISTANCES
        )
        self._first_child = np.searchsorted(
            edges, np.arange(len(nodes)) * _NUM_DISTANCES + 1
        ).astype(np.int32)
        parents, distances = np.divmod(edges[nodes["edge"] > 0], _NUM_DISTANCES)
        self._child_distances = np.zeros(len(nodes), np.uint64)
        np.add.at(
            self._child_distances,
            parents,
            _DISTANCE_MASKS[distances - 1] + np.uint64(1),
        )

    def walk(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the query indices, visited node indices and their Hamming distances, one tree level at a time.

        By the triangle inequality, matches can only be under edges within ``radius`` of the query's distance to the node.
        """
        below_range_masks = _DISTANCE_MASKS.take(
            np.arange(_NUM_DISTANCES) - radius - 1, mode="clip"
        )
        in_range_masks = (
            _DISTANCE_MASKS.take(np.arange(_NUM_DISTANCES) + radius, mode="clip")
            ^ below_range_masks
        )
        query_indices = np.arange(len(queries))
        nodes = self._roots[trees]
        while len(nodes):
            distances = np.bitwise_count(
                (queries[query_indices] ^ self.fingerprints[nodes]).view(np.uint64)
            )
            yield query_indices, nodes, distances
            edges = self._child_distances[nodes]
            candidate_edges = edges & in_range_masks[distances]
            active = np.flatnonzero(candidate_edges)
            child_starts = self._first_child[nodes[active]] + np.bitwise_count(
                edges[active] & below_range_masks[distances[active]]
            )
            child_counts = np.bitwise_count(candidate_edges[active]).astype(int)
            query_indices = np.repeat(query_indices[active], child_counts)
            nodes = concat_ranges(child_starts, child_counts)

    def search(self, queries: np.ndarray, trees: np.ndarray, radius: int) -> np.ndarray:
        """Return the matches within ``radius`` in each query's tree as two rows: query indices and node indices."""
        levels = (
            (query_indices, nodes, distances <= radius)
            for query_indices, nodes, distances in self.walk(queries, trees, radius)
        )
        return np.hstack(
            [
                [query_indices[is_match], nodes[is_match]]
                for query_indices, nodes, is_match in levels
            ]
        )
