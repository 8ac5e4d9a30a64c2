"""An in-memory block of a Merkle tree whose parent nodes cache the SHA-256 midstate before each child.

Digests are hex strings, so each fills exactly one SHA-256 input block. Recomputing the root for a replaced leaf
resumes from the cached midstate at every level, so left siblings are never rehashed.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

# The concatenated left sibling digests and concatenated right sibling digests at one level.
ProofStep = tuple[str, str]


class ParentNode:
    __slots__ = ("digest", "steps", "_states")

    def __init__(self, children: Sequence[str]) -> None:
        hasher, self._states = hashlib.sha256(), []
        for child in children:
            self._states.append(hasher.copy())
            hasher.update(child.encode())
        self.digest = hasher.hexdigest()
        self.steps = [
            ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            for child_index in range(len(children))
        ]

    def fold(self, child_index: int, replacement: str) -> str:
        """Recompute this node's digest using ``replacement`` as the child at ``child_index``."""
        hasher = self._states[child_index].copy()
        hasher.update((replacement + self.steps[child_index][1]).encode())
        return hasher.hexdigest()


class MidstateTree:
    """A Merkle tree that hashes groups of ``arity`` digests, level by level, into a single ``top`` digest.

    At least ``min_height`` levels are built. If this is a subtree, ``ancestor_steps`` holds the proof steps from
    ``top`` to the ``root`` of the enclosing tree.
    """

    def __init__(
        self,
        digests: Sequence[str],
        arity: int,
        min_height: int = 0,
        ancestor_steps: Iterable[ProofStep] = (),
    ) -> None:
        self._arity = arity
        self._levels = []
        self._above = []
        while len(digests) > 1 or len(self._levels) < min_height:
            self._levels.append(
                [
                    ParentNode(digests[start : start + arity])
                    for start in range(0, len(digests), arity)
                ]
            )
            digests = [parent.digest for parent in self._levels[-1]]
        self.top = self.root = digests[0]
        for left, right in ancestor_steps:
            self._above.append(ParentNode([left, self.root, right]))
            self.root = self._above[-1].digest

    def proof(self, index: int) -> list[ProofStep]:
        """Return the inclusion proof for the leaf at ``index``: the siblings on its path to the root."""
        return [parent.steps[child_index] for parent, child_index in self._path(index)]

    def fold(self, index: int, replacement: str) -> str:
        """Recompute the root using ``replacement`` as the leaf at ``index``."""
        for parent, child_index in self._path(index):
            replacement = parent.fold(child_index, replacement)
        return replacement

    def _path(self, index: int) -> Iterator[tuple[ParentNode, int]]:
        for level in self._levels:
            index, child_index = divmod(index, self._arity)
            yield level[index], child_index
        for parent in self._above:
            yield parent, 1
