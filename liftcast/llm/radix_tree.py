"""An adaptive radix tree (Leis et al., 2013) over byte strings.

Each node branches on one byte and stores its children in the smallest of four layouts that fits them. Paths are
compressed: bytes at which no key branches or ends are stored in the next node's ``prefix`` instead of their own nodes.
"""

from bisect import bisect
from collections.abc import Iterator
from typing import Any


class Node4:
    """Stores up to 4 children in parallel arrays of sorted key bytes and child nodes."""

    __slots__ = ("_bytes", "_nodes")
    capacity = 4

    def __init__(self) -> None:
        self._bytes, self._nodes = bytearray(), []

    def __len__(self) -> int:
        return len(self._nodes)

    def __iter__(self) -> Iterator["Node"]:
        return iter(self._nodes)

    def get(self, byte: int) -> "Node | None":
        slot = self._bytes.find(byte)
        return self._nodes[slot] if slot >= 0 else None

    def add(self, byte: int, node: "Node") -> None:
        slot = bisect(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._nodes.insert(slot, node)


class Node16(Node4):
    """Stores up to 16 children in the same layout as ``Node4``, using binary search for lookups."""

    __slots__ = ()
    capacity = 16

    def get(self, byte: int) -> "Node | None":
        slot = bisect(self._bytes, byte) - 1
        return self._nodes[slot] if self._bytes[slot] == byte else None


class Node48:
    """Stores up to 48 children with a 256-entry index from key byte to child slot. Slot 0 means no child."""

    __slots__ = ("_slots", "_nodes")
    capacity = 48

    def __init__(self) -> None:
        self._slots, self._nodes = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self._nodes) - 1

    def __iter__(self) -> Iterator["Node"]:
        return (self._nodes[slot] for slot in self._slots if slot)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[self._slots[byte]]

    def add(self, byte: int, node: "Node") -> None:
        self._slots[byte] = len(self._nodes)
        self._nodes.append(node)


class Node256:
    """Stores up to 256 children in an array indexed directly by key byte."""

    __slots__ = ("_nodes", "_count")
    capacity = 256

    def __init__(self) -> None:
        self._nodes, self._count = [None] * 256, 0

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator["Node"]:
        return filter(None, self._nodes)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[byte]

    def add(self, byte: int, node: "Node") -> None:
        self._nodes[byte] = node
        self._count += 1


_NEXT_LAYOUT = {Node4: Node16, Node16: Node48, Node48: Node256}


class Node:
    """A tree node. ``prefix`` is the edge label from its parent; ``value`` is set only if a key ends here."""

    __slots__ = ("prefix", "value", "children")

    def __init__(self, prefix: bytes) -> None:
        self.prefix = prefix
        self.value = None
        self.children = Node4()

    def adopt(self, child: "Node") -> "Node":
        if len(self.children) == self.children.capacity:
            old_children, self.children = (
                self.children,
                _NEXT_LAYOUT[type(self.children)](),
            )
            for sibling in old_children:
                self.children.add(sibling.prefix[0], sibling)
        self.children.add(child.prefix[0], child)
        return child

    def split(self, length: int) -> None:
        """Split the prefix after ``length`` bytes, moving the suffix, value and children into a new child node."""
        suffix_node = Node(self.prefix[length:])
        suffix_node.value, suffix_node.children = self.value, self.children
        self.prefix, self.value, self.children = self.prefix[:length], None, Node4()
        self.adopt(suffix_node)


class AdaptiveRadixTree:
    """Maps byte strings to values other than None. One key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node = self.root
        while key:
            node = node.children.get(key[0]) or node.adopt(Node(key))
            if not key.startswith(node.prefix):
                node.split(_common_prefix_length(key, node.prefix))
            key = key[len(node.prefix) :]
        node.value = value

    def bottom_up(self) -> list[tuple[bytes, Node]]:
        """Return ``(full path, node)`` pairs in post-order, with children in ascending byte order."""
        stack, visited = [(b"", self.root)], []
        while stack:
            path, node = stack.pop()
            visited.append((path, node))
            stack.extend((path + child.prefix, child) for child in node.children)
        return visited[::-1]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
