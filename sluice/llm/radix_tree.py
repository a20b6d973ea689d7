"""A radix tree over byte keys whose nodes change their layout as they grow.

Runs of bytes without a branch are one node: it points into a key instead of
copying them. A node with few branches keeps them in a short sorted list, one
with more in slots behind an index of all byte values, a full one in a direct table.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Listed:
    """Up to 16 branches, sorted by their first byte."""

    __slots__ = ("bytes", "nodes")

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> Listed | Indexed:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.bytes) == 16:
            larger = Indexed()
            for known, other in zip(self.bytes, self.nodes):
                larger.put(known, other)
            return larger.put(byte, node)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 branches in order of arrival, found through one index entry per byte value."""

    __slots__ = ("index", "nodes")
    NONE = 255

    def __init__(self):
        self.index, self.nodes = bytearray([self.NONE]) * 256, []

    def get(self, byte: int) -> Node | None:
        slot = self.index[byte]
        return None if slot == self.NONE else self.nodes[slot]

    def put(self, byte: int, node: Node) -> Indexed | Direct:
        slot = self.index[byte]
        if slot != self.NONE:
            self.nodes[slot] = node
            return self
        if len(self.nodes) == 48:
            larger = Direct()
            for known in range(256):
                if self.index[known] != self.NONE:
                    larger.put(known, self.nodes[self.index[known]])
            return larger.put(byte, node)
        self.index[byte] = len(self.nodes)
        self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[slot] for slot in self.index if slot != self.NONE)


class Direct:
    """One place for each of the 256 byte values."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes ``start .. end - 1`` of ``key``, what a key that ends there stands for, and the branches."""

    __slots__ = ("key", "start", "end", "value", "branches")

    def __init__(self, key: bytes, start: int, end: int, value: Any = None):
        self.key, self.start, self.end, self.value = key, start, end, value
        self.branches: Listed | Indexed | Direct = Listed()


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where ``a`` and ``b``, equal before ``start``, first differ, at most ``end``."""
    end = min(end, len(b))
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


class RadixTree:
    """Maps byte keys to values and lists every prefix of a multiple of ``width`` bytes once."""

    def __init__(self, width: int):
        self.width = width
        self.root = Node(b"", 0, 0)

    def __setitem__(self, key: bytes, value: Any) -> None:
        node = self.root
        while True:
            same = _common(node.key, key, node.start, node.end)
            if same < node.end:
                self._split(node, same)
            if node.end == len(key):
                node.value = value
                return
            below = node.branches.get(key[node.end])
            if below is None:
                node.branches = node.branches.put(key[node.end], Node(key, node.end, len(key), value))
                return
            node = below

    @staticmethod
    def _split(node: Node, at: int) -> None:
        """Cut a node's run of bytes in two; the lower part takes its value and branches."""
        lower = Node(node.key, at, node.end, node.value)
        lower.branches = node.branches
        node.end, node.value, node.branches = at, None, Listed().put(node.key[at], lower)

    def prefixes(self) -> Iterator[tuple[int, bytes, int, Any]]:
        """``(number of the parent, key, length, value)`` per prefix, parents first, in byte order.

        The prefix is the first ``length`` bytes of ``key``; prefixes are numbered
        from 0, the empty one, whose parent is -1. The value is None unless a key ends there.
        """
        yield -1, b"", 0, self.root.value
        count = 1
        waiting = [(node, 0) for node in reversed(list(self.root.branches))]
        while waiting:
            node, parent = waiting.pop()
            for length in range(node.start // self.width * self.width + self.width, node.end + 1, self.width):
                yield parent, node.key, length, node.value if length == node.end else None
                parent, count = count, count + 1
            waiting += [(below, parent) for below in reversed(list(node.branches))]
