"""An adaptive radix tree over byte keys.

A node starts with room for four children and is laid out anew when it outgrows
its layout: sorted bytes beside their children up to 16, an index of 256 places
into a child list up to 48, and one place per byte value beyond.  Bytes that all
keys below a node share are kept in the node itself, not in nodes of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SORTED_SIZES, INDEXED_SIZE = (4, 16), 48


class SortedChildren:
    """Up to ``size`` children beside their sorted bytes."""

    def __init__(self, size: int):
        self.size, self.bytes, self.nodes = size, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> bool:
        """Add or replace a child; False if there is no room."""
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return True
        if len(self.bytes) == self.size:
            return False
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class IndexedChildren:
    """Up to 48 children in order of arrival, found through an index by byte."""

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.index[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> bool:
        if self.index[byte]:
            self.nodes[self.index[byte] - 1] = node
            return True
        if len(self.nodes) == INDEXED_SIZE:
            return False
        self.nodes.append(node)
        self.index[byte] = len(self.nodes)
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.index) if place)


class FullChildren:
    """A place for each of the 256 byte values."""

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> bool:
        self.nodes[byte] = node
        return True

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


def larger_layout(children: SortedChildren | IndexedChildren) -> SortedChildren | IndexedChildren | FullChildren:
    """The next larger layout with the same children."""
    if isinstance(children, IndexedChildren):
        grown = FullChildren()
    elif children.size == SORTED_SIZES[0]:
        grown = SortedChildren(SORTED_SIZES[1])
    else:
        grown = IndexedChildren()
    for byte, node in children.items():
        grown.put(byte, node)
    return grown


class Node:
    """The bytes that lead here from the parent's branch, what is stored for the key that ends here, and the branches."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value, self.children = path, value, SortedChildren(SORTED_SIZES[0])

    def put_child(self, byte: int, node: Node) -> None:
        while not self.children.put(byte, node):
            self.children = larger_layout(self.children)


def shared_length(left: bytes, right: bytes) -> int:
    """Number of leading bytes that both have."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """A map from byte keys to values other than None that walks its nodes in key order."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.put_child(key[at], Node(key[at:], value))
                return
            shared = shared_length(child.path, key[at : at + len(child.path)])
            if shared < len(child.path):
                upper = Node(child.path[:shared])
                child.path = child.path[shared:]
                upper.put_child(child.path[0], child)
                node.put_child(key[at], upper)
                child = upper
            node, at = child, at + shared
        node.value = value

    def walk(self) -> Iterator[tuple[int, Node]]:
        """(length of the key that leads to the node's path, node), parents before children, in key order."""
        stack = [(0, self.root)]
        while stack:
            at, node = stack.pop()
            yield at, node
            below = at + len(node.path)
            stack.extend((below, child) for _, child in reversed(list(node.children.items())))
