"""An adaptive radix tree over keys made of fixed-width ids, which adds up what its keys carry for every prefix.

Nodes branch on single bytes and change their layout as they grow: up to 16 children are searched in a short byte string, up
to 48 through a table of 256 places, and more stand in an array of 256 (Leis et al., "The Adaptive Radix Tree"). A run of
bytes without a branch is one label, so a key takes one or two nodes however long it is. The tree branches inside ids; only
byte depths at which an id ends are reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

SHORT, INDEXED, FULL = 16, 48, 256


def shared(a: bytes, b: bytes) -> int:
    """The length of the common prefix of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """The label that leads to this node, the sums of the keys that end here, and its children by first byte."""

    __slots__ = ("children", "count", "index", "label", "least", "total")

    def __init__(self, label: bytes):
        self.label = label
        self.count, self.total, self.least = 0, 0, None
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> int:
        """The place of the child whose label starts with ``byte``, or -1."""
        if self.index is None:
            return byte if self.children[byte] else -1
        return self.index.find(byte) if len(self.index) <= SHORT else self.index[byte] - 1

    def add(self, node: Node) -> None:
        """Add a child under a first byte that has none yet, in a larger layout if this one is full."""
        byte, n = node.label[0], len(self.children)
        if self.index is None:
            self.children[byte] = node
            return
        if n == SHORT:
            places = bytearray(FULL)
            for place, known in enumerate(self.index, 1):
                places[known] = place
            self.index = places
        elif n == INDEXED:
            grown: list[Node | None] = [None] * FULL
            for child in self.children:
                grown[child.label[0]] = child
            grown[byte] = node
            self.index, self.children = None, grown
            return
        if n < SHORT:
            self.index.append(byte)
        else:
            self.index[byte] = n + 1
        self.children.append(node)


class RadixTree:
    """Keys are concatenations of ids of ``width`` bytes; each carries a count, a total and a number of which the least counts."""

    def __init__(self, width: int):
        self.width, self.root, self.size = width, Node(b""), 0

    def insert(self, key: bytes, count: int, total: int, least: int) -> None:
        """Add what ``key`` carries; a key may come many times."""
        node, at = self.root, 0
        while at < len(key):
            place = node.child(key[at])
            if place < 0:
                new = Node(key[at:])
                node.add(new)
                self.size += len(new.label) + 400
                node, at = new, len(key)
                continue
            child = node.children[place]
            if not key.startswith(child.label, at):
                common = shared(child.label, key[at:at + len(child.label)])
                middle = Node(child.label[:common])
                child.label = child.label[common:]
                middle.add(child)
                node.children[place] = child = middle
                self.size += 400
            node, at = child, at + len(child.label)
        node.count += count
        node.total += total
        node.least = least if node.least is None else min(node.least, least)

    def prefixes(self) -> Iterator[tuple[bytes, bytes | None, int, bytes, int, int, int]]:
        """For every prefix of whole ids: its digest, that of the prefix before it, its number of ids, its last id, and the
        count, total and least number of all keys that start with it."""
        order: list[tuple[Node, int]] = [(self.root, -1)]
        for i, (node, _) in enumerate(order):  # grows while it is read: parents come before their children
            order.extend((child, i) for child in node.children if child)
        sums = [[node.count, node.total, node.least] for node, _ in order]
        for i in range(len(order) - 1, 0, -1):
            (count, total, least), up = sums[i], sums[order[i][1]]
            up[0] += count
            up[1] += total
            up[2] = least if up[2] is None else min(up[2], least)
        if sums[0][2] is None:
            return
        start = hashlib.sha256()
        # Per node: the digest of its whole ids and its state, their number, and the bytes of an id begun.
        states = [(start.digest()[:16], start, 0, b"")]
        yield states[0][0], None, 0, b"", *sums[0]
        for (node, parent), own in zip(order[1:], sums[1:]):
            digest, state, depth, begun = states[parent]
            path = begun + node.label
            whole = len(path) - len(path) % self.width
            if whole:
                state = state.copy()
            for at in range(0, whole, self.width):
                last, before = path[at:at + self.width], digest
                state.update(last)
                digest, depth = state.digest()[:16], depth + 1
                yield digest, before, depth, last, *own
            states.append((digest, state, depth, path[whole:]))
