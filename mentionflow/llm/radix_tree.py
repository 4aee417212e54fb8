"""An adaptive radix tree over byte strings: nodes grow with their children, and lone paths take one node."""

from __future__ import annotations

#: Numbers of children from which a node changes its layout.
LISTED, INDEXED, FULL = 16, 48, 256


class Node:
    """A node with the bytes that lead to it from its parent, and a value if a key ends here.

    Up to LISTED children are found by searching a list of their first bytes, up to INDEXED through a
    table with an entry for every byte, and more lie directly in FULL places.
    """

    __slots__ = ("path", "value", "first_bytes", "nodes")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.first_bytes: bytearray | None = bytearray()
        self.nodes: list[Node | None] = []

    def children(self) -> list[Node]:
        return [node for node in self.nodes if node is not None]

    def child(self, byte: int) -> Node | None:
        if self.first_bytes is None:
            return self.nodes[byte]
        if len(self.nodes) > LISTED:
            place = self.first_bytes[byte]
            return self.nodes[place - 1] if place else None
        place = self.first_bytes.find(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        byte = node.path[0]
        if self.first_bytes is None:
            self.nodes[byte] = node
        elif len(self.nodes) > LISTED:
            if not self.first_bytes[byte]:
                self.nodes.append(node)
                self.first_bytes[byte] = len(self.nodes)
            else:
                self.nodes[self.first_bytes[byte] - 1] = node
        elif (place := self.first_bytes.find(byte)) >= 0:
            self.nodes[place] = node
        else:
            self.first_bytes.append(byte)
            self.nodes.append(node)
        if self.first_bytes is not None and len(self.first_bytes) == LISTED + 1:
            table = bytearray(FULL)
            for place, first in enumerate(self.first_bytes, 1):
                table[first] = place
            self.first_bytes = table
        elif self.first_bytes is not None and len(self.nodes) > INDEXED:
            places: list[Node | None] = [None] * FULL
            for child in self.nodes:
                places[child.path[0]] = child
            self.first_bytes, self.nodes = None, places


def insert(root: Node, key: bytes, value) -> None:
    """Set the value of a key. The root's own path is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], value))
            return
        if not key.startswith(below.path, at):
            same = 1
            while at + same < len(key) and below.path[same] == key[at + same]:
                same += 1
            middle = Node(below.path[:same])
            below.path = below.path[same:]
            middle.put(below)
            node.put(middle)
            below = middle
        node, at = below, at + len(below.path)
    node.value = value
