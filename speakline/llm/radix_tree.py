"""An adaptive radix tree over keys made of fixed-width parts."""

from __future__ import annotations

from collections.abc import Iterator


class _Few:
    """Up to 16 children, their bytes in a row."""

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, key: int) -> Node | None:
        at = self.keys.find(key)
        return self.nodes[at] if at >= 0 else None

    def put(self, key: int, node: Node) -> _Few | _Some:
        at = self.keys.find(key)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            return _Some(zip(self.keys, self.nodes, strict=True)).put(key, node)
        else:
            self.keys.append(key)
            self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class _Some:
    """Up to 48 children, and for each byte the place of its child, counted from 1."""

    __slots__ = ("places", "nodes")

    def __init__(self, children):
        self.places, self.nodes = bytearray(256), []
        for key, node in children:
            self.put(key, node)

    def get(self, key: int) -> Node | None:
        at = self.places[key]
        return self.nodes[at - 1] if at else None

    def put(self, key: int, node: Node) -> _Some | _All:
        if at := self.places[key]:
            self.nodes[at - 1] = node
        elif len(self.nodes) == 48:
            return _All((k, self.nodes[p - 1]) for k, p in enumerate(self.places) if p).put(key, node)
        else:
            self.nodes.append(node)
            self.places[key] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class _All:
    """A place for the child of every byte."""

    __slots__ = ("nodes",)

    def __init__(self, children):
        self.nodes: list[Node | None] = [None] * 256
        for key, node in children:
            self.nodes[key] = node

    def get(self, key: int) -> Node | None:
        return self.nodes[key]

    def put(self, key: int, node: Node) -> _All:
        self.nodes[key] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The keys that share some bytes: `path` leads here from the node above, and `ends` are the members whose key ends here.

    `sums` adds up the values of all members below, and `least` is the smallest of these.
    """

    __slots__ = ("path", "children", "ends", "sums", "least")

    def __init__(self, path: bytes, sums: list[int], least: int):
        self.path, self.children, self.ends, self.sums, self.least = path, _Few(), [], sums, least


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes `path` shares with `key` from `at` on."""
    for i, (a, b) in enumerate(zip(path, memoryview(key)[at:], strict=False)):
        if a != b:
            return i
    return min(len(path), len(key) - at)


class RadixTree:
    """Counts members by every beginning of their keys, which are whole parts of `width` bytes in a row."""

    def __init__(self, width: int):
        self.width, self.root = width, None

    def add(self, key: bytes, member: int, values: tuple[int, ...]) -> None:
        if self.root is None:
            self.root = Node(b"", [0] * len(values), member)
        node, at = self.root, 0
        while True:
            for i, value in enumerate(values):
                node.sums[i] += value
            node.least = min(node.least, member)
            if at == len(key):
                node.ends.append(member)
                return
            below = node.children.get(key[at])
            if below is None:
                below = Node(key[at:], [0] * len(values), member)
                node.children = node.children.put(key[at], below)
            elif not key.startswith(below.path, at):
                shared = _shared(below.path, key, at)
                upper = Node(below.path[:shared], list(below.sums), below.least)
                below.path = below.path[shared:]
                upper.children.put(below.path[0], below)
                node.children = node.children.put(key[at], upper)
                below = upper
            node, at = below, at + len(below.path)

    def parts(self, top, step) -> Iterator[tuple]:
        """(name, the name above, depth, last part, node, whether keys end here) for each different beginning of whole parts.

        The empty beginning is called `top`, and any other `step(name above, last part)`.
        """
        if self.root is None:
            return
        yield top, None, 0, b"", self.root, True
        waiting = [(node, top, 0, b"") for node in self.root.children]
        while waiting:
            node, name, depth, begun = waiting.pop()
            path, at = begun + node.path, 0
            while at + self.width <= len(path):
                part = path[at : at + self.width]
                at, depth, above, name = at + self.width, depth + 1, name, step(name, part)
                yield name, above, depth, part, node, at == len(path)
            waiting += [(child, name, depth, path[at:]) for child in node.children]
