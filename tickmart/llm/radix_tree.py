"""An adaptive radix tree (Leis, Kemper and Neumann, 2013) over byte strings, for use in one task.

A node branches on one byte. Its children are stored in the smallest of four layouts that fits, and
move to the next size when it is full. Path compression avoids nodes for non-branching paths.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator


class Node4:
    """Up to 4 children and their key bytes, in parallel arrays sorted by byte."""

    __slots__ = ("_bytes", "_children")
    capacity = 4

    def __init__(self):
        self._bytes, self._children = bytearray(), []

    def __len__(self) -> int:
        return len(self._children)

    def find(self, byte: int) -> "Node | None":
        index = self._bytes.find(byte)
        return self._children[index] if index >= 0 else None

    def add(self, byte: int, child: "Node") -> None:
        index = bisect_left(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._children.insert(index, child)

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return zip(self._bytes, self._children)


class Node16(Node4):
    """Up to 16 children, in the same layout as ``Node4``."""

    __slots__ = ()
    capacity = 16


class Node48:
    """Up to 48 children in insertion order, with an index from each byte value to its slot."""

    __slots__ = ("_children", "_slots")
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children = [None]

    def __len__(self) -> int:
        return len(self._children) - 1

    def find(self, byte: int) -> "Node | None":
        return self._children[self._slots[byte]]

    def add(self, byte: int, child: "Node") -> None:
        self._slots[byte] = len(self._children)
        self._children.append(child)

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return (
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        )


class Node256:
    """Up to 256 children, indexed directly by byte value."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self):
        self._children = [None] * 256

    def __len__(self) -> int:
        return 256 - self._children.count(None)

    def find(self, byte: int) -> "Node | None":
        return self._children[byte]

    def add(self, byte: int, child: "Node") -> None:
        self._children[byte] = child

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return ((byte, child) for byte, child in enumerate(self._children) if child)


_NEXT_NODE_TYPE = {Node4: Node16, Node16: Node48, Node48: Node256}


class Node:
    """The node for the prefix ``key[:depth]``. Compressed path bytes are read from the key."""

    __slots__ = ("children", "depth", "key", "value")

    def __init__(self, key: bytes, depth: int, value: object = None, children=None):
        self.key = key
        self.depth = depth
        self.value = value
        self.children = children

    def adopt(self, child: "Node") -> None:
        if self.children is None:
            self.children = Node4()
        elif len(self.children) == self.children.capacity:
            old_children, self.children = (
                self.children,
                _NEXT_NODE_TYPE[type(self.children)](),
            )
            for byte, existing_child in old_children.items():
                self.children.add(byte, existing_child)
        self.children.add(child.key[self.depth], child)

    def shorten(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving the suffix into a child node."""
        suffix_node = Node(self.key, self.depth, self.value, self.children)
        self.depth, self.value, self.children = depth, None, None
        self.adopt(suffix_node)


class RadixTree:
    """A map from byte strings to values. A key may be empty or a prefix of another key."""

    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: object) -> None:
        node = self.root
        while node.depth < len(key):
            child = (
                None if node.children is None else node.children.find(key[node.depth])
            )
            if child is None:
                node.adopt(child := Node(key, len(key)))
            elif (
                prefix_length := common_prefix_length(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                child.shorten(prefix_length)
            node = child
        node.value = value

    def prefixes(self, width: int) -> Iterator[tuple[int, bytes, object]]:
        """Yield each distinct prefix whose length is a multiple of ``width``, in sorted preorder.

        Each item holds that multiple, a key with the prefix, and the value if the prefix is itself
        a key. A branch between two such depths yields nothing; a compressed path may yield several.
        """
        stack = [(self.root, -1)]
        while stack:
            node, parent_depth = stack.pop()
            for units in range(parent_depth // width + 1, node.depth // width + 1):
                yield units, node.key, (
                    node.value if units * width == node.depth else None
                )
            if node.children is not None:
                children = [(child, node.depth) for _, child in node.children.items()]
                stack.extend(reversed(children))


def common_prefix_length(left: bytes, right: bytes, start: int, stop: int) -> int:
    """Return the common prefix length, capped at ``stop``. Bytes before ``start`` must match."""
    stop = min(stop, len(left), len(right))
    diff_bits = int.from_bytes(left[start:stop]) ^ int.from_bytes(right[start:stop])
    return stop - (diff_bits.bit_length() + 7) // 8
