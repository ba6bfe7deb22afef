"""Compressed tries of whole texts that know the smallest id of each text."""

from __future__ import annotations

from collections.abc import Iterator


class _Node:
    """``label`` leads here; ``smallest`` is set where a text ends."""

    __slots__ = ("label", "children", "smallest", "times")

    def __init__(self, label: bytes):
        self.label, self.children = label, {}
        self.smallest: int | None = None
        self.times = 0


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A radix tree over the bytes of texts; ``size`` counts the bytes it holds."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def insert(self, text: bytes, doc_id: int, times: int = 1) -> _Node:
        """Add a text; the node returned holds the smallest id seen for it."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.size += len(child.label)
            elif not text.startswith(child.label, at):
                shared = _common(child.label, text[at:at + len(child.label)])
                upper = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        node.smallest = doc_id if node.smallest is None else min(node.smallest, doc_id)
        node.times += times
        return node

    def repeated(self) -> Iterator[tuple[bytes, int, int]]:
        """(text, smallest id, times) of every text added more than once."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            if node.times > 1:
                yield text, node.smallest, node.times
            stack += [(child, text) for child in node.children.values()]


def renewed(trie: TextTrie, most_bytes: int) -> TextTrie:
    """``trie``, or once it holds ``most_bytes`` a new one with its most repeated texts."""
    if trie.size < most_bytes:
        return trie
    fresh = TextTrie()
    for text, doc_id, times in sorted(trie.repeated(), key=lambda x: -x[2]):
        if fresh.size + len(text) > most_bytes // 2:
            break
        fresh.insert(text, doc_id, times)
    return fresh
