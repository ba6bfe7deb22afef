"""A minimal acyclic transducer from sorted terms to their ordinals.

States that accept the same endings are one state, so suffixes are stored once
like prefixes.  An edge carries the number of terms that come before all terms
behind it; the sum along a term's path is the term's place in sorted order.
Many terms walk the transducer at once, one byte per step.
"""

from __future__ import annotations

import numpy as np

from pricelake.llm.words import mix

_LABEL = np.uint64(0xD6E8FEB86659FD93)


class Transducer:
    """Accepts the given terms: distinct, not empty, in the order of their bytes."""

    def __init__(self, terms: list[bytes]):
        data = np.frombuffer(b"".join(terms), dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, terms), np.int64, len(terms)))
        starts = np.append(0, ends)[:-1].astype(np.int64)
        self._build(data, starts, ends)
        if not np.array_equal(self.ordinals(data, starts, ends), np.arange(len(terms))):
            raise ValueError("terms must be distinct, not empty and sorted by their bytes")

    def _build(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        # A plain tree first, one level per byte; terms with a common prefix are neighbours.
        node, alive = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
        parents, labels, levels = [np.zeros(1, np.int64)], [np.zeros(1, np.uint8)], [0, 1]
        while True:
            depth = len(levels) - 2
            alive = alive[ends[alive] - starts[alive] > depth]
            if not len(alive):
                break
            parent, label = node[alive], data[starts[alive] + depth]
            new = np.ones(len(alive), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])
            node[alive] = levels[-1] + np.cumsum(new) - 1
            parents.append(parent[new])
            labels.append(label[new])
            levels.append(levels[-1] + int(new.sum()))
        parent, label = np.concatenate(parents), np.concatenate(labels)
        final = np.zeros(levels[-1], dtype=bool)
        final[node] = len(starts) > 0
        # From the leaves up: what each node accepts, as a hash and as a number of terms.
        accepts, below = final.astype(np.uint64), final.astype(np.int64)
        for first, last in zip(levels[-2:0:-1], levels[:1:-1], strict=True):
            part = slice(first, last)
            np.add.at(accepts, parent[part],
                      mix(accepts[part] * _LABEL + label[part].astype(np.uint64) + np.uint64(1)))
            np.add.at(below, parent[part], below[part])
        _, kept, state = np.unique(accepts, return_index=True, return_inverse=True)
        self.final, self.root = final[kept], int(state[0])
        # The edges of one node per state, by state and label.
        stands = np.zeros(len(parent), dtype=bool)
        stands[kept] = True
        edge = 1 + np.flatnonzero(stands[parent[1:]])
        source = state[parent[edge]]
        order = np.lexsort((label[edge], source))
        edge, source = edge[order], source[order]
        self.target = state[edge].astype(np.int32)
        before = np.cumsum(below[edge]) - below[edge]
        opens = np.searchsorted(source, source)
        self.skip = before - before[opens] + self.final[source] if len(edge) else before
        # Four words of 64 bits per state say which labels it has an edge for.
        slot = source * 4 + (label[edge] >> 6)
        self.labels = np.zeros(4 * len(kept), dtype=np.uint64)
        np.add.at(self.labels, slot, np.uint64(1) << (label[edge] & 63).astype(np.uint64))
        self.first = np.searchsorted(slot, np.arange(4 * len(kept))).astype(np.int32)

    def _walk(self, data, starts, ends, state, ordinal) -> tuple[np.ndarray, np.ndarray]:
        """State (-1 where there is no path) and ordinal after each span of ``data``."""
        state, ordinal = state.astype(np.int64), ordinal.astype(np.int64)
        alive, at = np.flatnonzero((starts < ends) & (state >= 0)), 0
        while len(alive):
            byte = data[starts[alive] + at].astype(np.uint64)
            slot = state[alive] * 4 + (byte >> np.uint64(6)).astype(np.int64)
            bit = np.uint64(1) << (byte & np.uint64(63))
            labels = self.labels[slot]
            has = (labels & bit) > 0
            state[alive[~has]] = -1
            alive, slot, labels, bit = alive[has], slot[has], labels[has], bit[has]
            edge = self.first[slot] + np.bitwise_count(labels & (bit - np.uint64(1)))
            state[alive] = self.target[edge]
            ordinal[alive] += self.skip[edge]
            at += 1
            alive = alive[starts[alive] + at < ends[alive]]
        return state, ordinal

    def after(self, prefix: bytes) -> tuple[int, int]:
        """State and ordinal behind ``prefix``, from which ``ordinals`` can go on."""
        state, ordinal = self._walk(np.frombuffer(prefix, dtype=np.uint8), np.zeros(1, np.int64),
                                    np.full(1, len(prefix)), np.full(1, self.root), np.zeros(1, np.int64))
        return int(state[0]), int(ordinal[0])

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 state: np.ndarray | None = None, ordinal: np.ndarray | None = None) -> np.ndarray:
        """The ordinal of the term in each span of ``data``, -1 for other spans."""
        state = np.full(len(starts), self.root) if state is None else state
        ordinal = np.zeros(len(starts), np.int64) if ordinal is None else ordinal
        state, ordinal = self._walk(data, starts, ends, state, ordinal)
        accepted = (state >= 0) & self.final[state]
        return np.where(accepted, ordinal, -1)
