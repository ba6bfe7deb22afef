"""Words and 64-bit hashes of whole text columns, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Texts arrive as Arrow string columns and are worked through in blocks of
about half a megabyte (a longer text is a block of its own), so memory does
not depend on the size of an Arrow batch.  Any span of a block is hashed in
constant time from one running sum: the hash of bytes ``s..e`` is the
polynomial ``sum(byte * B**i)`` shifted back by ``B**-s``, modulo 2**64, and
then mixed.  Equal spans have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1

_is_word = np.ones(256, dtype=bool)
_is_word[[9, 10, 11, 12, 13, 32]] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(size: int) -> list[np.ndarray]:
    """``B**i`` and ``B**-i`` for every i below ``size``, kept between calls."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, BLOCK_BYTES + 1), base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBlock:
    """Some whole texts in one byte array; ``bounds`` holds where each begins."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.n_texts = len(bounds) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word."""
        if not len(self.data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        inside = _is_word[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        first, last = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        begins[first], ends[last] = inside[first], inside[last]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.searchsorted(self.words[0], self.bounds)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_bounds))

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1))
                  * powers(len(self.data))[0][:len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each ``start`` up to its ``end``."""
        back = powers(len(self.data) + 1)[1]
        return mix((self._sums[end] - self._sums[start]) * back[start]
                   + (end - start).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words)

    def shingles(self, size: int, whole_if_shorter: bool = False
                 ) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run of ``size`` words inside one text.

        ``whole_if_shorter`` adds texts of fewer words as one run each.
        """
        word, bounds = self.word_hashes, self.word_bounds
        first = np.empty(0, np.int64)
        hashes = np.empty(0, np.uint64)
        if len(word) >= size:
            first = np.flatnonzero(self.word_text[:len(word) - size + 1]
                                   == self.word_text[size - 1:])
            run = np.zeros(len(word) - size + 1, dtype=np.uint64)
            for k in range(size):
                run = run * _WORD_STEP + word[k:k + len(run)]
            hashes = mix(run[first])
        if whole_if_shorter:
            counts = np.diff(bounds)
            short = np.flatnonzero((counts > 0) & (counts < size))
            if len(short):
                run = np.zeros(len(short), dtype=np.uint64)
                for k in range(size - 1):
                    has = counts[short] > k
                    run[has] = run[has] * _WORD_STEP + word[bounds[short[has]] + k]
                first = np.concatenate([first, bounds[short]])
                hashes = np.concatenate([hashes, mix(run + counts[short].astype(np.uint64))])
                order = np.argsort(first, kind="stable")
                first, hashes = first[order], hashes[order]
        return first, hashes

    def count_bytes(self, marked: np.ndarray) -> np.ndarray:
        """Per text, the bytes for which the 256-entry table ``marked`` is set."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(marked[self.data], out=sums[1:])
        return np.diff(sums[self.bounds])


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string column in order, null read as empty.

    ``lower`` turns the letters A-Z, and no others, into a-z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        part = data[offsets[row]:offsets[end]]
        yield TextBlock(_lower[part] if lower else part, offsets[row:end + 1] - offsets[row], row)
        row = end
