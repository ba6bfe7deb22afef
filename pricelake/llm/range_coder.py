"""Entropy coding of symbol sequences with a range asymmetric numeral system.

A segment has one table of symbol frequencies.  Its symbols are cut into
blocks, and each block is spread over ``LANES`` coder states that take turns.
All states of all blocks advance together as numpy arrays.  A block can be
decoded by itself from its checkpoint: where its words begin and the states to
start from; its checksum tells whether the result is right.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 32
STEPS = 1024
PRECISION = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)


@dataclass(frozen=True)
class Segment:
    """``symbols`` and ``frequencies`` are the table, the rest is per block."""

    size: int
    steps: int
    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    offsets: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts brought to a sum of ``2**PRECISION``, none below 1."""
    whole = 1 << PRECISION
    out = np.maximum(counts * whole // counts.sum(), 1)
    over = int(out.sum()) - whole
    order = np.argsort(-out, kind="stable")
    if over <= 0:
        out[order[0]] -= over
        return out
    spare = np.cumsum(out[order] - 1)
    take = np.diff(np.minimum(spare, over), prepend=0)
    out[order] -= take
    return out


def encode(values: np.ndarray) -> Segment:
    """Encode at most ``2**PRECISION`` different 16-bit symbols."""
    symbols, index, counts = np.unique(values, return_inverse=True, return_counts=True)
    steps = min(STEPS, max(1, -(-len(values) // LANES)))
    n_blocks = -(-len(values) // (LANES * steps))
    if not n_blocks:
        none = np.empty(0, np.int64)
        return Segment(0, steps, symbols, counts, np.empty((0, LANES), np.uint64),
                       np.zeros(1, np.int64), none, np.empty(0, np.uint32))
    frequency = scaled(counts)
    begin = np.cumsum(frequency) - frequency
    filled = np.full(n_blocks * steps * LANES, counts.argmax())
    filled[:len(values)] = index
    turns = np.ascontiguousarray(filled.reshape(n_blocks, steps, LANES).swapaxes(0, 1))
    freq, low = frequency.astype(np.uint64), begin.astype(np.uint64)
    state = np.full((n_blocks, LANES), _LOW)
    words = np.empty(turns.shape, dtype=np.uint32)
    spilt = np.empty(turns.shape, dtype=bool)
    for t in range(steps - 1, -1, -1):
        f = freq[turns[t]]
        full = state >= f << np.uint64(63 - PRECISION)
        words[t], spilt[t] = state, full
        state = np.where(full, state >> _WORD, state)
        times = state // f
        state = (times << _BITS) + (state - times * f) + low[turns[t]]
    payload = words.swapaxes(0, 1)[spilt.swapaxes(0, 1)]
    offsets = np.append(0, np.cumsum(spilt.sum(axis=(0, 2))))
    size = steps * LANES
    sums = np.array([zlib.crc32(values[k * size:(k + 1) * size].astype("<u2").tobytes())
                     for k in range(n_blocks)], dtype=np.int64)
    return Segment(len(values), steps, symbols, frequency, state, offsets, sums, payload)


def decode(segment: Segment, first: int = 0, last: int | None = None) -> np.ndarray:
    """The symbols of the blocks from ``first`` up to ``last``, or of all blocks."""
    state = segment.states[first:last].copy()
    if not len(state):
        return np.empty(0, np.uint16)
    freq = segment.frequencies.astype(np.uint64)
    low = np.cumsum(freq, dtype=np.uint64) - freq
    slots = np.repeat(np.arange(len(freq)), segment.frequencies)
    at = segment.offsets[first:first + len(state)].copy()
    words = np.append(segment.words, np.uint32(0)).astype(np.uint64)
    out = np.empty((segment.steps, *state.shape), dtype=np.int64)
    for t in range(segment.steps):
        slot = state & np.uint64((1 << PRECISION) - 1)
        index = slots[slot.astype(np.int64)]
        out[t] = index
        state = freq[index] * (state >> _BITS) + slot - low[index]
        short = state < _LOW
        place = np.cumsum(short, axis=1)
        next_word = words[np.where(short, at[:, None] + place - 1, len(words) - 1)]
        state = np.where(short, state << _WORD | next_word, state)
        at += place[:, -1]
    values = segment.symbols[out.swapaxes(0, 1)].reshape(len(state), -1).astype(np.uint16)
    size = values.shape[1]
    end = segment.size - first * size
    for k, block in enumerate(values):
        held = block[:max(end - k * size, 0)].astype("<u2").tobytes()
        if zlib.crc32(held) != segment.checksums[first + k]:
            raise ValueError(f"block {first + k} does not match its checksum")
    return values.ravel()[:end]
