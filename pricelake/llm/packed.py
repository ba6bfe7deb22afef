"""Many small entries as few Spark rows of packed arrays.

A row holds what one batch has for one part of the key space, so Spark still
deals out, moves and retries the work, but handles thousands of entries at a
time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def dealt_schema(n_arrays: int) -> str:
    return "part int, " + ", ".join(f"array{k} binary" for k in range(n_arrays))


def dealt(key: np.ndarray, n_parts: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """One row per part, with the entries whose ``key`` leaves that remainder.

    Entries of a part stay in order.
    """
    part = (key % np.uint64(n_parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(n_parts + 1))
    parts = np.flatnonzero(np.diff(cuts))
    columns = [pa.array([x[order[cuts[p]:cuts[p + 1]]].tobytes() for p in parts], pa.binary())
               for x in arrays]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), *columns],
                                      ["part", *(f"array{k}" for k in range(len(arrays)))])


def gathered(batches: Iterable[pa.RecordBatch], *types: str) -> list[np.ndarray]:
    """The entries of all rows, an array for each of ``types``."""
    held: list[list[np.ndarray]] = [[np.empty(0, t)] for t in types]
    for batch in batches:
        for k, kind in enumerate(types):
            held[k] += [np.frombuffer(x, kind) for x in batch.column(f"array{k}").to_pylist()]
    return [np.concatenate(x) for x in held]


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the sum of each of ``values`` for them."""
    if not len(keys):
        return [keys, *values]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return [keys[start], *(np.add.reduceat(v[order], start) for v in values)]
