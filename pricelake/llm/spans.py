"""Arrow strings cut out of a block of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricelake.llm.words import TextBlock


def span_strings(block: TextBlock, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes from each ``start`` up to its ``end`` as strings."""
    size = end - start
    offsets = np.zeros(len(size) + 1, dtype=np.int64)
    np.cumsum(size, out=offsets[1:])
    at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(
        len(size), pa.py_buffer(offsets), pa.py_buffer(block.data[at])).cast(pa.string())
