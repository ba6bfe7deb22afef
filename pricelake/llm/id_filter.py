"""A fixed-size filter for 64-bit ids that never misses a member."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


@dataclass(frozen=True)
class IdFilter:
    """One bit for each value of an id's hash, 2 MB whatever it holds.

    It may take a stranger for a member, more often the more ids it holds, so
    what passes must still be joined with the ids themselves.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, ids: DataFrame) -> IdFilter:
        """The filter of column ``id``; Spark gathers the bits in words of 64."""
        slot = F.col("id").bitwiseAND((1 << BITS) - 1)
        words = (ids.select(F.shiftright(slot, 6).cast("int").alias("word"),
                            F.expr(f"shiftleft(1L, cast(id & {63} as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
        bits = np.zeros(1 << BITS - 6, dtype=np.uint64)
        bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(
            dtype=np.int64).astype(np.uint64)
        return cls(bits)

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        """False for ids that are certainly not in the filter."""
        slot = ids.astype(np.uint64) & np.uint64((1 << BITS) - 1)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)]
                >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
