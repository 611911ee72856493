"""A bitmap of fixed size that tells which hashes cannot be in a table.

Tasks use it to leave out rows before a shuffle. The join that follows is exact,
so a crowded bitmap costs time and no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24  # 2^24 bits are 2 MB, however large the table is


def bit_filter(table: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap in which each hash of the long `column` sets one bit."""
    at, bit = f"shiftright(`{column}` & {(1 << bits) - 1}L, 6)", f"shiftleft(1L, cast(`{column}` & 63L AS int))"
    packed = table.select(F.expr(at).alias("at"), F.expr(bit).alias("bit"))
    found = packed.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()  # 2^(bits-6) rows at most
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for each unsigned 64-bit hash that the table doesn't have."""
    slot = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
