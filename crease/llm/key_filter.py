"""A bit filter over 64-bit keys: small enough for every worker, it lets all given keys pass and stops
most others. What passes is confirmed later by a join, so the filter only saves work."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27
"""The filter takes at most 16 MB; beyond that it only lets more of the other keys pass."""
BITS_PER_KEY = 32


def key_filter(keys: DataFrame) -> np.ndarray:
    """Filter over the only column of ``keys`` (long). Its bits are merged in Spark, 64 to a row."""
    column = keys.columns[0]
    bits = min(MOST_BITS, 1 << max(10, (BITS_PER_KEY * keys.count()).bit_length()))
    slots = keys.select(F.col(column).bitwiseAND(F.lit(bits - 1)).alias("slot"))
    words = slots.select(F.shiftright("slot", 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
    marked = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    known = np.zeros(bits // 64, dtype=np.int64)
    known[marked["at"].to_numpy()] = marked["bits"].to_numpy()
    return known.view(np.uint8)


def passing(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (uint64) may be one of the filter's."""
    at = keys & np.uint64(len(known) * 8 - 1)
    return (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).view(bool)
