"""Bitmaps of keys, to leave rows without a partner out of a join.

A bitmap says for the lowest bits of a key whether any key of the other side has them. It
never loses a match. It has at least BITS_PER_KEY bits for each key, up to MOST_BITS: with
more keys than that it lets more rows through to the join, which gives the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 8
LEAST_BITS, MOST_BITS = 1 << 24, 1 << 30  # 2 to 128 MB


def key_bitmap(frame: DataFrame, key: str | Column) -> np.ndarray:
    """The bitmap of a 64-bit key column of ``frame``, merged by Spark."""
    wanted = 1 << (BITS_PER_KEY * frame.count()).bit_length()
    size = min(MOST_BITS, max(LEAST_BITS, wanted))
    slot = (F.col(key) if isinstance(key, str) else key).bitwiseAND(size - 1) + 1
    parts = (frame.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).where("part is not null").collect())
    bits = np.zeros(size // 8, dtype=np.uint8)
    for part in parts:
        low = (part["part"] - 1) * 4096
        bits[low:low + 4096] = np.frombuffer(part["bits"], dtype=np.uint8)
    return bits


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key can be among those of the bitmap."""
    slot = keys.view(np.int64) & (len(bits) * 8 - 1)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
