"""A set of hashes as a bitmap of fixed size, put together by the executors and small enough to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap(rows: DataFrame, value: Column, bits: int) -> bytes:
    """A bit for the last digits of each `value`; the driver gets `bits` bits at most. `bits` is a power of two from 32768 on."""
    place = value.bitwiseAND(F.lit(bits - 1)) + 1
    buckets = rows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for r in buckets.collect():
        out[(r.bucket - 1) * len(r.bits) : r.bucket * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out.tobytes()


def held_in(bitmap: bytes, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned hash is set; always so for those that the bitmap was made from."""
    bits = np.frombuffer(bitmap, np.uint8)
    place = (hashes & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
