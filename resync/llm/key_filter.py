"""Fixed-size bitmaps that tell tasks which 64-bit keys may be in a set.

A key that is in the set always hits; others hit rarely while the set is small against
``BITS`` and more often beyond, so callers must stay right when any key hits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
_ROW_BITS = 1 << 15  # what one bitmap of Spark's holds


class KeyFilter:
    """A bitmap over the leading ``BITS`` bits of hashed keys: 16 MB whatever the set."""

    def __init__(self) -> None:
        self.bytes = np.zeros(1 << (BITS - 3), np.uint8)

    def __getstate__(self) -> bytes:
        return pa.compress(pa.py_buffer(self.bytes), "zstd", asbytes=True)  # mostly zeros on the way to tasks

    def __setstate__(self, packed: bytes) -> None:
        self.bytes = np.frombuffer(pa.decompress(packed, 1 << (BITS - 3), "zstd"), np.uint8)

    def hit(self, keys: np.ndarray) -> np.ndarray:
        bit = (keys.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.bytes[bit >> 3] >> (bit & 7) & 1).astype(bool)


def build_filters(keys: DataFrame, *conditions: Column, key: str = "key") -> list[KeyFilter]:
    """One filter per condition, of the keys (evenly spread hashes) that meet it."""
    bit = F.shiftrightunsigned(key, 64 - BITS) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(*(
        F.bitmap_construct_agg(F.when(c, F.bitmap_bit_position(bit))).alias(f"f{i}")
        for i, c in enumerate(conditions))).collect()
    filters = [KeyFilter() for _ in conditions]
    for row in rows:
        part = slice((row.bucket - 1) * _ROW_BITS // 8, row.bucket * _ROW_BITS // 8)
        for i, made in enumerate(filters):
            made.bytes[part] = np.frombuffer(row[f"f{i}"], np.uint8)
    return filters
