"""A fixed-size bit filter over 64-bit keys, to read a large corpus again only for keys that matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 20


class KeyFilter:
    """Passes every key of a table, and some others; once it is full it passes all, which costs only time."""

    def __init__(self, keys: DataFrame):
        bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
        words = keys.groupBy(F.shiftrightunsigned("key", 64 - _WORD_BITS).alias("word")).agg(
            F.bit_or(bit).alias("bits")).toArrow()
        self.bits = np.zeros(1 << _WORD_BITS, np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[keys >> np.uint64(64 - _WORD_BITS)] >> (keys & np.uint64(63)) & np.uint64(1) == 1
