"""A fixed-size Bloom filter that lets tasks check whether a later document looks up a key.

Keys are 64-bit hashes. There are no false negatives, but rare false positives require an exact
check afterwards.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key's top 20 bits select a 64-bit word; lower 6-bit groups each select a bit in that word.
_WORD_SHIFT = 44
_BIT_SHIFTS = (8, 14, 20, 26, 32, 38)


class KeyBloomFilter:
    """A 16 MB broadcast Bloom filter built from any number of ``(key, doc_id)`` lookups.

    Each word of the filter is stored with the maximum ``doc_id`` that looks up any of its keys.
    """

    def __init__(self, lookups: DataFrame) -> None:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
        )
        by_word = lookups.groupBy(
            F.shiftrightunsigned("key", _WORD_SHIFT).alias("word")
        )
        populated_words = by_word.agg(
            F.bit_or(F.expr(mask)).alias("bits"), F.max("doc_id")
        ).toArrow()
        word_indices, *values = (
            column.to_numpy() for column in populated_words.columns
        )
        table = np.zeros((2, 2 ** (64 - _WORD_SHIFT)), np.int64)
        table[:, word_indices] = values
        self._table = lookups.sparkSession.sparkContext.broadcast(table)

    def passing(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the indices of keys that a document with a higher ``doc_id`` may look up."""
        bits, max_doc_ids = self._table.value
        word_indices = (keys.view(np.uint64) >> _WORD_SHIFT).view(np.int64)
        masks = bits[word_indices]
        candidates = np.flatnonzero(masks)
        for shift in _BIT_SHIFTS:
            bit = (keys[candidates] >> shift) & 63
            candidates = candidates[(masks[candidates] >> bit) & 1 == 1]
        return candidates[doc_ids[candidates] < max_doc_ids[word_indices[candidates]]]
