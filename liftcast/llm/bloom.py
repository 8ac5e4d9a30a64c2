"""A Bloom filter built from a DataFrame of hashes, with vectorised membership tests for use in Spark tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key sets six bits of one 64-bit word. With two keys per word, the false positive rate is below 0.1%.
KEYS_PER_WORD = 2

_HASH_SHIFTS = range(0, 36, 6)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, num_keys: int) -> "BloomFilter":
        """Build a filter from the ``hash`` column, sized for ``num_keys``. Only the filter's words are collected."""
        num_words = num_keys // KEYS_PER_WORD + 1
        bit_mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _HASH_SHIFTS
            )
        )
        word_index = (
            F.shiftrightunsigned("hash", _HASH_SHIFTS.stop) % num_words
        ).alias("place")
        nonzero_words = (
            hashes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership, with rare false positives and no false negatives."""
        bit_masks = np.zeros_like(hashes)
        for shift in _HASH_SHIFTS:
            bit_masks |= np.uint64(1) << (hashes >> shift & 63)
        return (
            self.words[(hashes >> _HASH_SHIFTS.stop) % len(self.words)] & bit_masks
            == bit_masks
        )
