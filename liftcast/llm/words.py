"""Dictionary-encode the words in a batch of texts so that NumPy can hash and compare n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from liftcast.llm.arrays import flatten_binary_array, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch's words in order, stored as ``ids`` into ``vocabulary``. Text ``i`` starts at offset ``bounds[i]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split binary texts on ASCII whitespace and dictionary-encode the words."""
        data, text_offsets = flatten_binary_array(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        follows_boundary = np.append(True, ~in_word)
        follows_boundary[text_offsets] = True
        is_word_start = in_word & follows_boundary[:-1]
        word_bytes = data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    def starts(self, ngram_size: int) -> np.ndarray:
        """Return the start positions of all n-grams that do not cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        )

    def hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each position. Hashes are stable across batches."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )[self.ids]
        hashes = np.zeros(max(len(self.ids) - ngram_size + 1, 0), np.uint64)
        for offset in range(ngram_size):
            hashes ^= word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Return the n-grams that begin at ``starts``, with words joined by single spaces."""
        lengths = np.broadcast_to(lengths, starts.shape)
        words = self.vocabulary.take(self.ids[concat_ranges(starts, lengths)])
        word_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )
