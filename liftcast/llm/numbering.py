"""Encode the words, lines and sliding windows of a text as integer ids that match only when the items are equal.

Long texts are processed in chunks, so their words are never all in memory as Python objects at once. The retained
data takes at most 16 bytes per word.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_END = re.compile(rb"\s")
LINE_END = re.compile(rb"\n")

_PART_BYTES = 2**19
_WINDOWS_AT_ONCE = 2**18
_KEY_BITS = 63


def parts(text: bytes, boundary: re.Pattern = WORD_END) -> Iterator[bytes]:
    """Split ``text`` into one or more chunks, each ending at the first ``boundary`` past the target chunk size."""
    start = 0
    while match := boundary.search(text, start + _PART_BYTES):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def numbered(chunks: Iterable[list[bytes]]) -> np.ndarray:
    """Dictionary-encode the items of all chunks as dense, zero-based integer ids."""
    chunk_ids, previous_vocabularies, vocabulary, id_counter = [], [], {}, count()
    for items in chunks:
        if vocabulary:
            previous_vocabularies.append(pa.array(list(vocabulary), pa.binary()))
        vocabulary = defaultdict(id_counter.__next__)
        chunk_ids.append(
            np.fromiter(map(vocabulary.__getitem__, items), np.int32, len(items))
        )
    if previous_vocabularies:
        # Each chunk was encoded with its own vocabulary. Dense-rank the combined vocabularies so equal items share an id.
        all_items = pa.concat_arrays(
            [*previous_vocabularies, pa.array(list(vocabulary), pa.binary())]
        )
        ranks = pc.rank(all_items, tiebreaker="dense").to_numpy().astype(np.int32) - 1
        chunk_ids = [ranks[ids] for ids in chunk_ids]
    return np.concatenate(chunk_ids)


def windows(ids: np.ndarray, size: int) -> np.ndarray:
    """Rank each sliding window of ``size`` ids (``size`` >= 2). Equal windows share a rank, leaving a gap after it.

    Each pass packs as many shorter windows as fit into one key, so short texts need fewer passes than long ones.
    """
    ranks = ids.copy()
    current_size = 1
    bits = max(len(ids).bit_length(), 1)
    while current_size < size:
        next_size = min(current_size * (_KEY_BITS // bits), size)
        offsets = [
            *range(0, next_size - current_size, current_size),
            next_size - current_size,
        ]
        ranks = _rank_tuples(ranks, offsets, bits)
        current_size = next_size
        if ranks is None:
            return np.arange(len(ids) - size + 1, dtype=np.int32)
    return ranks


def distinct(ids: np.ndarray) -> int:
    return int(np.count_nonzero(_mark_used_numbers(ids))) - 1


def is_repeated(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the ``windows`` that occur more than once. Only duplicates leave the next rank unused."""
    return ~_mark_used_numbers(ranks)[1:][ranks]


def _mark_used_numbers(ids: np.ndarray) -> np.ndarray:
    is_used = np.zeros(len(ids) + 1, bool)
    is_used[ids] = is_used[-1] = True
    return is_used


def _rank_tuples(ids: np.ndarray, offsets: list[int], bits: int) -> np.ndarray | None:
    """Overwrite ``ids`` with the ranks of their tuples at ``offsets``, or return None if all tuples are unique."""
    num_tuples = max(len(ids) - offsets[-1], 0)

    def pack_keys(start: int, end: int) -> np.ndarray:
        keys = ids[start:end].astype(np.int64)
        for offset in offsets[1:]:
            keys <<= bits
            keys |= ids[start + offset : end + offset]
        return keys

    sorted_keys = pack_keys(0, num_tuples)
    sorted_keys.sort()
    if (sorted_keys[1:] != sorted_keys[:-1]).all():
        return None
    for start in range(0, num_tuples, _WINDOWS_AT_ONCE):
        batch_keys = pack_keys(start, min(start + _WINDOWS_AT_ONCE, num_tuples))
        order = batch_keys.argsort()
        ids[start + order] = sorted_keys.searchsorted(batch_keys[order])
    return ids[:num_tuples]
