"""Content-defined sharding of fixed-length windows.

Each window of ``length`` bytes is assigned an *anchor*, a substring slightly over half its length, based only on
the window's content. Identical windows therefore have identical anchors regardless of position. Consecutive
windows usually share an anchor and form a *segment*. Anchors are selected with the mod-minimizer of
Groot Koerkamp and Pibiri (2024).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.llm.arrays import flatten_binary_array, runs, find_runs
from liftcast.llm.execution import Batches, map_arrow_batches, stored
from liftcast.runtime import get_shuffle_partitions

MIN_WINDOW_BYTES = 16
DIRECT_BUCKETS = 2**14
PASSAGE_SCHEMA = "doc_id bigint, start int, bytes binary"

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BLOCK = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_TEXT_BYTES_PER_BUCKET = 24 * 2**20
_POSTINGS_SCHEMA = "bucket int, key array<int>, doc_id array<bigint>, place array<int>"
_WINDOWS_PER_PASSAGE = 2048
_PASSAGE_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int32(), "bytes": pa.binary()}
)


def _count_anchor_positions(length: int) -> int:
    """Return the number of positions in a window at which its anchor can start."""
    return (length - _WORD_BYTES + 1) // 2


@dataclass(frozen=True)
class _Segments:
    """The segments of a batch of texts. Positions are byte offsets from the start of the batch."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_start: np.ndarray
    anchor_hash: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray, length: int) -> "_Segments":
        padded = np.append(data, np.zeros(length + _WORD_BYTES, np.uint8))
        words = np.ndarray(len(data) + length, "<u8", padded, strides=1)
        anchor_offsets = np.empty(len(data), np.int32)
        for block_start in range(0, len(data), _WINDOWS_PER_BLOCK):
            count = min(_WINDOWS_PER_BLOCK, len(data) - block_start)
            anchor_offsets[block_start : block_start + count] = _compute_anchor_offsets(
                words[block_start:], count, _count_anchor_positions(length)
            )

        window_ends = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = anchor_offsets[1:] != anchor_offsets[:-1] - 1
        is_start[text_offsets] = is_start[window_ends] = True
        starts, window_counts = find_runs(is_start[:-1])
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        is_complete = starts < window_ends[text_indices]
        anchor_starts = (starts + anchor_offsets[starts])[is_complete]

        hashes = np.zeros(len(anchor_starts), np.uint64)
        last_word_offset = length - _count_anchor_positions(length) + 1 - _WORD_BYTES
        for word_offset in [*range(0, last_word_offset, _WORD_BYTES), last_word_offset]:
            hashes = (hashes ^ words[anchor_starts + word_offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return cls(
            text_indices[is_complete],
            starts[is_complete],
            window_counts[is_complete],
            anchor_starts,
            hashes,
        )


def _compute_anchor_offsets(
    words: np.ndarray, num_windows: int, num_positions: int
) -> np.ndarray:
    """Return each window's offset of the minimum hash in its first ``2 * num_positions`` words, mod ``num_positions``."""
    span = 2 * num_positions
    positions = np.arange(num_windows + span - 1, dtype=np.uint64)
    min_hashes = (
        words[: len(positions)] * _HASH_MULTIPLIER & ~_POSITION_MASK | positions
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    offsets = ((min_hashes & _POSITION_MASK) - positions[:num_windows]).astype(np.int32)
    return offsets - np.int32(num_positions) * (offsets >= num_positions)


def segments(passages: DataFrame, length: int) -> DataFrame:
    """Split document passages into overlapping segments, each with its ``anchor`` hash."""

    def split_into_segments(batches: Batches) -> Batches:
        for batch in batches:
            data, text_offsets = flatten_binary_array(batch["bytes"])
            batch_segments = _Segments.of(data, text_offsets, length)
            raw_bytes = data.tobytes()
            spans = map(
                slice,
                batch_segments.start.tolist(),
                (batch_segments.start + batch_segments.windows + length - 1).tolist(),
            )
            shifts = batch["start"].to_numpy() - text_offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(batch_segments.text),
                    "start": (
                        batch_segments.start + shifts[batch_segments.text]
                    ).astype(np.int32),
                    "bytes": pa.array(map(raw_bytes.__getitem__, spans), pa.binary()),
                    "anchor": batch_segments.anchor_hash.view(np.int64),
                }
            )

    return map_arrow_batches(
        passages.select("doc_id", "start", "bytes"),
        split_into_segments,
        f"{PASSAGE_SCHEMA}, anchor bigint",
    )


def find_candidate_passages(
    texts: DataFrame, length: int, direct_buckets: int = DIRECT_BUCKETS
) -> DataFrame:
    """Return the passages around anchors that occur in multiple documents, given ``doc_id`` and ``bytes`` columns.

    Any window shared by two documents lies within such a passage in both, so the rest need not be indexed.

    Anchors are shuffled as one row per batch and bucket, and the bucket count grows with the corpus. Above
    ``direct_buckets`` (about 400 GB of text) those rows would be nearly empty, so the shuffle runs in two stages:
    each batch sends one row per bucket range to an intermediate group, a *relay*, which regroups the rows of many
    batches by target bucket. The result is the same either way.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        3 * get_shuffle_partitions(texts.sparkSession),
    )
    if buckets <= direct_buckets:
        postings = map_arrow_batches(
            texts, partial(_build_postings, length, buckets, 1), _POSTINGS_SCHEMA
        )
    else:
        build_range_postings = partial(
            _build_postings, length, buckets, math.isqrt(buckets) + 1
        )
        relays = map_arrow_batches(
            texts, build_range_postings, f"{_POSTINGS_SCHEMA}, target array<int>"
        ).groupBy("bucket")
        postings = relays.applyInArrow(_route_postings, _POSTINGS_SCHEMA)
    shared_anchors = postings.groupBy("bucket").applyInArrow(
        _find_shared_anchors, "doc_id bigint, place int"
    )
    anchor_positions = stored(
        shared_anchors.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    return map_arrow_batches(
        texts.join(anchor_positions, "doc_id"),
        partial(_extract_passages, length),
        PASSAGE_SCHEMA,
    )


def _is_in_multiple_documents(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key occurs in more than one document. ``keys`` must be sorted."""
    run_starts, run_lengths = runs(keys)
    return np.repeat(
        np.minimum.reduceat(doc_ids, run_starts)
        < np.maximum.reduceat(doc_ids, run_starts),
        run_lengths,
    )


def _build_postings(
    length: int, buckets: int, buckets_per_row: int, batches: Batches
) -> Batches:
    """Group each batch's anchors into one row per hash bucket, or per bucket range with each anchor's ``target``.

    An anchor that occurs in multiple documents of a batch is detected as shared in whichever bucket receives its
    entries. To avoid skew from frequent anchors, those entries go to a salted bucket and only one representative
    goes to the unsalted bucket. Each range has as many relays as buckets and the same salt selects the relay, so a
    relay receives no more data than a bucket does.
    """
    for batch in batches:
        data, text_offsets = flatten_binary_array(batch["bytes"])
        batch_segments = _Segments.of(data, text_offsets, length)
        if not len(batch_segments.text):
            continue
        hash_order = np.argsort(batch_segments.anchor_hash)
        hashes = batch_segments.anchor_hash[hash_order]
        text_indices = batch_segments.text[hash_order]
        entries = {
            "key": hashes.astype(np.int32),
            "doc_id": batch["doc_id"].to_numpy()[text_indices],
            "place": (
                batch_segments.anchor_start[hash_order] - text_offsets[text_indices]
            ).astype(np.int32),
        }
        unsalted_buckets = (hashes >> np.uint64(32)).astype(np.int64) % buckets
        salt = (int(entries["doc_id"].min()) * int(_HASH_MULTIPLIER) >> 32) % buckets
        is_shared = _is_in_multiple_documents(hashes, entries["doc_id"])
        run_starts = runs(hashes)[0]
        representatives = run_starts[is_shared[run_starts]]

        targets = np.append(
            (unsalted_buckets + salt * is_shared) % buckets,
            unsalted_buckets[representatives],
        )
        entry_indices = np.append(np.arange(len(hashes)), representatives)
        bucket_order = np.argsort(targets << 32 | hash_order[entry_indices])
        targets, entry_indices = (
            targets[bucket_order].astype(np.int32),
            entry_indices[bucket_order],
        )
        entries = {name: values[entry_indices] for name, values in entries.items()}
        if buckets_per_row > 1:
            entries["target"] = targets
        yield _pack_postings(
            targets - targets % buckets_per_row + salt % buckets_per_row, entries
        )


def _pack_postings(
    buckets: np.ndarray, entries: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack entries into list columns, with one row per run of equal ``buckets``."""
    offsets = np.append(runs(buckets)[0], len(buckets)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }
    return pa.record_batch({"bucket": buckets[offsets[:-1]], **list_columns})


def _unpack_postings(postings: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: postings[name].combine_chunks().flatten().to_numpy()
        for name in postings.column_names
        if name != "bucket"
    }


def _route_postings(relay: pa.Table) -> pa.Table:
    entries = _unpack_postings(relay)
    targets = entries.pop("target")
    order = np.argsort(targets, kind="stable")
    return pa.table(
        _pack_postings(
            targets[order], {name: values[order] for name, values in entries.items()}
        )
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    keys, doc_ids, positions = itemgetter("key", "doc_id", "place")(
        _unpack_postings(bucket)
    )
    order = np.argsort(keys)
    shared_indices = np.sort(
        order[_is_in_multiple_documents(keys[order], doc_ids[order])]
    )
    return pa.table(
        {"doc_id": doc_ids[shared_indices], "place": positions[shared_indices]}
    )


def _extract_passages(length: int, batches: Batches) -> Batches:
    for batch in batches:
        passages = [
            (doc_id, start, text[start:end])
            for doc_id, text, positions in zip(
                batch["doc_id"].to_pylist(), batch["bytes"].to_pylist(), batch["places"]
            )
            for start, end in _iter_passage_ranges(
                np.sort(positions.values.to_numpy()), length, len(text)
            )
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(passages, _PASSAGE_ARROW_TYPE))


def _iter_passage_ranges(
    positions: np.ndarray, length: int, text_length: int
) -> Iterator[tuple[int, int]]:
    """Yield bounded-length byte ranges covering every window with an anchor at one of the sorted ``positions``."""
    max_anchor_offset = _count_anchor_positions(length) - 1
    run_starts, run_lengths = find_runs(
        np.append(True, np.diff(positions) > length + max_anchor_offset)
    )
    for first, last in zip(
        positions[run_starts].tolist(), positions[run_starts + run_lengths - 1].tolist()
    ):
        end = min(last + length, text_length)
        for start in range(
            max(first - max_anchor_offset, 0), end - length + 1, _WINDOWS_PER_PASSAGE
        ):
            yield start, min(start + _WINDOWS_PER_PASSAGE + length - 1, end)
