"""Exact substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Instead, the text is sharded by content so that
identical windows always land in the same shard (``anchors``), and each shard gets its own array (``suffix_array``).
Identical windows are adjacent in that array, and only those in the earliest document are kept.

Identical text is indexed only once, for its earliest document. Hot anchors that would still skew a shard, such as a
common line that appears in many different contexts, are resharded by individual window. They are detected by
sampling, which affects only partitioning and never the result.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_empty_array
from liftcast.llm.anchors import MIN_WINDOW_BYTES, segments, find_candidate_passages
from liftcast.llm.arrays import flatten_binary_array, concat_ranges, runs, find_runs
from liftcast.llm.execution import (
    Batches,
    configure_session,
    apply_row_udf,
    map_arrow_batches,
    make_temp_column_name,
    stored,
    to_utf8_bytes,
    with_struct_fields,
)
from liftcast.llm.suffix_array import build_suffix_arrays
from liftcast.operators.joins import broadcast_if_small, lookup_join
from liftcast.runtime import get_shuffle_partitions

WINDOW_BYTES = 50
MAX_SHARD_SEGMENTS = 64

_COPIES_PER_SEGMENT = 16
_SAMPLED_SEGMENTS = 8
_BYTES_AT_ONCE = 8 * 2**20
_SEGMENT_BATCH_SIZE = 6000
_SEGMENT_COLUMNS = ["doc_id", "start", "bytes"]


def with_duplicate_spans_removed(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_pieces: int = MAX_SHARD_SEGMENTS
) -> DataFrame:
    """Remove every window of ``length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds or overwrites ``removed`` (maximal removed spans, as ``start`` and ``end`` UTF-8 byte offsets) and
    ``kept_bytes``. Windows are matched against the original input and never cross documents. Null text is treated
    as empty, and long texts are not truncated. Rows with the same id count as one document: they are never
    deduplicated against each other and have the same offsets removed. Rows with a null id are excluded from
    matching. Empty input produces empty output.
    """
    spans_col = make_temp_column_name()
    result_schema = "removed array<struct<start: int, end: int>>, kept_bytes binary"
    has_duplicates = F.size(spans_col) > 0
    result_struct = apply_row_udf(
        lambda: _remove_spans,
        result_schema,
        F.when(has_duplicates, to_utf8_bytes()).otherwise(F.lit(b"")),
        spans_col,
    )
    deduped = with_struct_fields(
        _with_duplicate_spans(docs, spans_col, length, shard_pieces), result_struct
    )
    return deduped.withColumn(
        "kept_bytes",
        F.when(has_duplicates, F.col("kept_bytes")).otherwise(to_utf8_bytes()),
    ).drop(spans_col)


def remove_duplicate_spans(
    docs: DataFrame, length: int = WINDOW_BYTES, shard_pieces: int = MAX_SHARD_SEGMENTS
) -> DataFrame:
    """Remove the same spans as ``with_duplicate_spans_removed`` from ``text``, preserving all rows and columns.

    A multibyte character split by a span boundary is dropped entirely. Null text stays null, and fully duplicated
    text becomes empty. Text without duplicates is unchanged, byte for byte, and is not sent to Python again.
    """

    def deduplicate_text(text: bytes | None, spans: list[int]) -> str | None:
        return (
            None
            if text is None
            else _remove_spans(text, spans)[1].decode(errors="ignore")
        )

    spans_col = make_temp_column_name()
    affected_text = F.when(F.size(spans_col) > 0, F.col("text").cast("binary"))
    deduped_text = F.coalesce(
        apply_row_udf(lambda: deduplicate_text, "string", affected_text, spans_col),
        "text",
    )
    return (
        _with_duplicate_spans(docs, spans_col, length, shard_pieces)
        .withColumn("text", deduped_text)
        .drop(spans_col)
    )


def _with_duplicate_spans(
    docs: DataFrame, name: str, length: int, shard_pieces: int
) -> DataFrame:
    """Add the column ``name`` with each document's sorted duplicate spans, packed as ``start * 2**32 + end``."""
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    configure_session(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("bytes")
    ).dropna(subset="doc_id")
    duplicate_spans = _find_duplicate_spans(texts, length, shard_pieces).repartition(
        "doc_id"
    )
    packed_span = F.col("start").cast("bigint") * 2**32 + F.col("end")
    spans_by_doc = stored(
        duplicate_spans.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(packed_span)).alias(name)
        )
    )
    return lookup_join(docs, spans_by_doc, ["doc_id"]).withColumn(
        name, coalesce_to_empty_array(name)
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, shard_pieces: int
) -> DataFrame:
    """Return the spans to remove, as ``doc_id``, ``start`` and ``end``. Spans may overlap."""
    is_duplicate = F.col("doc_id") > F.col("earliest")
    passages = _with_copy_counts(find_candidate_passages(texts, length))
    originals = passages.where(~is_duplicate)
    anchored_segments = segments(originals, length)
    hot_anchors = _find_hot_anchors(originals, length, shard_pieces)

    hot_segments = _with_copy_counts(
        stored(lookup_join(anchored_segments, hot_anchors, ["anchor"], "left_semi"))
    )
    windows = _with_copy_counts(
        _explode_windows(hot_segments.where(~is_duplicate), length),
        F.col("earliest") < F.col("latest"),
    )
    is_hot_window = F.col("copies") > shard_pieces
    sharded_windows = windows.where(~is_hot_window).select(
        *_SEGMENT_COLUMNS, F.xxhash64("bytes").alias("anchor")
    )

    shards = lookup_join(
        anchored_segments, hot_anchors, ["anchor"], "left_anti"
    ).unionByName(sharded_windows)
    shards = shards.repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    shard_matches = map_arrow_batches(
        shards, partial(_search_shards, length), "doc_id bigint, start int, end int"
    )
    duplicate_dfs = [
        df.where(is_duplicate)
        for df in (passages, hot_segments, windows.where(is_hot_window))
    ]
    span_dfs = [
        df.select("doc_id", "start", F.col("start") + F.octet_length("bytes"))
        for df in duplicate_dfs
    ]
    return reduce(DataFrame.union, span_dfs, shard_matches)


def _with_copy_counts(
    segments_df: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Add each segment's number of ``copies`` and ``earliest`` and ``latest`` document id, then filter on ``condition``."""
    digest_cols = {
        f"digest_{salt}": F.xxhash64(F.lit(salt), "bytes") for salt in range(2)
    }
    keyed = segments_df.select(*_SEGMENT_COLUMNS).withColumns(digest_cols)
    copy_stats = keyed.groupBy(*digest_cols).agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
    )
    return stored(
        lookup_join(
            keyed, copy_stats.where(condition), list(digest_cols), "inner"
        ).drop(*digest_cols)
    )


def _find_hot_anchors(passages: DataFrame, length: int, shard_pieces: int) -> DataFrame:
    """Estimate from a sample which anchors have more than ``shard_pieces`` distinct segments, or very many copies."""
    fraction = min(1.0, _SAMPLED_SEGMENTS / shard_pieces)
    sampled = segments(passages.sample(fraction, seed=0), length)
    segment_counts = sampled.groupBy("anchor", F.xxhash64("bytes")).count()
    load = F.greatest(F.count("*"), F.sum("count") / _COPIES_PER_SEGMENT)
    anchor_loads = segment_counts.groupBy("anchor").agg(load.alias("load"))
    return broadcast_if_small(
        anchor_loads.where(F.col("load") > shard_pieces * fraction).select("anchor")
    )


def _explode_windows(segments_df: DataFrame, length: int) -> DataFrame:
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias(
        "offset"
    )
    return segments_df.select(*_SEGMENT_COLUMNS, offset).select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("bytes", F.col("offset") + 1, length).alias("bytes"),
    )


def _search_shards(length: int, batches: Batches) -> Batches:
    for shards in _rebatch_by_shard(batches):
        yield from (
            _find_duplicate_windows(shard_group, length)
            for shard_group in _group_shards_by_size(shards)
        )


def _rebatch_by_shard(batches: Batches) -> Batches:
    """Combine batches sorted by anchor into larger batches that end on shard boundaries."""
    buffered = []
    for batch in batches:
        last_shard_start = runs(batch["anchor"].to_numpy())[0][-1]
        if (
            last_shard_start
            and sum(chunk.nbytes for chunk in buffered) >= _BYTES_AT_ONCE
        ):
            yield pa.concat_batches([*buffered, batch[:last_shard_start]])
            buffered, batch = [], batch[last_shard_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _group_shards_by_size(shards: pa.RecordBatch) -> Batches:
    """Batch multi-document shards by size, so the suffix arrays in a batch take a similar number of steps to build."""
    (shard_starts, row_counts), doc_ids = (
        runs(shards["anchor"].to_numpy()),
        shards["doc_id"].to_numpy(),
    )
    distinct_counts = np.diff(
        np.maximum.reduceat(
            shards["bytes"].dictionary_encode().indices.to_numpy(), shard_starts
        ),
        prepend=-1,
    )
    multi_doc_shards = np.flatnonzero(
        np.minimum.reduceat(doc_ids, shard_starts)
        < np.maximum.reduceat(doc_ids, shard_starts)
    )
    multi_doc_shards = multi_doc_shards[
        np.argsort(distinct_counts[multi_doc_shards], kind="stable")
    ]
    for start, count in zip(
        *runs(np.cumsum(distinct_counts[multi_doc_shards]) // _SEGMENT_BATCH_SIZE)
    ):
        selected = multi_doc_shards[start : start + count]
        yield shards.take(concat_ranges(shard_starts[selected], row_counts[selected]))


def _find_duplicate_windows(shards: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Use each shard's suffix array to find the spans of windows that also occur in an earlier document."""
    encoded = shards["bytes"].dictionary_encode()
    doc_ids = shards["doc_id"].to_numpy()
    (data, bounds), segment_ids = (
        flatten_binary_array(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    earliest_by_segment = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(earliest_by_segment, segment_ids, doc_ids)
    shard_bounds = np.append(
        bounds[segment_ids[runs(shards["anchor"].to_numpy())[0]]], len(data)
    )
    earliest_by_window = _earliest_doc_ids(
        data,
        bounds,
        build_suffix_arrays(data, shard_bounds),
        earliest_by_segment,
        length,
    )

    window_counts = np.diff(bounds)[segment_ids] - length + 1
    rows = np.repeat(np.arange(len(shards)), window_counts)
    windows = concat_ranges(bounds[segment_ids], window_counts)
    is_duplicate = earliest_by_window[windows] < doc_ids[rows]
    rows = rows[is_duplicate]
    windows = windows[is_duplicate]
    run_starts, run_lengths = runs((rows << 32) + windows - np.arange(len(windows)))
    rows = rows[run_starts]
    starts = (
        windows[run_starts]
        - bounds[segment_ids[rows]]
        + shards["start"].to_numpy()[rows]
    ).astype(np.int32)
    ends = (starts + run_lengths + length - 1).astype(np.int32)
    return pa.record_batch({"doc_id": doc_ids[rows], "start": starts, "end": ends})


def _earliest_doc_ids(
    data: np.ndarray,
    bounds: np.ndarray,
    suffixes: np.ndarray,
    doc_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the lowest document id among identical windows adjacent in ``suffixes``, indexed by window start.

    Only entries for windows that fit within a segment are initialized.
    """
    segment_ids = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
    windows = suffixes[suffixes + length <= bounds[segment_ids[suffixes] + 1]]
    contents = sliding_window_view(data, length)[windows]
    earliest_by_window = np.empty(len(data), np.int64)
    run_starts, run_lengths = find_runs(
        np.append(True, (contents[1:] != contents[:-1]).any(axis=1))
    )
    earliest_by_window[windows] = np.repeat(
        np.minimum.reduceat(doc_ids[segment_ids[windows]], run_starts), run_lengths
    )
    return earliest_by_window


def _remove_spans(text: bytes, spans: list[int]) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent sorted spans, and return the merged spans and the remaining bytes."""
    merged_spans, kept_chunks, cursor = [], [], 0
    for start, end in map(divmod, spans, repeat(2**32)):
        if start >= len(text) or end <= cursor:
            continue
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_chunks.append(text[cursor:start])
        cursor = min(end, len(text))
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*kept_chunks, text[cursor:]])
