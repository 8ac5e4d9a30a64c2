"""Exact deduplication of word sequences using seed-and-extend, keeping the first occurrence in the corpus.

Winnowing (Schleimer et al., 2003) assigns each word window an *anchor*: its n-gram with the minimum hash. Identical
windows have the same anchor at the same offset, so joining documents on their anchors finds every repeat. The join
shuffles only hashes. Each occurrence of a shared anchor is a *seed*, and context words are fetched only for seeds.

Seeds are never compared pairwise. All seeds of an anchor are extended together, one word at a time in both directions,
and split into progressively smaller groups with identical context. A seed duplicates an earlier one if both stay in
the same group for a full window. Overlapping matches from adjacent seeds are merged into maximal repeats.

Hot anchors are salted and extended in separate partitions. Windows left unmatched within a partition are compared in
full across partitions, with map-side aggregation reducing them to their earliest occurrence before the shuffle.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.llm.arrays import get_list_offsets, runs
from liftcast.llm.execution import (
    Batches,
    configure_session,
    apply_row_udf,
    map_arrow_batches,
    make_temp_column_name,
    stored,
    to_utf8_bytes,
    rebatch_by_key,
    with_struct_fields,
)
from liftcast.llm.words import Words
from liftcast.operators.joins import lookup_join
from liftcast.runtime import written

# A hash of the text disambiguates and orders rows with the same id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_DOCUMENT_SCHEMA = "doc_id bigint, variant int"
# Pairs of 32-bit integers are packed into one 64-bit value, with the first in the high bits.
_UINT32_RANGE = 2**32
_WORD_WITH_WHITESPACE = re.compile(rb"(?:^\s*+)?\S+\s*")
_SEED_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SeedSearchConfig:
    """Search settings. ``min_words`` is the minimum repeat length; the other two fields affect only performance.

    A smaller ``anchor_words`` yields fewer anchors but more chance matches. ``part_seeds`` is the approximate
    maximum number of seeds per anchor that are extended together.
    """

    min_words: int = 20
    anchor_words: int = 8
    part_seeds: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor needs at least one word, and must fit in the shortest repeat"
            )

    @property
    def reach(self) -> int:
        """Total number of words, left plus right, needed to extend an anchor to a full window."""
        return self.min_words - self.anchor_words


def with_repeated_words_removed(
    docs: DataFrame,
    search: SeedSearchConfig = SeedSearchConfig(),
    single_spaces: bool = False,
) -> DataFrame:
    """Remove every word window that also starts earlier in the same document or in a document with a smaller id.

    Adds or overwrites ``n_words``, ``repeats`` (maximal removed spans, as ``start`` and ``end`` word offsets) and
    ``kept_text``. Retained words keep their trailing whitespace, or are joined by one space if ``single_spaces`` is set.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input and never cross documents. Null text is treated as empty, and long texts are not truncated. Duplicate rows
    count as one document and all get the same result; other rows with the same id are ordered by text hash. Rows with
    a null id are excluded from matching. Empty input produces empty output.
    """
    configure_session(docs.sparkSession)
    key_exprs = [F.col("doc_id").cast("bigint"), F.hash(to_utf8_bytes())]
    texts = (
        docs.select(*key_exprs, to_utf8_bytes())
        .toDF(*_DOCUMENT_KEY, "text")
        .dropna(subset="doc_id")
    )
    *join_keys, spans_col = (make_temp_column_name() for _ in range(3))
    matches = _listed(
        _find_matches(_find_seeds(texts, search), search), "start", "end"
    ).toDF(*join_keys, spans_col)
    joined = lookup_join(
        docs.withColumns(dict(zip(join_keys, key_exprs))), matches, join_keys
    )
    result_schema = (
        "n_words bigint, repeats array<struct<start: int, end: int>>, kept_text binary"
    )
    deduped = with_struct_fields(
        joined,
        apply_row_udf(
            lambda: partial(_remove_spans, single_spaces),
            result_schema,
            to_utf8_bytes(),
            spans_col,
        ),
    )
    return deduped.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        *join_keys, spans_col
    )


@dataclass(frozen=True)
class Anchors:
    """Anchors selected by winnowing a batch, each with its ``text`` index, position (``place``) and ``hash``.

    Each anchor was selected by ``windows`` consecutive windows, beginning at ``start``. Positions are word offsets
    into the whole batch.
    """

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, words: Words, search: SeedSearchConfig) -> "Anchors":
        hashes = words.hashes(search.anchor_words)
        starts = words.starts(search.min_words)
        # Store the position in the low 32 bits of each hash so that ties resolve to the leftmost anchor.
        min_hashes = hashes & ~np.uint64(_UINT32_RANGE - 1) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width <= search.reach:
            step = min(width, search.reach + 1 - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        window_anchors = min_hashes[starts].astype(np.uint32)
        run_starts, window_counts = runs(window_anchors)
        positions = window_anchors[run_starts].astype(np.int64)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        return cls(
            text_indices,
            positions,
            hashes[positions].view(np.int64),
            starts[run_starts],
            window_counts,
        )


def _listed(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    """Pack two columns into one value, and materialize each document's distinct values as the sorted array ``pairs``."""
    packed_pair = F.col(high_col).cast("bigint") * _UINT32_RANGE + F.col(low_col)
    return stored(
        df.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(packed_pair)).alias("pairs")
        )
    )


def _find_seeds(texts: DataFrame, search: SeedSearchConfig) -> DataFrame:
    """Return each occurrence of a shared anchor, with its context ``words`` and its partition key ``part``."""
    postings = map_arrow_batches(
        texts,
        partial(_build_postings, search),
        f"{_DOCUMENT_SCHEMA}, place int, anchor bigint",
    )
    postings = written(postings, "anchors")
    shared_anchors = postings.groupBy("anchor").count().where(F.col("count") > 1)
    shared_anchors = shared_anchors.select(
        "anchor", F.ceil(F.col("count") / search.part_seeds).alias("parts")
    )
    seed_positions = _listed(
        lookup_join(postings, shared_anchors, ["anchor"], "inner"), "place", "parts"
    )
    schema = f"{_DOCUMENT_SCHEMA}, start int, before int, words binary, part bigint, is_split boolean"
    return map_arrow_batches(
        texts.dropDuplicates(_DOCUMENT_KEY).join(seed_positions, _DOCUMENT_KEY),
        partial(_extract_seeds, search),
        schema,
    )


def _find_matches(seeds: DataFrame, search: SeedSearchConfig) -> DataFrame:
    """Return the word spans (``start``, ``end``) where a seed matches an earlier one. Spans may overlap."""
    partitioned = seeds.repartition("part").sortWithinPartitions("part")
    schema = f"{_DOCUMENT_SCHEMA}, start int, end int, open binary"
    candidates = stored(
        map_arrow_batches(partitioned, partial(_extend_partitions, search), schema)
    )
    unresolved = candidates.dropna(subset="open")
    earliest = unresolved.groupBy("open").agg(
        F.min(_occurrence_struct()).alias("earliest")
    )
    duplicates = lookup_join(unresolved, earliest, ["open"]).where(
        _occurrence_struct() > F.col("earliest")
    )
    return candidates.where(F.isnull("open")).union(
        duplicates.select(*candidates.columns)
    )


def _occurrence_struct() -> Column:
    return F.struct(*_DOCUMENT_KEY, "start")


def _build_postings(search: SeedSearchConfig, batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        anchors = Anchors.of(words, search)
        positions = (anchors.place - words.bounds[anchors.text]).astype(np.int32)
        yield _build_record_batch(
            batch, anchors.text, place=positions, anchor=anchors.hash
        )


def _extract_seeds(search: SeedSearchConfig, batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        anchors = Anchors.of(words, search)
        doc_ids = batch["doc_id"].to_numpy()
        positions, partition_counts = np.divmod(
            batch["pairs"].flatten().to_numpy(), _UINT32_RANGE
        )
        doc_offsets = np.repeat(
            words.bounds[:-1], np.diff(get_list_offsets(batch["pairs"]))
        )
        anchor_indices = np.searchsorted(anchors.place, positions + doc_offsets)
        salts = (
            _mix_hash(_mix_hash(doc_ids[anchors.text[anchor_indices]]) + positions)
            % partition_counts
        )
        for chunk_start in range(0, len(anchor_indices), _SEED_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _SEED_BATCH_SIZE)
            seeds = anchor_indices[chunk]
            starts = anchors.start[anchor_indices[chunk]]
            yield _build_record_batch(
                batch,
                anchors.text[seeds],
                start=(starts - doc_offsets[chunk]).astype(np.int32),
                before=(anchors.place[seeds] - starts).astype(np.int32),
                words=words.phrases(
                    starts, anchors.windows[seeds] + search.min_words - 1
                ),
                part=anchors.hash[seeds] + salts[chunk],
                is_split=partition_counts[chunk] > 1,
            )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * 0x2545F4914F6CDD1D
    return mixed ^ mixed >> 32


def _build_record_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in _DOCUMENT_KEY}, **columns}
    )


def _extend_partitions(search: SeedSearchConfig, batches: Batches) -> Batches:
    for seeds in rebatch_by_key(batches, "part"):
        yield from _extend_seeds(search, seeds)


def _extend_seeds(search: SeedSearchConfig, seeds: pa.RecordBatch) -> Batches:
    """Yield spans that match earlier seeds, then unmatched windows (in ``open``) that may occur in other partitions."""
    words = Words.of(seeds["words"])
    words_before = seeds["before"].to_numpy()
    doc_positions = seeds["start"].to_numpy() + words_before
    anchor_offsets = words.bounds[:-1] + words_before
    words_after = words.bounds[1:] - anchor_offsets - search.anchor_words
    corpus_ranks = _dense_ranks(
        _dense_ranks(
            _dense_ranks(seeds["doc_id"].to_numpy()) * _UINT32_RANGE
            + seeds["variant"].to_numpy()
        )
        * _UINT32_RANGE
        + doc_positions
    )

    def refine_groups(initial_groups: np.ndarray, offsets: range) -> list[np.ndarray]:
        """Split seed groups by the word at each offset, returning the group ids initially and after each step."""
        groups_by_step = [initial_groups]
        for offset in offsets:
            groups_by_step.append(
                _dense_ranks(
                    groups_by_step[-1] * _UINT32_RANGE
                    + words.ids.take(anchor_offsets + offset, mode="clip")
                )
            )
        return groups_by_step

    # Compare the actual words, including the anchor's, so hash collisions cannot cause false matches.
    anchor_groups = refine_groups(
        np.zeros(len(seeds), np.int64), range(search.anchor_words)
    )[-1]
    left_groups = refine_groups(anchor_groups, range(-1, -search.reach - 1, -1))
    right_groups = refine_groups(
        anchor_groups, range(search.anchor_words, search.min_words)
    )

    left_extents = np.arange(search.reach + 1)
    in_bounds = (words_before[:, None] >= left_extents) & (
        words_after[:, None] >= search.reach - left_extents
    )
    matched = np.zeros_like(in_bounds)
    for left in left_extents:
        rows = np.flatnonzero(in_bounds[:, left])
        window_groups = _dense_ranks(
            left_groups[left][rows] * _UINT32_RANGE
            + right_groups[search.reach - left][rows]
        )
        min_ranks = np.full(len(rows), len(seeds))
        np.minimum.at(min_ranks, window_groups, corpus_ranks[rows])
        matched[rows, left] = min_ranks[window_groups] < corpus_ranks[rows]

    def build_span_batch(
        rows: np.ndarray, max_left: np.ndarray, min_left: np.ndarray, content: pa.Array
    ) -> pa.RecordBatch:
        start = doc_positions[rows] - max_left
        end = doc_positions[rows] - min_left + search.min_words
        return _build_record_batch(
            seeds,
            rows,
            start=start.astype(np.int32),
            end=end.astype(np.int32),
            open=content,
        )

    rows = np.flatnonzero(matched.any(axis=1))
    max_left = search.reach - matched[rows, ::-1].argmax(axis=1)
    min_left = matched[rows].argmax(axis=1)
    yield build_span_batch(rows, max_left, min_left, pa.nulls(len(rows), pa.binary()))
    rows, left = np.nonzero(
        in_bounds & ~matched & seeds["is_split"].to_numpy(False)[:, None]
    )
    yield build_span_batch(
        rows, left, left, words.phrases(anchor_offsets[rows] - left, search.min_words)
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _remove_spans(
    single_spaces: bool, text: bytes, spans: list[int] | None
) -> tuple[int, list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent sorted spans, and return the word count, merged spans and remaining text."""
    words = text.split() if single_spaces else _WORD_WITH_WHITESPACE.findall(text)
    merged_spans = []
    kept_words = []
    cursor = 0
    for span in spans or ():
        start, end = divmod(span, _UINT32_RANGE)
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_words += words[cursor:start]
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    kept_words += words[cursor:]
    return (
        len(words),
        merged_spans,
        (
            b" ".join(kept_words)
            if single_spaces
            else b"".join(kept_words) if words else text
        ),
    )
