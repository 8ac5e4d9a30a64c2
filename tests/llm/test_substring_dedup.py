"""Tests for suffix arrays against naive sorting, and for substring deduplication against a set of all windows."""

import hashlib
import random

import numpy as np
import pytest

from liftcast.llm import queries, substring_dedup
from liftcast.llm.anchors import find_candidate_passages
from liftcast.llm.execution import to_utf8_bytes
from liftcast.llm.substring_dedup import (
    remove_duplicate_spans,
    with_duplicate_spans_removed,
)
from liftcast.llm.suffix_array import build_suffix_arrays
from tests.compare import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def assert_equals_brute_force(deduped_df, texts, length=50):
    rows = collect_dicts(deduped_df.select("doc_id", "removed", "kept_bytes"))
    expected = brute_force.remove_repeated_substrings(texts, length)
    assert {row["doc_id"] for row in rows} == set(texts)
    for row in rows:
        assert (
            [(span["start"], span["end"]) for span in row["removed"]],
            row["kept_bytes"],
        ) == expected[row["doc_id"]]


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xffm", bytes(range(256))])
def test_suffix_arrays_match_sorted_suffixes_per_text(alphabet):
    rng = random.Random(len(alphabet))
    texts = [
        b"",
        b"mississippi",
        b"abab" * 9,
        *(bytes(rng.choices(alphabet, k=size)) for size in range(120)),
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    expected = [
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_substrings(
            sample_texts
        ).items()
    ]
    actual_df = queries.repeated_passages(spark, data_dir)
    assert (
        collect_tuples(actual_df, "doc_id", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_edge_case_rows_preserve_passthrough_columns(odd_docs):
    deduped_df = with_duplicate_spans_removed(odd_docs)
    assert_equals_brute_force(deduped_df, EDGE_CASE_TEXTS)
    assert collect_tuples(deduped_df, "bytes", "start") == [("mine", "mine")] * (
        len(EDGE_CASE_TEXTS) + 1
    )


def test_skewed_anchors_and_shards_spanning_batches_match_brute_force(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(substring_dedup, "_BYTES_AT_ONCE", 5000)
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=300)) for _ in range(60)]
    texts += [generate_prose(0)] * 30 + [
        f"{generate_prose(seed, 4)} a line that all of them have {generate_prose(seed, 3)}"
        for seed in range(50)
    ]
    rng.shuffle(texts)
    deduped_df = with_duplicate_spans_removed(
        make_documents_df(spark, enumerate(texts)), length=17, shard_pieces=3
    )
    assert_equals_brute_force(deduped_df, dict(enumerate(texts)), length=17)


def test_relayed_and_direct_anchor_routing_return_same_passages(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    texts = [
        f"{generate_prose(seed, 60)} {generate_prose(1000 + seed % 40, 15)} {generate_prose(2000 + seed, 60)}"
        for seed in range(100)
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*texts, *[generate_prose(3000)] * 20, generate_prose(3001), "", None]
        ),
    )
    encoded_df = docs_df.select("doc_id", to_utf8_bytes().alias("bytes"))
    direct, relayed = (
        sorted(find_candidate_passages(encoded_df, 50, limit).collect())
        for limit in (2**14, 0)
    )
    assert relayed == direct and {passage.doc_id for passage in relayed} == set(
        range(120)
    )


def test_span_removal_leaves_valid_utf8_and_ignores_short_or_cross_document_matches(
    spark,
):
    shared = generate_prose(1)[:50]
    short = generate_prose(2)[:49]
    cross_doc = generate_prose(3)[:60]
    rows = [
        (1, f"{shared}é|{short}|{cross_doc[:30]}"),
        (2, cross_doc[30:]),
        (3, f"<{shared}è> {short} {cross_doc}"),
    ]
    rows += [(4, None), (5, shared), (None, shared)]
    expected = [
        *rows[:2],
        (3, f"<> {short} {cross_doc}"),
        (4, None),
        (5, ""),
        (None, shared),
    ]
    assert (
        collect_tuples(
            remove_duplicate_spans(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_handles_empty_input_and_rejects_short_windows(no_docs):
    assert with_duplicate_spans_removed(no_docs).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        with_duplicate_spans_removed(no_docs, length=8)
