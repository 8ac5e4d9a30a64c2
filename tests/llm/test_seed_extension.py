"""Tests for seed winnowing and extension against a brute-force reference that stores every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from liftcast.llm import queries
from liftcast.llm.seed_extension import (
    Anchors,
    SeedSearchConfig,
    with_repeated_words_removed,
)
from liftcast.llm.words import Words
from tests.compare import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def collect_actual_repeats(docs_df, config=SeedSearchConfig()):
    rows = collect_dicts(
        with_repeated_words_removed(docs_df, config, single_spaces=True)
    )
    results = [
        (
            row["n_words"],
            [tuple(span.values()) for span in row["repeats"]],
            row["kept_text"],
        )
        for row in rows
    ]
    return sorted(zip((row["doc_id"] for row in rows), results), key=str)


def compute_expected_repeats(texts, min_words=20):
    return sorted(
        brute_force.remove_repeated_word_spans(texts, min_words).items(), key=str
    )


def test_batch_tokenization_matches_per_text_split():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS.values()] + [
        b"\xff broken\xc3",
        b"",
    ]
    words = Words.of(pa.array([b"skipped", *texts])[1:])
    assert words.phrases(words.bounds[:-1], np.diff(words.bounds)).to_pylist() == [
        b" ".join(t.split()) for t in texts
    ]


def test_anchors_are_leftmost_minimum_hash_per_window():
    words = Words.of(
        pa.array([generate_prose(1, 3000).encode(), b"too short", b"a b " * 30])
    )
    hashes = words.hashes(8) >> np.uint64(32)
    anchors = Anchors.of(words, SeedSearchConfig())
    expected_positions = [
        start + hashes[start : start + 13].argmin() for start in words.starts(20)
    ]
    assert np.repeat(anchors.place, anchors.windows).tolist() == expected_positions
    assert np.count_nonzero(anchors.text == 0) == pytest.approx(3000 * 2 / 14, rel=0.1)


def test_removes_entire_repeated_spans_of_at_least_twenty_words(spark):
    words = generate_prose(1, 200).split()
    texts = {
        1: " ".join(words),
        2: " ".join(["x", *words[5:24], "y", *words[40:60], "z", *words[70:190]]),
    }
    assert collect_actual_repeats(make_documents_df(spark, texts.items()))[1][1][1] == [
        (21, 41),
        (42, 162),
    ]


@pytest.mark.parametrize(
    "search",
    [
        SeedSearchConfig(6, 3),
        SeedSearchConfig(6, 2, part_seeds=5),
        SeedSearchConfig(4, 4, part_seeds=1),
    ],
)
def test_small_vocabulary_texts_match_brute_force(spark, search):
    rng = random.Random(11)
    texts = {
        doc_id - 9: " ".join(rng.choices("abcA", k=rng.randint(0, 60)))
        for doc_id in range(70)
    }
    assert collect_actual_repeats(
        make_documents_df(spark, texts.items()), search
    ) == compute_expected_repeats(texts, search.min_words)


def test_finds_all_repeats_with_boilerplate_in_varied_contexts_and_many_duplicates(
    spark, no_broadcasts
):
    rng = random.Random(12)
    boilerplate = generate_prose(3, 16)
    contexts = [" ".join(rng.choices("abc", k=6)) for _ in range(301)]
    texts = {
        2**62 - 2**40 * i: f"{contexts[i]} {boilerplate} {contexts[i + 1]}"
        for i in range(300)
    }
    texts |= dict.fromkeys(range(200), generate_prose(4, 50)) | {-1: "echo " * 500}
    assert collect_actual_repeats(
        make_documents_df(spark, texts.items()), SeedSearchConfig(part_seeds=16)
    ) == compute_expected_repeats(texts)


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in repeats),
            brute_force.sha256(kept_text),
        )
        for doc_id, (
            n_words,
            repeats,
            kept_text,
        ) in brute_force.remove_repeated_word_spans(sample_texts).items()
    ]
    assert (
        collect_tuples(queries.repeated_words(spark, data_dir)) == expected
        and sum(row[2] > 0 for row in expected) > 50
    )


def test_edge_case_and_duplicate_rows_match_brute_force(odd_docs, no_docs):
    expected = compute_expected_repeats(EDGE_CASE_TEXTS)
    assert collect_actual_repeats(odd_docs) == [*expected, expected[-1]]
    assert with_repeated_words_removed(no_docs).isEmpty()


def test_deduplication_preserves_whitespace_and_ignores_null_ids(spark):
    passage = generate_prose(5, 20)
    shared = generate_prose(6, 20)
    rows = [
        (None, passage),
        (None, passage),
        (1, passage),
        (2, f" a\tb\n{passage}\n\nc \n"),
        (3, " \n"),
        (4, None),
    ]
    deduped_df = with_repeated_words_removed(
        make_documents_df(spark, [*rows, (5, f"{shared} one"), (5, f"{shared} two")])
    )
    results = [text for _, text in collect_tuples(deduped_df, "doc_id", "kept_text")]
    assert results[:4] + results[6:] == [
        passage,
        " a\tb\nc \n",
        " \n",
        "",
        passage,
        passage,
    ]
    assert results[4:6] in ([f"{shared} one", "two"], [f"{shared} two", "one"])


def test_config_rejects_min_words_below_anchor_length():
    with pytest.raises(ValueError, match="must fit"):
        SeedSearchConfig(min_words=5)
