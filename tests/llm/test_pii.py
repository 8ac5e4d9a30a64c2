"""Test fixed-format PII detection against reference regexes, and identifier discovery from context patterns.

All addresses, numbers, names and secrets in this module are synthetic.
"""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from liftcast.llm import queries
from liftcast.llm.bloom import BloomFilter
from liftcast.llm.phrase_counts import passing_phrases, count_phrase_occurrences
from liftcast.llm.pii import (
    BootstrapConfig,
    redact,
    learn_trusted_patterns,
    with_pii_spans,
)
from liftcast.llm.pii_patterns import PII_FORMATS, find_format_spans, mentions, plain
from liftcast.llm.words import Words
from tests.compare import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

# Email seeds induce the pattern "reach her", which finds the handles. These induce "signed as", which finds one more.
BOOTSTRAP_CHAIN_LINES = [
    *(f"reach her user{i}@example.org" for i in range(8)),
    *(f"Reach her: handle_{i}77" for i in range(6)),
    *(f"signed as handle_{i}77" for i in [*range(6)] * 3 + [9]),
    *(f"see the user{i}@example.org" for i in range(8)),
    *["see the weather", "reach far", "her dog", "as usual"] * 30,
    "see the model_4711",
    'password = "hunter-2024"',
]


def embed_in_prose(lines):
    return [
        f"{generate_prose(seed, 6)} {line} {generate_prose(1000 + seed, 6)}"
        for seed, line in enumerate(lines)
    ]


def discover_identifiers(spark, config):
    rows = collect_dicts(
        with_pii_spans(
            make_documents_df(spark, enumerate(embed_in_prose(BOOTSTRAP_CHAIN_LINES))),
            config,
        )
    )
    spans = [(row["text"], span) for row in rows for span in row["pii"]]
    return {
        text[span["start"] : span["end"]]
        for text, span in spans
        if span["kind"] == "identifier"
    }


def test_format_spans_match_reference_regexes():
    rng = random.Random(9)
    fragments = [
        *"0125.. --+@(_)aé",
        "1.2.3.4",
        "256",
        "4111 1111 1111 1111",
        "a@b.c",
        "+49 (30) 1234567",
        "٣",
    ]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(5000)):
        assert sorted(
            find_format_spans(text), key=lambda span: span[1]
        ) == brute_force.format_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "a.", "1 ", "1.", "a@", "+1", "a-"])
def test_finds_email_after_long_repetitive_prefix(run):
    text = f"{run * 100_000}; x@example.org"
    assert ("email", len(text) - 13, len(text)) in [
        mention[:3] for mention in mentions(text.encode())
    ]


def test_bootstrapping_discovers_identifiers_iteratively_and_ignores_common_contexts(
    spark,
):
    first_iteration = {"hunter-2024", *(f"handle_{i}77" for i in range(6))}
    assert discover_identifiers(spark, BootstrapConfig(iterations=1)) == first_iteration
    assert discover_identifiers(spark, BootstrapConfig()) == first_iteration | {
        "handle_977"
    }


def test_query_finds_injected_identifiers_using_only_induced_patterns(spark, tmp_path):
    texts = embed_in_prose(BOOTSTRAP_CHAIN_LINES[:-1])
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_tuples(
        queries.personal_data(spark, str(tmp_path)), "doc_id", "spans"
    )
    identifier_spans = [
        (doc_id, span)
        for doc_id, spans in rows
        for span in spans.split(",")
        if span.startswith("identifier")
    ]
    identifiers = {
        texts[doc_id][slice(*map(int, span.split(":")[1:]))]
        for doc_id, span in identifier_spans
    }
    assert (
        identifiers == {f"handle_{i}77" for i in [*range(6), 9]}
        and len(identifier_spans) == 25
    )


def test_pattern_confidences_match_brute_force(spark):
    api_key_lines = [f"api key k3y-{i}00" for i in range(9)]
    texts = embed_in_prose(
        [
            *BOOTSTRAP_CHAIN_LINES,
            *api_key_lines,
            "api key 123456",
            "token 4711-x9",
            *["a token gesture"] * 3,
        ]
    )
    trusted_patterns = collect_tuples(
        learn_trusted_patterns(make_documents_df(spark, enumerate(texts)))
    )
    confidences = {
        (is_prefix, phrase): confidence
        for is_prefix, phrase, confidence in trusted_patterns
    }
    assert confidences == pytest.approx(
        brute_force.compute_pattern_confidences(texts, BootstrapConfig())
    )
    assert {phrase for _, phrase in confidences} == {
        "reach her",
        "signed as",
        "password",
        "api key",
        "key",
    }


def test_redacts_string_elsewhere_only_if_most_occurrences_are_in_trusted_contexts(
    spark,
):
    secret_by_line = {
        "a token 100000 was paid": "",
        "The town has 100000 people.": "",
        "COVID-19 is a disease.": "",
        "The access key 2024-05-17 audit": "",
        "It opened on 2024-05-17 10:30.": "",
        "password hunter-2024 works": "hunter-2024",
        "my password: hunter-2024": "hunter-2024",
        "so I typed hunter-2024 again": "hunter-2024",
        "write to 48151623 today": "48151623",
        "or write to 48151623": "48151623",
        "We sold 48151623 nails.": "",
    }
    cases = [*secret_by_line.items(), *[("The secret COVID-19 memo", "COVID-19")] * 20]
    seed_texts = embed_in_prose(f"write to user{i}@example.org" for i in range(9))
    redacted = collect_tuples(
        redact(
            make_documents_df(
                spark, enumerate([*(line for line, _ in cases), *seed_texts])
            )
        ),
        "doc_id",
        "text",
    )
    expected = [
        line.replace(secret, "[IDENTIFIER]") if secret else line
        for line, secret in cases
    ]
    assert [text for _, text in redacted[: len(cases)]] == expected


@pytest.mark.parametrize("phrases_per_scan", [10**6, 150])
def test_phrase_counts_are_exact_for_any_number_of_scans(spark, phrases_per_scan):
    texts = [generate_prose(seed, seed).encode() for seed in range(60)]
    expected_counts = Counter()
    for words in (plain(text).split() for text in texts):
        expected_counts.update([*words, *map(b" ".join, zip(words, words[1:]))])
    target_phrases = sorted(expected_counts)[::7]
    phrases_df = spark.createDataFrame(
        [(words,) for words in [*target_phrases, target_phrases[0], b"never said"]],
        "words binary",
    )
    counts_df = count_phrase_occurrences(
        phrases_df,
        spark.createDataFrame([(text,) for text in texts], "text binary"),
        phrases_per_scan,
    )
    assert collect_tuples(counts_df) == [
        (words, expected_counts[words]) for words in target_phrases
    ]


def test_bloom_filter_drops_most_non_target_phrases_before_shuffle(spark):
    target_hashes = Words.of(
        pa.array([" ".join(f"w{i}" for i in range(50_000)).encode()])
    ).hashes(2)
    bloom = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": target_hashes.view("int64")})),
        len(target_hashes),
    )
    false_positive_batches = passing_phrases(
        bloom, [pa.record_batch({"text": [generate_prose(1, 50_000).encode()]})]
    )
    assert (
        bloom.may_hold(target_hashes).all()
        and sum(map(len, false_positive_batches)) < 100
    )


def test_sample_corpus_preserves_base_spans_and_adds_only_secrets(
    spark, data_dir, sample_texts
):
    rows = collect_dicts(queries.personal_data(spark, data_dir))
    num_secrets = 0
    assert len(rows) == len(sample_texts)
    for row in rows:
        text = sample_texts[row["doc_id"]]
        base_spans = [
            ":".join(map(str, span)) for span in brute_force.format_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in PII_FORMATS
        )
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
        for span in set(row["spans"].split(",")) - {"", *base_spans}:
            assert "token" in text[: int(span.split(":")[1])][-20:].lower()
            num_secrets += 1
    assert num_secrets


def test_edge_case_rows_are_redacted_independently_of_doc_id(spark, odd_docs):
    extra_rows = [
        (None, "é 10.0.0.1, 10.0.0.256"),
        (None, "+4111 1111 1117 x"),
        (0, "a@b.cd 4111 1111 1111 1112"),
    ]
    redacted_df = redact(
        odd_docs.unionByName(
            make_documents_df(spark, extra_rows), allowMissingColumns=True
        )
    )
    expected = [
        text and text.replace("last@example.org", "[EMAIL]")
        for text in EDGE_CASE_TEXTS.values()
    ]
    expected += [
        expected[-1],
        "é [IP], 10.0.0.256",
        "[PHONE] x",
        "[EMAIL] 4111 1111 1111 1112",
    ]
    assert redacted_df.columns == odd_docs.columns
    assert sorted(
        (text for (text,) in collect_tuples(redacted_df, "text")), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_spans(no_docs):
    assert with_pii_spans(no_docs).isEmpty()
