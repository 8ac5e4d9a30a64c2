"""Test language identification codewords, decoding and accuracy on held-out texts."""

import math
import random
import zlib

import numpy as np
import pytest

from liftcast.llm import linear, queries
from liftcast.llm.language_id import LanguageModel, build_codewords
from liftcast.llm.tables import read_corpus
from tests.compare import frame, collect_dicts, collect_tuples
from tests.llm.corpora import make_documents_df, generate_prose


@pytest.fixture(scope="module")
def invented():
    """Return documents in eight synthetic languages, heavily skewed towards the first."""
    rng = random.Random(11)
    syllables = [
        ["".join(rng.choices("abdeiklmnorstuéж", k=2)) for _ in range(14)]
        for _ in range(8)
    ]
    language_indices = [0] * 900 + [*range(8)] * 30
    return [
        (seed, generate_prose(seed, 25, syllables[index]), f"l{index}")
        for seed, index in enumerate(language_indices)
    ]


@pytest.fixture(scope="module")
def language_model(spark, invented):
    invalid_rows = [(-1, None, "none"), (-2, "123", "digits"), (None, "words", None)]
    return LanguageModel.fit(
        make_documents_df(spark, invented[:-80] + invalid_rows), sample_size=120
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = build_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    model = LanguageModel(list("abcd"), codewords, np.ones((4, 7)), None)
    assert all(
        model.decode(5 * codewords[2] * flip_mask).argmax() == 2
        for flip_mask in 1 - 2 * np.eye(7)
    )
    tied_logits = 5 * np.where(
        np.cumsum(codewords[0] != codewords[1]) <= 2, codewords[0], codewords[1]
    )
    assert model.decode(tied_logits)[0] == pytest.approx(model.decode(tied_logits)[1])
    model.reliability[1, tied_logits * codewords[1] < 0] = 0.5
    assert model.decode(tied_logits).argmax() == 1


def test_ngrams_are_counted_across_block_boundaries(monkeypatch):
    expected = linear.count_hashed_ngrams(generate_prose(1).encode(), 4, 10)
    monkeypatch.setattr(linear, "_POSITIONS_AT_ONCE", 7)
    assert (
        linear.count_hashed_ngrams(generate_prose(1).encode(), 4, 10) == expected
    ).all() and expected.sum() == 4 * len(generate_prose(1)) - 6


def test_learns_rare_languages_from_small_sample(spark, invented, language_model):
    assert language_model.languages == [f"l{index}" for index in range(8)]
    predictions = frame(
        language_model.identify(make_documents_df(spark, invented[-80:]))
    )
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and not predictions.ambiguous.any()


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(
    odd_docs, no_docs, language_model
):
    rows = collect_dicts(language_model.identify(odd_docs))
    assert len(rows) == odd_docs.count() and language_model.identify(no_docs).isEmpty()
    for row in rows:
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, row["text"] or "")
        ) and 0 <= row["score"] <= 1


@pytest.mark.parametrize(
    ("names", "result"),
    [("", ("und", 0, True)), ("a", ("a", 1, False)), ("ba", ("a", 0.5, True))],
)
def test_handles_zero_one_and_tied_languages(spark, names, result):
    model = LanguageModel.fit(
        make_documents_df(spark, [(1, "same", name) for name in names])
    )
    assert collect_tuples(
        model.identify(make_documents_df(spark, [(1, "same")])),
        "lang_pred",
        "score",
        "ambiguous",
    ) == [result]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions = frame(
        queries.document_languages(spark, data_dir).join(
            read_corpus(spark, data_dir), "doc_id"
        )
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_predictions_match_python_reference(spark, language_model, invented):
    texts = [text for _, text, _ in invented[-8:]] + [
        f"{invented[-1][1][:9]}, 12 {invented[-2][1][:9].upper()}"
    ]
    model, expected = language_model, []
    for text in texts:
        letters = "".join(char if char.isalpha() else " " for char in text.lower())
        text_bytes = f" {' '.join(letters.split())} ".encode()
        counts = [0] * 4096
        for start in range(len(text_bytes)):
            ngram_hash = 1
            for byte in text_bytes[start : start + 4]:
                ngram_hash = (ngram_hash ^ byte) * 0x9E3779B1 % 2**32
                counts[ngram_hash >> 20] += 1
        logits, likelihoods = (
            model.bits.logits(np.sqrt(np.array(counts) / sum(counts))),
            {},
        )
        for language, codeword, weights in zip(
            model.languages, model.code, model.reliability
        ):
            losses = [
                math.log1p(math.exp(-bit * logit))
                for bit, logit in zip(codeword, logits)
            ]
            likelihoods[language] = math.exp(
                -sum(weight * loss for weight, loss in zip(weights, losses))
            )
        best_language = max(likelihoods, key=likelihoods.get)
        expected.append(
            (
                best_language,
                pytest.approx(
                    likelihoods[best_language] / sum(likelihoods.values()), abs=1e-4
                ),
            )
        )
    actual = collect_tuples(
        model.identify(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == expected
