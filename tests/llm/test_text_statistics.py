"""Tests for statistics over integer word IDs against direct word counts, and for peak memory on long texts."""

import random
import string
import subprocess
import sys
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from liftcast.llm import numbering, quality_classifier
from liftcast.llm.linear import to_unit_vector
from liftcast.llm.text_statistics import measure
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS

PEAK_MEMORY_SCRIPT = """
import pathlib, sys, tracemalloc
import pyarrow
from liftcast.llm.text_statistics import measure
text = pathlib.Path(sys.argv[1]).read_bytes()
tracemalloc.start()
counts = measure(text)
peak = tracemalloc.get_traced_memory()[1] + pyarrow.default_memory_pool().max_memory()
print(counts.n_words, counts.n_distinct_words, counts.n_repeat_words, counts.n_dup_lines, peak)
"""


def make_edge_case_texts():
    rng = random.Random(14)
    fragments = [
        "a",
        "A",
        "é",
        "b c",
        "?!",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "a b c d " * 2,
    ]
    return [
        *filter(None, EDGE_CASE_TEXTS.values()),
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]


@pytest.fixture(params=[False, True], ids=["whole", "in parts"])
def any_parts(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(numbering, "_PART_BYTES", 9)
        monkeypatch.setattr(numbering, "_WINDOWS_AT_ONCE", 7)


def test_statistics_match_direct_word_counts(any_parts):
    for text in make_edge_case_texts():
        counts, words = measure(text.encode()), brute_force.WORD_PATTERN.findall(text)
        base_stats = (
            counts.n_words,
            counts.word_chars,
            counts.n_symbols,
            counts.n_dup_lines,
            counts.n_repeat_words,
        )
        assert base_stats == brute_force.compute_base_statistics(
            text
        ) and counts.n_distinct_words == len(set(words))
        assert counts.n_echoes == sum(
            word == next_word for word, next_word in zip(words, words[1:])
        )
        assert counts.n_separators == sum(
            not word.strip(string.punctuation) for word in words
        )


@pytest.mark.parametrize("key_bits", [18, 27, 63])
def test_window_ranks_uniquely_identify_ngrams_for_any_key_width(
    any_parts, monkeypatch, key_bits
):
    monkeypatch.setattr(numbering, "_KEY_BITS", key_bits)
    rng = random.Random(3)
    for n_words, vocab_size, window_size in product(
        [0, 1, 2, 7, 8, 9, 40, 300], [1, 2, 5, 300], [2, 3, 8, 20]
    ):
        words = [b"%d" % rng.randrange(vocab_size) for _ in range(n_words)]
        ngrams = list(zip(*(words[offset:] for offset in range(window_size))))
        ranks, counts = numbering.windows(
            numbering.numbered([words]), window_size
        ), Counter(ngrams)
        assert (
            numbering.distinct(ranks)
            == len(counts)
            == len(set(zip(ngrams, ranks, strict=True)))
        )
        assert numbering.is_repeated(ranks).tolist() == [
            counts[ngram] > 1 for ngram in ngrams
        ]


def test_classifier_word_features_match_direct_counts(any_parts):
    for text in make_edge_case_texts():
        features, words = (
            quality_classifier._features(text.encode()),
            text.encode().lower().split(),
        )
        bucket_counts = np.zeros(1024)
        trigrams = list(zip(words, words[1:], words[2:]))
        for word in words:
            bucket_counts[zlib.crc32(word) % 1024] += 1
        adjacent_repeats = sum(left == right for left, right in zip(words, words[1:]))
        trigram_repeats = len(trigrams) - len(set(trigrams))
        assert np.allclose(features[:1024], 0.3 * to_unit_vector(bucket_counts))
        assert np.allclose(
            features[-3:] * len(words),
            [adjacent_repeats, trigram_repeats, len(words) - trigram_repeats],
        )


def test_peak_memory_is_under_300_mb_for_20_mb_text(tmp_path):
    lines = [
        b"%x %x" % (number, number + 1) for number in range(2**20, 2**20 + 2_860_000, 2)
    ]
    (text_path := tmp_path / "text").write_bytes(b"\n".join(lines + lines[:50]))
    stdout = subprocess.check_output(
        [sys.executable, "-c", PEAK_MEMORY_SCRIPT, text_path],
        cwd=Path(__file__).parents[2],
    )
    *counts, peak_bytes = map(int, stdout.split())
    assert (
        text_path.stat().st_size > 20e6
        and counts == [2_860_100, 2_860_000, 200, 50]
        and peak_bytes < 300e6
    )
