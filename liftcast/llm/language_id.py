"""Language identification using error-correcting output codes.

Each language has a codeword. One binary classifier over hashed byte n-grams predicts each bit, and a text is assigned
the language with the nearest codeword (Dietterich and Bakiri, 1995). Distance is the classifiers' loss, weighted
by each classifier's reliability on that language (Escalera et al., 2008).
"""

import math
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.llm.execution import apply_row_udf, to_utf8_bytes, with_struct_fields
from liftcast.llm.linear import (
    LinearScorers,
    count_hashed_ngrams,
    pack_features,
    to_unit_vector,
    unpack_features,
)
from liftcast.llm.sampling import stratified_sample

UNDETERMINED = "und"
SAMPLE_SIZE = 2000

_HASH_BITS = 12
_MAX_NGRAM_LENGTH = 4
_EXCERPT_WORDS = (3, 12)
_L2_PENALTY = 1e-5
_TRAINING_STEPS = 80
_MAX_EXHAUSTIVE_LANGUAGES = 6
_NUM_RANDOM_CODES = 200
_NON_LETTERS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def build_codewords(num_languages: int) -> np.ndarray:
    """Return a code matrix with one row of 1 and -1 per language.

    Uses an exhaustive code for a few languages, and otherwise the best-separated of several random codes.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (num_languages - 1), 2))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    shape = (num_languages, math.ceil(10 * math.log2(num_languages)))
    candidate_codes = (rng.choice([-1, 1], shape) for _ in range(_NUM_RANDOM_CODES))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    ``reliability`` holds the training accuracy per language and bit, scaled to a mean of 1 for each language.
    """

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    bits: LinearScorers | None

    @classmethod
    def fit(cls, docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> "LanguageModel":
        """Train a model to predict ``lang`` from ``text``, on at most ``sample_size`` documents balanced by language.

        Each document contributes its full text and two short excerpts. Rows with a null language or no letters are
        ignored.
        """
        labelled = docs.select("doc_id", "lang", "text").where(
            F.col("lang").isNotNull()
        )
        sample = stratified_sample(
            labelled.where(F.col("text").rlike(r"\p{L}")), sample_size, F.col("lang")
        )
        rows = sorted(
            sample.select(
                "lang",
                apply_row_udf(
                    lambda: _build_training_examples, "binary", to_utf8_bytes()
                ),
            ).collect()
        )
        languages = sorted({lang for lang, _ in rows})
        if not languages:
            return cls([], np.zeros((0, 0)), np.zeros((0, 0)), None)
        labels = np.repeat(
            [languages.index(lang) for lang, _ in rows], 1 + len(_EXCERPT_WORDS)
        )
        features = unpack_features((examples for _, examples in rows), 2**_HASH_BITS)
        code = build_codewords(len(languages))
        bit_classifiers = LinearScorers.fit(
            features, code[labels] > 0, _L2_PENALTY, _TRAINING_STEPS
        )
        is_correct = bit_classifiers.logits(features) * code[labels] > 0
        correct_counts = np.array(
            [
                is_correct[labels == index].sum(axis=0) + 1
                for index in range(len(languages))
            ]
        )
        return cls(
            languages,
            code,
            correct_counts / correct_counts.mean(axis=1, keepdims=True),
            bit_classifiers,
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language probabilities, using a softmax over the negated weighted codeword losses."""
        losses = (self.reliability * np.logaddexp(0, -self.code * logits)).sum(axis=1)
        likelihoods = np.exp(losses.min() - losses)
        return likelihoods / likelihoods.sum()

    def identify(self, docs: DataFrame, min_margin: float = 0.8) -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (its probability) and ``ambiguous``.

        Predictions depend only on each row's full text, so duplicate rows get the same result and nulls in other
        columns have no effect. A prediction is ambiguous if its margin over the runner-up is below ``min_margin``;
        ties are broken by language name. Text that is null or has no letters gets ``und`` with score 0, as does
        every text if the model has no languages. Empty input produces empty output.
        """

        def predict(text: bytes) -> tuple[str, float, bool]:
            if not self.languages or not any(
                map(str.isalpha, text.decode(errors="replace"))
            ):
                return UNDETERMINED, 0.0, True
            scores = self.decode(
                self.bits.logits(_features(_normalize_letters(text)))
            ).round(6)
            second_score, top_score = np.sort(np.append(scores, 0))[-2:].tolist()
            return (
                self.languages[scores.argmax()],
                top_score,
                top_score - second_score < min_margin,
            )

        result_schema = "lang_pred string, score double, ambiguous boolean"
        return with_struct_fields(
            docs, apply_row_udf(lambda: predict, result_schema, to_utf8_bytes())
        )


def _normalize_letters(text: bytes) -> bytes:
    return (
        text.decode(errors="replace").lower().encode().translate(_NON_LETTERS_TO_SPACES)
    )


def _features(normalized_text: bytes) -> np.ndarray:
    return to_unit_vector(
        count_hashed_ngrams(
            b" ".join([b"", *normalized_text.split(), b""]),
            _MAX_NGRAM_LENGTH,
            _HASH_BITS,
        )
    )


def _build_training_examples(text: bytes) -> bytes:
    """Return packed features for a text and its excerpts. The excerpts train the classifiers to handle short texts."""
    normalized_text = _normalize_letters(text)
    words = normalized_text.split()
    seed = zlib.crc32(text)
    excerpts = [
        b" ".join(words[seed * num_words % len(words) :][:num_words])
        for num_words in _EXCERPT_WORDS
    ]
    return b"".join(
        pack_features(_features(example)) for example in [normalized_text, *excerpts]
    )
