"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labeling functions vote on each document or abstain. Spark counts the vote patterns over the
whole corpus, and expectation-maximisation estimates each function's accuracy from their agreement (Dawid and Skene,
1979; Ratner et al., 2016). The resulting posterior labels train a linear scorer on hashed text features, which also
scores documents on which the labeling functions abstain or disagree.
"""

import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_zero
from liftcast.llm.execution import apply_row_udf, to_utf8_bytes, with_struct_fields
from liftcast.llm.linear import (
    LinearScorers,
    count_hashed_ngrams,
    pack_features,
    sigmoid,
    to_unit_vector,
    unpack_features,
)
from liftcast.llm.numbering import distinct, numbered, parts, windows
from liftcast.llm.sampling import stratified_sample
from liftcast.llm.text_statistics import RATIO_FEATURES, STATISTICS_SCHEMA, measure

SAMPLE_SIZE = 6000
# Vote for a text that is too short for a labeling function. Unlike an abstention, it is not used as evidence.
NOT_ASKED = 2

_HASH_BITS = 10
_SHAPE_NGRAM_LENGTH = 4
_WORD_WEIGHT = 0.3
_NUM_FEATURES = 2 * 2**_HASH_BITS + 3
_L2_PENALTY = 1e-4
_TRAINING_STEPS = 150
# Map ASCII uppercase to "A", digits to "9" and other letters to "a". UTF-8 continuation bytes are dropped.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"9" * 10 + b"a" * 90,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Label model priors and their weight in documents. They assume the labeling functions are mostly correct.
_CLASS_PRIORS = np.array([0.2, 0.8])
_PRIOR_CONFUSION = np.array([[0.4, 0.5, 0.1], [0.01, 0.69, 0.3]])
_PRIOR_PSEUDOCOUNT = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes by range checks on one of the ``RATIO_FEATURES``, given at least ``min_words`` words."""

    share: str
    junk: tuple[float, float] | None = None
    clean: tuple[float, float] | None = None
    min_words: int = 1

    def vote(self) -> Column:
        """Compute the vote from ``TextStatistics`` columns: 1 (clean), -1 (junk), 0 (abstain) or ``NOT_ASKED``."""
        ratio = coalesce_to_zero(F.try_divide(*RATIO_FEATURES[self.share]))
        vote = F.when(F.col("n_words") < self.min_words, NOT_ASKED)
        for bounds, label in ((self.junk, -1), (self.clean, 1)):
            vote = vote.when(ratio.between(*bounds), label) if bounds else vote
        return vote.otherwise(0)


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", junk=(0.2, np.inf), clean=(0, 0.02)),
    LabelingFunction("symbol_chars", junk=(0.05, 1)),
    LabelingFunction("separators", junk=(0.25, 1), min_words=2),
    LabelingFunction("exclamations", junk=(0.3, np.inf), min_words=2),
    LabelingFunction("capitals", junk=(0.5, 1), clean=(0.005, 0.1), min_words=2),
    LabelingFunction("letters", junk=(0, 0.8), clean=(0.93, 1), min_words=30),
    LabelingFunction("repeats", junk=(0.7, 1), clean=(0, 0.1), min_words=16),
    LabelingFunction("echoes", junk=(0.3, 1), min_words=4),
    LabelingFunction("distinct", junk=(0, 0.15)),
    LabelingFunction("word_length", junk=(15, np.inf), min_words=8),
)


@dataclass(frozen=True)
class LabelModel:
    """The junk and clean class proportions (``shares``) and a confusion matrix for each labeling function.

    ``confusion[true_class, function]`` holds the probabilities of voting junk, abstaining and voting clean. A function
    that misses some junk therefore has its clean votes down-weighted, while its junk votes keep their weight.
    """

    shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts``."""
        one_hot_votes = _one_hot(votes)
        model = cls(
            _CLASS_PRIORS, np.repeat(_PRIOR_CONFUSION[:, None], votes.shape[1], axis=1)
        )
        for _ in range(_MAX_ITERATIONS):
            clean_counts = counts * model.posterior(votes)
            expected_counts = np.stack([counts - clean_counts, clean_counts])
            class_counts = (
                expected_counts.sum(axis=1) + _PRIOR_PSEUDOCOUNT * _CLASS_PRIORS
            )
            vote_counts = (
                np.einsum("kp,plv->klv", expected_counts, one_hot_votes)
                + _PRIOR_PSEUDOCOUNT * _PRIOR_CONFUSION[:, None]
            )
            previous = model
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            if np.allclose(previous.confusion, model.confusion, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        junk, clean = self.shares[:, None, None] * self.confusion
        correct = junk[:, 0] + clean[:, 2]
        incorrect = junk[:, 2] + clean[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is clean for each row of ``votes``."""
        log_junk, log_clean = np.log(self.shares)[:, None] + np.einsum(
            "plv,klv->kp", _one_hot(votes), np.log(self.confusion)
        )
        return sigmoid(log_clean - log_junk)


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    scorer: LinearScorers

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        sample_size: int = SAMPLE_SIZE,
    ) -> "QualityClassifier":
        """Fit the label model on all documents and the scorer on a sample of at most ``sample_size``.

        At most ``4 ** len(labeling_functions)`` vote patterns are collected to the driver. An empty corpus yields a
        scorer that accepts any text with at least one word.
        """
        texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
        statistics = with_struct_fields(
            texts, apply_row_udf(lambda: measure, STATISTICS_SCHEMA, "text")
        )
        patterns = sorted(
            statistics.groupBy(_label_votes(labeling_functions)).count().collect()
        )
        votes = np.array([row.votes for row in patterns]).reshape(
            -1, len(labeling_functions)
        )
        label_model = LabelModel.fit(
            votes, np.array([row["count"] for row in patterns])
        )

        # Use a single UDF: two in one task would leave a second Python worker per core for the rest of the application.
        statistics_and_features = apply_row_udf(
            lambda: _extract_statistics_and_features,
            f"{STATISTICS_SCHEMA}, features binary",
            "text",
        )
        examples = with_struct_fields(
            stratified_sample(texts, sample_size), statistics_and_features
        )
        sample = sorted(
            examples.select(_label_votes(labeling_functions), "features").collect()
        )
        if not sample:
            return cls(
                label_model, LinearScorers(np.zeros((_NUM_FEATURES, 1)), np.zeros(1))
            )
        labels = label_model.posterior(np.array([row.votes for row in sample]))[:, None]
        scorer = LinearScorers.fit(
            unpack_features((row.features for row in sample), _NUM_FEATURES),
            labels,
            _L2_PENALTY,
            _TRAINING_STEPS,
        )
        return cls(label_model, scorer)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept`` (true if the score is at least ``threshold``).

        Existing columns with these names are overwritten. Each row is scored independently on its full text,
        including duplicate rows and rows with nulls in other columns. Null or blank text scores 0. Empty input
        returns an empty DataFrame.
        """

        def score_text(text: bytes) -> tuple[float, bool]:
            score = (
                sigmoid(self.scorer.logits(_features(text))).item()
                if text.strip()
                else 0.0
            )
            return score, score >= threshold

        return with_struct_fields(
            docs,
            apply_row_udf(
                lambda: score_text,
                "quality_score double, kept boolean",
                to_utf8_bytes(),
            ),
        )


def _label_votes(labeling_functions: Sequence[LabelingFunction]) -> Column:
    return F.array(*(lf.vote() for lf in labeling_functions)).alias("votes")


def _extract_statistics_and_features(text: bytes) -> tuple:
    return *measure(text), pack_features(_features(text))


def _features(text: bytes) -> np.ndarray:
    """Build a feature vector from hashed words, hashed character-shape n-grams and word repetition ratios."""
    bucket_counts = np.zeros(2**_HASH_BITS, np.int64)

    def tokenize_and_count() -> Iterator[list[bytes]]:
        for chunk_words in (chunk.lower().split() for chunk in parts(text)):
            np.add.at(
                bucket_counts,
                np.fromiter(map(zlib.crc32, chunk_words), np.int64)
                % len(bucket_counts),
                1,
            )
            yield chunk_words

    word_ids = numbered(tokenize_and_count())
    shape_counts = count_hashed_ngrams(
        text.translate(_CHAR_SHAPE_TABLE, _CONTINUATION_BYTES),
        _SHAPE_NGRAM_LENGTH,
        _HASH_BITS,
    )
    n_adjacent_repeats = np.count_nonzero(word_ids[1:] == word_ids[:-1])
    n_repeated_trigrams = len(word_ids[2:]) - distinct(windows(word_ids, 3))
    return np.concatenate(
        [
            _WORD_WEIGHT * to_unit_vector(bucket_counts),
            to_unit_vector(shape_counts),
            np.array(
                [
                    n_adjacent_repeats,
                    n_repeated_trigrams,
                    len(word_ids) - n_repeated_trigrams,
                ],
                np.float32,
            )
            / max(len(word_ids), 1),
        ]
    )


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[..., None] == (-1, 0, 1)).astype(float)
