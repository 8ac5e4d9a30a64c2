"""Detect large clusters of vectors so close to a common center that every pair is a near duplicate.

Two vectors within half the threshold angle of a center are within the full angle of each other. Links inside such
a *ball* can therefore be counted without pairwise comparisons. Centers are estimated from a sample, which only
affects how many comparisons are skipped: a cluster that the sample misses falls back to the regular pairwise search.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.operators.joins import lookup_join

NO_BALL = 0

_SAMPLE_SIZE = 2048
_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseBalls:
    """Ball ``centres`` per label and dimension, and the minimum cosine similarity between a member and its center."""

    centres: dict[tuple[Hashable, int], list[np.ndarray]]
    least_cosine: float

    @classmethod
    def of(cls, vectors_df: DataFrame, threshold: float, min_rows: int) -> "DenseBalls":
        """Find the balls estimated to contain more than ``min_rows`` of the distinct vectors in ``vectors_df``."""
        sample = (
            vectors_df.orderBy(F.xxhash64("node"), "node")
            .select("label", "embedding")
            .take(_SAMPLE_SIZE)
        )
        min_members = max(
            _MIN_SAMPLED_MEMBERS, min_rows * len(sample) / max(vectors_df.count(), 1)
        )
        min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
        groups = defaultdict(list)
        for label, embedding in sample:
            groups[label, len(embedding)].append(_normalize_vector(np.array(embedding)))
        centers = {
            key: [*_find_ball_centers(np.array(unit_vectors), min_cosine, min_members)]
            for key, unit_vectors in groups.items()
        }
        return cls(centers, min_cosine)

    def numbers(self, labels: list[Hashable], unit_vectors: np.ndarray) -> np.ndarray:
        """Return, for each unit vector, the id of the first ball of its label that contains it, or ``NO_BALL``."""
        ball_ids = np.full(len(unit_vectors), NO_BALL, np.int32)
        indices_by_label = defaultdict(list)
        for index, label in enumerate(labels):
            indices_by_label[label].append(index)
        for label, indices in indices_by_label.items():
            if centers := self.centres.get((label, unit_vectors.shape[1])):
                is_member = (
                    unit_vectors[indices] @ np.array(centers).T >= self.least_cosine
                )
                ball_ids[indices] = np.where(
                    is_member.any(axis=1), is_member.argmax(axis=1) + 1, NO_BALL
                )
        return ball_ids


def compute_intra_ball_links(vectors_df: DataFrame) -> DataFrame:
    """For each ``node`` in a ``ball``, return the ball's minimum node as ``other`` and its in-ball degree as ``links``."""
    ball_key = ["label", "dimension", "ball"]
    members_df = vectors_df.where(F.col("ball") != NO_BALL).select(
        *ball_key, "node", "copies"
    )
    totals_df = members_df.groupBy(*ball_key).agg(
        F.min("node").alias("other"), F.sum("copies").alias("members")
    )
    return lookup_join(members_df, totals_df, ball_key).select(
        "node", "other", (F.col("members") - F.col("copies")).alias("links")
    )


def _find_ball_centers(
    unit_vectors: np.ndarray, min_cosine: float, min_members: float
) -> Iterator[np.ndarray]:
    """Yield the normalized centroids of neighborhoods with at least ``min_members`` vectors, densest first."""
    cosines = unit_vectors @ unit_vectors.T
    is_unassigned = np.ones(len(unit_vectors), bool)
    density = np.count_nonzero(cosines >= 2 * min_cosine**2 - 1, axis=1)
    for seed_index in np.argsort(-density, kind="stable"):
        if not is_unassigned[seed_index] or density[seed_index] < min_members:
            continue
        nearest = np.argsort(-cosines[seed_index], kind="stable")[:_MIN_SAMPLED_MEMBERS]
        is_member = is_unassigned & (
            unit_vectors @ _normalize_vector(unit_vectors[nearest].sum(axis=0))
            >= min_cosine
        )
        if np.count_nonzero(is_member) >= min_members:
            center = _normalize_vector(unit_vectors[is_member].sum(axis=0))
            is_unassigned &= ~is_member & (unit_vectors @ center < min_cosine)
            yield center


def _normalize_vector(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
