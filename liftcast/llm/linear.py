"""Feature hashing and logistic regression on hashed features."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITIONS_AT_ONCE = 2**20


def count_hashed_ngrams(data: bytes, max_length: int, bits: int) -> np.ndarray:
    """Count the byte n-grams of lengths 1 to ``max_length`` in each of ``2 ** bits`` hash buckets."""
    counts = np.zeros(2**bits, np.int64)
    for start in range(0, len(data), _POSITIONS_AT_ONCE):
        chunk = np.frombuffer(
            data[start : start + _POSITIONS_AT_ONCE + max_length - 1], np.uint8
        )
        hashes = np.ones(min(len(chunk), _POSITIONS_AT_ONCE), np.uint32)
        for offset in range(max_length):
            next_bytes = chunk[offset : offset + len(hashes)]
            hashes = (hashes[: len(next_bytes)] ^ next_bytes) * _HASH_MULTIPLIER
            counts += np.bincount(hashes >> np.uint32(32 - bits), minlength=len(counts))
    return counts


def to_unit_vector(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of the relative frequencies, which have unit L2 norm for a text of any length.

    All-zero counts produce a zero vector.
    """
    return np.sqrt(counts.astype(np.float32) / np.float32(max(counts.sum(), 1)))


def pack_features(features: np.ndarray) -> bytes:
    return features.astype(np.float16).tobytes()


def unpack_features(rows: Iterable[bytes], width: int) -> np.ndarray:
    return (
        np.frombuffer(b"".join(rows), np.float16).reshape(-1, width).astype(np.float32)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LinearScorers:
    """Logistic regression models that share the same features, one per column of ``weights``."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float, steps: int
    ) -> "LinearScorers":
        """Minimise L2-regularised cross-entropy against the probabilities in ``targets``, using Nesterov momentum."""
        feature_means = features.mean(axis=0)
        centred = features - feature_means
        targets = targets.astype(np.float32)
        learning_rate = np.float32(
            1 / (_estimate_top_eigenvalue(centred) / 4 + penalty)
        )
        weights = lookahead = np.zeros(
            (features.shape[1], targets.shape[1]), np.float32
        )
        biases = np.zeros(targets.shape[1], np.float32)
        for step in range(steps):
            errors = (sigmoid(centred @ lookahead + biases) - targets) / len(targets)
            new_weights = lookahead - learning_rate * (
                (errors.T @ centred).T + penalty * lookahead
            )
            weights, lookahead = new_weights, new_weights + step / (step + 3) * (
                new_weights - weights
            )
            biases -= 4 * errors.sum(axis=0)
        return cls(weights, biases - feature_means @ weights)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.biases


def _estimate_top_eigenvalue(centred: np.ndarray) -> float:
    """Estimate the largest covariance eigenvalue by power iteration, with a safety margin for estimation error."""
    eigenvector = np.random.default_rng(0).standard_normal(centred.shape[1], np.float32)
    for _ in range(10):
        eigenvector = (
            centred.T
            @ (centred @ (eigenvector / max(np.linalg.norm(eigenvector), 1e-12)))
            / len(centred)
        )
    return 1.2 * float(np.linalg.norm(eigenvector))
