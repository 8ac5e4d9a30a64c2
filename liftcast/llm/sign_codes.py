"""Binary quantization of unit vectors, with unbiased inner product estimates and error bounds (Gao and Long, "RaBitQ", 2024).

Each vector is randomly rotated and encoded as its sign bits followed by a correction factor: the cosine similarity
between the rotated vector and its signs. Dividing the signs by that factor and inverting the rotation gives a *sketch*:
the original vector plus an orthogonal error in a uniformly random direction. The error norm follows from the sketch norm.

The inner product of sketches from two independent rotations is therefore an unbiased estimate of the true inner
product, and its error can be bounded without the original vectors.
"""

import math
from dataclasses import dataclass

import numpy as np

_FACTOR_BYTES = 4
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class SignCoder:
    """Sign-bit quantizer. ``rotation`` is an isometry from the input space into a space with one dimension per bit."""

    rotation: np.ndarray

    @classmethod
    def of(cls, dimension: int, num_bits: int, *seed: int) -> "SignCoder":
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, dimension))
        )
        return cls((q * np.sign(np.diag(r))).T.astype(np.float32))

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bytes: the packed sign bits followed by the correction factor."""
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        factors = np.abs(rotated).sum(axis=1, keepdims=True) / math.sqrt(
            rotated.shape[1]
        )
        return np.hstack(
            [np.packbits(rotated > 0, axis=1), factors.astype("<f4").view(np.uint8)]
        )

    def sketches(self, codes: np.ndarray) -> np.ndarray:
        """Decode a byte array holding any number of codes into one sketch per row."""
        num_bits = self.rotation.shape[1]
        codes = codes.reshape(-1, num_bits // 8 + _FACTOR_BYTES)
        signs = np.unpackbits(codes[:, :-_FACTOR_BYTES], axis=1).view(np.int8) * 2 - 1
        return (
            signs
            @ self.rotation.T
            / (codes[:, -_FACTOR_BYTES:].copy().view("<f4") * math.sqrt(num_bits))
        )


def error_lengths(sketches: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(np.einsum("vd,vd->v", sketches, sketches) - 1, 0) + _ROUNDING_MARGIN
    )


def estimate_stddevs(
    cosine: float, left_errors: np.ndarray, right_errors: np.ndarray, dimension: int
) -> np.ndarray:
    """Return the standard deviation of the estimate for vector pairs with similarity ``cosine``, given their error norms."""
    variances = (left_errors**2 + right_errors**2) * (1 - cosine**2) + (
        left_errors * right_errors
    ) ** 2
    return np.sqrt(variances / max(dimension - 1, 1)) + _ROUNDING_MARGIN


def estimate_lower_bounds(
    cosine: float, left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    """Return the minimum possible estimate for vector pairs with similarity of at least ``cosine``.

    In the worst case, both errors rotate the vectors directly away from each other.
    """
    angle = np.minimum(
        math.acos(cosine) + np.arctan(left_errors) + np.arctan(right_errors), math.pi
    )
    return (
        np.hypot(1, left_errors) * np.hypot(1, right_errors) * np.cos(angle)
        - _ROUNDING_MARGIN
    )
