"""Binary quantization of vectors, with deterministic bounds on their inner products with a query.

A vector x is randomly rotated and only its sign bits are stored. Treated as a unit vector u, the
code has *alignment* a = <x, u> and a residual r = x - a u orthogonal to u. For a query q,

    <q, x> = a <q, u> + <q, r>,   where   |<q, r>| <= |r| sqrt(|q|^2 - <q, u>^2)

by the Cauchy-Schwarz inequality. <q, u> is estimated with popcounts over a few bit planes of q, and
the same inequality bounds the query's quantization error. The encoding follows Gao and Long,
"RaBitQ" (2024), whose bounds are tighter but only probabilistic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meterhouse.llm.words import random_bits

_QUERY_BIT_PLANES = 4
_ROTATIONS = 3
# Relative to |q| |x|. Well above float64 rounding error, even after taking a square root.
_ROUNDING_TOLERANCE = 1e-6


class BinaryCodes(NamedTuple):
    """Binary-quantized vectors. ``signs`` holds one row of 64-bit words per vector."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray


class QuantizedQuery(NamedTuple):
    """A rotated query quantized to ``low + step * level``, with levels stored as bit planes."""

    planes: np.ndarray
    low: float
    step: float
    total: float
    error: float
    norm: float


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power-of-two length and apply a fixed random rotation.

    Sign flips and Hadamard transforms cost O(d log d) per row and avoid broadcasting a matrix.
    """
    padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), 64)
    rotated = np.zeros((padded_dim, len(vectors)))
    rotated[: vectors.shape[1]] = vectors.T
    for seed in range(_ROTATIONS):
        sign_flips = 1 - 2.0 * (random_bits(padded_dim, seed) & np.uint64(1))
        rotated *= sign_flips[:, None] / np.sqrt(padded_dim)
        for level in range(padded_dim.bit_length() - 1):
            first, second = rotated.reshape(1 << level, 2, -1).transpose(1, 0, 2)
            first[:], second[:] = first + second, first - second
    return rotated.T


def encode(vectors: np.ndarray) -> BinaryCodes:
    rotated = rotate(vectors)
    alignments = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
    residuals = np.sqrt(
        np.maximum(np.square(rotated).sum(axis=1) - np.square(alignments), 0)
    )
    return BinaryCodes(_pack_bits(rotated >= 0), alignments, residuals)


def quantize_queries(queries: np.ndarray) -> list[QuantizedQuery]:
    rotated = rotate(queries)
    low = rotated.min(axis=1, keepdims=True)
    step = (rotated.max(axis=1, keepdims=True) - low) / (2**_QUERY_BIT_PLANES - 1)
    levels = np.rint((rotated - low) / np.where(step > 0, step, 1)).astype(np.uint8)
    dequantized = low + step * levels
    planes = np.stack(
        [_pack_bits(levels >> plane & 1) for plane in range(_QUERY_BIT_PLANES)], axis=1
    )
    errors, norms = (
        np.linalg.norm(rows, axis=1) for rows in (rotated - dequantized, rotated)
    )
    return list(
        map(
            QuantizedQuery,
            planes,
            low[:, 0],
            step[:, 0],
            dequantized.sum(axis=1),
            errors,
            norms,
        )
    )


class InnerProductEstimator:
    """Bounds the inner products between a query and a set of binary-quantized vectors."""

    def __init__(self, codes: BinaryCodes) -> None:
        self._codes = codes
        self._words = np.ascontiguousarray(codes.signs.T)
        self._ones = np.bitwise_count(self._words).sum(axis=0, dtype=np.int32)
        self._slack = _ROUNDING_TOLERANCE * np.hypot(codes.alignments, codes.residuals)

    def intervals(self, query: QuantizedQuery) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's inner product with the query."""
        level_sums = sum(
            np.bitwise_count(self._words & bits[:, None]).sum(axis=0, dtype=np.int32)
            << plane
            for plane, bits in enumerate(query.planes)
        )
        masked_sums = query.low * self._ones + query.step * level_sums
        projection = (2 * masked_sums - query.total) / np.sqrt(64 * len(self._words))
        min_abs_projection = np.clip(np.abs(projection) - query.error, 0, query.norm)
        max_orthogonal = np.sqrt(
            (query.norm - min_abs_projection) * (query.norm + min_abs_projection)
        )
        _, alignments, residuals = self._codes
        estimate = alignments * projection
        radius = (
            alignments * query.error
            + residuals * max_orthogonal
            + self._slack * query.norm
        )
        return estimate - radius, estimate + radius


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
