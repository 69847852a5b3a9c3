"""Exact batched integer inner products using Kronecker substitution.

The same component of several vectors is biased to be non-negative and packed into separate bit fields of one
64-bit word. A single multiplication by an anchor's component then updates all of their scores.
"""

from __future__ import annotations

import numpy as np

# Exclusive limit on score magnitude, so that score differences also fit in a signed 64-bit integer.
SCORE_LIMIT = 1 << 62


def quantise(vectors: np.ndarray, scale: float) -> tuple[np.ndarray, float]:
    """Return `floor(vectors * scale)` as integers, and an upper bound (at least 1) on their L2 norms."""
    quantised = np.floor(vectors * scale)
    max_norm = np.sqrt(np.vecdot(quantised, quantised).max(initial=1)) * (1 + 1e-9)
    return quantised.astype(np.int64), max_norm


class PackedVectors:
    """Bit-packed integer vectors, using the narrowest fields that fit scores and components of magnitude up to `bound`."""

    def __init__(self, vectors: np.ndarray, bound: float) -> None:
        if not bound < SCORE_LIMIT:
            raise OverflowError(
                "scores would not fit into 64 bits; choose a smaller scale"
            )
        self._count = len(vectors)
        self._bound = int(bound)
        self._bias = -vectors.min(initial=0)
        field_bits = max(2 * self._bound, 1).bit_length()
        self.fields = 64 // field_bits
        self._shifts = np.arange(self.fields, dtype=np.uint64) * field_bits
        self._mask = (1 << field_bits) - 1
        biased = np.pad(
            vectors + self._bias, ((0, -len(vectors) % self.fields), (0, 0))
        ).view(np.uint64)
        self._words = sum(
            field << shift
            for field, shift in zip(np.split(biased, self.fields), self._shifts)
        )

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner products, with one row per anchor and one column per vector.

        Intermediate results may carry or borrow across fields, but the arithmetic is exact modulo 2^64. After
        removing the bias and adding `bound`, every value fits in its own field again.
        """
        sums = np.einsum("ak,wk->aw", anchors.view(np.uint64), self._words)
        correction = self._bound - self._bias * anchors.sum(axis=1, keepdims=True)
        sums += correction.view(np.uint64) * (np.uint64(1) << self._shifts).sum()
        fields = np.hstack([sums >> shift & self._mask for shift in self._shifts])
        return fields.view(np.int64)[:, : self._count] - self._bound
