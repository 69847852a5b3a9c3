"""Helpers for validating an embedding column and converting it to a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# True if `embedding` is non-null and all its elements are finite. A null element makes the overlap NULL instead of false.
IS_FINITE_EMBEDDING = (
    "NOT arrays_overlap(embedding, array(float('nan'), float('inf'), float('-inf')))"
)


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert null-free vectors to a float64 matrix with `dim` columns, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
