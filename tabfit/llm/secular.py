"""Rank-one updates to the eigendecomposition of a symmetric matrix.

The new eigenvalues are the roots of the secular equation (Bunch, Nielsen and Sorensen, 1978), solved with
the "middle way" method (Li, 1993). The eigenvectors are computed following Gu and Eisenstat (1994), which
keeps them orthogonal even for tightly clustered roots.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 200
_ROUNDOFF_TOLERANCE = 8 * np.finfo(float).eps


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigendecomposition after adding the outer product of `update` with itself.

    `eigvals` must be non-negative and ascending, and `eigvecs` holds the eigenvectors as columns.
    """
    weights = update @ eigvecs
    scale = max(weights @ weights, eigvals.max(initial=0))
    if not scale:
        return eigvals, eigvecs
    eigvecs = eigvecs.copy()
    weights = weights / np.sqrt(scale)
    eigvals = eigvals.copy()
    active = _deflate(eigvals / scale, eigvecs, weights)
    if len(active):
        poles = eigvals[active] / scale
        gaps = _solve_secular_gaps(poles, weights[active] ** 2)
        eigvals[active] -= scale * np.diag(gaps)
        eigvecs[:, active] = (
            eigvecs[:, active]
            @ _compute_eigenvectors(poles, gaps, np.sign(weights[active])).T
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update, modifying `eigvecs` and `weights` in place.

    Eigenpairs with negligible weight are deflated. For a repeated eigenvalue, a Householder reflection
    moves all the weight onto its last eigenvector.
    """
    significant = np.flatnonzero(
        np.abs(weights) * np.sqrt(weights @ weights) > _ROUNDOFF_TOLERANCE
    )
    last_indices = np.flatnonzero(
        np.diff(eigvals[significant], append=np.inf) > _ROUNDOFF_TOLERANCE
    )
    group_sizes = np.diff(last_indices, prepend=-1)
    for last, size in zip(last_indices[group_sizes > 1], group_sizes[group_sizes > 1]):
        group = significant[last + 1 - size : last + 1]
        normal = weights[group]
        weights[group[-1]] = -np.copysign(np.sqrt(normal @ normal), normal[-1])
        normal[-1] -= weights[group[-1]]
        eigvecs[:, group] -= np.outer(
            eigvecs[:, group] @ normal, 2 * normal / (normal @ normal)
        )
    return significant[last_indices]


def _solve_secular_gaps(poles: np.ndarray, squared_weights: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(squared_weights / (poles - root)) = 0 for the root above each pole.

    Row `i` of the result holds the poles minus root `i`. Each root is stored as an offset from its nearest
    pole, so that even tiny gaps keep full precision. Each iteration fits a two-pole rational approximation
    and falls back to bisecting the interval that brackets the root.
    """
    next_poles = np.append(poles[1:], poles[-1] + 2 * squared_weights.sum())
    half_widths = (next_poles - poles) / 2
    in_lower_half = (
        1
        + (squared_weights / (poles - poles[:, None] - half_widths[:, None])).sum(
            axis=1
        )
        >= 0
    )
    origins = np.where(in_lower_half, poles, next_poles)
    left = poles - origins
    right = next_poles - origins
    distances = poles - origins[:, None]
    offsets = left + half_widths
    low = left
    high = right
    left_mask = np.tri(len(poles))
    for _ in range(MAX_STEPS):
        gaps = distances - offsets[:, None]
        terms = squared_weights / gaps
        residual = 1 + terms.sum(axis=1)
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        converged = np.abs(residual) <= _ROUNDOFF_TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        converged |= high - low <= _ROUNDOFF_TOLERANCE * np.abs(offsets)
        if converged.all():
            return gaps
        slopes = terms / gaps
        left_term = np.vecdot(slopes, left_mask) * (left - offsets)
        right_term = np.vecdot(slopes, 1 - left_mask) * (right - offsets)
        weights = left_term * (left - offsets), right_term * (right - offsets)
        guesses = _solve_two_pole_root(
            residual - left_term - right_term, left, right, *weights
        )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < guesses) & (guesses < high), guesses, (low + high) / 2),
        )
    raise ArithmeticError("the secular equation did not converge")


def _solve_two_pole_root(
    constant: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    left_weight: np.ndarray,
    right_weight: np.ndarray,
) -> np.ndarray:
    """Return the root of constant + left_weight / (left - x) + right_weight / (right - x), where one pole is 0."""
    linear = constant * (left + right) + left_weight + right_weight
    intercept = left_weight * right + right_weight * left
    sqrt_disc = np.sqrt(np.abs(linear**2 - 4 * constant * intercept))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear > 0,
            2 * intercept / (linear + sqrt_disc),
            (linear - sqrt_disc) / (2 * constant),
        )


def _compute_eigenvectors(
    poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the new eigenvectors as rows in the old eigenbasis, using weights that make the computed roots exact."""
    weights = signs * np.sqrt(
        np.abs((gaps / (poles - poles[:, None] + np.eye(len(poles)))).prod(axis=0))
    )
    directions = weights / gaps
    return directions / np.sqrt(np.vecdot(directions, directions))[:, None]
