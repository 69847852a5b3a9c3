"""Quadratic minimisation with L2 (ridge) and L1 (lasso) penalties."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np

_TOLERANCE = 1e-13
# Keeps Newton steps well defined for collinear terms. Only the step is damped, so the solution is not biased.
_DAMPING = 1e-12


class OptimisationResult(NamedTuple):
    coefficients: np.ndarray
    iterations: int
    converged: bool


class HessianOperator(Protocol):
    """Linear operator interface for a positive semi-definite matrix."""

    def diagonal(self) -> np.ndarray: ...

    def times(self, values: np.ndarray) -> np.ndarray: ...

    def solve(
        self, free: np.ndarray, diag_shift: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Solve the subsystem at the ascending indices `free`, with `diag_shift` added to its diagonal."""


class DenseHessian(NamedTuple):
    """A `HessianOperator` backed by a dense matrix."""

    matrix: np.ndarray

    def diagonal(self) -> np.ndarray:
        return np.diag(self.matrix)

    def times(self, values: np.ndarray) -> np.ndarray:
        return self.matrix @ values

    def solve(
        self, free: np.ndarray, diag_shift: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        system = self.matrix.take(free, axis=0).take(free, axis=1)
        system.flat[:: len(free) + 1] += diag_shift
        return solve_positive(system, right)


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, int]:
    """Solve a positive definite system with Jacobi preconditioning. Return the solution and iteration count."""
    solution = np.zeros(len(right))
    direction = right / diagonal
    initial_residual_sq = residual_sq = right @ direction
    for iteration in range(100 + 20 * len(right)):
        if residual_sq <= _TOLERANCE**2 * initial_residual_sq:
            return solution, iteration
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        right = right - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = right @ (right / diagonal)
        direction = right / diagonal + residual_sq / prev_residual_sq * direction
    raise ArithmeticError("conjugate gradients did not converge")


def solve_positive(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a positive definite system, scaled to a unit diagonal so that feature scale doesn't affect accuracy."""
    scale = np.sqrt(np.diag(matrix))
    solution = np.linalg.solve(matrix / np.outer(scale, scale), (right.T / scale).T)
    return (solution.T / scale).T


def soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Shrink values towards 0 by `threshold`, without crossing 0."""
    return values - np.clip(values, -threshold, threshold)


def minimise_with_l1(
    hessian: HessianOperator,
    xty: np.ndarray,
    penalties: np.ndarray,
    start: np.ndarray | None = None,
    ridge: float = 0,
) -> OptimisationResult:
    """Minimise b'(hessian + ridge * I)b / 2 - xty'b + sum(penalties * |b|), warm-starting from `start` if given.

    Uses an active-set method: guess the coefficient signs, solve the resulting linear system, and update
    the signs. The objective decreases at every step and the solution is exact, with exact zeros, even for
    strongly correlated terms, where coordinate descent converges slowly.
    """
    scale = np.sqrt(hessian.diagonal() + ridge)
    has_scale = scale > 0
    scale = np.where(has_scale, scale, 1.0)
    xty, penalties = xty * has_scale / scale, penalties / scale
    b = np.zeros(len(xty)) if start is None else start * has_scale * scale

    def hessian_matvec(point: np.ndarray) -> np.ndarray:
        return (hessian.times(point / scale) + ridge * point / scale) / scale

    def solve(free: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
        return (
            hessian.solve(
                free, ridge + _DAMPING * scale[free] ** 2, neg_gradient * scale[free]
            )
            * scale[free]
        )

    def objective(point: np.ndarray) -> float:
        return point @ (hessian_matvec(point) / 2 - xty) + penalties @ np.abs(point)

    max_iterations = 100 + 20 * len(b)
    signs_consistent = True
    for iteration in range(max_iterations):
        neg_gradient = xty - hessian_matvec(b)
        signs = np.sign(b)
        kkt_residual = np.where(
            b != 0,
            np.abs(neg_gradient - penalties * signs),
            np.abs(neg_gradient) - penalties,
        )
        violates_kkt = kkt_residual > _TOLERANCE * (
            np.abs(xty).max(initial=0) + np.abs(b).sum()
        )
        if not violates_kkt.any():
            return OptimisationResult(b / scale, iteration, True)
        if signs_consistent:
            signs = np.where(violates_kkt & (b == 0), np.sign(neg_gradient), signs)
        candidate = b + _newton_step(
            solve, neg_gradient - penalties * signs, signs, entering=b == 0
        )
        crosses_zero = (candidate * signs < 0) & (penalties > 0)
        signs_consistent = not crosses_zero.any()
        if signs_consistent:
            b = candidate
        else:
            b = min(
                _first_zero_crossing(b, candidate, crosses_zero),
                np.where(crosses_zero, 0.0, candidate),
                key=objective,
            )
    return OptimisationResult(b / scale, max_iterations, False)


def _newton_step(
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray],
    neg_gradient: np.ndarray,
    signs: np.ndarray,
    entering: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step on the active set, dropping entering terms that would take the wrong sign."""
    free = np.flatnonzero(signs)
    while True:
        free_step = solve(free, neg_gradient[free])
        wrong_sign = entering[free] & (free_step * signs[free] < 0)
        if not wrong_sign.any():
            step = np.zeros(len(neg_gradient))
            step[free] = free_step
            return step
        free = free[~wrong_sign]


def _first_zero_crossing(
    start: np.ndarray, end: np.ndarray, crosses_zero: np.ndarray
) -> np.ndarray:
    """Return the first point between `start` and `end` at which a term flagged in `crosses_zero` reaches 0."""
    terms = np.flatnonzero(crosses_zero)
    step_sizes = start[terms] / (start[terms] - end[terms])
    point = start + step_sizes.min() * (end - start)
    point[terms[step_sizes.argmin()]] = 0.0
    return point
