"""Sparse sufficient statistics for designs with high-cardinality categoricals whose levels rarely co-occur.

The levels of a categorical are mutually exclusive, so the highest-cardinality one has a diagonal block in X'X.
Solvers eliminate that block exactly, leaving a dense system in the remaining terms only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tabfit.algebra.least_squares import (
    COLLINEARITY_TOLERANCE,
    LeastSquares,
    cholesky_from_gram,
)
from tabfit.algebra.moments import ROUNDOFF_TOLERANCE, SufficientStats
from tabfit.algebra.penalised import conjugate_gradients

# Penalised systems with more terms than this outside the diagonal block are solved iteratively.
MAX_DIRECT_TERMS = 1500
_LEVELS_PER_PIECE = 2048


@dataclass(frozen=True)
class SparseMoments(SufficientStats):
    """A Gram matrix in coordinate (COO) format, with both triangles stored and sorted by `rows`.

    `exclusive` marks the indicator terms of the highest-cardinality categorical.
    """

    rows: np.ndarray
    columns: np.ndarray
    totals: np.ndarray
    exclusive: np.ndarray
    origin: np.ndarray | float = 0.0

    @classmethod
    def from_entries(
        cls,
        i: np.ndarray,
        j: np.ndarray,
        total: np.ndarray,
        exclusive: np.ndarray,
        origin: np.ndarray | float = 0.0,
    ) -> SparseMoments:
        """Build a symmetric matrix from COO entries, mirroring off-diagonal entries and summing duplicates."""
        size, off_diag = np.int64(len(exclusive)), i != j
        keys, inverse_indices = np.unique(
            np.concatenate([i * size + j, (j * size + i)[off_diag]]),
            return_inverse=True,
        )
        totals = np.bincount(
            inverse_indices, np.concatenate([total, total[off_diag]]), len(keys)
        )
        return cls(*np.int32(np.divmod(keys, size)), totals, exclusive, origin)

    def entries(self) -> dict[str, np.ndarray]:
        upper = (self.rows <= self.columns) & (self.totals != 0)
        return {
            "i": self.rows[upper],
            "j": self.columns[upper],
            "total": self.totals[upper],
        }

    def _plus(self, other: SparseMoments) -> SparseMoments:
        return self._with_entries(**other.entries())

    def around(self, origin: np.ndarray | float) -> SparseMoments:
        """Return the statistics shifted to a new origin. Indicators must keep origin 0 to preserve sparsity."""
        shift = np.append(0, np.broadcast_to(self.origin - origin, self.n_terms))
        midpoint_sums = self._sums + self._sums[0] * shift / 2
        i, j = (
            indices.ravel()
            for indices in np.meshgrid(
                np.flatnonzero(shift), np.flatnonzero(midpoint_sums)
            )
        )
        shifted = (
            self._with_entries(i, j, shift[i] * midpoint_sums[j] * (1 + (i == j)))
            if len(i)
            else self
        )
        return replace(shifted, origin=origin)

    def squares(self) -> np.ndarray:
        return self._squares

    def __mul__(self, weight: int) -> SparseMoments:
        return replace(self, totals=self.totals * weight)

    def penalised(self, penalty: float) -> SparseMoments:
        slope_indices = np.arange(1, self.n_terms)
        return self._with_entries(
            slope_indices, slope_indices, np.full(len(slope_indices), penalty)
        )

    @property
    def n(self) -> int:
        return int(self._squares[0])

    @property
    def n_terms(self) -> int:
        return len(self.exclusive) - 1

    @cached_property
    def mean(self) -> np.ndarray:
        return self._offset + self.origin

    @cached_property
    def centred_squares(self) -> np.ndarray:
        centred = self._squares[1:] - self.n * self._offset**2
        return centred * (centred > ROUNDOFF_TOLERANCE * self._squares[1:])

    @property
    def tss(self) -> float:
        return float(self.centred_squares[-1])

    @cached_property
    def pull(self) -> np.ndarray:
        return self._scatter_times(np.append(np.zeros(self.n_terms - 1), 1.0))[:-1]

    @property
    def curvature(self) -> SparseMoments:
        return self

    def diagonal(self) -> np.ndarray:
        return self.centred_squares[:-1]

    def times(self, slopes: np.ndarray) -> np.ndarray:
        return self._scatter_times(np.append(slopes, 0.0))[:-1]

    def solve(
        self, free: np.ndarray, diag_shift: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        # Solve for the intercept as an extra unknown to avoid centring, which would destroy sparsity.
        terms, diag_shift, right = (
            np.append(0, free + 1),
            np.append(0, diag_shift),
            np.append(0, right),
        )
        wide = self.exclusive[terms]
        diagonal = self._squares[terms] + diag_shift

        def gram_matvec(values: np.ndarray) -> np.ndarray:
            return self._gram_times(np.bincount(terms, values, self.n_terms + 1))[terms]

        if (~wide).sum() > MAX_DIRECT_TERMS:
            return conjugate_gradients(
                lambda values: gram_matvec(values) + diag_shift * values,
                diagonal,
                right,
            )[0][1:]
        schur = self._reduced(terms[~wide], terms[wide], diagonal[wide]) + np.diag(
            diag_shift[~wide]
        )
        scale = np.sqrt(diagonal[~wide])
        solution = wide * right / diagonal
        reduced_rhs = (right - gram_matvec(solution))[~wide]
        solution[~wide] = (
            np.linalg.solve(schur / np.outer(scale, scale), reduced_rhs / scale) / scale
        )
        return (solution - wide * gram_matvec(solution * ~wide) / diagonal)[1:]

    def select(self, terms: Sequence[int]) -> SparseMoments:
        selected = np.append(terms, self.n_terms)
        rows = self._places(selected)[self.rows]
        columns = self._places(selected)[self.columns]
        indices = np.flatnonzero((rows >= 0) & (columns >= 0))
        indices = indices[np.argsort(rows[indices], kind="stable")]
        origin = np.broadcast_to(self.origin, self.n_terms)[selected[1:] - 1]
        return SparseMoments(
            rows[indices],
            columns[indices],
            self.totals[indices],
            self.exclusive[selected],
            origin,
        )

    def least_squares(
        self, skip_zero_terms: bool = False, dependence: float = COLLINEARITY_TOLERANCE
    ) -> LeastSquares:
        squares = self._squares
        dense_terms = np.flatnonzero(~self.exclusive)
        wide = np.flatnonzero(self.exclusive & (squares > 0))
        thresholds = self.floors(dependence)[dense_terms]
        within_fit = LeastSquares.from_factor(
            cholesky_from_gram(
                self._reduced(dense_terms, wide, squares[wide]), thresholds
            ),
            0,
            0,
        )

        # A level's coefficient is the mean residual of its rows. Its inverse factor row is derived the same way.
        weights = np.zeros((len(squares), len(dense_terms)))
        inverse_diagonal = np.zeros(self.n_terms)
        weights[dense_terms[:-1]], weights[-1, -1] = (
            np.column_stack([within_fit.inverse_factor, within_fit.coefficients]),
            -1,
        )
        inverse_diagonal[wide] = 1 / squares[wide]
        for chunk in _chunk_slices(len(wide)):
            weights[wide[chunk]] = (
                -self._block(wide[chunk], dense_terms)
                @ weights[dense_terms]
                / squares[wide[chunk], None]
            )
        weights[0] -= np.broadcast_to(self.origin, self.n_terms) @ weights[1:]

        unused = self.all_zero
        skipped = unused & skip_zero_terms
        unused[dense_terms[:-1]] = within_fit.dependent
        return LeastSquares(
            n=np.asarray(self.n),
            coefficients=weights[:-1, -1].copy(),
            inverse_factor=weights[:-1, :-1],
            dependent=unused & ~skipped,
            set_aside=skipped,
            rss=within_fit.rss,
            tss=np.asarray(self.tss),
            inverse_diagonal=inverse_diagonal,
        )

    def relations(self, solved: LeastSquares) -> np.ndarray:
        dependent = np.flatnonzero(solved.dependent & ~self.all_zero)
        inverse = solved.inverse_factor
        products = self.around(0.0)._block(np.arange(self.n_terms), dependent)
        null_vectors = (
            -inverse @ (inverse.T @ products)
            - solved.inverse_diagonal[:, None] * products
        )
        null_vectors[dependent, np.arange(len(dependent))] += 1
        return null_vectors

    def rss(self, coefficients: np.ndarray) -> np.ndarray:
        def compute_rss(beta: np.ndarray) -> float:
            weights = np.append(beta[1:], -1.0)
            return (
                max(weights @ self._scatter_times(weights), 0.0)
                + self.n * (beta[0] + weights @ self.mean) ** 2
            )

        return np.apply_along_axis(compute_rss, -1, coefficients)

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.bincount(
            self.rows, self.totals * (self.rows == self.columns), self.n_terms + 1
        )

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._block(np.array([0]), np.arange(self.n_terms + 1))[0]

    @cached_property
    def _offset(self) -> np.ndarray:
        """Column means relative to the origin."""
        return self._sums[1:] / max(self.n, 1)

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.n_terms + 2))

    def _with_entries(
        self, i: np.ndarray, j: np.ndarray, total: np.ndarray
    ) -> SparseMoments:
        combined = map(np.concatenate, zip(self.entries().values(), (i, j, total)))
        return self.from_entries(*combined, self.exclusive, self.origin)

    def _gram_times(self, values: np.ndarray) -> np.ndarray:
        products = np.append(self.totals * values.take(self.columns), 0.0)
        return np.add.reduceat(products, self._starts[:-1]) * (
            np.diff(self._starts) > 0
        )

    def _scatter_times(self, values: np.ndarray) -> np.ndarray:
        has_variance = self.centred_squares > 0
        return (
            self._gram_times(
                np.append(
                    -self._offset @ (values * has_variance), values * has_variance
                )
            )[1:]
            * has_variance
        )

    def _places(self, terms: np.ndarray) -> np.ndarray:
        index_map = np.full(self.n_terms + 1, -1, np.int32)
        index_map[terms] = np.arange(len(terms))
        return index_map

    def _block(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Extract a dense submatrix. `rows` must be in ascending order."""
        row_span = slice(self._starts[rows[0]], self._starts[rows[-1] + 1])
        i = self._places(rows).take(self.rows[row_span])
        j = self._places(columns).take(self.columns[row_span])
        block = np.zeros((len(rows), len(columns)))
        indices = np.flatnonzero((i >= 0) & (j >= 0))
        block[i[indices], j[indices]] = self.totals[row_span][indices]
        return block

    def _reduced(
        self, dense_terms: np.ndarray, wide: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return the Schur complement on `dense_terms` after eliminating the diagonal block indexed by `wide`."""
        schur = self._block(dense_terms, dense_terms)
        for chunk in _chunk_slices(len(wide)):
            cross_block = self._block(wide[chunk], dense_terms) / np.sqrt(
                diagonal[chunk, None]
            )
            schur -= cross_block.T @ cross_block
        return schur


def _chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _LEVELS_PER_PIECE)
        for start in range(0, count, _LEVELS_PER_PIECE)
    )
