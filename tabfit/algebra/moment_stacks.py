"""Vectorised `Moments` for many groups of rows, avoiding per-group Python overhead."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tabfit.algebra.estimators import Estimator, Ridge
from tabfit.algebra.least_squares import COLLINEARITY_TOLERANCE, LeastSquares
from tabfit.algebra.moments import ROUNDOFF_TOLERANCE, Moments


@dataclass(frozen=True)
class MomentStack:
    """A batch of `Moments`: the same arrays, with a leading axis that indexes the groups."""

    gram: np.ndarray
    origin: np.ndarray

    @classmethod
    def from_centred(cls, centred: np.ndarray, n_terms: int) -> MomentStack:
        """Build a stack from one row per group, as in `Moments.from_centred`. Covariances may be omitted if all are 0."""
        values = np.nan_to_num(centred)
        gram = np.zeros((len(centred), n_terms + 1, n_terms + 1))
        gram[:, 0, 0] = values[:, 0]
        if values.shape[1] > n_terms + 1:
            i, j = 1 + np.array(np.triu_indices(n_terms))
            gram[:, i, j] = gram[:, j, i] = values[:, :1] * values[:, n_terms + 1 :]
        return cls(gram, values[:, 1 : n_terms + 1])

    def centred(self) -> np.ndarray:
        """Return each group's count, means and covariances in the format `from_centred` expects."""
        i, j = np.triu_indices(self.origin.shape[1])
        return np.column_stack(
            [self.n, self.mean, self.scatter[:, i, j] / np.maximum(self.n, 1)[:, None]]
        )

    def __len__(self) -> int:
        return len(self.gram)

    def __iter__(self) -> Iterator[Moments]:
        return map(Moments, self.gram, self.origin)

    def __getitem__(self, index: slice | np.ndarray) -> MomentStack:
        return MomentStack(self.gram[index], self.origin[index])

    def __add__(self, other: MomentStack) -> MomentStack:
        origin = self.origin + (other.n / np.maximum(self.n + other.n, 1))[:, None] * (
            other.origin - self.origin
        )
        return MomentStack(
            self._gram_around(origin) + other._gram_around(origin), origin
        )

    @property
    def n(self) -> np.ndarray:
        return self.gram[:, 0, 0].astype(np.int64)

    @cached_property
    def mean(self) -> np.ndarray:
        return self.gram[:, 0, 1:] / np.maximum(self.n, 1)[:, None] + self.origin

    @cached_property
    def scatter(self) -> np.ndarray:
        sums = self.gram[:, 0, 1:]
        products = self.gram[:, 1:, 1:]
        scatter = (
            products - _batch_outer(sums, sums) / np.maximum(self.n, 1)[:, None, None]
        )
        has_variance = _batch_diagonal(scatter) > ROUNDOFF_TOLERANCE * _batch_diagonal(
            products
        )
        return scatter * _batch_outer(has_variance, has_variance)

    def leading(self, n_terms: int) -> MomentStack:
        """Return the moments of the first `n_terms` terms, using the next column as the target."""
        return MomentStack(
            self.gram[:, : n_terms + 1, : n_terms + 1], self.origin[:, :n_terms]
        )

    def total(self) -> MomentStack:
        """Merge all groups into a stack of length one."""
        if len(self) == 1:
            return self
        padded = self._made_even()
        return (padded[::2] + padded[1::2]).total()

    def all_but_each(self, base: MomentStack) -> MomentStack:
        """Return the leave-one-group-out sums, each including the single group in `base`. Uses no subtraction."""
        if len(self) == 1:
            return base
        padded = self._made_even()
        indices = np.arange(len(self))
        return (padded[::2] + padded[1::2]).all_but_each(base)[indices // 2] + padded[
            indices ^ 1
        ]

    def fit(self, estimator: Estimator) -> np.ndarray:
        """Return each group's coefficients, or NaN if its fit fails. Least squares (`Ridge(0.0)`) is vectorised."""
        if estimator != Ridge(0.0):
            return np.array([estimator.fit(moments).coefficients for moments in self])
        solution = LeastSquares.from_factor(
            self._factor(), self.n, self.scatter[:, -1, -1]
        )
        return solution.if_successful(solution.coefficients)

    def _factor(self) -> np.ndarray:
        """Compute `Moments.factor` for every group, with an all-zero row for each dependent term."""
        raw_sum_squares = _batch_diagonal(self.scatter) + self.n[:, None] * self.mean**2
        raw_sum_squares[:, -1] = 0
        tolerances = np.maximum(
            ROUNDOFF_TOLERANCE * _batch_diagonal(self.gram)[:, 1:],
            COLLINEARITY_TOLERANCE * raw_sum_squares,
        )
        factor = np.zeros_like(self.gram)
        factor[:, 0] = np.sqrt(self.n)[:, None] * np.insert(self.mean, 0, 1, axis=1)
        centred_factor = factor[:, 1:, 1:]
        for j in range(tolerances.shape[1]):
            residual = self.scatter[:, j, j:] - np.einsum(
                "sh,shw->sw", centred_factor[:, :j, j], centred_factor[:, :j, j:]
            )
            centred_factor[:, j, j:] = (
                residual
                / np.sqrt(
                    np.where(residual[:, 0] > tolerances[:, j], residual[:, 0], np.inf)
                )[:, None]
            )
        return factor

    def _gram_around(self, origin: np.ndarray) -> np.ndarray:
        shift = np.zeros(self.gram.shape[:2])
        shift[:, 1:] = self.origin - origin
        correction = _batch_outer(
            shift, self.gram[:, 0] + self.gram[:, 0, :1] * shift / 2
        )
        return self.gram + (correction + correction.mT)

    def _made_even(self) -> MomentStack:
        """Pad the stack with an empty group if its length is odd."""
        if len(self) % 2 == 0:
            return self
        return MomentStack(
            *(
                np.concatenate([array, np.zeros_like(array[:1])])
                for array in (self.gram, self.origin)
            )
        )


def _batch_outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :, None] * right[:, None]


def _batch_diagonal(matrices: np.ndarray) -> np.ndarray:
    return np.diagonal(matrices, axis1=1, axis2=2)
