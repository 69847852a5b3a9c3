"""Sufficient statistics (cross-product sums) used to fit every linear model."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tabfit.algebra.least_squares import (
    COLLINEARITY_TOLERANCE,
    LeastSquares,
    cholesky_from_gram,
    safe_divide,
)
from tabfit.algebra.penalised import HessianOperator, DenseHessian

# Relative error in a sum of squares that can be attributed to floating-point round-off.
ROUNDOFF_TOLERANCE = 1e-13


class SufficientStats(ABC):
    """Cross-product sums over `n` rows, ordered as intercept, other terms, target.

    Statistics are additive across disjoint row sets and any subset of terms is a submatrix, so cross-validation,
    term selection and regularisation need no further pass over the data. `n_terms` includes the intercept, and
    `mean` covers the columns after it. For centred data, `curvature` is the Hessian X'X, `pull` is X'y, and
    `tss` is the total sum of squares y'y.

    `origin` is subtracted from the non-intercept columns before summing, which preserves precision when
    they are far from 0. Statistics with different origins can still be added.
    """

    n: int
    n_terms: int
    mean: np.ndarray
    origin: np.ndarray | float
    centred_squares: np.ndarray
    curvature: HessianOperator
    pull: np.ndarray
    tss: float

    def __add__(self, other: Self) -> Self:
        """Merge the statistics of two row sets around the weighted mean of their origins."""
        origin = self.origin + abs(other.n) / max(abs(self.n) + abs(other.n), 1) * (
            other.origin - self.origin
        )
        return self.around(origin)._plus(other.around(origin))

    @abstractmethod
    def _plus(self, other: Self) -> Self:
        """Add statistics that share the same origin."""

    @abstractmethod
    def around(self, origin: np.ndarray | float) -> Self:
        """Return the statistics shifted to a new origin."""

    @abstractmethod
    def squares(self) -> np.ndarray:
        """Return each column's sum of squares around the origin, including the intercept."""

    @property
    def all_zero(self) -> np.ndarray:
        """Boolean mask of the terms that are 0 in every row."""
        is_zero = (self.centred_squares == 0) & (
            np.abs(self.mean) <= ROUNDOFF_TOLERANCE * np.abs(self.origin)
        )
        return np.append(False, is_zero[:-1])

    def floors(self, dependence: float) -> np.ndarray:
        """Return the minimum RSS for each column, regressed on the earlier ones, to count as linearly independent."""
        uncentred_squares = np.append(
            self.n, self.centred_squares + self.n * self.mean**2
        )
        return np.maximum(
            ROUNDOFF_TOLERANCE * self.squares(),
            dependence * np.append(uncentred_squares[:-1], 0),
        )

    @abstractmethod
    def __mul__(self, weight: int) -> Self:
        """Return the statistics with every row weighted by `weight`."""

    def __sub__(self, other: Self) -> Self:
        return self + other * -1

    @abstractmethod
    def entries(self) -> dict[str, np.ndarray]:
        """Return the non-zero Gram matrix entries around the origin as arrays `i`, `j` and `total`, for i <= j."""

    @abstractmethod
    def select(self, terms: Sequence[int]) -> Self:
        """Return the statistics for a subset of terms. The intercept must come first."""

    @abstractmethod
    def penalised(self, penalty: float) -> Self:
        """Return the statistics with an L2 penalty added, so that least squares gives the ridge solution."""

    @abstractmethod
    def least_squares(
        self, skip_zero_terms: bool = False, dependence: float = COLLINEARITY_TOLERANCE
    ) -> LeastSquares:
        """Regress the target on the terms. All-zero terms fail the fit unless `skip_zero_terms` is set."""

    @abstractmethod
    def relations(self, solved: LeastSquares) -> np.ndarray:
        """Return null-space vectors of the design matrix, as columns, for the collinear terms in `solved`."""

    @abstractmethod
    def rss(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the residual sum of squares for a coefficient vector, or for each row of a coefficient matrix."""

    def r2(self, coefficients: np.ndarray) -> np.ndarray:
        """Return R-squared for `coefficients`, or 0 if the target is constant."""
        return 1 - safe_divide(self.rss(coefficients), self.tss, 1.0)

    def with_intercept(self, slopes: np.ndarray) -> np.ndarray:
        """Prepend to `slopes` the intercept that makes the mean residual 0."""
        mean = self.mean
        return np.concatenate([[mean[-1] - mean[:-1] @ slopes], slopes])


@dataclass(frozen=True)
class Moments(SufficientStats):
    """Sufficient statistics stored as a dense Gram matrix."""

    gram: np.ndarray
    origin: np.ndarray | float = 0.0

    def _plus(self, other: Moments) -> Moments:
        return Moments(self.gram + other.gram, self.origin)

    def around(self, origin: np.ndarray | float) -> Moments:
        shift = np.zeros(len(self.gram))
        shift[1:] = self.origin - origin
        correction = np.outer(shift, self.gram[0] + self.gram[0, 0] * shift / 2)
        return Moments(self.gram + (correction + correction.T), origin)

    def squares(self) -> np.ndarray:
        return np.diag(self.gram)

    def __mul__(self, weight: int) -> Moments:
        return Moments(self.gram * weight, self.origin)

    @classmethod
    def empty(cls, n_terms: int) -> Moments:
        """Return the statistics of an empty dataset."""
        return cls(np.zeros((n_terms + 1, n_terms + 1)))

    @classmethod
    def from_centred(cls, centred: Sequence[float | None]) -> Moments:
        """Build from a row count, the column means, and the upper triangle of the population covariance matrix."""
        values = np.nan_to_num(np.array(centred, float))
        size = int(np.sqrt(2 * len(centred)))
        gram = np.zeros((size, size))
        gram[np.triu_indices(size)] = values[0] * np.concatenate(
            [[1], np.zeros(size - 1), values[size:]]
        )
        return cls(gram + np.triu(gram, 1).T, values[1:size])

    def centred(self) -> np.ndarray:
        """Serialise to the flat array accepted by `from_centred`."""
        return np.concatenate(
            [
                [self.n],
                self.mean,
                self.scatter[np.triu_indices(self.n_terms)] / max(self.n, 1),
            ]
        )

    def entries(self) -> dict[str, np.ndarray]:
        i, j = np.nonzero(np.triu(self.gram))
        return {"i": i, "j": j, "total": self.gram[i, j]}

    def penalised(self, penalty: float) -> Moments:
        return Moments(
            self.gram + np.diag([0, *[penalty] * (self.n_terms - 1), 0]), self.origin
        )

    @property
    def n(self) -> int:
        return int(self.gram[0, 0])

    @property
    def n_terms(self) -> int:
        return len(self.gram) - 1

    @property
    def mean(self) -> np.ndarray:
        return self.gram[0, 1:] / max(self.n, 1) + self.origin

    @cached_property
    def scatter(self) -> np.ndarray:
        """Centred cross products of the non-intercept columns; exactly 0 for constant columns."""
        sums = self.gram[0, 1:]
        products = self.gram[1:, 1:]
        scatter = products - np.outer(sums, sums) / max(self.n, 1)
        has_variance = np.diag(scatter) > ROUNDOFF_TOLERANCE * np.diag(products)
        return scatter * np.outer(has_variance, has_variance)

    @property
    def centred_squares(self) -> np.ndarray:
        return np.diag(self.scatter)

    @property
    def tss(self) -> float:
        return float(self.scatter[-1, -1])

    @property
    def pull(self) -> np.ndarray:
        return self.scatter[:-1, -1]

    @cached_property
    def curvature(self) -> DenseHessian:
        return DenseHessian(np.ascontiguousarray(self.scatter[:-1, :-1]))

    def select(self, terms: Sequence[int], target: int = -1) -> Moments:
        """Return the statistics for a subset of terms (intercept first), using column `target` as the target."""
        indices = np.arange(len(self.gram))[[*terms, target]]
        origin = np.broadcast_to(self.origin, self.n_terms)[indices[1:] - 1]
        return Moments(self.gram[np.ix_(indices, indices)], origin)

    def factor(self, dependence: float = 0.0) -> np.ndarray:
        """Return the upper-triangular Cholesky factor of the unshifted data's Gram matrix."""
        factor = np.zeros_like(self.gram)
        factor[0] = np.sqrt(self.n) * np.concatenate([[1.0], self.mean])
        factor[1:, 1:] = cholesky_from_gram(self.scatter, self.floors(dependence)[1:])
        return factor

    def least_squares(
        self, skip_zero_terms: bool = False, dependence: float = COLLINEARITY_TOLERANCE
    ) -> LeastSquares:
        return LeastSquares.from_factor(
            self.factor(dependence), self.n, self.tss, self.all_zero & skip_zero_terms
        )

    def relations(self, solved: LeastSquares) -> np.ndarray:
        return (
            np.eye(self.n_terms)
            - solved.inverse_factor @ self.factor(COLLINEARITY_TOLERANCE)[:-1, :-1]
        )[:, solved.dependent]

    def rss(self, coefficients: np.ndarray) -> np.ndarray:
        factor = self.factor()
        return np.square(coefficients @ factor[:, :-1].T - factor[:, -1]).sum(-1)

    def residual_trend(self, coefficients: np.ndarray) -> tuple[float, float]:
        """Return the slope and intercept from regressing the residuals on the fitted values."""
        slopes, mean = coefficients[1:], self.mean
        mean_fitted = coefficients[0] + slopes @ mean[:-1]
        slope = (
            float(
                safe_divide(
                    slopes @ self.scatter[:-1, -1],
                    slopes @ self.scatter[:-1, :-1] @ slopes,
                )
            )
            - 1
        )
        return slope, mean[-1] - (1 + slope) * mean_fitted
