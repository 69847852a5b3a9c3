"""Linear estimators that compute coefficients from the `SufficientStats` of the training data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from tabfit.algebra.moments import Moments, SufficientStats
from tabfit.algebra.penalised import minimise_with_l1, soft_threshold, solve_positive

# Coefficients up to this magnitude are treated as zero in reports.
NEGLIGIBLE = 1e-10
NOT_CONVERGED_MESSAGE = "stopped before convergence"


@dataclass(frozen=True)
class Fit:
    """Fitted coefficients, intercept first. On failure, all are NaN and `message` gives the reason.

    `n_terms` is the number of fitted terms including the intercept, or None if the fit failed.
    """

    coefficients: np.ndarray
    n_terms: int | None
    message: str = "ok"
    iterations: int = 0
    converged: bool = True

    @classmethod
    def failed(cls, moments: SufficientStats, message: str) -> Fit:
        return cls(
            np.full(moments.n_terms, np.nan), None, str(message), converged=False
        )

    @property
    def success(self) -> bool:
        return not np.isnan(self.coefficients).any()

    @property
    def selected(self) -> np.ndarray:
        """Boolean mask of the coefficients whose magnitude exceeds `NEGLIGIBLE`."""
        return np.abs(self.coefficients) > NEGLIGIBLE

    @property
    def nonzero(self) -> int | None:
        """Number of selected terms excluding the intercept, or None if the fit failed."""
        return int(self.selected[1:].sum()) if self.success else None


class Estimator(Protocol):
    """Implement this protocol to fit, tune and cross-validate a custom linear model."""

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        """Fit the model. `start` is a warm start from a similar estimator on the same data, and may be ignored."""


@dataclass(frozen=True)
class Ols:
    """Ordinary least squares. All-zero terms get coefficient 0; any other linear dependence fails the fit."""

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        solution = moments.least_squares(skip_zero_terms=True)
        if not solution.success:
            return Fit.failed(moments, solution.message)
        return Fit(solution.coefficients, moments.n_terms)


@dataclass(frozen=True)
class MinimumNormOls:
    """Least squares that returns the minimum-norm solution when terms are linearly dependent."""

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        solution = moments.least_squares()
        coefficients = solution.coefficients
        if not solution.full_rank:
            null_space = np.linalg.qr(moments.relations(solution)).Q
            coefficients = coefficients - null_space @ (null_space.T @ coefficients)
        return Fit(coefficients, moments.n_terms)


@dataclass(frozen=True)
class SelectedOls:
    """OLS refitted on the intercept and the significant terms, falling back to the term with the lowest p-value."""

    threshold: float = 0.05

    def select(self, moments: SufficientStats) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the full model's p-values and the selection mask, or None if the full fit fails."""
        solution = moments.least_squares(skip_zero_terms=True)
        if not solution.success:
            return None
        p_values = np.nan_to_num(solution.coefficient_tests()["p_value"], nan=1.0)
        selected = p_values < self.threshold
        if len(selected) > 1 and not selected[1:].any():
            selected[1 + p_values[1:].argmin()] = True
        selected[0] = True
        return p_values, selected

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        selection = self.select(moments)
        if selection is None:
            return Fit.failed(moments, Ols().fit(moments).message)
        selected_terms = np.flatnonzero(selection[1])
        coefficients = np.zeros(moments.n_terms)
        coefficients[selected_terms] = (
            Ols().fit(moments.select(selected_terms)).coefficients
        )
        return Fit(coefficients, len(selected_terms))


@dataclass(frozen=True)
class Ridge:
    """Minimise RSS + penalty * sum(b^2). Penalty 0 reduces to OLS and requires linearly independent terms."""

    penalty: float
    penalise_intercept: bool = False

    def __post_init__(self) -> None:
        if self.penalty < 0:
            raise ValueError("a ridge penalty cannot be negative")

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        if self.penalty == 0 or moments.n == 0:
            solution = moments.least_squares()
            if not solution.success:
                return Fit.failed(moments, solution.message)
            return Fit(solution.coefficients, moments.n_terms)
        slopes = self._shrink(moments, moments.pull)
        if not self.penalise_intercept:
            return Fit(moments.with_intercept(slopes), moments.n_terms)
        # Apply a rank-one correction to the slopes to compensate for shrinking the intercept.
        shrinkage = moments.n / (moments.n + self.penalty)
        means = moments.mean[:-1]
        direction = self._shrink(moments, means)
        slopes = slopes + direction * moments.with_intercept(slopes)[0] / (
            1 / (shrinkage * self.penalty) + means @ direction
        )
        return Fit(
            np.append(shrinkage * moments.with_intercept(slopes)[0], slopes),
            moments.n_terms,
        )

    def effective_df(self, moments: Moments) -> float:
        """Return the effective degrees of freedom (trace of the hat matrix), assuming an unpenalised intercept."""
        if self.penalty == 0:
            return float((~moments.least_squares().dependent).sum())
        predictor_scatter = moments.scatter[:-1, :-1]
        return 1 + float(
            np.trace(
                solve_positive(
                    predictor_scatter + self.penalty * np.eye(len(predictor_scatter)),
                    predictor_scatter,
                )
            )
        )

    def _shrink(self, moments: SufficientStats, rhs: np.ndarray) -> np.ndarray:
        return moments.curvature.solve(
            np.arange(len(rhs)), np.full(len(rhs), self.penalty), rhs
        )


@dataclass(frozen=True)
class ElasticNet:
    """Minimise RSS/(2n) + alpha * (l1_ratio * sum|b| + (1 - l1_ratio) * sum(b^2) / 2).

    The intercept is not penalised. An `l1_ratio` of 1 gives the lasso.
    """

    alpha: float
    l1_ratio: float = 1.0

    def __post_init__(self) -> None:
        if self.alpha < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                "alpha cannot be negative, and l1_ratio must lie between 0 and 1"
            )

    @property
    def l1(self) -> float:
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.alpha * (1 - self.l1_ratio)

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        return self.on_rows(moments.n).fit(moments, start)

    def on_rows(self, n: int) -> Lasso:
        """Return the equivalent `Lasso` for `n` rows, with penalties on the RSS scale."""
        return Lasso(2 * n * self.l1, n * self.l2)

    def objective(
        self, coefficients: np.ndarray, rss: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Evaluate the objective for `coefficients`, given their `rss` over `n` rows."""
        slopes = coefficients[..., 1:]
        return rss / (2 * n) + (
            self.l1 * np.abs(slopes) + self.l2 * slopes**2 / 2
        ).sum(-1)


@dataclass(frozen=True)
class Lasso:
    """Minimise RSS + l1 * sum|b| + l2 * sum(b^2): `ElasticNet` with penalties on the RSS scale."""

    l1: float
    l2: float = 0.0

    def __post_init__(self) -> None:
        if min(self.l1, self.l2) < 0:
            raise ValueError("penalties cannot be negative")

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        if moments.n == 0:
            return Fit.failed(moments, "there are no rows")
        slopes, iterations, converged = minimise_with_l1(
            moments.curvature,
            moments.pull,
            np.full(moments.n_terms - 1, self.l1 / 2),
            start.coefficients[1:] if start and start.success else None,
            self.l2,
        )
        message = "ok" if converged else NOT_CONVERGED_MESSAGE
        return Fit(
            moments.with_intercept(slopes),
            moments.n_terms,
            message,
            iterations,
            converged,
        )

    def on_rows(self, n: int) -> Lasso:
        """Return self, since these penalties do not depend on the row count."""
        return self

    def penalty(self, coefficients: np.ndarray) -> float:
        """Return the combined L1 and L2 penalty added to the RSS, excluding the intercept."""
        return (
            self.l1 * np.abs(coefficients[1:]).sum()
            + self.l2 * coefficients[1:] @ coefficients[1:]
        )


@dataclass(frozen=True)
class CoordinateDescent:
    """Approximate a lasso or elastic net fit by cyclic coordinate descent.

    Converges once a sweep changes every coefficient by less than `tol`, or returns the current coefficients after
    `max_iter` sweeps. Sweeps use only the sufficient statistics, and the intercept is implicitly refitted on each update.
    """

    model: Lasso | ElasticNet
    max_iter: int = 1000
    tol: float = 1e-6

    def __post_init__(self) -> None:
        if self.max_iter < 1 or self.tol <= 0:
            raise ValueError("max_iter must be at least 1, and tol must be positive")

    def fit(self, moments: SufficientStats, start: Fit | None = None) -> Fit:
        if moments.n == 0:
            return Fit.failed(moments, "there are no rows")
        lasso = self.model.on_rows(moments.n)
        hessian = moments.curvature
        hessian_diag = hessian.diagonal()
        slopes = (start.coefficients[1:] if start and start.success else 0.0) * (
            hessian_diag > 0
        )
        for sweep in range(1, self.max_iter + 1):
            prev_coefs = moments.with_intercept(slopes)
            neg_gradient = moments.pull - hessian.times(slopes)
            for term in np.flatnonzero(hessian_diag):
                rhs = neg_gradient[term] + hessian_diag[term] * slopes[term]
                new_slope = soft_threshold(rhs, lasso.l1 / 2) / (
                    hessian_diag[term] + lasso.l2
                )
                if new_slope != slopes[term]:
                    neg_gradient -= hessian.times(
                        np.bincount([term], [new_slope - slopes[term]], len(slopes))
                    )
                    slopes[term] = new_slope
            if np.abs(moments.with_intercept(slopes) - prev_coefs).max() < self.tol:
                return Fit(
                    moments.with_intercept(slopes), moments.n_terms, iterations=sweep
                )
        return Fit(
            moments.with_intercept(slopes),
            moments.n_terms,
            NOT_CONVERGED_MESSAGE,
            self.max_iter,
            converged=False,
        )
