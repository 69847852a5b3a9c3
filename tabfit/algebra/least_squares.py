"""Least-squares solutions and hypothesis tests computed from a triangular factor.

All arrays support leading batch dimensions, so the same code solves a single fit or thousands at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from tabfit.algebra.tails import f_tail, zero_small_pvalues, t_critical, t_tail

# A term is collinear if regressing it on the preceding terms leaves less than this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-10


def safe_divide(
    numerator: ArrayLike, denominator: ArrayLike, default: float = np.nan
) -> np.ndarray:
    """Return `numerator / denominator` where the denominator is positive, and `default` elsewhere."""
    is_positive = np.asarray(denominator) > 0
    return np.where(
        is_positive, numerator / np.where(is_positive, denominator, 1.0), default
    )


@dataclass(frozen=True)
class LeastSquares:
    """Least-squares solution over the linearly independent terms; all other terms get coefficient 0.

    `set_aside` masks deliberately excluded terms, which neither fail the fit nor use a degree of freedom.
    The inverse of X'X is `inverse_factor` times its transpose, with `inverse_diagonal` added to the diagonal.
    """

    n: np.ndarray
    coefficients: np.ndarray
    inverse_factor: np.ndarray
    dependent: np.ndarray
    set_aside: np.ndarray
    rss: np.ndarray
    tss: np.ndarray
    inverse_diagonal: np.ndarray

    @classmethod
    def from_factor(
        cls,
        factor: np.ndarray,
        n: ArrayLike,
        tss: ArrayLike,
        excluded: np.ndarray | None = None,
    ) -> LeastSquares:
        """Solve from the upper-triangular factor of [X, y], in which dependent terms have all-zero rows."""
        zero_pivots = np.diagonal(factor, axis1=-2, axis2=-1)[..., :-1] == 0
        design_factor = np.where(
            zero_pivots[..., None, :],
            np.eye(zero_pivots.shape[-1]),
            factor[..., :-1, :-1],
        )
        inverse = np.linalg.inv(design_factor) * ~zero_pivots[..., None]
        excluded = np.zeros_like(zero_pivots) if excluded is None else excluded
        return cls(
            n=np.asarray(n),
            coefficients=(inverse @ factor[..., :-1, -1:])[..., 0],
            inverse_factor=inverse,
            dependent=zero_pivots & ~excluded,
            set_aside=excluded,
            rss=factor[..., -1, -1] ** 2,
            tss=np.asarray(tss),
            inverse_diagonal=np.zeros(zero_pivots.shape),
        )

    @property
    def n_terms(self) -> np.ndarray:
        return (~self.set_aside).sum(-1)

    @property
    def dof(self) -> np.ndarray:
        return self.n - self.n_terms

    @property
    def full_rank(self) -> np.ndarray:
        return ~self.dependent.any(-1)

    @property
    def success(self) -> np.ndarray:
        return self.full_rank & (self.dof > 0)

    @property
    def message(self) -> np.ndarray:
        return np.select(
            [self.dof <= 0, ~self.full_rank],
            ["there are no more rows than terms", "the terms are linearly dependent"],
            "ok",
        )

    @property
    def sigma2(self) -> np.ndarray:
        return safe_divide(self.rss, self.dof)

    @property
    def r2(self) -> np.ndarray:
        return 1 - safe_divide(self.rss, self.tss, 1.0)

    @property
    def adjusted_r2(self) -> np.ndarray:
        return 1 - safe_divide(self.sigma2 * (self.n - 1), self.tss, 1.0)

    @property
    def unit_variance(self) -> np.ndarray:
        """Unscaled coefficient variances, i.e. the diagonal of the inverse of X'X."""
        return np.square(self.inverse_factor).sum(-1) + self.inverse_diagonal

    def if_successful(self, values: ArrayLike) -> np.ndarray:
        """Return per-fit or per-term `values`, replaced with NaN for failed fits."""
        per_term = np.ndim(values) > self.n.ndim
        return np.where(
            self.success[..., None] if per_term else self.success, values, np.nan
        )

    def summary(self) -> dict[str, np.ndarray]:
        """Return each fit's `success` flag with its `coefficients`, `sigma2` and `r2` (NaN on failure)."""
        results = {
            "coefficients": self.coefficients,
            "sigma2": self.sigma2,
            "r2": self.r2,
        }
        return {"success": self.success} | {
            name: self.if_successful(v) for name, v in results.items()
        }

    def coefficient_tests(self, alpha: float = 0.05) -> dict[str, np.ndarray]:
        """Return each coefficient with its standard error, t-test and 1 - `alpha` confidence interval."""
        dof = self.if_successful(self.dof)[..., None]
        coefficient = self.if_successful(self.coefficients)
        std_error = np.sqrt(self.rss[..., None] / dof * self.unit_variance)
        t_stat = safe_divide(coefficient, std_error)
        margin = t_critical(dof, alpha) * std_error
        return {
            "coefficient": coefficient,
            "std_error": std_error,
            "t_stat": t_stat,
            "p_value": zero_small_pvalues(t_tail(t_stat, dof)),
            "ci_lower": coefficient - margin,
            "ci_upper": coefficient + margin,
        }

    def f_test(self) -> dict[str, np.ndarray]:
        """Run the F-test for joint significance of all slopes. Assumes the first term is the intercept."""
        n_slopes = np.where(self.n_terms > 1, self.n_terms - 1, np.nan)
        model_mean_square = np.maximum(self.tss - self.rss, 0) / n_slopes
        f_stat = self.if_successful(safe_divide(model_mean_square, self.sigma2))
        p_value = f_tail(f_stat, n_slopes, self.if_successful(self.dof))
        return {"f_stat": f_stat, "f_pvalue": zero_small_pvalues(p_value)}


def cholesky_from_gram(gram: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor, with an all-zero row wherever the pivot does not exceed its tolerance."""
    factor = np.zeros_like(gram)
    for j in range(len(gram)):
        residual = gram[j, j:] - factor[:j, j] @ factor[:j, j:]
        if residual[0] > tolerances[j]:
            factor[j, j:] = residual / np.sqrt(residual[0])
    return factor


def cholesky_from_rows(rows: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
    """Compute the `cholesky_from_gram` factor for a batch of data matrices, using Gram-Schmidt to avoid forming X'X."""
    residuals = rows.copy()
    n_cols = rows.shape[-1]
    factor = np.zeros((len(rows), n_cols, n_cols))
    for j in range(n_cols):
        squared_norm = np.square(residuals[:, :, j]).sum(-1)
        norm = np.where(squared_norm > tolerances[:, j], np.sqrt(squared_norm), np.inf)
        direction = residuals[:, :, j] / norm[:, None]
        factor[:, j, j:] = np.einsum("gh,ghw->gw", direction, residuals[:, :, j:])
        residuals[:, :, j:] -= direction[:, :, None] * factor[:, None, j, j:]
    return factor
