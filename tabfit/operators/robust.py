"""Ridge regression with the Huber loss, which grows only linearly beyond a threshold.

The loss is quadratic as long as no residual crosses the threshold, so the moments of the rows inside,
above and below it give the exact objective, gradient and Hessian. Each Newton step takes one pass.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tabfit.algebra.estimators import Fit
from tabfit.algebra.moments import SufficientStats
from tabfit.frames import extend
from tabfit.functions.sql import number
from tabfit.operators.cross_products import moments_by_part, moments_from_entries
from tabfit.operators.packed import PackedRows
from tabfit.operators.quantiles import exact_quantiles
from tabfit.operators.scoring import with_residuals

# Huber's threshold of 1.345 sigma, with sigma estimated as the median absolute residual divided by 0.6745.
THRESHOLD_PER_MEDIAN = 1.345 / 0.6745
MIN_THRESHOLD = 1e-6
MAX_PASSES = 200
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class HuberFit:
    """A fit and the moments of the rows whose residuals fall `inside`, `above` and `below` the threshold."""

    fit: Fit
    threshold: float
    penalty: float
    inside: SufficientStats
    above: SufficientStats
    below: SufficientStats

    @classmethod
    def at(
        cls, packed: PackedRows, fit: Fit, threshold: float, penalty: float
    ) -> HuberFit:
        side_expr = f"CASE WHEN abs(residual) <= {number(threshold)} THEN 0 WHEN residual > 0 THEN 1 ELSE 2 END"
        classified = replace(
            packed,
            frame=extend(with_residuals(packed, fit.coefficients), side=side_expr),
        )
        moments = moments_by_part(classified, ["side"])
        return cls(
            fit,
            threshold,
            penalty,
            *(
                moments.get(("side", i), moments_from_entries(packed.layout))
                for i in range(3)
            ),
        )

    @property
    def n_outliers(self) -> int:
        return self.above.n + self.below.n

    @property
    def objective(self) -> float:
        slopes = self.fit.coefficients[1:]
        outlier_abs_sum = self.above.n * self._mean_residual(
            self.above
        ) - self.below.n * self._mean_residual(self.below)
        linear_loss = self.threshold * (
            2 * outlier_abs_sum - self.threshold * self.n_outliers
        )
        return float(
            self.inside.rss(self.fit.coefficients)
            + linear_loss
            + self.penalty * slopes @ slopes
        )

    def descent(self) -> np.ndarray:
        """Return half the negative gradient of the objective."""
        slopes = self.fit.coefficients[1:]
        inliers = self.inside
        weights = self._mean_residual(inliers), self.threshold, -self.threshold
        weighted_stats = zip(weights, (inliers, self.above, self.below))
        centred_descent = np.append(
            0, inliers.pull - inliers.curvature.times(slopes) - self.penalty * slopes
        )
        return centred_descent + sum(
            weight * stats.n * np.append(1, stats.mean[:-1])
            for weight, stats in weighted_stats
        )

    def step(self, inv_damping: int) -> np.ndarray:
        """Return the Newton step with outliers weighted by 1 / `inv_damping` in the Hessian.

        With `inv_damping=1`, the step always decreases the objective.
        """
        weighted_stats = self.inside * inv_damping + self.above + self.below
        descent = self.descent() * inv_damping
        means = weighted_stats.mean[:-1]
        slope_indices = np.arange(weighted_stats.n_terms - 1)
        penalties = np.full(len(slope_indices), self.penalty * inv_damping)
        slope_step = weighted_stats.curvature.solve(
            slope_indices, penalties, descent[1:] - means * descent[0]
        )
        return np.append(descent[0] / weighted_stats.n - means @ slope_step, slope_step)

    def _mean_residual(self, stats: SufficientStats) -> float:
        return (
            stats.with_intercept(self.fit.coefficients[1:])[0]
            - self.fit.coefficients[0]
        )


def estimate_huber_threshold(packed: PackedRows, fit: Fit) -> float:
    """Estimate the Huber threshold from the exact median of a fit's absolute residuals."""
    ((median,),) = exact_quantiles(
        with_residuals(packed, fit.coefficients), {"size": "abs(residual)"}, [0.5]
    ).values()
    return max(THRESHOLD_PER_MEDIAN * median, MIN_THRESHOLD)


def fit_huber(
    packed: PackedRows, initial_fit: Fit, threshold: float, penalty: float
) -> HuberFit:
    """Minimise the Huber loss plus a positive L2 `penalty` on the slopes, using damped Newton steps."""
    best = HuberFit.at(packed, initial_fit, threshold, penalty)
    inv_damping = 1 << 10
    for iteration in range(1, MAX_PASSES):
        step = best.step(inv_damping)
        if np.abs(best.step(1 << 30)).max() <= _TOLERANCE * (
            1 + np.abs(best.fit.coefficients).max()
        ):
            return replace(best, fit=replace(best.fit, iterations=iteration))
        trial = HuberFit.at(
            packed,
            replace(initial_fit, coefficients=best.fit.coefficients + step),
            threshold,
            penalty,
        )
        # Near the minimum, rounding can hide a decrease in the objective, so check the gradients at both endpoints.
        improved = (
            trial.objective <= best.objective * (1 + 1e-12)
            and (trial.descent() + best.descent()) @ step > 0
        )
        if improved or trial.objective < best.objective or inv_damping == 1:
            best = trial
            inv_damping = min(inv_damping * 8, 1 << 30)
        else:
            inv_damping = max(inv_damping // 16, 1)
    unconverged_fit = replace(
        best.fit,
        iterations=MAX_PASSES,
        converged=False,
        message="stopped before convergence",
    )
    return replace(best, fit=unconverged_fit)
