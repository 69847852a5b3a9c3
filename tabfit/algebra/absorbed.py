"""Linear models that absorb the highest-cardinality categorical feature, processing its levels in batches.

Each row belongs to at most one level, so given the other coefficients, a `LevelRule` computes each level's
coefficient from that level's sums alone. Substituting it back leaves a small system in the other terms, with
one rank-one update per level. Fits are generators that yield a rule and receive its totals over all levels.

Per-level sums cover the other terms (intercept first) and the target, all relative to a common origin.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tabfit.algebra.estimators import (
    NOT_CONVERGED_MESSAGE,
    ElasticNet,
    Estimator,
    Fit,
    Lasso,
    Ols,
    Ridge,
    SelectedOls,
)
from tabfit.algebra.least_squares import (
    COLLINEARITY_TOLERANCE,
    LeastSquares,
    cholesky_from_gram,
    safe_divide,
)
from tabfit.algebra.moments import ROUNDOFF_TOLERANCE, Moments
from tabfit.algebra.penalised import DenseHessian, minimise_with_l1, soft_threshold
from tabfit.algebra.tails import MIN_PVALUE, t_critical

MAX_ITERATIONS = 1000
_FIRST_DAMPING, _LEAST_DAMPING = 0.1, 1e-8


@dataclass(frozen=True)
class LevelTotals:
    """Aggregated contributions of a batch of levels under one rule.

    `gain` is the loss reduction from the level coefficients. `push` is added to half the gradient, and `relief`
    is the Schur complement correction subtracted from half the Hessian. `used` counts the active levels.
    `change` and `strength` are the maximum coefficient change and the maximum significance score.
    """

    gain: float
    push: np.ndarray
    relief: np.ndarray
    used: int
    change: float
    strength: float

    def __add__(self, other: LevelTotals) -> LevelTotals:
        sums = (
            self.gain + other.gain,
            self.push + other.push,
            self.relief + other.relief,
            self.used + other.used,
        )
        return LevelTotals(
            *sums, max(self.change, other.change), max(self.strength, other.strength)
        )


@dataclass(frozen=True)
class SignificanceFilter:
    """Selects levels whose score (absolute OLS t statistic times residual standard error) exceeds `limit`."""

    weights: np.ndarray
    inverse_factor: np.ndarray
    limit: float

    def strengths(self, sums: np.ndarray) -> np.ndarray:
        variance = sums[:, 0] + np.square(sums[:, :-1] @ self.inverse_factor).sum(
            axis=1
        )
        return safe_divide(np.abs(sums @ self.weights), np.sqrt(variance), 0.0)


@dataclass(frozen=True)
class LevelRule:
    """Update rule for a level's coefficient: soft-thresholded residual sum / (row count + `ridge`).

    `weights` holds the other coefficients followed by -1 for the target, and `earlier` holds the previous step's
    weights. `damping` 0 gives the exact Hessian correction; 1 is conservative enough to guarantee descent.
    """

    weights: np.ndarray
    threshold: float = 0.0
    ridge: float = 0.0
    screen: SignificanceFilter | None = None
    earlier: np.ndarray | None = None
    damping: float = 0.0

    def totals(self, sums: np.ndarray) -> LevelTotals:
        """Aggregate the contributions of a batch of levels, given one row of `sums` per level."""
        residuals = -sums @ self.weights
        penalised_counts = sums[:, 0] + self.ridge
        active = (np.abs(residuals) >= self.threshold) & (sums[:, 0] > 0)
        max_change = 0.0
        max_score = 0.0
        if self.screen:
            scores = self.screen.strengths(sums)
            active = active & (scores > self.screen.limit)
            max_score = scores.max(initial=0)
        if self.earlier is not None:
            max_change = np.abs(
                np.diff(
                    level_effects([self, replace(self, weights=self.earlier)], sums)
                )
            ).max(initial=0)
        sums = sums.compress(active, axis=0)
        residuals = residuals[active]
        penalised_counts = penalised_counts[active]
        effects = soft_threshold(residuals, self.threshold) / penalised_counts
        damping_factors = 1 - self.damping * safe_divide(
            self.threshold, np.abs(residuals), 0.0
        )
        hessian_correction = sums.T * (damping_factors / penalised_counts) @ sums
        return LevelTotals(
            effects**2 @ penalised_counts,
            effects @ sums,
            hessian_correction,
            len(sums),
            max_change,
            max_score,
        )


FitGenerator = Generator[LevelRule, LevelTotals, tuple[Fit, LevelRule]]


def level_effects(rules: Sequence[LevelRule], sums: np.ndarray) -> np.ndarray:
    """Return the level coefficients, with one row per level in `sums` and one column per rule."""
    weights, thresholds, ridge_penalties = map(
        np.array, zip(*((rule.weights, rule.threshold, rule.ridge) for rule in rules))
    )
    effects = soft_threshold(-sums @ weights.T, thresholds) / (
        np.maximum(sums[:, :1], 1) + ridge_penalties
    )
    for rule_effects, rule in zip(effects.T, rules):
        if rule.screen:
            rule_effects *= rule.screen.strengths(sums) > rule.screen.limit
    return effects


def can_absorb(estimator: Estimator) -> bool:
    """Return whether `AbsorbedProblem.fit` supports this estimator."""
    if type(estimator) is Ridge:
        return estimator.penalty > 0 and not estimator.penalise_intercept
    if type(estimator) in (ElasticNet, Lasso):
        return estimator.l1 + estimator.l2 > 0
    return type(estimator) in (Ols, SelectedOls)


@dataclass(frozen=True)
class AbsorbedProblem:
    """A regression on the given `terms` of `moments` (intercept first) plus `n_levels` absorbed levels.

    The resulting fits hold coefficients for `terms` only, but include the levels in `n_terms`.
    """

    moments: Moments
    terms: np.ndarray
    n_levels: int

    def fit(self, estimator: Estimator) -> FitGenerator:
        match estimator:
            case Ols():
                return self._least_squares()
            case SelectedOls():
                return self._selected(estimator.threshold)
            case Ridge():
                return self.descend(Lasso(0.0, estimator.penalty))
            case ElasticNet():
                return self.descend(estimator.on_rows(self.moments.n))
            case _:
                return self.descend(estimator)

    def descend(
        self,
        lasso: Lasso,
        max_iter: int = MAX_ITERATIONS,
        tol: float | None = None,
        start: np.ndarray | None = None,
    ) -> FitGenerator:
        """Run block coordinate descent: each iteration updates `terms`, then all levels by soft-thresholding.

        Plain alternation converges slowly because the levels and the intercept are nearly collinear. The step for
        `terms` therefore accounts for the level updates, and backtracks if the loss increases. Converges when a
        full step changes every coefficient by less than `tol` or, if `tol` is None, when no step can reduce the loss.
        """
        gram, terms = self.moments.gram, self.terms
        if not self.moments.n:
            return self._failed("there are no rows")
        initial_coefs = (
            np.eye(len(terms))[0] * self.moments.mean[-1] if start is None else start
        )
        trial = best = LevelRule(
            self._weights(initial_coefs), lasso.l1 / 2, lasso.l2, damping=_FIRST_DAMPING
        )
        penalised = np.arange(len(terms)) > 0
        loss_tol = ROUNDOFF_TOLERANCE * gram[-1, -1]
        best_loss = np.inf
        predicted_decrease = 0.0
        full_step = False
        for iteration in range(max_iter + 1):
            totals = yield trial
            coefs = trial.weights[terms]
            loss = (
                trial.weights @ gram @ trial.weights
                - totals.gain
                + lasso.penalty(coefs)
            )
            if loss > best_loss + loss_tol:
                step_scale = max(
                    predicted_decrease / (loss - best_loss + 2 * predicted_decrease),
                    1e-3,
                )
                backtracked = best.weights + step_scale * (trial.weights - best.weights)
                trial = replace(
                    trial,
                    weights=backtracked,
                    damping=min(max(trial.damping, best.damping) / step_scale, 1),
                )
                predicted_decrease = step_scale * predicted_decrease
                full_step = False
                continue
            max_change = np.abs(self._coefficients(trial.weights - best.weights)).max()
            best, best_loss = trial, loss
            if tol is not None and full_step and max(max_change, totals.change) < tol:
                return self._done(best, iteration)

            hessian = (gram - totals.relief)[np.ix_(terms, terms)]
            gradient = (gram @ best.weights + totals.push)[terms]
            system = DenseHessian(
                hessian
                + np.diag(
                    lasso.l2 * penalised + ROUNDOFF_TOLERANCE * np.diag(gram)[terms]
                )
            )
            rhs = system.times(coefs) - gradient - lasso.l2 * penalised * coefs
            new_coefs = minimise_with_l1(
                system, rhs, trial.threshold * penalised, coefs
            ).coefficients
            step = new_coefs - coefs
            weights = best.weights.copy()
            predicted_decrease = (
                lasso.penalty(coefs)
                - lasso.penalty(new_coefs)
                - step @ (2 * gradient + hessian @ step)
            )
            weights[terms], prev_weights = new_coefs, (
                None if tol is None else best.weights
            )
            damping = max(best.damping / (10 if full_step else 2), _LEAST_DAMPING)
            full_step = True
            trial = replace(
                best, weights=weights, earlier=prev_weights, damping=damping
            )
            if tol is None and (predicted_decrease <= loss_tol or not lasso.l1):
                return self._done(trial, iteration + 1)
        fit, rule = self._done(best, max_iter)
        return replace(fit, message=NOT_CONVERGED_MESSAGE, converged=False), rule

    def _least_squares(self) -> FitGenerator:
        solution = self.solved((yield self.rule(0.0)))
        return (
            self._done(self.rule(solution.coefficients))
            if solution.success
            else self._failed(solution.message)
        )

    def _selected(self, threshold: float) -> FitGenerator:
        full_fit = self.solved((yield self.rule(0.0)))
        if not full_fit.success:
            return self._failed(full_fit.message)
        inverse_factor = np.zeros((self.moments.n_terms, len(self.terms)))
        inverse_factor[self.terms] = full_fit.inverse_factor
        critical_value = t_critical(
            full_fit.dof, np.clip(threshold, MIN_PVALUE, 1 - MIN_PVALUE)
        )
        cutoff = (
            float(critical_value * np.sqrt(full_fit.sigma2))
            if min(threshold, full_fit.sigma2) > 0
            else np.inf
        )
        level_filter = SignificanceFilter(
            self.rule(full_fit.coefficients).weights, inverse_factor, cutoff
        )
        scores = safe_divide(
            np.abs(full_fit.coefficients), np.sqrt(full_fit.unit_variance), 0.0
        )[1:]
        totals = yield replace(self.rule(0.0), screen=level_filter)
        if not totals.used and not (scores > cutoff).any():
            level_filter = replace(
                level_filter, limit=scores.max(initial=totals.strength) * (1 - 1e-12)
            )
            totals = yield replace(self.rule(0.0), screen=level_filter)

        selected = np.append(True, scores > level_filter.limit)
        coefficients = np.zeros(len(selected))
        coefficients[selected] = (
            replace(self, terms=self.terms[selected]).solved(totals).coefficients
        )
        fit, rule = self._done(replace(self.rule(coefficients), screen=level_filter))
        return replace(fit, n_terms=int(selected.sum() + totals.used)), rule

    def solved(self, totals: LevelTotals) -> LeastSquares:
        """Solve within-level least squares relative to the origin. Each active level uses one degree of freedom."""
        term_moments = self.moments.select(self.terms)
        indices = [*self.terms, -1]
        factor = cholesky_from_gram(
            term_moments.gram - totals.relief[np.ix_(indices, indices)],
            term_moments.floors(COLLINEARITY_TOLERANCE),
        )
        return LeastSquares.from_factor(
            factor,
            term_moments.n - totals.used,
            term_moments.tss,
            term_moments.all_zero,
        )

    def rule(self, centred_coefs: np.ndarray | float) -> LevelRule:
        """Build the unpenalised rule from coefficients expressed relative to the origin."""
        weights = np.append(np.zeros(self.moments.n_terms), -1.0)
        weights[self.terms] = centred_coefs
        return LevelRule(weights)

    def _weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert coefficients to rule weights by shifting the intercept to the origin. Inverse of `_coefficients`."""
        weights = self.rule(coefficients).weights
        weights[0] += (weights[1:] * self.moments.origin).sum()
        return weights

    def _coefficients(self, weights: np.ndarray) -> np.ndarray:
        return np.append(
            weights[0] - (weights[1:] * self.moments.origin).sum(),
            weights[self.terms[1:]],
        )

    def _done(self, rule: LevelRule, iterations: int = 0) -> tuple[Fit, LevelRule]:
        return (
            Fit(
                self._coefficients(rule.weights),
                len(self.terms) + self.n_levels,
                iterations=iterations,
            ),
            rule,
        )

    def _failed(self, message: str) -> tuple[Fit, LevelRule]:
        return Fit.failed(self.moments.select(self.terms), message), self.rule(np.nan)
