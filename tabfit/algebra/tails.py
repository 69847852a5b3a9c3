"""Vectorised Student t, F and Kolmogorov-Smirnov tail probabilities. NaN inputs propagate to the output."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from numpy.typing import ArrayLike

MIN_PVALUE = 1e-12
# Above this many degrees of freedom, floating-point error outweighs any change in the tail probability.
_MAX_DOF = 1e9
_MAX_STEPS = 2000


def zero_small_pvalues(probability: np.ndarray) -> np.ndarray:
    """Replace p-values below `MIN_PVALUE` with 0 for reporting, as they are too small to be meaningful."""
    return np.where(probability < MIN_PVALUE, 0.0, probability)


def f_tail(
    statistic: ArrayLike, model_dof: ArrayLike, error_dof: ArrayLike
) -> np.ndarray:
    """Return the probability that an F-distributed variable exceeds `statistic`."""
    f, a, b = np.broadcast_arrays(
        np.asarray(statistic, float), _half_dof(error_dof), _half_dof(model_dof)
    )
    if (f < 0).any():
        raise ValueError("an F statistic cannot be negative")
    with np.errstate(divide="ignore", over="ignore"):
        odds = b * f / a
        # The continued fraction converges quickly only below the beta mean, so use the complement above it.
        use_complement = odds < (b + 1) / (a + 1)
        beta_cdf = _incomplete_beta(
            np.where(use_complement, 1 / odds, odds),
            np.where(use_complement, b, a),
            np.where(use_complement, a, b),
        )
    return np.where(use_complement, 1 - beta_cdf, beta_cdf)


def t_tail(statistic: ArrayLike, dof: ArrayLike) -> np.ndarray:
    """Return the two-sided p-value of a Student t statistic."""
    return f_tail(np.square(statistic), 1, dof)


def t_critical(dof: ArrayLike, alpha: float = 0.05) -> np.ndarray:
    """Return the two-sided Student t critical value at significance level `alpha`."""
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    half_dof, inverse_indices = np.unique(_half_dof(dof), return_inverse=True)
    log_scale = (
        _log_beta(half_dof, np.full_like(half_dof, 0.5)) + np.log(2 * half_dof) / 2
    )
    # The tail is convex, so Newton's method converges monotonically upwards from the normal quantile.
    t = np.full_like(half_dof, NormalDist().inv_cdf(1 - alpha / 2))
    for _ in range(_MAX_STEPS):
        density = np.exp(
            -(half_dof + 0.5) * np.log1p(t * t / (2 * half_dof)) - log_scale
        )
        step = (t_tail(t, 2 * half_dof) - alpha) / (2 * density)
        t += step
        if not (step > 1e-7 * t).any():
            return t[inverse_indices].reshape(np.shape(dof))
    raise ArithmeticError("the search for a critical value did not converge")


def smirnov_tail(
    distance: ArrayLike, first: ArrayLike, second: ArrayLike
) -> np.ndarray:
    """Return the exact two-sample Kolmogorov-Smirnov p-value for sample sizes `first` and `second`, assuming no ties."""
    distance, first, second = np.broadcast_arrays(distance, first, second)
    cases = np.stack(
        [
            np.rint(distance * first * second),
            np.minimum(first, second),
            np.maximum(first, second),
        ],
        -1,
    )
    is_finite = np.isfinite(cases).all(axis=-1)
    pvalues = np.full(distance.shape, np.nan)
    unique_cases, inverse_indices = np.unique(
        cases[is_finite].astype(int), axis=0, return_inverse=True
    )
    pvalues[is_finite] = np.array(
        [_band_exit_probability(*case) for case in unique_cases.tolist()]
    )[inverse_indices]
    return pvalues


def _band_exit_probability(scaled_distance: int, first: int, second: int) -> float:
    """Return the probability that a random lattice path reaches a KS distance of scaled_distance / (first * second).

    Values are drawn one at a time. `probs[k]` is the probability that `min_count + k` have come from the first sample
    without reaching that distance (Hodges, 1958). First-passage probabilities are summed directly, with no
    subtraction from 1, to preserve precision for small p-values.
    """
    total = first + second
    probs = np.ones(1)
    min_count = 0
    tail = 0.0
    for n_drawn in range(1, total + 1):
        n_remaining = total - n_drawn + 1
        first_remaining = first - min_count - np.arange(len(probs))
        prob_per_value = probs / n_remaining
        probs = np.concatenate([prob_per_value * (n_remaining - first_remaining), [0]])
        probs[1:] += prob_per_value * first_remaining
        start = max((n_drawn * first - scaled_distance) // total + 1 - min_count, 0)
        stop = max(
            (n_drawn * first + scaled_distance - 1) // total + 1 - min_count, start
        )
        tail += probs[:start].sum() + probs[stop:].sum()
        probs = probs[start:stop]
        min_count = min_count + start
    return min(tail, 1.0)


def _half_dof(dof: ArrayLike) -> np.ndarray:
    dof = np.asarray(dof, float)
    if (dof <= 0).any():
        raise ValueError("degrees of freedom must be positive")
    return np.minimum(dof, _MAX_DOF) / 2


def _incomplete_beta(odds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate I_x(a, b) at x = 1 / (1 + odds), using the continued fraction in DLMF 8.17.22."""
    x = 1 / (1 + odds)
    value = np.ones_like(x)
    prev_numerator = np.zeros_like(x)
    prev_denominator = np.ones_like(x)
    for m in range(_MAX_STEPS):
        prev_value = value
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        numerator = value + odd * prev_numerator
        denominator = 1 + odd * prev_denominator
        scale = denominator + even
        value = (numerator + even * value) / scale
        prev_numerator = numerator / scale
        prev_denominator = denominator / scale
        if not (np.abs(value - prev_value) > 1e-15 * (10 + a) * value).any():
            break
    else:
        raise ArithmeticError(
            "the continued fraction of a tail probability did not converge"
        )
    log_prefactor = -a * np.log1p(odds) - b * np.log1p(1 / odds) - _log_beta(a, b)
    return np.exp(log_prefactor) * value / a


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    large, small = np.maximum(a, b), np.minimum(a, b)
    total = large + small
    # Use the difference of the Stirling series to avoid catastrophic cancellation between large log-gammas.
    stirling = (large - 0.5) * np.log1p(small / large) + small * (np.log(total) - 1)
    stirling += (1 / total - 1 / large) / 12
    return _log_gamma(small) - np.where(
        large > 1e3, stirling, _log_gamma(total) - _log_gamma(large)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[
        inverse_indices
    ].reshape(np.shape(values))
