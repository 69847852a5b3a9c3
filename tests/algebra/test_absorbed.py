"""Compare fits that absorb one categorical feature via per-level sums with fits on the full design matrix."""

from functools import reduce
from operator import add

import numpy as np
import pytest

from tabfit.algebra.absorbed import AbsorbedProblem, level_effects
from tabfit.algebra.estimators import (
    CoordinateDescent,
    ElasticNet,
    Lasso,
    Ols,
    Ridge,
    SelectedOls,
)
from tabfit.algebra.moments import Moments

LEVELS, OTHERS = 40, 4
CASES = ["plain", "absent level", "no baseline", "nested", "short"]
ESTIMATORS = [
    Ols(),
    SelectedOls(),
    SelectedOls(0.0),
    Ridge(0.1),
    ElasticNet(1e-4, 0.5),
    ElasticNet(0.02, 0.9),
]


def build_dense_and_absorbed(case, slope=1):
    """Return the design matrix (one-hot columns last), its moments, the absorbed problem and the per-level sums."""
    rng = np.random.default_rng(0)
    n = 20 if case == "short" else 400
    level = rng.integers(
        case == "no baseline", LEVELS + (case != "absent level"), size=n
    )
    binary_feature = level % 2 if case == "nested" else rng.integers(2, size=n)
    x = np.column_stack(
        [
            np.ones(n),
            3 + rng.normal(size=(n, 2)),
            binary_feature,
            np.eye(LEVELS + 1)[level, 1:],
        ]
    )
    columns = np.column_stack(
        [x, 5 + slope * x[:, 1] + np.sin(level) + rng.normal(size=n)]
    )
    origin = np.array([3, 2.5, 0, 8])
    centred = columns[:, [*range(OTHERS), -1]] - np.append(0, origin)
    problem = AbsorbedProblem(
        Moments(centred.T @ centred, origin), np.arange(OTHERS), LEVELS
    )
    return x, Moments(columns.T @ columns), problem, x[:, OTHERS:].T @ centred


def run_fit(solver, level_sums):
    """Run a solver over three partitions of the level sums, and return the fit and the full coefficient vector."""
    try:
        rule = next(solver)
        while True:
            rule = solver.send(
                reduce(add, map(rule.totals, np.array_split(level_sums, 3)))
            )
    except StopIteration as stop:
        fit, rule = stop.value
        return fit, np.append(fit.coefficients, level_effects([rule], level_sums))


@pytest.mark.parametrize("slope", [0, 1])
@pytest.mark.parametrize("case", CASES)
def test_absorbed_fit_matches_dense_for_all_estimators(case, slope):
    _, dense, problem, level_sums = build_dense_and_absorbed(case, slope)
    for estimator in ESTIMATORS:
        (fit, coefficients), expected = run_fit(
            problem.fit(estimator), level_sums
        ), estimator.fit(dense)
        assert (fit.message, fit.n_terms) == (
            expected.message,
            expected.n_terms,
        ), estimator
        np.testing.assert_allclose(
            coefficients, expected.coefficients, atol=1e-7, err_msg=str(estimator)
        )


@pytest.mark.parametrize("penalty", [0.05, 3, 1000])
@pytest.mark.parametrize("case", CASES)
def test_lasso_converges_to_dense_predictions_in_few_iterations(case, penalty):
    x, dense, problem, level_sums = build_dense_and_absorbed(case)
    fit, coefficients = run_fit(problem.descend(Lasso(penalty), tol=1e-6), level_sums)
    np.testing.assert_allclose(
        x @ coefficients, x @ Lasso(penalty).fit(dense).coefficients, atol=1e-6
    )
    assert fit.converged and fit.iterations < 40


def test_loss_is_non_increasing_and_warm_start_converges_in_one_iteration():
    (_, dense, problem, level_sums), lasso, losses = (
        build_dense_and_absorbed("nested"),
        Lasso(0.05),
        [],
    )
    final_fit, _ = run_fit(problem.descend(lasso, tol=1e-9), level_sums)
    for max_iter in range(1, final_fit.iterations):
        fit, coefficients = run_fit(problem.descend(lasso, max_iter, 1e-9), level_sums)
        assert (fit.converged, fit.iterations) == (False, max_iter)
        losses.append(dense.rss(coefficients) + lasso.penalty(coefficients))
    assert len(losses) > 2 and np.diff(losses).max() < 1e-9
    assert (
        run_fit(
            problem.descend(lasso, tol=1e-6, start=final_fit.coefficients), level_sums
        )[0].iterations
        == 1
    )


@pytest.mark.parametrize("model", [Lasso(3), ElasticNet(0.01, 0.5)])
def test_coordinate_descent_respects_max_iter_and_tolerance(model):
    _, dense, _, _ = build_dense_and_absorbed("plain")
    exact, tight, loose = (
        est.fit(dense)
        for est in (model, *(CoordinateDescent(model, tol=t) for t in (1e-10, 1e-2)))
    )
    np.testing.assert_allclose(tight.coefficients, exact.coefficients, atol=1e-8)
    assert tight.converged and loose.converged and loose.iterations < tight.iterations
    assert ((tight.coefficients == 0) == (exact.coefficients == 0)).all()
    capped_fit = CoordinateDescent(model, max_iter=2).fit(dense)
    assert (capped_fit.success, capped_fit.converged, capped_fit.iterations) == (
        True,
        False,
        2,
    )
    assert CoordinateDescent(model).fit(dense, start=exact).iterations == 1
