import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.algebra.estimators import (
    ElasticNet,
    Lasso,
    MinimumNormOls,
    Ols,
    Ridge,
    SelectedOls,
)
from tabfit.algebra.moments import Moments
from tests import brute_force as brute


def compute_moments(x, y):
    columns = np.column_stack([x, y])
    return Moments(columns.T @ columns)


@pytest.fixture
def data():
    rng = np.random.default_rng(0)
    x = brute.add_intercept(rng.normal(size=(80, 4)))
    return x, x @ [2, 1.5, -1, 0, 0] + 0.5 * rng.normal(size=80)


def test_recovers_exact_line_with_zero_residual():
    x = brute.add_intercept(np.arange(20.0))
    solution = compute_moments(x, x @ [2, 3]).least_squares()
    np.testing.assert_allclose(solution.coefficients, [2, 3])
    assert solution.rss == 0 and solution.r2 == 1
    assert np.isnan(solution.coefficient_tests()["p_value"]).all() and np.isnan(
        solution.f_test()["f_stat"]
    )


@pytest.mark.parametrize(
    "estimator", [Ols(), MinimumNormOls(), Ridge(0), Lasso(0), ElasticNet(0, 0.5)]
)
def test_unpenalised_residuals_are_orthogonal_to_terms(data, estimator):
    x, y = data
    np.testing.assert_allclose(
        x.T @ (y - x @ estimator.fit(compute_moments(x, y)).coefficients), 0, atol=1e-9
    )


def test_collinear_terms_fail_ols_but_have_minimum_norm_solution(data):
    x = np.column_stack([data[0], data[0][:, 1] + 3])
    y = data[1]
    failed_fit = Ols().fit(compute_moments(x, y))
    assert (
        not failed_fit.success
        and "dependent" in failed_fit.message
        and failed_fit.nonzero is None
    )
    assert not SelectedOls().fit(compute_moments(x, y)).success
    np.testing.assert_allclose(
        MinimumNormOls().fit(compute_moments(x, y)).coefficients,
        np.linalg.pinv(x, 1e-9) @ y,
    )


def test_all_zero_term_has_zero_coefficient_and_does_not_reduce_dof(data):
    x, y = np.insert(data[0], 2, 0, axis=1), data[1]
    np.testing.assert_allclose(
        Ols().fit(compute_moments(x, y)).coefficients, brute.ols(x, y)
    )
    assert compute_moments(x, y).least_squares(skip_zero_terms=True).dof == 75
    assert not compute_moments(x, y).least_squares().success


def test_selection_keeps_best_term_when_none_is_significant(data):
    _, selected = SelectedOls(threshold=0.0).select(
        compute_moments(data[0][:, [0, 3, 1]], data[1])
    )
    assert selected.tolist() == [True, False, True]


def test_large_penalty_gives_intercept_only_model(data):
    x, y = data
    assert Lasso(1e9).fit(compute_moments(x, y)).coefficients.tolist() == [
        pytest.approx(y.mean()),
        0,
        0,
        0,
        0,
    ]
    assert Ridge(1e15).fit(compute_moments(x, y)).coefficients[0] == pytest.approx(
        y.mean()
    )


def test_elastic_net_without_l1_penalty_matches_ridge(data):
    coefficients = [
        estimator.fit(compute_moments(*data)).coefficients
        for estimator in (ElasticNet(0.1, 0), Ridge(8))
    ]
    np.testing.assert_allclose(coefficients, [brute.ridge(*data, 8)] * 2)


def test_partition_moments_support_addition_and_subtraction(data):
    x, y = data
    total = compute_moments(x, y)
    head = compute_moments(x[:30], y[:30])
    tail = compute_moments(x[30:], y[30:])
    beta = Ols().fit(total - head).coefficients
    np.testing.assert_allclose(beta, brute.ols(x[30:], y[30:]))
    assert (head + tail).rss(beta) == pytest.approx(np.sum((y - x @ beta) ** 2))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n=st.integers(1, 40),
    width=st.integers(1, 25),
    alpha=st.sampled_from([1e-5, 1e-3, 0.1, 3]),
    l1_ratio=st.sampled_from([0.1, 0.99, 1]),
)
def test_elastic_net_satisfies_kkt_conditions_on_underdetermined_and_singular_designs(
    seed, n, width, alpha, l1_ratio
):
    rng = np.random.default_rng(seed)
    terms = rng.integers(2, size=(n, width)) * rng.choice([0, 1, 1, 1, 1e3], width)
    x = brute.add_intercept(np.column_stack([terms, terms[:, 0], terms.sum(axis=1)]))
    y = rng.normal(size=n)
    model = ElasticNet(alpha, l1_ratio)
    fit = model.fit(
        compute_moments(x, y),
        start=ElasticNet(0.01, 0.5).fit(compute_moments(x, y)) if seed % 2 else None,
    )
    slopes = fit.coefficients[1:]
    negative_gradient = x[:, 1:].T @ (y - x @ fit.coefficients) / n - model.l2 * slopes
    assert fit.converged
    assert np.abs(negative_gradient).max() <= model.l1 + 1e-7
    np.testing.assert_allclose(
        negative_gradient[slopes != 0],
        model.l1 * np.sign(slopes[slopes != 0]),
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "make", [lambda: Ridge(-1), lambda: Lasso(-1), lambda: ElasticNet(1, 1.5)]
)
def test_rejects_invalid_penalties(make):
    with pytest.raises(ValueError):
        make()
