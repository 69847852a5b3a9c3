import math
from statistics import NormalDist

import numpy as np
import pytest

from tabfit.algebra.tails import f_tail, t_critical, t_tail
from tests import brute_force as brute

STATISTICS = np.array([0, 1e-9, 0.1, 1, 1.96, 5, 50, 1e6])


def test_t_tail_matches_closed_form_for_one_and_two_dof():
    np.testing.assert_allclose(
        t_tail(STATISTICS, 1), 2 / math.pi * np.arctan2(1, STATISTICS), rtol=1e-12
    )
    root = np.sqrt(2 + STATISTICS**2)
    np.testing.assert_allclose(
        t_tail(-STATISTICS, 2), 2 / (root * (root + STATISTICS)), rtol=1e-12
    )


@pytest.mark.parametrize(
    ("top", "bottom"), [(1, 1), (2, 20), (5, 30), (20, 100), (1, 2500), (6, 300_000)]
)
def test_f_tail_matches_integrated_density(top, bottom):
    statistics = [0.01, 0.9, 1.1, 2.5, 5, 20]
    expected = [brute.f_tail(statistic, top, bottom) for statistic in statistics]
    np.testing.assert_allclose(f_tail(statistics, top, bottom), expected, rtol=1e-8)


@pytest.mark.parametrize("dof", [1e9, 1e12, 1e15])
def test_t_tail_converges_to_normal_for_large_dof(dof):
    statistics = np.linspace(0, 6, 25)
    np.testing.assert_allclose(
        t_tail(statistics, dof), [math.erfc(t / 2**0.5) for t in statistics], rtol=2e-6
    )


def test_tails_handle_zero_infinity_and_nan():
    np.testing.assert_array_equal(
        t_tail([0, np.inf, -np.inf, np.nan], 7), [1, 0, 0, np.nan]
    )
    np.testing.assert_array_equal(
        f_tail([0, np.inf, 1], 3, [9, 9, np.nan]), [1, 0, np.nan]
    )


@pytest.mark.parametrize("alpha", [0.5, 0.05, 0.001])
def test_t_critical_inverts_t_tail(alpha):
    dof = np.array([1, 2, 3, 30, 1000, 1e6])
    np.testing.assert_allclose(t_tail(t_critical(dof, alpha), dof), alpha, rtol=1e-9)
    assert t_critical(1e12, alpha) == pytest.approx(NormalDist().inv_cdf(1 - alpha / 2))


@pytest.mark.parametrize(
    "call", [lambda: f_tail(-1, 1, 1), lambda: t_tail(1, 0), lambda: t_critical(5, 1.0)]
)
def test_rejects_invalid_arguments(call):
    with pytest.raises(ValueError):
        call()
