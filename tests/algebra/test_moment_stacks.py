"""Compare batched `MomentStack` fits with fitting each subset of rows separately."""

import numpy as np
import pytest

from tabfit.algebra.estimators import Ridge
from tabfit.algebra.moment_stacks import MomentStack
from tests import brute_force as brute


def leave_one_out_moments(x, y):
    row_moments = MomentStack.from_centred(np.column_stack([x, y]), x.shape[1])
    return row_moments.all_but_each(
        MomentStack.from_centred(np.zeros((1, x.shape[1] + 1)), x.shape[1])
    )


@pytest.mark.parametrize("penalty", [0.0, 2.0])
def test_leave_one_out_matches_refitting_and_ols_is_vectorised(penalty, monkeypatch):
    if not penalty:
        monkeypatch.setattr(Ridge, "fit", None)
    rng = np.random.default_rng(0)
    x = brute.add_intercept(rng.normal(size=(21, 3)))
    y = np.append(1e9, rng.normal(size=20))
    expected = [
        brute.ridge(np.delete(x, row, axis=0), np.delete(y, row), penalty)
        for row in range(21)
    ]
    np.testing.assert_allclose(
        leave_one_out_moments(x, y).fit(Ridge(penalty)), expected, rtol=1e-9
    )


def test_only_fold_with_zero_variance_term_fails():
    x = brute.add_intercept(np.column_stack([np.arange(9) == 4, np.sin(np.arange(9))]))
    failed = np.isnan(
        leave_one_out_moments(x, np.cos(np.arange(9))).fit(Ridge(0.0))
    ).any(axis=1)
    assert np.flatnonzero(failed).tolist() == [4]
