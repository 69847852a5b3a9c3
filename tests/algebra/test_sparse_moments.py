"""Compare sparse moments, which eliminate the highest-cardinality categorical feature, with dense moments."""

import numpy as np
import pytest

from tabfit.algebra import sparse_moments
from tabfit.algebra.estimators import (
    ElasticNet,
    Lasso,
    MinimumNormOls,
    Ols,
    Ridge,
    SelectedOls,
)
from tabfit.algebra.moments import Moments
from tabfit.algebra.sparse_moments import SparseMoments
from tests import brute_force as brute

LEVELS = 40
ESTIMATORS = [
    Ols(),
    MinimumNormOls(),
    SelectedOls(),
    Ridge(0),
    Ridge(0.1),
    Ridge(50, True),
    ElasticNet(1e-3, 0.5),
]


def build_dense_and_sparse(case):
    rng = np.random.default_rng(0)
    n = 30 if case == "short" else 400
    level = rng.integers(
        case == "no baseline", LEVELS + (case != "absent level"), size=n
    )
    binary_feature = level % 2 if case == "nested" else rng.integers(2, size=n)
    x = np.column_stack(
        [
            np.ones(n),
            rng.normal(size=(n, 2)),
            np.eye(LEVELS + 1)[level, 1:],
            binary_feature,
        ]
    )
    columns = np.column_stack([x, 5 + x[:, 1] + np.sin(level) + rng.normal(size=n)])
    dense = Moments(columns.T @ columns)
    one_hot_mask = np.isin(np.arange(LEVELS + 5), range(3, 3 + LEVELS))
    return (
        dense,
        SparseMoments.from_entries(**dense.entries(), exclusive=one_hot_mask),
        x,
        columns[:, -1],
    )


@pytest.mark.parametrize(
    "case", ["plain", "absent level", "no baseline", "nested", "short"]
)
@pytest.mark.parametrize("max_direct_terms", [0, 100])
def test_sparse_fit_matches_dense_for_all_estimators(
    monkeypatch, case, max_direct_terms
):
    monkeypatch.setattr(sparse_moments, "MAX_DIRECT_TERMS", max_direct_terms)
    monkeypatch.setattr(sparse_moments, "_LEVELS_PER_PIECE", 7)
    dense, sparse, x, y = build_dense_and_sparse(case)
    for estimator in ESTIMATORS:
        actual = estimator.fit(sparse)
        expected = estimator.fit(dense)
        assert (actual.message, actual.n_terms) == (expected.message, expected.n_terms)
        np.testing.assert_allclose(
            actual.coefficients, expected.coefficients, atol=1e-8
        )
    np.testing.assert_allclose(
        Ridge(50, True).fit(sparse).coefficients,
        brute.ridge(x, y, 50, free=0),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        *(x @ Lasso(0.05).fit(moments).coefficients for moments in (sparse, dense)),
        atol=1e-8
    )


def test_coefficient_tests_rss_and_arithmetic_match_reference():
    dense, sparse, x, y = build_dense_and_sparse("plain")
    for name, values in sparse.least_squares().coefficient_tests().items():
        np.testing.assert_allclose(
            values, brute.coefficient_tests(x, y)[name], rtol=1e-6
        )
    beta = ((sparse * 3 - sparse).penalised(4.0)).least_squares().coefficients
    np.testing.assert_allclose(
        [beta, dense.penalised(2.0).least_squares().coefficients],
        [brute.ridge(x, y, 2)] * 2,
    )
    np.testing.assert_allclose(
        sparse.rss(np.stack([beta, beta + 1])), dense.rss(np.stack([beta, beta + 1]))
    )
    assert not Ridge(1).fit(sparse - sparse).success


@pytest.mark.parametrize("case", ["plain", "absent level", "nested"])
def test_merging_moments_with_different_origins_preserves_precision_at_large_offsets(
    case,
):
    def centred_moments(rows, use_sparse):
        origin = np.where(
            np.isin(range(1, len(rows.T)), [1, 2, len(rows.T) - 1]), rows[0, 1:], 0
        )
        moments = Moments((rows - [0, *origin]).T @ (rows - [0, *origin]), origin)
        return (
            SparseMoments.from_entries(
                *moments.entries().values(), sparse.exclusive, origin
            )
            if use_sparse
            else moments
        )

    dense, sparse, x, y = build_dense_and_sparse(case)
    for use_sparse in (False, True):
        head, middle, tail = (
            centred_moments(chunk, use_sparse)
            for chunk in np.split(np.column_stack([x, y + 1e9]), [7, 250])
        )
        merged = head + middle + tail + middle - middle
        for estimator in (Ols(), SelectedOls(), Ridge(0.1), ElasticNet(1e-3, 0.5)):
            actual = estimator.fit(merged).coefficients
            expected = estimator.fit(dense).coefficients
            np.testing.assert_allclose(
                [actual[0] - 1e9, *actual[1:]], expected, atol=1e-5
            )
        no_offset = centred_moments(np.column_stack([x, y]), use_sparse)
        np.testing.assert_allclose(
            *(MinimumNormOls().fit(m).coefficients for m in (no_offset, dense)),
            atol=1e-8
        )
        np.testing.assert_allclose(
            *(m.penalised(1.0).least_squares().unit_variance for m in (merged, dense))
        )
