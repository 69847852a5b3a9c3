"""Test robust standard errors against a sandwich estimator with a dense pairwise weight matrix."""

import numpy as np
import pandas as pd
import pytest
from tabfit.plans import readings
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, to_pandas


def sandwich_covariance(x, y, weights):
    """Return the coefficient covariance, using weighted residual products as the error covariance of each row pair."""
    norms = np.linalg.norm(x, axis=0)
    influence = (
        np.linalg.pinv(x / norms) / norms[:, None] * (y - x @ brute.least_squares(x, y))
    )
    return influence @ weights @ influence.T


def same_cluster_mask(cluster_ids):
    codes = pd.factorize(cluster_ids)[0]
    return codes[:, None] == codes


def cluster_correction(cluster_ids):
    return cluster_ids.nunique(dropna=False) / (cluster_ids.nunique(dropna=False) - 1)


def standard_errors(covariances, terms):
    return pd.concat(
        pd.DataFrame(
            {"errors": name, "term": terms, "std_error": np.sqrt(np.diag(cov))}
        )
        for name, cov in covariances.items()
    )


def test_hc3_clustered_and_hac_errors_match_dense_reference(spark, data_dir, out):
    df = brute.read(data_dir, "observations").dropna(
        subset=list(readings.FORMULA.columns)
    )
    x = brute.add_intercept(df[list(readings.FORMULA.predictors)].to_numpy())
    y = df["y"].to_numpy()
    (n, k), b = x.shape, brute.least_squares(x, y)
    hours = (
        pd.to_datetime(df["observed_at"], utc=True) - pd.Timestamp(0, tz="UTC")
    ) // pd.Timedelta(hours=1)
    lags = np.abs(np.subtract.outer(*[hours.to_numpy(float)] * 2))
    kernel = np.where(same_cluster_mask(hours), 1, np.nan_to_num(1 - lags / 25).clip(0))
    dof_factor = (n - 1) / (n - k)
    weights = {
        "hc3": np.diag((1 - np.square(np.linalg.qr(x).Q).sum(axis=1)) ** -2),
        "clustered": same_cluster_mask(df["series_id"])
        * cluster_correction(df["series_id"])
        * dof_factor,
        "serial": kernel * cluster_correction(hours) * dof_factor,
    }
    expected = {
        name: sandwich_covariance(x, y, weight_matrix)
        for name, weight_matrix in weights.items()
    }
    result = to_pandas(readings.robust_coefficient_tests(spark, data_dir, out))
    terms = readings.FORMULA.terms
    robust = result.query("errors != 'classical'")
    assert_same(
        robust, standard_errors(expected, terms), ["errors", "term"], all_columns=False
    )
    classical = brute.coefficient_tests(x, y).assign(term=terms, inflation=1, dof=n - k)
    assert_same(
        result.query("errors == 'classical'"),
        classical,
        ["term"],
        rtol=1e-6,
        all_columns=False,
    )

    dof = df["series_id"].nunique(dropna=False) - 1
    std_errors = np.sqrt(np.diag(expected["clustered"]))
    p_values = [
        brute.zero_small_p_value(brute.f_tail(t * t, 1, dof)) for t in b / std_errors
    ]
    t_tests = {
        "term": terms,
        "dof": dof,
        "p_value": p_values,
        "ci_upper": b + brute.t_critical(dof) * std_errors,
    }
    assert_same(
        result.query("errors == 'clustered'"),
        t_tests,
        ["term"],
        rtol=1e-6,
        all_columns=False,
    )
    f_stats = [
        b[1:] @ np.linalg.solve(cov[1:, 1:], b[1:]) / (k - 1)
        for cov in expected.values()
    ]
    wald = {"errors": list(expected), "f_stat": f_stats}
    assert_same(
        read_csv(out, "joint_tests").query("errors != 'classical'"),
        wald,
        ["errors"],
        1e-6,
        all_columns=False,
    )


@pytest.mark.parametrize("columns", [{"x1": 3.0}, {"y": None}])
def test_failed_fit_returns_no_coefficient_tests(spark, tmp_path, columns):
    invalid = odd_tables.with_columns(odd_tables.observations(), **columns)
    assert readings.robust_coefficient_tests(
        spark, odd_tables.write_tables(tmp_path, observations=invalid)
    ).isEmpty()
