"""Tests for jobs on precomputed design matrices, comparing each design with a NumPy reference."""

from collections import Counter

import numpy as np
import pandas as pd

from tabfit.plans import design_matrices
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet, to_pandas

KEY_COLUMNS = ["design", "position"]


def read_design_matrices(data_dir):
    """Yield (name, matrix, responses) for each design that has valid rows, with rows ordered by row ID."""
    for name, rows in (
        brute.read(data_dir, "design_rows").sort_values("row_id").groupby("design")
    ):
        non_empty_rows = [
            (x, y) for x, y in zip(rows["x"], rows["y"]) if x is not None and len(x)
        ]
        length_counts = Counter(len(x) for x, _ in non_empty_rows)
        width = min(
            length_counts,
            key=lambda length: (-length_counts[length], length),
            default=None,
        )
        valid_rows = [
            (x, y)
            for x, y in non_empty_rows
            if len(x) == width and np.isfinite([*x, y]).all()
        ]
        if valid_rows:
            yield name, np.array([x for x, _ in valid_rows]), np.array(
                [y for _, y in valid_rows]
            )


def dependent_columns(x):
    def is_dependent(j):
        residual = x[:, j] - x[:, :j] @ brute.least_squares(x[:, :j], x[:, j])
        return not x[:, j].any() or residual @ residual < 1e-10 * x[:, j] @ x[:, j]

    return list(filter(is_dependent, range(x.shape[1])))


def make_position_frame(name, x, **columns):
    return pd.DataFrame({"design": name, "position": range(x.shape[1]), **columns})


def test_quarantined_rows_match_audit_counts(spark, data_dir, out):
    audit = to_pandas(
        design_matrices.validate_design_rows(spark, data_dir, out)
    ).set_index("design")
    quarantine_counts = (
        read_parquet(out, "quarantine").groupby(["design", "reason"]).size().to_dict()
    )
    audit_counts = (
        audit[["n_ragged", "n_bad_x", "n_bad_y"]]
        .rename(columns=lambda name: name[2:])
        .stack()
    )
    assert quarantine_counts == audit_counts[audit_counts > 0].to_dict()


def test_rank(spark, data_dir):
    expected = []
    for name, x, _ in read_design_matrices(data_dir):
        dependent = dependent_columns(x)
        expected.append(
            (name, *x.shape, x.shape[1] - len(dependent), not dependent, dependent)
        )
    result = design_matrices.design_rank(spark, data_dir)
    assert_same(result, pd.DataFrame(expected, columns=result.columns), ["design"])


def test_least_squares(spark, data_dir, out):
    expected = []
    for name, x, y in read_design_matrices(data_dir):
        active_mask = (np.abs(x).max(axis=0) > 1e-12) | (np.arange(x.shape[1]) == 0)
        dof = len(x) - active_mask.sum()
        success = dof > 0 and not dependent_columns(x[:, active_mask])
        beta = (
            brute.least_squares(x * active_mask, y)
            if success
            else np.full(len(active_mask), np.nan)
        )
        rss = np.sum((y - x @ beta) ** 2)
        dof = dof if success else np.nan
        expected.append(
            make_position_frame(
                name,
                x,
                n_rows=len(x),
                success=success,
                coefficient=beta,
                rss=rss,
                dof=dof,
                sigma2=rss / dof,
            )
        )
    assert_same(
        design_matrices.ols_per_design(spark, data_dir, out),
        pd.concat(expected),
        KEY_COLUMNS,
    )
    fits = read_parquet(out, "fits")
    assert (fits["success"] == (fits["message"] == "ok")).all()


def test_variance_inflation(spark, data_dir, out):
    expected = []
    for name, x, _ in read_design_matrices(data_dir):
        is_constant, is_singular = np.ptp(x, axis=0) == 0, bool(dependent_columns(x))
        r2 = [
            np.nan if is_constant[j] or is_singular else brute.r2_on_others(x, j)
            for j in range(x.shape[1])
        ]
        vif = 1 / (1 - np.maximum(r2, 0))
        status = np.select(
            [is_constant, np.isnan(vif), vif > 10],
            ["constant", "infinite", "high"],
            "ok",
        )
        expected.append(make_position_frame(name, x, vif=vif, status=status))
    expected = pd.concat(expected)
    assert_same(design_matrices.design_vif(spark, data_dir, out), expected, KEY_COLUMNS)
    max_vifs = read_csv(out, "largest")
    flagged = expected[expected["status"].isin(["infinite", "high"])]
    assert set(max_vifs[max_vifs["collinear"]]["design"]) == set(flagged["design"])
    assert (max_vifs["collinear"] == (max_vifs["max_vif"] > 10)).all()


def test_elastic_net(spark, data_dir, out):
    expected = []
    for name, x, y in read_design_matrices(data_dir):
        beta = brute.elastic_nets(x, y, [(0.02, 0.7)])[:, 0]
        objective = np.mean((y - x @ beta) ** 2) / 2 + 0.02 * (
            0.7 * np.abs(beta[1:]).sum() + 0.15 * beta[1:] @ beta[1:]
        )
        expected.append(
            make_position_frame(
                name, x, n_rows=len(x), coefficient=beta, objective=objective
            )
        )
    assert_same(
        design_matrices.elasticnet_per_design(spark, data_dir, out),
        pd.concat(expected),
        KEY_COLUMNS,
    )
    assert read_parquet(out, "fits")["converged"].all()


def test_assumptions(spark, data_dir, out):
    expected_checks, expected_bins = [], []
    for name, x, y in read_design_matrices(data_dir):
        n, width = x.shape
        if n <= width + 1:
            continue
        fitted = x @ brute.least_squares(x, y)
        residuals = y - fitted
        mean = residuals.mean() if abs(residuals.mean()) >= 1e-10 else 0
        sigma2 = residuals @ residuals / (n - width)
        variance = residuals.var() * n / (n - width - 1)
        variances_match = sigma2 == 0 or abs(variance - sigma2) / sigma2 < 0.2
        full_rank = not dependent_columns(x)
        expected_checks.append(
            (
                name,
                n,
                width,
                full_rank,
                mean,
                mean == 0,
                sigma2,
                variance,
                variance**0.5,
                variances_match,
            )
        )
        order = np.argsort(fitted, kind="stable")
        bin_size = -(-n // 10)
        for bin_id, indices in enumerate(np.split(order, range(bin_size, n, bin_size))):
            expected_bins.append(
                (
                    name,
                    bin_id,
                    len(indices),
                    fitted[indices].mean(),
                    residuals[indices].mean(),
                )
            )
    result = design_matrices.assumption_checks(spark, data_dir, out)
    assert_same(
        result, pd.DataFrame(expected_checks, columns=result.columns), ["design"]
    )
    actual_bins = read_parquet(out, "binned_residual_means")
    assert_same(
        actual_bins,
        pd.DataFrame(expected_bins, columns=actual_bins.columns),
        ["design", "bin"],
    )


def test_rank_aware_selection_matches_pseudo_inverse(spark, data_dir):
    def pseudo_inverse(x):
        """Compute the pseudo-inverse from a rank factorisation: independent columns times reconstruction weights."""
        basis = np.delete(x, dependent_columns(x), axis=1)
        basis = basis / np.linalg.norm(basis, axis=0)
        weights = np.linalg.pinv(basis) @ x
        weights[np.abs(weights) < 1e-9 * np.linalg.norm(x, axis=0)] = 0
        norms = np.linalg.norm(weights, axis=1)
        return np.linalg.pinv(weights / norms[:, None]) / norms @ np.linalg.pinv(basis)

    expected = []
    for name, x, y in read_design_matrices(data_dir):
        inverse = pseudo_inverse(x)
        rank = x.shape[1] - len(dependent_columns(x))
        beta, dof = inverse @ y, max(len(x) - rank, 1)
        variances = np.maximum(
            (len(x) > rank)
            * np.sum((y - x @ beta) ** 2)
            / dof
            * np.square(inverse).sum(axis=1),
            1e-15,
        )
        p_values = np.where(
            x.any(axis=0),
            [
                brute.zero_small_p_value(brute.f_tail(f, 1, dof))
                for f in beta * beta / variances
            ],
            1,
        )
        selected = (p_values < 0.05) | np.isin(
            range(len(beta)), [0, 1 + np.argmin([*p_values[1:], 2])]
        )
        columns = {
            "p_value": p_values,
            "kept": selected,
            "coefficient": pseudo_inverse(x * selected) @ y,
        }
        expected.append(
            make_position_frame(name, x, n_rows=len(x), rank=rank, dof=dof, **columns)
        )
    expected = pd.concat(expected)
    assert (expected["rank"] <= expected["position"]).any()
    assert_same(
        design_matrices.select_rank_aware(spark, data_dir),
        expected,
        KEY_COLUMNS,
        rtol=1e-4,
        atol=1e-8,
    )
