"""Tests for the individual cost models against dense NumPy reference implementations."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tabfit.plans import cost_models
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, to_pandas


def ridge_residuals(data_dir):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    fitted = x @ brute.ridge(x, brute.to_log(cost), 10)
    return fitted, brute.to_log(cost) - fitted


def test_coefficient_tests(spark, data_dir):
    encoder, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    expected = brute.coefficient_tests(x, brute.to_log(cost)) * (
        1 if brute.can_fit(x) else np.nan
    )
    result = cost_models.trip_coefficient_tests(spark, data_dir)
    assert_same(result, expected.assign(term=encoder.names), ["term"])


def test_selection_by_p_value(spark, data_dir, out):
    encoder, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    y = brute.to_log(cost)
    result = cost_models.select_by_pvalue(spark, data_dir, out)
    if not brute.can_fit(x[:, x.any(axis=0)]):
        assert result.count() == 0
        return
    (p_values, selected), beta = brute.significant_terms(x, y), brute.selected_ols(x, y)
    assert_same(
        result,
        {
            "term": encoder.names,
            "p_value": p_values,
            "kept": selected,
            "coefficient": beta,
        },
        ["term"],
    )
    r2 = brute.scores(y, x @ beta)["r2"]
    adj_r2 = 1 - (1 - r2) * (len(y) - 1) / (len(y) - selected.sum())
    assert_same(
        read_csv(out, "refit"), [{"n_kept": selected.sum(), "r2": r2, "adj_r2": adj_r2}]
    )


def test_lasso_satisfies_kkt_conditions(spark, data_dir, out):
    encoder, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    result = (
        to_pandas(cost_models.lasso_trip_model(spark, data_dir, out))
        .set_index("term")
        .loc[encoder.names]
    )
    beta = result["coefficient"].to_numpy()
    alpha = 10**-2.5
    residuals = brute.to_log(cost) - x @ beta
    neg_gradient = x.T @ residuals / len(x)
    slopes = beta[1:]
    assert abs(neg_gradient[0]) < 1e-9 and np.abs(neg_gradient[1:]).max() < alpha + 1e-9
    np.testing.assert_allclose(
        neg_gradient[1:][slopes != 0], alpha * np.sign(slopes[slopes != 0]), atol=1e-9
    )
    np.testing.assert_allclose(
        result["objective"], np.mean(residuals**2) / 2 + alpha * np.abs(slopes).sum()
    )
    assert (result["selected"] == (np.abs(beta) > 1e-10)).all()
    assert read_csv(out, "convergence")["converged"].all()


def test_top_coefficients(spark, data_dir, out):
    encoder, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    fits = {
        "ols": brute.ols(x, brute.to_log(cost)),
        "ridge": brute.ridge(x, brute.to_log(cost), 10),
    }
    expected = [
        {
            "model": model,
            "rank": rank,
            "term": encoder.names[j],
            "coefficient": beta[j],
            "abs_coefficient": abs(beta[j]),
        }
        for model, beta in fits.items()
        if not np.isnan(beta).any()
        for rank, j in enumerate(
            np.argsort(-np.abs(beta).round(9), kind="stable")[:40], start=1
        )
    ]
    assert_same(
        cost_models.top_coefficients(spark, data_dir, out), expected, ["model", "rank"]
    )
    assert_same(read_csv(out, "feature_importance"), expected, ["model", "rank"])


def test_ridge_submission(spark, data_dir, out):
    test = brute.read(data_dir, "trips_test")
    predicted = test[["id"]].assign(
        total_cost=brute.predict_ridge_costs(brute.labelled(data_dir), test)
    )
    expected = predicted.merge(
        brute.read(data_dir, "submission_template")[["id"]], "outer", indicator="status"
    )
    expected["status"] = expected["status"].map(
        {"both": "ok", "left_only": "not_listed", "right_only": "no_trip"}
    )
    cost_models.ridge_submission(spark, data_dir, out)
    assert_same(cost_models.ridge_submission(spark, data_dir, out), expected, ["id"])
    assert_same(
        read_csv(out, "submission"), predicted.rename(columns={"id": "ID"}), ["ID"]
    )
    assert_same(
        read_csv(out, "unmatched_ids"),
        expected[expected["status"] != "ok"][["id", "status"]],
        ["id"],
    )


def test_holdout_errors_by_country(spark, data_dir):
    dev, holdout = brute.split_dev_holdout(data_dir)
    holdout = holdout.assign(predicted=brute.predict_ridge_costs(dev, holdout)).fillna(
        {"country": "Unknown"}
    )
    groups = [
        ("all", "", holdout),
        *(("country", name, rows) for name, rows in holdout.groupby("country")),
    ]
    expected = [
        {
            "scope": scope,
            "country": name,
            "n_rows": len(rows),
            **brute.scores(rows.total_cost, rows.predicted),
        }
        for scope, name, rows in groups
    ]
    assert_same(
        cost_models.holdout_errors_by_country(spark, data_dir),
        expected,
        ["scope", "country"],
    )


def test_exact_kernel_model(spark, data_dir):
    (encoder, x, cost), test = brute.build_cost_design(
        brute.labelled(data_dir)
    ), brute.read(data_dir, "trips_test")
    fitted = brute.predict_kernel_ridge(
        x[:1200], brute.to_log(cost[:1200]), encoder.matrix(test), 0.1, 0.01
    )
    expected = {
        "id": test["id"],
        "log_prediction": fitted,
        "predicted_cost": brute.to_cost(fitted),
    }
    assert_same(cost_models.kernel_ridge_predict(spark, data_dir), expected, ["id"])


def test_kernel_ridge_all_rows_matches_exact_accuracy_and_is_deterministic(
    spark, data_dir
):
    dev, holdout = brute.split_dev_holdout(data_dir)
    (encoder, x, cost), holdout = brute.build_cost_design(dev), holdout.drop_duplicates(
        "id"
    )
    exact = brute.predict_kernel_ridge(
        x[:1200], brute.to_log(cost[:1200]), encoder.matrix(holdout), 0.1, 0.01
    )
    log_cost = brute.to_log(holdout["total_cost"])
    result = to_pandas(cost_models.kernel_ridge_all_rows(spark, data_dir))
    assert_same(
        result, {"id": holdout["id"], "log_cost": log_cost}, ["id"], all_columns=False
    )
    rmse = brute.scores(result["log_cost"], result["log_prediction"])["rmse"]
    assert rmse <= 1.03 * brute.scores(log_cost, exact)["rmse"]
    assert_same(cost_models.kernel_ridge_all_rows(spark, data_dir), result, ["id"])


def test_leverage_and_influence(spark, data_dir):
    trips = brute.labelled(data_dir)
    _, x, cost = brute.build_cost_design(trips)
    result = cost_models.leverage_and_influence(spark, data_dir)
    if not brute.can_fit(x):
        assert result.count() == 0
        return
    (n, k), y = x.shape, brute.to_log(cost)
    leverage = (np.linalg.qr(x).Q ** 2).sum(axis=1)
    residuals = y - x @ brute.least_squares(x, y)
    one_minus_leverage = np.where(leverage > 1 - 1e-6, np.nan, 1 - leverage)
    cooks_distance = (
        residuals**2
        * leverage
        / (k * residuals @ residuals / (n - k) * one_minus_leverage**2)
    )
    expected = trips[["id"]].assign(
        copies=trips.groupby("id")["id"].transform("size"),
        leverage=leverage,
        cooks_distance=cooks_distance,
    )
    assert_same(result, expected.drop_duplicates("id"), ["id"], rtol=1e-6, atol=1e-15)


def test_approx_qq_quantiles_are_within_error_bounds(spark, data_dir):
    residuals = ridge_residuals(data_dir)[1]
    values = residuals / residuals.std(ddof=1)
    rows = sorted(cost_models.approx_qq(spark, data_dir).collect())
    assert [(row.percent, row.n) for row in rows] == [
        (percent, len(values)) for percent in range(1, 100)
    ]
    for row in rows:
        probability = row.percent / 100
        assert row.theoretical_quantile == pytest.approx(
            NormalDist().inv_cdf(probability), abs=1e-12
        )
        assert (values < row.sample_quantile - 1e-6).sum() <= (
            probability + 0.001
        ) * row.n + 1
        assert (values <= row.sample_quantile + 1e-6).sum() >= (
            probability - 0.001
        ) * row.n - 1


def test_residual_plot_lines(spark, data_dir):
    fitted, residuals = ridge_residuals(data_dir)
    n = len(residuals)
    plotting_positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    plotting_positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    theoretical = [NormalDist().inv_cdf(p) for p in plotting_positions]
    observed = np.sort(residuals)
    lines = (
        *np.polyfit(fitted, residuals, 1),
        np.polyfit(theoretical, observed, 1)[0],
        np.corrcoef(theoretical, observed)[0, 1],
    )
    result = cost_models.residual_plot_lines(spark, data_dir)
    assert_same(result, pd.DataFrame([(n, *lines)], columns=result.columns))
