"""Test the regression jobs on the readings against dense NumPy reference implementations."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tabfit.plans import readings
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, read_parquet, to_pandas

PREDICTORS = [f"x{i}" for i in range(1, 7)]
TERMS = ["intercept", *PREDICTORS]


def usable(data_dir):
    return (
        brute.read(data_dir, "observations")
        .dropna(subset=[*PREDICTORS, "y"])
        .reset_index(drop=True)
    )


def to_xy(df):
    return brute.add_intercept(df[PREDICTORS].to_numpy()), df["y"].to_numpy()


def name_coefficients(coefficients):
    return {f"b{position}": value for position, value in enumerate(coefficients)}


def read_with_residuals(data_dir):
    df = usable(data_dir)
    x, y = to_xy(df)
    df["fitted"] = (x * brute.least_squares(x, y)).sum(axis=1)
    df["residual"] = y - df["fitted"]
    return df.assign(standardized=df["residual"] / df["residual"].std())


def fit_summary(df):
    """Return OLS coefficients and statistics for `df`, or just the row count and status if the fit fails."""
    x, y = to_xy(df)
    if not brute.can_fit(x):
        return {"n": len(x), "success": False}
    b = brute.least_squares(x, y)
    rss = np.sum((y - x @ b) ** 2)
    tss = y.var() * len(y)
    dof = len(y) - 7
    f_stat = (tss - rss) / 6 / (rss / dof)
    f_test = {
        "f_stat": f_stat,
        "f_pvalue": brute.zero_small_p_value(brute.f_tail(f_stat, 6, dof)),
    }
    return {
        "n": len(x),
        "success": True,
        **name_coefficients(b),
        "sigma2": rss / dof,
        "r2": 1 - rss / tss,
        **f_test,
    }


def read_fittable_series(data_dir):
    groups = {
        series_id: to_xy(group)
        for series_id, group in usable(data_dir).groupby("series_id")
    }
    return {
        series_id: (x, y) for series_id, (x, y) in groups.items() if brute.can_fit(x)
    }


def test_regression_report(spark, data_dir, out):
    df = read_with_residuals(data_dir)
    x, y = to_xy(df)
    vif = [1 / (1 - brute.r2_on_others(x, column)) for column in range(1, 7)]
    expected = brute.coefficient_tests(x, y).assign(
        term=TERMS, vif=[None, *vif], collinear=[None, *(value > 10 for value in vif)]
    )
    assert_same(readings.regression_report(spark, data_dir, out), expected, ["term"])
    expected_residuals = df[["obs_id", "fitted", "residual"]].assign(
        leverage=(np.linalg.qr(x).Q ** 2).sum(axis=1)
    )
    assert_same(read_parquet(out, "residuals"), expected_residuals, ["obs_id"])
    n_dropped = len(brute.read(data_dir, "observations")) - len(df)
    status = {
        "n_used": len(df),
        "n_left_out": n_dropped,
        "success": True,
        "message": "ok",
    }
    assert_same(read_csv(out, "fit_status"), [status])
    assert read_csv(out, "fit_statistics")["r2"][0] == pytest.approx(
        fit_summary(df)["r2"]
    )
    assert len(read_parquet(out, "normal_quantiles")) == len(df)


def test_fit_statistics(spark, data_dir):
    df = read_with_residuals(data_dir)
    fit, n = fit_summary(df), len(df)
    rss = (df["residual"] ** 2).sum()
    tss = df["y"].var() * (n - 1)
    expected = {
        **{name: fit[name] for name in ("n", "sigma2", "f_stat", "f_pvalue")},
        **brute.scores(df["y"], df["fitted"]),
        **{
            "dof": n - 7,
            "rss": rss,
            "tss": tss,
            "ess": tss - rss,
            "residual_se": fit["sigma2"] ** 0.5,
        },
        "adj_r2": 1 - (1 - fit["r2"]) * (n - 1) / (n - 7),
    }
    assert_same(readings.fit_statistics(spark, data_dir), [expected])


def test_hat_matrix_checks(spark, data_dir):
    leverage = (np.linalg.qr(to_xy(usable(data_dir))[0]).Q ** 2).sum(axis=1)
    expected = (
        len(leverage),
        7,
        7,
        0,
        leverage.max(),
        (leverage > 2 * leverage.mean()).sum(),
    )
    assert readings.hat_matrix_checks(spark, data_dir).collect() == [
        pytest.approx(expected)
    ]


def test_residual_table(spark, data_dir):
    df = read_with_residuals(data_dir)[["obs_id", "fitted", "residual", "standardized"]]
    expected = df.assign(scale_location=df["standardized"].abs() ** 0.5)
    assert_same(readings.residual_table(spark, data_dir), expected, ["obs_id"])


def test_qq_table(spark, data_dir):
    values = np.sort(read_with_residuals(data_dir)["standardized"])
    ranks = np.arange(1, len(values) + 1)
    normal_quantiles = [
        NormalDist().inv_cdf(rank / (len(values) + 1)) for rank in ranks
    ]
    expected = {
        "rank": ranks,
        "theoretical_quantile": normal_quantiles,
        "sample_quantile": values,
    }
    assert_same(readings.qq_table(spark, data_dir), expected, ["rank"])


def test_residual_histogram(spark, data_dir):
    counts, edges = np.histogram(read_with_residuals(data_dir)["standardized"], 20)
    expected = {
        "bin": range(20),
        "left_edge": edges[:-1],
        "right_edge": edges[1:],
        "n_rows": counts,
        "density": counts / counts.sum() / np.diff(edges),
        "normal_density": [
            NormalDist().pdf(centre) for centre in (edges[:-1] + edges[1:]) / 2
        ],
    }
    assert_same(readings.residual_histogram(spark, data_dir), expected, ["bin"])


def test_binned_residual_means(spark, data_dir):
    df = read_with_residuals(data_dir).sort_values(["fitted", "obs_id"])
    df["bin"] = np.arange(len(df)) // -(-len(df) // 10)
    expected = df.groupby("bin", as_index=False).agg(
        n_rows=("fitted", "size"),
        mean_fitted=("fitted", "mean"),
        mean_residual=("residual", "mean"),
    )
    assert_same(readings.binned_residual_means(spark, data_dir), expected, ["bin"])


def test_residual_diagnostics(spark, data_dir):
    e = (
        read_with_residuals(data_dir)
        .sort_values(["observed_at", "obs_id"])["residual"]
        .to_numpy()
    )
    z = (e - e.mean()) / e.std()
    skewness = np.mean(z**3)
    kurtosis = np.mean(z**4) - 3
    jarque_bera = len(e) * (skewness**2 + kurtosis**2 / 4) / 6
    p_value = brute.zero_small_p_value(np.exp(-jarque_bera / 2))
    stats = (
        len(e),
        e.std(),
        e.min(),
        e.max(),
        skewness,
        kurtosis,
        np.corrcoef(e[:-1], e[1:])[0, 1],
    )
    result = readings.residual_diagnostics(spark, data_dir)
    assert_same(
        result,
        pd.DataFrame(
            [(*stats, jarque_bera, p_value, p_value > 0.05)], columns=result.columns
        ),
    )


def test_series_regressions(spark, data_dir):
    expected = [
        {"series_id": series_id, **fit_summary(df)}
        for series_id, df in usable(data_dir).groupby("series_id")
    ]
    assert_same(readings.series_regressions(spark, data_dir), expected, ["series_id"])


def test_series_coefficient_tests(spark, data_dir):
    expected = pd.concat(
        brute.coefficient_tests(x, y).assign(
            series_id=series_id, term=TERMS, dof=len(y) - 7
        )
        for series_id, (x, y) in read_fittable_series(data_dir).items()
    )
    assert_same(
        readings.series_coefficient_tests(spark, data_dir),
        expected,
        ["series_id", "term"],
    )


def test_estimator_summary(spark, data_dir):
    pooled_fit = fit_summary(usable(data_dir).dropna(subset="series_id"))
    pooled = np.array([pooled_fit[f"b{i}"] for i in range(7)])
    series = read_fittable_series(data_dir).values()
    estimates = np.array([brute.least_squares(x, y) for x, y in series])
    bias = estimates.mean(axis=0) - pooled
    std = estimates.std(axis=0, ddof=1)
    expected = {
        **{
            "term": TERMS,
            "m": len(series),
            "pooled": pooled,
            "mean": pooled + bias,
            "std": std,
            "bias": bias,
        },
        "mse": ((estimates - pooled) ** 2).mean(axis=0),
        "theoretical_var": pooled_fit["sigma2"]
        * np.mean([brute.unscaled_variances(x) for x, _ in series], axis=0),
        "unbiased": np.abs(bias) < 3 * std.max() / len(series) ** 0.5,
    }
    assert_same(readings.estimator_summary(spark, data_dir), expected, ["term"])


def test_ridge_trace(spark, data_dir):
    x, y = to_xy(usable(data_dir))
    eigenvalues = np.linalg.svd(x[:, 1:] - x[:, 1:].mean(axis=0), compute_uv=False) ** 2
    expected = []
    for step, exponent in enumerate([-2, -1, 0, 0.5, 1, 1.5, 2, 2.5, 3]):
        penalty = 10.0**exponent
        b = brute.ridge(x, y, penalty)
        rss = np.sum((y - x @ b) ** 2)
        effective_dof = 1 + np.sum(eigenvalues / (eigenvalues + penalty))
        gcv = rss / len(y) / (1 - effective_dof / len(y)) ** 2
        expected.append(
            (step, penalty, *b, rss, rss + penalty * b[1:] @ b[1:], effective_dof, gcv)
        )
    result = to_pandas(readings.ridge_trace_gcv(spark, data_dir))
    expected = pd.DataFrame(expected, columns=result.columns[:-1])
    assert_same(
        result, expected.assign(best=brute.argmin_mask(expected["gcv"])), ["step"]
    )
    assert (
        result["rss"].is_monotonic_increasing
        and result["effective_df"].is_monotonic_decreasing
    )


def test_lasso_path(spark, data_dir, out):
    x, y = to_xy(usable(data_dir))
    penalties = len(y) / 80 * 10 ** (2.5 - 3.5 * np.arange(20) / 19)
    b = brute.elastic_nets(x, y, [(penalty / 2 / len(y), 1) for penalty in penalties])
    rss = ((y[:, None] - x @ b) ** 2).sum(axis=0)
    active = np.abs(b[1:]) > 1e-10
    loss = {"rss": rss, "total_loss": rss + penalties * np.abs(b[1:]).sum(axis=0)}
    expected = {
        "step": range(20),
        "penalty": penalties,
        **name_coefficients(b),
        **loss,
        "nonzero": active.sum(axis=0),
    }
    assert_same(readings.lasso_path(spark, data_dir, out), expected, ["step"])
    assert read_csv(out, "convergence")["converged"].all()
    entries = {
        "predictor": PREDICTORS,
        "penalty": [max(penalties[mask], default=None) for mask in active],
    }
    assert_same(read_csv(out, "entry_penalties"), entries, ["predictor"])


def test_cv_given_folds(spark, data_dir, out):
    df, expected = usable(data_dir), []
    for fold, test in df.groupby("given_fold"):
        train = df[df["given_fold"] != fold]
        b = brute.least_squares(*to_xy(train))
        train_scores, test_scores = (
            brute.scores(split["y"], to_xy(split)[0] @ b) for split in (train, test)
        )
        train_scores["mse"], test_scores["mse"] = (
            train_scores["rmse"] ** 2,
            test_scores["rmse"] ** 2,
        )
        expected += [
            (fold, name, len(train), len(test), train_scores[name], test_scores[name])
            for name in test_scores
        ]
    result = readings.cv_given_folds(spark, data_dir, out)
    expected = pd.DataFrame(expected, columns=result.columns)
    assert_same(result, expected, ["fold", "metric"])
    summary = (
        expected.groupby("metric")["test_score"]
        .agg(test_mean="mean", test_std="std")
        .reset_index()
    )
    assert_same(read_csv(out, "summary"), summary, ["metric"], all_columns=False)


def test_cv_model_selection(spark, data_dir):
    x, y = to_xy(brute.sort_by_hash(usable(data_dir), column="obs_id"))
    rmse = np.array(
        [
            [
                brute.scores(y[test], x[test] @ brute.ridge(x[train], y[train], p))[
                    "rmse"
                ]
                for p in (0, 0.1, 1)
            ]
            for train, test in brute.kfold_indices(len(y), 5)
        ]
    )
    expected = {
        "model": ["ols", "ridge_0.1", "ridge_1"],
        "n_folds": 5,
        "rmse_mean": rmse.mean(axis=0),
        "rmse_std": rmse.std(axis=0, ddof=1),
        "best": brute.argmin_mask(rmse.mean(axis=0)),
    }
    assert_same(readings.cv_model_selection(spark, data_dir), expected, ["model"])


FIT_FAILURE_CASES = {
    "dependent": lambda table: odd_tables.with_columns(table, x4=0.1),
    "short": lambda table: table.slice(0, 7),
    "empty": lambda table: table.slice(0, 0),
}


@pytest.mark.parametrize("flaw", FIT_FAILURE_CASES)
def test_failed_fit_returns_no_rows_and_reports_reason(spark, tmp_path, out, flaw):
    input_dir = odd_tables.write_tables(
        tmp_path, observations=FIT_FAILURE_CASES[flaw](odd_tables.observations())
    )
    assert readings.regression_report(spark, input_dir, out).count() == 0
    status = read_csv(out, "fit_status").iloc[0]
    assert (
        not status["success"]
        and ("dependent" if flaw == "dependent" else "rows") in status["message"]
    )
    for job in (
        readings.fit_statistics,
        readings.hat_matrix_checks,
        readings.residual_table,
        readings.qq_table,
        readings.residual_histogram,
        readings.binned_residual_means,
        readings.residual_diagnostics,
        readings.series_coefficient_tests,
        readings.estimator_summary,
    ):
        assert job(spark, input_dir).collect() == [], job.__name__
    assert readings.ridge_trace_gcv(spark, input_dir).count() == (
        9 if flaw == "dependent" else 0
    )
    assert readings.lasso_path(spark, input_dir).count() == (
        0 if flaw == "empty" else 20
    )


def test_cross_validation_handles_rank_deficient_folds(spark, tmp_path):
    table = odd_tables.observations()
    is_fold_one = np.asarray(table["given_fold"]) == 1
    table = odd_tables.with_columns(table, x4=is_fold_one.astype(float))
    scores = to_pandas(
        readings.cv_given_folds(
            spark, odd_tables.write_tables(tmp_path / "a", observations=table)
        )
    )
    assert (scores["test_score"].isna() == (scores["fold"] == 1)).all()
    singular_dir = odd_tables.write_tables(
        tmp_path / "b", observations=FIT_FAILURE_CASES["dependent"](table)
    )
    models = {
        row.model: row
        for row in readings.cv_model_selection(spark, singular_dir).collect()
    }
    assert (
        models["ols"][1:] == (0, None, None, False) and models["ridge_1"].n_folds == 5
    )


@pytest.mark.parametrize(
    ("fold", "complaint"), [(3, "at least 2 folds"), (None, "needs a fold")]
)
def test_cv_given_folds_rejects_invalid_folds(spark, tmp_path, fold, complaint):
    table = odd_tables.with_columns(odd_tables.observations(), given_fold=fold)
    with pytest.raises(ValueError, match=complaint):
        readings.cv_given_folds(
            spark, odd_tables.write_tables(tmp_path, observations=table)
        )
