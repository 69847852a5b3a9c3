"""Fit the same regression to every series in a DataFrame and compare the estimates across series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, collect_to_pandas, create_dataframe, project
from tabfit.functions.sql import array, ident, texts
from tabfit.operators.grouped import GroupBatch, factorise, solve_groups
from tabfit.operators.regression import COEFFICIENT_TESTS_SCHEMA, Formula
from tabfit.session import run_concurrently


def fit_each_series(formula: Formula, df: DataFrame, series_column: str) -> DataFrame:
    """Fit each series and return its `n`, `success`, `coefficients`, `sigma2`, `r2` and overall F test."""

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        fit = groups.least_squares()
        return {**fit.summary(), **fit.f_test()}

    schema = (
        "success boolean, coefficients array<double>, sigma2 double, r2 double,"
        " f_stat double, f_pvalue double"
    )
    return solve_groups(
        _factorise_series(formula, df, series_column),
        [series_column, "n"],
        solve,
        schema,
    )


def infer_each_series(
    formula: Formula, df: DataFrame, series_column: str, alpha: float = 0.05
) -> DataFrame:
    """Return the estimate, t test and confidence interval for each term of each successfully fitted series."""

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        fit = groups.least_squares()
        return {"success": fit.success, "dof": fit.dof, **fit.coefficient_tests(alpha)}

    schema = f"success boolean, dof bigint, {COEFFICIENT_TESTS_SCHEMA.replace('double', 'array<double>')}"
    tests = solve_groups(
        _factorise_series(formula, df, series_column), [series_column], solve, schema
    ).where("success")
    term_exprs = {
        name: f"{name}[place]"
        for name, dtype in tests.dtypes
        if dtype == "array<double>"
    }
    terms = tests.selectExpr(
        "*", f"posexplode({texts(formula.terms)}) AS (place, term)"
    )
    return project(terms, series_column, "term", "dof", **term_exprs)


def compare_with_pooled(
    formula: Formula, df: DataFrame, series_column: str
) -> DataFrame:
    """Return each term's bias and spread across successfully fitted series, relative to a pooled fit.

    `theoretical_var` is the variance implied by the pooled residual variance for an average series.
    The result is empty unless at least two series can be fitted.
    """

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        fit = groups.least_squares()
        return {"success": fit.success, "b": fit.coefficients, "v": fit.unit_variance}

    schema = "success boolean, b array<double>, v array<double>"
    fits = solve_groups(
        _factorise_series(formula, df, series_column), [], solve, schema
    ).where("success")
    estimate_stats = aggregate(
        fits.selectExpr("v", "posexplode(b) AS (place, estimate)"),
        ["place"],
        m="count(*)",
        mean="avg(estimate)",
        std="stddev_samp(estimate)",
        variance="var_pop(estimate)",
        unit_variance="avg(v[place])",
    )
    pooled, terms = run_concurrently(
        df.sparkSession,
        lambda: formula.moments(
            df.where(f"{ident(series_column)} IS NOT NULL")
        ).least_squares(),
        lambda: collect_to_pandas(estimate_stats.where("m >= 2")).sort_values("place"),
    )
    terms["term"] = np.take(formula.terms, terms["place"])
    terms["pooled"] = pooled.coefficients[terms["place"]]
    terms["bias"] = terms["mean"] - terms["pooled"]
    terms["mse"] = terms["variance"] + terms["bias"] ** 2
    terms["theoretical_var"] = terms["unit_variance"] * pooled.sigma2
    terms["unbiased"] = terms["bias"].abs() < 3 * terms["std"].max() / np.sqrt(
        terms["m"]
    )
    return create_dataframe(
        df.sparkSession,
        terms,
        "term string, m bigint, pooled double, mean double, std double, bias double, mse double,"
        " theoretical_var double, unbiased boolean",
    )


def _factorise_series(formula: Formula, df: DataFrame, series_column: str) -> DataFrame:
    valid_df = formula.usable(df.where(f"{ident(series_column)} IS NOT NULL"))
    terms = array(["1D", *map(ident, formula.predictors)])
    return factorise(valid_df, [series_column], terms, ident(formula.response))
