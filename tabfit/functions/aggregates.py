"""Aggregate expressions with well-defined results for constant columns and very small samples.

Merging partial moments leaves round-off error in the variance of a constant column, so these
expressions detect constant columns by comparing min and max.
"""

from __future__ import annotations

METRICS = ("mse", "rmse", "mae", "r2")


def mean(value: str) -> str:
    """Return SQL for the mean, which is exact for a constant column."""
    return f"if({_is_constant(value)}, min({value}), avg({value}))"


def variance(value: str) -> str:
    """Return SQL for the population variance, which is exactly 0 for a constant column."""
    return f"if({_is_constant(value)}, 0D, var_pop({value}))"


def sample_stddev(value: str) -> str:
    """Return SQL for the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return f"sqrt(try_divide({variance(value)} * count({value}), count({value}) - 1))"


def correlation(a: str, b: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either column is constant.

    Both columns must be null in the same rows.
    """
    ratio = f"try_divide(covar_pop({a}, {b}), sqrt({variance(a)} * {variance(b)}))"
    return f"if(abs({ratio}) > 1, signum({ratio}), {ratio})"


def slope(y: str, x: str) -> str:
    """Return SQL for the least-squares slope of `y` on `x`, which is null if `x` is constant."""
    return f"try_divide(covar_pop({y}, {x}), {variance(x)})"


def metric(name: str, actual: str, predicted: str) -> str:
    """Return SQL for one of `METRICS` over rows where `actual` is not null. R2 is 0 if `actual` is constant."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    formulas = {
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "r2": f"if({mse} IS NULL, NULL, coalesce(1 - try_divide({mse}, {variance(actual)}), 0D))",
    }
    if name not in formulas:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    return formulas[name]


def error_metrics(actual: str, predicted: str) -> dict[str, str]:
    """Return SQL for the model comparison metrics: `mae`, `rmse` and `r2`."""
    return {name: metric(name, actual, predicted) for name in ("mae", "rmse", "r2")}


def _is_constant(value: str) -> str:
    return f"min({value}) = max({value})"
