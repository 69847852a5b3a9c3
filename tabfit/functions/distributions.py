"""Quantiles, densities and tail probabilities for DataFrames of statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.algebra import tails
from tabfit.frames import extend
from tabfit.functions.sql import number

# Numerator and denominator coefficients, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def with_normal_quantile(df: DataFrame, probability: str, name: str) -> DataFrame:
    """Append the standard normal quantile of `probability`, accurate to about 1e-15."""
    staged_df = extend(
        df,
        _offset=f"({probability}) - 0.5D",
        _depth=f"sqrt(-ln(least({probability}, 1 - ({probability}))))",
    )
    staged_df = extend(
        staged_df,
        _point="CASE WHEN abs(_offset) <= 0.425D THEN 0.180625D - _offset * _offset"
        " WHEN _depth <= 5 THEN _depth - 1.6D ELSE _depth - 5 END",
    )
    quantile = (
        f"CASE WHEN abs(_offset) <= 0.425D THEN _offset * {_rational_function(_CENTRAL_COEFFICIENTS)}"
        f" WHEN _depth <= 5 THEN signum(_offset) * {_rational_function(_NEAR_TAIL_COEFFICIENTS)}"
        f" ELSE signum(_offset) * {_rational_function(_FAR_TAIL_COEFFICIENTS)} END"
    )
    return extend(staged_df, **{name: quantile}).drop("_offset", "_depth", "_point")


def normal_density(value: str) -> str:
    """Return SQL for the standard normal density."""
    return f"(exp(-({value}) * ({value}) / 2) / sqrt(2 * pi()))"


def kolmogorov_tail(scaled_distance: str) -> str:
    """Return SQL for the asymptotic p-value of a Kolmogorov-Smirnov distance scaled by sqrt(sample size)."""
    term = f"2 * pow(-1, k - 1) * exp(-2 * pow(k * ({scaled_distance}), 2))"
    series = f"aggregate(sequence(1, 50), 0D, (total, k) -> total + {term})"
    # Below 0.2 the series converges slowly, and the tail probability is 1 to twelve digits.
    return f"if({scaled_distance} < 0.2D, 1D, {series})"


def zero_small_pvalues(probability: str) -> str:
    """Return SQL that reports p-values below `tails.MIN_PVALUE` as 0, as they are too small to be meaningful."""
    return f"if({probability} < {number(tails.MIN_PVALUE)}, 0D, {probability})"


def f_pvalue(
    statistic: Column | str, model_dof: Column | str, error_dof: Column | str
) -> Column:
    """Compute the upper-tail F-test p-value for each row."""
    return _as_pandas_udf(tails.f_tail)(statistic, model_dof, error_dof)


def smirnov_pvalue(
    distance: Column | str, first_size: Column | str, second_size: Column | str
) -> Column:
    """Compute the exact two-sample Kolmogorov-Smirnov p-value for each row, or null if `distance` is null."""
    return _as_pandas_udf(tails.smirnov_tail)(distance, first_size, second_size)


def _as_pandas_udf(function: Callable[..., np.ndarray]) -> Callable[..., Column]:
    def apply(*columns: pd.Series) -> pd.Series:
        return pd.Series(function(*(column.to_numpy(float) for column in columns)))

    return F.pandas_udf(apply, "double")


def _rational_function(polynomials: Sequence[Sequence[float]]) -> str:
    def build_horner_expression(coefficients: Sequence[float]) -> str:
        expression = number(coefficients[0])
        for coefficient in coefficients[1:]:
            expression = f"({expression} * _point + {number(coefficient)})"
        return expression

    return " / ".join(map(build_horner_expression, polynomials))
