"""Validate and fit precomputed design matrices stored together in one table.

Each row has a `design` name, a feature vector `x` and a response `y`. A design's width is its most
frequent non-zero length of `x`, with ties going to the shortest. A row is usable if `x` has that
length and all its entries and the response are finite. No intercept is ever added.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tabfit.algebra.estimators import ElasticNet
from tabfit.algebra.tails import zero_small_pvalues, t_tail
from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import number
from tabfit.functions.values import finite
from tabfit.operators.grouped import GroupBatch, factorise, solve_groups
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.regression import VIF_LIMIT

# A column is treated as zero if no entry exceeds this magnitude.
NEGLIGIBLE_ENTRY = 1e-12
NEGLIGIBLE_MEAN = 1e-10
VARIANCE_TOLERANCE = 0.2
# Variance floor that keeps t-tests defined for an exact fit.
MIN_VARIANCE = 1e-15

_LENGTH = "coalesce(array_size(x), 0)"
# NaN sorts above infinity, and `array_contains` returns null for an absent value if any entry is null.
_FINITE_X = (
    "((array_min(x) > double('-inf') AND array_max(x) < double('inf')"
    " AND NOT array_contains(x, double('nan'))) IS TRUE)"
)
_FINITE_Y = f"({finite('y')} IS NOT NULL)"


def audit_designs(df: DataFrame) -> DataFrame:
    """Return each design's width, unusable row counts by reason, and whether it has enough rows to fit."""
    flags_df = project(
        df,
        "design",
        length=_LENGTH,
        good_x=_FINITE_X,
        good_y=_FINITE_Y,
        first="get(x, 0)",
    )
    counts_df = aggregate(
        flags_df,
        ["design", "length"],
        n="count(*)",
        bad_x="count_if(NOT good_x)",
        bad_y="count_if(good_x AND NOT good_y)",
        usable="count_if(good_x AND good_y)",
        led_by_one="count_if(good_x AND good_y AND first = 1)",
    )
    ranking_struct = (
        "struct(n, -length AS shortness, length, bad_x, bad_y, usable, led_by_one)"
    )
    designs_df = aggregate(
        counts_df,
        ["design"],
        n_rows="sum(n)",
        own=f"max(if(length > 0, {ranking_struct}, NULL))",
    )
    return project(
        designs_df,
        "design",
        width="own.length",
        n_rows="n_rows",
        n_ragged="n_rows - coalesce(own.n, 0)",
        n_bad_x="coalesce(own.bad_x, 0)",
        n_bad_y="coalesce(own.bad_y, 0)",
        n_usable="coalesce(own.usable, 0)",
        has_intercept="(own.usable > 0 AND own.led_by_one = own.usable) IS TRUE",
        enough_rows="(own.usable > own.length) IS TRUE",
    )


def find_unusable_rows(df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return the rows excluded from fitting, each with the first `reason` that applies."""
    affected_designs_df = audit_df.filter("n_usable < n_rows").select("design", "width")
    reason = (
        f"CASE WHEN NOT ({_LENGTH} <=> width) THEN 'ragged' WHEN NOT {_FINITE_X} THEN 'bad_x'"
        f" WHEN NOT {_FINITE_Y} THEN 'bad_y' END"
    )
    classified_df = project(
        join_lookup(df, affected_designs_df, "design"), *df.columns, reason=reason
    )
    return classified_df.filter("reason IS NOT NULL")


def factorise_designs(df: DataFrame) -> DataFrame:
    """Compute each design's matrix factor and width in one pass, as input to the functions below."""
    factors_df = factorise(
        df.filter(f"{_LENGTH} > 0"),
        ["design"],
        "CAST(x AS ARRAY<DOUBLE>)",
        finite("y"),
        usable=f"{_FINITE_X} AND {_FINITE_Y}",
    )
    row_number = "row_number() OVER (PARTITION BY design ORDER BY n_seen DESC, n_terms)"
    return extend(factors_df, _place=row_number).filter("_place = 1").drop("_place")


def compute_ranks(factors_df: DataFrame) -> DataFrame:
    """Return each design's rank and the positions of columns that are linearly dependent on earlier ones."""
    flags_df = solve_groups(
        factors_df,
        ["design", "n", "n_terms"],
        lambda groups: {"flags": groups.least_squares().dependent},
        "flags array<boolean>",
    )
    return project(
        extend(
            flags_df,
            dependent="filter(sequence(0, n_terms - 1), place -> flags[place])",
        ),
        "design",
        n_rows="n",
        width="n_terms",
        rank="n_terms - size(dependent)",
        full_rank="size(dependent) = 0",
        dependent="dependent",
    )


def fit_least_squares_by_design(factors_df: DataFrame) -> DataFrame:
    """Fit least squares per design, or report why it failed. Negligible columns get a coefficient of 0."""

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        negligible = (groups.largest_entries <= NEGLIGIBLE_ENTRY) & (
            np.arange(groups.n_terms) > 0
        )
        solved = groups.least_squares(set_aside=negligible)
        rss = solved.if_successful(solved.rss)
        dof = solved.if_successful(solved.dof)
        return {**solved.summary(), "message": solved.message, "rss": rss, "dof": dof}

    schema = "success boolean, message string, coefficients array<double>, rss double, dof bigint, sigma2 double"
    return solve_groups(factors_df, ["design", "n"], solve, schema).withColumnRenamed(
        "n", "n_rows"
    )


def select_significant_columns(
    factors_df: DataFrame, threshold: float = 0.05
) -> DataFrame:
    """Select each design's columns by p-value in the minimum-norm least-squares fit, and refit on those `kept`.

    Returns one row per design and position, and supports rank-deficient designs. Position 0 is always kept,
    along with the other significant columns or, if there are none, the one with the lowest p-value.
    """

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        full_fit = groups.shortest_fit()
        rank = (~full_fit.dependent).sum(axis=-1)
        dof = np.maximum(groups.n - rank, 1)
        sigma2 = np.where(groups.n > rank, full_fit.rss, 0.0) / dof
        t_stats = full_fit.coefficients / np.sqrt(
            np.maximum(sigma2[:, None] * full_fit.unit_variance, MIN_VARIANCE)
        )
        p_values = np.where(
            groups.largest_entries > 0,
            zero_small_pvalues(t_tail(t_stats, dof[:, None])),
            1.0,
        )
        selected = p_values < threshold
        selected[:, 0] = True
        if groups.n_terms > 1:
            selected[np.arange(len(selected)), 1 + p_values[:, 1:].argmin(axis=-1)] = (
                True
            )
        refit = groups.shortest_fit(set_aside=~selected).coefficients
        return {
            "rank": rank,
            "dof": dof,
            "p_value": p_values,
            "kept": selected,
            "coefficient": np.where(selected, refit, 0.0),
        }

    schema = "rank int, dof bigint, p_value array<double>, kept array<boolean>, coefficient array<double>"
    exploded_df = solve_groups(factors_df, ["design", "n"], solve, schema).selectExpr(
        "design",
        "posexplode(arrays_zip(p_value, kept, coefficient)) AS (position, own)",
        "n AS n_rows",
        "rank",
        "dof",
    )
    return exploded_df.select("design", "position", "n_rows", "rank", "dof", "own.*")


def fit_elastic_net_by_design(factors_df: DataFrame, model: ElasticNet) -> DataFrame:
    """Fit an elastic net per design and return its coefficients, objective and convergence details."""
    schema = "coefficients array<double>, objective double, iterations int, converged boolean"
    fits_df = solve_groups(
        factors_df, ["design", "n"], lambda groups: groups.elastic_net(model), schema
    )
    return fits_df.withColumnRenamed("n", "n_rows")


def compute_vif(factors_df: DataFrame, threshold: float = VIF_LIMIT) -> DataFrame:
    """Return the `vif` and a `status` of constant, infinite, high or ok for each design and position."""

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        solved = groups.least_squares()
        is_constant = groups.constant[:, :-1]
        vif = np.maximum(groups.centred_squares[:, :-1] * solved.unit_variance, 1.0)
        is_defined = solved.full_rank[:, None] & ~is_constant
        return {"constant": is_constant, "factors": np.where(is_defined, vif, np.nan)}

    designs_df = solve_groups(
        factors_df, ["design"], solve, "constant array<boolean>, factors array<double>"
    )
    status = (
        "CASE WHEN constant[position] THEN 'constant' WHEN vif IS NULL THEN 'infinite'"
        f" WHEN vif > {number(threshold)} THEN 'high' ELSE 'ok' END"
    )
    exploded_df = designs_df.selectExpr("*", "posexplode(factors) AS (position, vif)")
    return project(exploded_df, "design", "position", "vif", status=status)


def check_assumptions(factors_df: DataFrame) -> DataFrame:
    """Check each design for full rank, zero residual mean and agreement between two variance estimates.

    Only designs with `n > n_terms + 1` are checked. The last column holds the `coefficients` of the
    projection, which exists at any rank.
    """

    def solve(groups: GroupBatch) -> dict[str, np.ndarray]:
        solved = groups.least_squares()
        return {
            "full_rank": solved.full_rank,
            "mean": groups.residual_sums(solved.coefficients)[0] / groups.n,
            "rss": solved.rss,
            "coefficients": solved.coefficients,
        }

    schema = "full_rank boolean, mean double, rss double, coefficients array<double>"
    fits_df = solve_groups(
        factors_df.filter("n > n_terms + 1"), ["design", "n", "n_terms"], solve, schema
    )
    fits_df = extend(
        fits_df,
        mean=f"if(abs(mean) < {number(NEGLIGIBLE_MEAN)}, 0D, mean)",
        dof="n - n_terms",
    )
    # The relative difference between the two variances, in a form that is exact when the mean is 0.
    relative_diff = "abs(1 - try_divide(dof * (n * mean * mean), rss)) / (dof - 1)"
    return project(
        extend(fits_df, variance="greatest(rss - n * mean * mean, 0D) / (dof - 1)"),
        "design",
        "n",
        width="n_terms",
        full_rank="full_rank",
        residual_mean="mean",
        zero_mean="mean = 0",
        sigma2="rss / dof",
        residual_var="variance",
        residual_se="sqrt(variance)",
        variance_ok=f"rss = 0 OR {relative_diff} < {number(VARIANCE_TOLERANCE)}",
        coefficients="coefficients",
    )


def compute_design_residuals(df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Return the usable rows of the designs in `fits_df`, with `fitted` and `residual` from its `coefficients`."""
    joined_df = join_lookup(df, fits_df.select("design", "coefficients"), "design")
    usable_df = joined_df.filter(
        f"{_LENGTH} = size(coefficients) AND {_FINITE_X} AND {_FINITE_Y}"
    )
    fitted = "aggregate(zip_with(x, coefficients, (v, b) -> v * b), 0D, (total, v) -> total + v)"
    return extend(project(usable_df, *df.columns, fitted=fitted), residual="y - fitted")
