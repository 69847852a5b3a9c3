"""Tables for residual plots and diagnostic tests. Inputs have the columns `fitted` and `residual`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tabfit.algebra.least_squares import LeastSquares
from tabfit.frames import aggregate, cached, extend, create_dataframe, project
from tabfit.functions import aggregates
from tabfit.functions.distributions import (
    normal_density,
    zero_small_pvalues,
    with_normal_quantile,
)
from tabfit.functions.sql import array, ident, number, numbers, texts
from tabfit.operators.ordering import with_lag, with_row_number, with_running_totals
from tabfit.operators.packed import Block, BlockMultiplier, PackedRows
from tabfit.operators.profile import QUANTILE_ACCURACY, equal_width_bins
from tabfit.operators.scoring import Predictor, predict_columns

NORMALITY_ALPHA = 0.05
# Above this leverage, a row determines its own fitted value, so its influence is undefined.
MAX_LEVERAGE = 1 - 1e-6
NEGLIGIBLE_INFLUENCE = 1e-18


def normal_quantiles(df: DataFrame, column: str) -> DataFrame:
    """Rank the values of `column` and pair each with the normal quantile of rank / (n + 1)."""
    ranked_df, n = with_row_number(
        project(df, sample_quantile=ident(column)), ["sample_quantile"], "rank"
    )
    quantiles_df = with_normal_quantile(
        ranked_df, f"rank / {number(n + 1)}", "theoretical_quantile"
    )
    return quantiles_df.select("rank", "theoretical_quantile", "sample_quantile")


def normal_percentiles(residuals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute 99 Q-Q plot points for each group's standardised residuals, in one pass without sorting."""
    probabilities = numbers(np.arange(1, 100) / 100)
    percentiles_df = aggregate(
        residuals_df,
        by,
        n="count(*)",
        deviation="if(min(residual) < max(residual), stddev_samp(residual), 1D)",
        points=f"approx_percentile(residual, {probabilities}, {QUANTILE_ACCURACY})",
    )
    points_df = percentiles_df.selectExpr("*", "posexplode(points) AS (place, point)")
    return project(
        with_normal_quantile(points_df, "(place + 1) / 100D", "theoretical_quantile"),
        *by,
        percent="place + 1",
        n="n",
        theoretical_quantile="theoretical_quantile",
        sample_quantile="point / deviation",
    )


def density_histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Build an equal-width density histogram of `column`, with the normal density at each bin centre."""
    counts_pdf = equal_width_bins(df, {column: ident(column)}, {column: n_bins})
    histogram_df = create_dataframe(
        df.sparkSession,
        counts_pdf.rename(columns={"n": "n_rows"}),
        "bin int, left_edge double, right_edge double, n_rows bigint",
    )
    return extend(
        histogram_df,
        density=f"try_divide(n_rows, {number(counts_pdf['n'].sum())} * (right_edge - left_edge))",
        normal_density=normal_density("(left_edge + right_edge) / 2"),
    )


def binned_means(
    residuals_df: DataFrame, tie_breaker: str, n_bins: int = 10, by: str | None = None
) -> DataFrame:
    """Compute the mean fitted value and residual in bins of ceil(n / n_bins) rows, ordered by fitted value."""
    group_cols = [by] if by else []
    order_cols = ["fitted", tie_breaker]
    df = project(residuals_df, *group_cols, *order_cols, "residual")
    if by:
        ranked_df = with_running_totals(df, by, order_cols, {"rank": "1"})
        n = "rank_total"
    else:
        ranked_df, n = with_row_number(df, order_cols, "rank")
    return aggregate(
        extend(
            ranked_df,
            bin=f"int((rank - 1) DIV ((bigint({n}) + {n_bins - 1}) DIV {n_bins}))",
        ),
        [*group_cols, "bin"],
        n_rows="count(*)",
        mean_fitted=aggregates.mean("fitted"),
        mean_residual="avg(residual)",
    )


def serial_diagnostics(
    residuals_df: DataFrame, time_col: str, tie_breaker: str
) -> DataFrame:
    """Return one row of residual distribution statistics, lag-1 autocorrelation and a Jarque-Bera normality test.

    Lags are computed in `time_col` order, with nulls last.
    """
    df = project(
        residuals_df,
        time_col,
        tie_breaker,
        "residual",
        _undated=f"{ident(time_col)} IS NULL",
    )
    lagged_df = with_lag(
        df, ["_undated", time_col, tie_breaker], "residual", "previous"
    )
    has_variance = "min(residual) < max(residual)"
    stats_df = aggregate(
        extend(lagged_df, successor="if(previous IS NULL, NULL, residual)"),
        n="count(*)",
        std=f"sqrt({aggregates.variance('residual')})",
        min_value="min(residual)",
        max_value="max(residual)",
        skewness=f"if({has_variance}, skewness(residual), NULL)",
        excess_kurtosis=f"if({has_variance}, kurtosis(residual), NULL)",
        autocorr_lag1=aggregates.correlation("previous", "successor"),
    ).filter("n > 0")
    diagnostics_df = extend(
        stats_df, jarque_bera="n * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4) / 6"
    )
    diagnostics_df = extend(
        diagnostics_df, p_value=zero_small_pvalues("exp(-jarque_bera / 2)")
    )
    return extend(diagnostics_df, is_normal=f"p_value > {NORMALITY_ALPHA}")


def probability_plots(df: DataFrame) -> DataFrame:
    """Rank each model's residuals and pair them with normal quantiles. Expects one non-null column per model."""
    long_df = df.selectExpr(
        f"posexplode({array(map(ident, df.columns))}) AS (place, residual)"
    )
    numbered_df, total_rows = with_row_number(long_df, ["place", "residual"], "number")
    n = total_rows // len(df.columns)
    ranked_df = extend(
        extend(numbered_df, rank=f"number - place * {n}L"),
        position=_plotting_position(n),
    )
    quantiles_df = with_normal_quantile(ranked_df, "position", "theoretical_quantile")
    return quantiles_df.selectExpr(
        f"{texts(df.columns)}[place] AS model",
        "rank",
        "theoretical_quantile",
        "residual",
    )


def fit_plot_lines(residuals_df: DataFrame) -> DataFrame:
    """Return one row with the residual trend line and the normal probability plot's slope and correlation."""
    with cached(residuals_df.select("residual", "fitted")) as scored_df:
        ranked_df, n = with_row_number(scored_df, ["residual"], "rank")
    slope_expr = aggregates.slope("residual", "fitted")
    return aggregate(
        with_normal_quantile(
            extend(ranked_df, position=_plotting_position(n)), "position", "normal"
        ),
        n="count(*)",
        trend_slope=slope_expr,
        trend_intercept=f"avg(residual) - {slope_expr} * avg(fitted)",
        normal_slope=aggregates.slope("residual", "normal"),
        normal_r=aggregates.correlation("residual", "normal"),
    )


def make_leverage_predictor(solution: LeastSquares) -> Predictor:
    """Return a predictor of each row's fitted value and leverage (fitted-value variance over error variance)."""
    matmul = BlockMultiplier(
        np.column_stack(
            [solution.coefficients, solution.inverse_diagonal, solution.inverse_factor]
        )
    )

    def predict_block(block: Block) -> np.ndarray:
        product = matmul(block)
        return np.column_stack(
            [
                product[:, 0],
                product[:, 1] + np.einsum("rk,rk->r", product[:, 2:], product[:, 2:]),
            ]
        )

    return predict_block


def influence(
    packed: PackedRows, solution: LeastSquares, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` with each row's `leverage` and `cooks_distance` for a least-squares fit."""
    return compute_influence(
        packed,
        make_leverage_predictor(solution),
        solution.n_terms * solution.sigma2,
        keep_cols,
    )


def compute_influence(
    packed: PackedRows, predictor: Predictor, scale: float, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` with each row's `leverage` and `cooks_distance`.

    `predictor` must return fitted values and leverages; see `make_leverage_predictor`.
    `scale` is the error variance times the number of terms.
    """
    target = packed.target

    def compute_leverage_and_residual(block: Block) -> np.ndarray:
        fitted, leverage = predictor(block).T
        return np.column_stack([leverage, target.responses(block.actual) - fitted])

    scored_df = predict_columns(
        packed, compute_leverage_and_residual, ["leverage", "residual"], keep_cols
    )
    denominator_expr = f"{number(scale)} * pow(1 - leverage, 2)"
    scored_df = extend(
        scored_df,
        _distance=f"try_divide(residual * residual * leverage, {denominator_expr})",
    )
    distance_expr = (
        f"CASE WHEN leverage > {number(MAX_LEVERAGE)} THEN NULL"
        f" WHEN _distance < {number(NEGLIGIBLE_INFLUENCE)} THEN 0D ELSE _distance END"
    )
    return project(scored_df, *keep_cols, "leverage", cooks_distance=distance_expr)


def check_leverages(
    leverage_sum: float, solution: LeastSquares, n_terms: int | None = None
) -> None:
    """Raise ArithmeticError if the leverages of a successful fit do not sum to its number of terms."""
    n_terms = n_terms or solution.n_terms
    if solution.success and not np.isclose(leverage_sum, n_terms, rtol=1e-4):
        raise ArithmeticError(
            f"the leverages add up to {leverage_sum}, not to {n_terms}"
        )


def _plotting_position(n: int) -> str:
    """Return SQL for Filliben's (1975) estimate of the uniform order statistic median at `rank` out of `n`."""
    last_position = 0.5 ** (1 / max(n, 1))
    return (
        f"CASE rank WHEN {n} THEN {number(last_position)} WHEN 1 THEN {number(1 - last_position)}"
        f" ELSE (rank - 0.3175D) / {number(n + 0.365)} END"
    )
