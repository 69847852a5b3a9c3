"""Jobs that compare linear models on label-encoded features with polynomial models on the numeric features.

The response is ln(1 + cost), and scores are on that scale. Every feature is z-scored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import ElasticNet, Fit, MinimumNormOls
from tabfit.algebra.moments import Moments
from tabfit.frames import create_dataframe, project
from tabfit.operators.cross_products import FoldMoments, design_moments
from tabfit.operators.design import Design
from tabfit.operators.packed import PackedRows, Target, pack
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.residuals import probability_plots
from tabfit.operators.scoring import LinearPredictor, measure_errors
from tabfit.operators.splits import (
    SEED,
    inner_fold_columns,
    with_folds,
    with_inner_folds,
)
from tabfit.operators.validation import (
    SCORES,
    Grid,
    choose_by_squared_error,
    elastic_net_grid,
)
from tabfit.plans.settings import FOLDS
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import ID, NUMERICS, ROLES, read_with_log_cost

TARGET = Target("log_cost")
SEARCH_GRID = elastic_net_grid(
    "enet", np.logspace(-4, 1, 50), [0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 0.99]
)
FIXED_ELASTIC_NET = ElasticNet(alpha=10 ** (-8 / 3), l1_ratio=0.5)
DEGREES = {"poly2": 2, "poly3": 3}
TOP_FEATURES = 15

_INNER_FOLD_COLUMNS = inner_fold_columns(FOLDS)
_SCHEMES = ("fold", *_INNER_FOLD_COLUMNS)
_COMPARISON_SCHEMA = (
    "term_set string, n_features int, ols_r2 double, ols_rmse double, ols_mae double,"
    " enet_r2 double, enet_rmse double, enet_mae double"
)


@dataclass(frozen=True)
class TermSet:
    """A subset of the design terms and the elastic net candidate selected for it under each fold scheme."""

    grid: Grid
    chosen: dict[str, int]

    def fits(self, train_moments: Moments, scheme: str = "fold") -> dict[str, Fit]:
        """Fit OLS and the elastic net selected under `scheme` on the training moments."""
        return {
            "ols": MinimumNormOls().fit(train_moments.select(self.grid.terms)),
            "enet": self.grid.fit(self.chosen[scheme], train_moments),
        }


def compare_polynomial_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare OLS and elastic net on three term sets using nested cross-validation.

    Writes the `comparison`; the hyperparameters and selected terms of the `tuned_models`, refitted on all
    trips; both methods' `linear_coefficients` and the `dropped_features`; the `best_degree`; and the
    `residual_trends` and per-residual `normal_quantiles` for both linear models and the best polynomial model.
    """
    outputs = OutputFolder(spark, output_dir, "compare_polynomial_models")
    trips = read_with_log_cost(spark, data_dir)
    linear_design, trips_with_folds = run_concurrently(
        spark,
        lambda: _fit_label_encoded_design(trips),
        lambda: with_inner_folds(with_folds(trips, ID, FOLDS), ID, FOLDS, FOLDS, SEED),
    )
    design = linear_design.with_products(max(DEGREES.values()), of_first=len(NUMERICS))
    with pack(
        design, trips_with_folds, TARGET, keep=[*_SCHEMES, TARGET.column]
    ).cached() as packed:
        moments = FoldMoments.collect(packed, _SCHEMES)
        term_sets = _tune_term_sets(spark, design, moments)
        comparison = _compare_term_sets(packed, moments, term_sets)
        r2 = comparison["enet_r2"][list(DEGREES)]
        best = r2.idxmax()
        full_moments = moments.training("fold")
        trends, residuals = _build_residual_tables(
            design, packed, term_sets, best, full_moments
        )
        reports = {
            "comparison": create_dataframe(spark, comparison, _COMPARISON_SCHEMA),
            "best_degree": create_dataframe(
                spark,
                [{"degree": DEGREES[best], "r2": r2[best]}],
                "degree int, r2 double",
            ),
            "residual_trends": trends,
            **_build_refit_reports(spark, design, term_sets, full_moments),
        }
        run_concurrently(
            spark,
            lambda: outputs.table("normal_quantiles", probability_plots(residuals)),
            lambda: outputs.reports(**reports),
        )
    return create_dataframe(spark, comparison, _COMPARISON_SCHEMA)


def coefficient_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS and elastic net coefficients, and flag the features dropped by regularisation."""
    trips = read_with_log_cost(spark, data_dir)
    design = _fit_label_encoded_design(trips)
    moments = design_moments(pack(design, trips, TARGET))
    return _build_coefficient_comparison(
        spark, design, MinimumNormOls().fit(moments), FIXED_ELASTIC_NET.fit(moments)
    )


def _fit_label_encoded_design(trips: DataFrame) -> Design:
    return (
        Preparation(ROLES, PreparationConfig(log_numerics=False))
        .fit(trips)
        .label_design
    )


def _tune_term_sets(
    spark: SparkSession, design: Design, moments: FoldMoments
) -> dict[str, TermSet]:
    """Grid-search the elastic net on all linear terms, and on the numeric monomials up to each degree."""
    term_indices = {"linear": design.linear_terms}
    for name, degree in DEGREES.items():
        term_indices[name] = tuple(
            term_index
            for term_index, factors in enumerate(design.monomials)
            if len(factors) <= degree
            and all(feature_index < len(NUMERICS) for feature_index in factors)
        )
    grids = [
        replace(SEARCH_GRID, model=name, terms=terms)
        for name, terms in term_indices.items()
    ]
    best_candidates = choose_by_squared_error(spark, moments, grids)
    return {grid.model: TermSet(grid, best_candidates[grid.model]) for grid in grids}


def _compare_term_sets(
    packed: PackedRows, moments: FoldMoments, term_sets: dict[str, TermSet]
) -> pd.DataFrame:
    predictors = {}
    for fold, scheme in enumerate(_INNER_FOLD_COLUMNS):
        coefficients = [
            term_set.grid.widened(fit, moments.n_terms)
            for term_set in term_sets.values()
            for fit in term_set.fits(moments.training("fold", fold), scheme).values()
        ]
        predictors["fold", fold] = LinearPredictor(np.stack(coefficients), TARGET)
    mean_scores = (
        measure_errors(packed, predictors).groupby("candidate")[list(SCORES)].mean()
    )
    columns = [f"{method}_{score}" for method in ("ols", "enet") for score in SCORES]
    return pd.DataFrame(
        mean_scores.to_numpy().reshape(len(term_sets), -1), list(term_sets), columns
    ).assign(
        term_set=list(term_sets),
        n_features=[len(term_set.grid.terms) - 1 for term_set in term_sets.values()],
    )


def _build_refit_reports(
    spark: SparkSession,
    design: Design,
    term_sets: dict[str, TermSet],
    everything: Moments,
) -> dict[str, DataFrame]:
    rows = []
    for name, term_set in term_sets.items():
        fit = term_set.fits(everything)["enet"]
        candidate = SEARCH_GRID.candidates[term_set.chosen["fold"]]
        selected = np.take(design.terms, term_set.grid.terms[1:])[fit.selected[1:]]
        rows.append(
            {
                "term_set": name,
                **vars(candidate),
                "n_kept": len(selected),
                "kept_terms": "; ".join(selected),
            }
        )
    coefficients = _build_coefficient_comparison(
        spark, design, **term_sets["linear"].fits(everything)
    )
    return {
        "tuned_models": create_dataframe(
            spark,
            rows,
            "term_set string, alpha double, l1_ratio double, n_kept int, kept_terms string",
        ),
        "linear_coefficients": coefficients,
        "dropped_features": coefficients.where("dropped").select("feature"),
    }


def _build_residual_tables(
    design: Design,
    packed: PackedRows,
    term_sets: dict[str, TermSet],
    best: str,
    everything: Moments,
) -> tuple[DataFrame, DataFrame]:
    """Return residual trend lines and residuals (one column per model) for the linear and best polynomial models."""
    models = {}
    for method, name in [("ols", "linear"), ("enet", "linear"), ("enet", best)]:
        term_set = term_sets[name]
        models[f"{method}_{name}"] = term_set.grid.widened(
            term_set.fits(everything)[method], design.n_terms
        )
    trends = pd.DataFrame(
        map(everything.residual_trend, models.values()),
        columns=["trend_slope", "trend_intercept"],
    )
    # The design has no indicator terms, so its packed rows can be used directly as encoded rows.
    fitted = design.with_linear(packed.frame, models)
    residuals = project(
        fitted, **{model: f"{TARGET.column} - {model}" for model in models}
    )
    schema = "model string, trend_slope double, trend_intercept double"
    return (
        create_dataframe(
            fitted.sparkSession, trends.assign(model=list(models)), schema
        ),
        residuals,
    )


def _build_coefficient_comparison(
    spark: SparkSession, design: Design, ols: Fit, enet: Fit
) -> DataFrame:
    enet_coefficients = enet.coefficients[1:]
    rank = pd.Series(np.abs(enet_coefficients)).rank(method="first", ascending=False)
    columns = {
        "feature": list(design.numerics),
        "ols_coef": ols.coefficients[1:],
        "enet_coef": enet_coefficients,
        "dropped": enet_coefficients == 0,
        "rank": rank,
        "top": rank <= TOP_FEATURES,
    }
    schema = "feature string, ols_coef double, enet_coef double, dropped boolean, rank int, top boolean"
    return create_dataframe(spark, columns, schema)
