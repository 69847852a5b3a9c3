"""Fit linear models over a design, score them with column expressions, and rank their terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Estimator, Fit, Ridge
from tabfit.algebra.least_squares import safe_divide
from tabfit.frames import extend, create_dataframe, project
from tabfit.functions.sql import ident
from tabfit.functions.values import is_finite
from tabfit.operators.cross_products import design_moments
from tabfit.operators.design import Design
from tabfit.operators.packed import Target, pack
from tabfit.operators.wide_ridge import fit_wide_ridge

# Above this many terms, a single ridge fit makes multiple passes instead of collecting the cross products.
MAX_ONE_PASS_TERMS = 50_000


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients with their design and target."""

    design: Design
    target: Target
    fit: Fit

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Append the prediction in the target's original units. Supports streaming DataFrames."""
        return predict_with_each(self.design, self.target, {name: self.fit}, rows)

    def residuals(self, rows: DataFrame) -> DataFrame:
        """Append `fitted` and `residual` on the scale used for fitting."""
        scored_df = self.design.with_linear(
            self.design.encode(rows), {"fitted": self.fit.coefficients}
        )
        return project(
            scored_df,
            *rows.columns,
            "fitted",
            residual=f"{self.target.response} - fitted",
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's position, name, kind and coefficient."""
        return self.design.per_term(
            spark, {"coefficient": self.fit.coefficients}, "coefficient double"
        )


def fit_model(
    design: Design, rows: DataFrame, target: Target, estimator: Estimator
) -> LinearModel:
    """Fit a model on the labelled rows. Takes one pass, except for ridge with over `MAX_ONE_PASS_TERMS` terms."""
    packed = pack(design, rows.filter(is_finite(target.column)), target)
    if (
        design.n_terms > MAX_ONE_PASS_TERMS
        and isinstance(estimator, Ridge)
        and estimator.penalty > 0
    ):
        return LinearModel(design, target, fit_wide_ridge(packed, estimator))
    return LinearModel(design, target, estimator.fit(design_moments(packed)))


def predict_with_each(
    design: Design, target: Target, fits: Mapping[str, Fit], rows: DataFrame
) -> DataFrame:
    """Append one prediction column per fit, null if the fit failed. Runs entirely in the JVM."""
    scored_df = design.with_linear(
        design.encode(rows), {name: fit.coefficients for name, fit in fits.items()}
    )
    predictions = {
        name: target.prediction(ident(name)) if fit.success else "double(NULL)"
        for name, fit in fits.items()
    }
    return project(
        scored_df, *(name for name in rows.columns if name not in fits), **predictions
    )


def top_k_by_magnitude(values: np.ndarray, limit: int) -> np.ndarray:
    """Return the indices of the `limit` values with the largest magnitude.

    Ties keep their input order, including values that differ only by floating-point error.
    """
    magnitudes = np.abs(values)
    return np.argsort(
        -safe_divide(magnitudes, magnitudes.max()).round(11), kind="stable"
    )[:limit]


def build_importance_table(
    spark: SparkSession,
    design: Design,
    fits: Mapping[str, Fit],
    limit: int,
    positions: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Return the top `limit` coefficients by magnitude for each successful fit.

    If the fits use subsets of the design's terms, `positions` gives the term positions of each fit.
    """
    ranked = [
        {
            "model": model,
            "rank": rank,
            "place": index,
            "coefficient": fit.coefficients[index],
        }
        for model, fit in fits.items()
        if fit.success
        for rank, index in enumerate(
            top_k_by_magnitude(fit.coefficients, limit), start=1
        )
    ]
    names = design.names(
        [
            positions[row["model"]][row["place"]] if positions else row["place"]
            for row in ranked
        ]
    )
    ranked = [row | {"term": name} for row, name in zip(ranked, names)]
    importance_df = create_dataframe(
        spark, ranked, "model string, rank int, term string, coefficient double"
    )
    return extend(importance_df, abs_coefficient="abs(coefficient)")
