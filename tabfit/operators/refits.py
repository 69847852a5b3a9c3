"""Linear models selected by a model search, refitted on all of its rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import NEGLIGIBLE, Fit
from tabfit.frames import (
    aggregate,
    extend,
    collect_to_pandas,
    create_dataframe,
    project,
)
from tabfit.functions.sql import texts
from tabfit.operators.crossed_ridge import CrossedEffects
from tabfit.operators.design import Design
from tabfit.operators.level_sums import LevelTable
from tabfit.operators.models import build_importance_table
from tabfit.operators.packed import PackedRows
from tabfit.operators.scoring import Predictor

_COEFFICIENTS_SCHEMA = "model string, position int, coefficient double"


@dataclass(frozen=True)
class Refits:
    """Refitted models and their coefficient `positions`; `levels` holds high-cardinality category coefficients.

    `predictor` returns one column per model and requires rows prepared by `attach`.
    """

    fits: dict[str, Fit]
    positions: dict[str, np.ndarray]
    predictor: Predictor
    levels: LevelTable | CrossedEffects | None = None

    def attach(self, packed: PackedRows) -> PackedRows:
        """Attach any category-level lookup values that the predictor needs."""
        return self.levels.attach(packed) if self.levels else packed

    def nonzero(self) -> dict[str, int | None]:
        """Count each model's non-negligible coefficients, excluding the intercept; None if its fit failed."""
        counts = {}
        if self.levels:
            nonzero_df = self._level_coefficients().where(
                f"abs(coefficient) > {NEGLIGIBLE}"
            )
            counts = dict(aggregate(nonzero_df, ["model"], levels="count(*)").collect())
        return {
            model: fit.nonzero + counts.get(model, 0) if fit.success else None
            for model, fit in self.fits.items()
        }

    def coefficients(self, spark: SparkSession, design: Design) -> DataFrame:
        """Return the `coefficient` of each `term` in each `model`; null if the fit failed."""
        return self.terms(spark, design).select("model", "term", "coefficient")

    def terms(self, spark: SparkSession, design: Design) -> DataFrame:
        """Return the `coefficients` table with each term's `position` and `kind`."""
        if not self.levels and design.vocabulary.stored is None:
            terms_pdf = self._held().join(
                pd.DataFrame({"term": design.terms, "kind": design.kinds}),
                on="position",
            )
            return create_dataframe(
                spark, terms_pdf, f"{_COEFFICIENTS_SCHEMA}, term string, kind string"
            ).coalesce(1)
        return self.by_position(spark).join(design.term_table(spark), "position")

    def by_position(self, spark: SparkSession) -> DataFrame:
        """Return the `coefficient` at each `position` in each `model`."""
        coefficients_df = create_dataframe(spark, self._held(), _COEFFICIENTS_SCHEMA)
        return (
            coefficients_df.union(self._level_coefficients())
            if self.levels
            else coefficients_df.coalesce(1)
        )

    def importance(self, spark: SparkSession, design: Design, limit: int) -> DataFrame:
        """Build the importance table, collecting only each model's top `limit` levels by absolute coefficient."""
        fits = dict(self.fits)
        positions = dict(self.positions)
        if self.levels:
            rank_expr = "row_number() OVER (PARTITION BY model ORDER BY abs(coefficient) DESC, position)"
            top_levels = collect_to_pandas(
                extend(self._level_coefficients(), rank=rank_expr).where(
                    f"rank <= {limit}"
                )
            )
            for model, levels in top_levels.groupby("model"):
                driver_coefficients = pd.Series(
                    fits[model].coefficients, positions[model]
                )
                merged = pd.concat(
                    [driver_coefficients, levels.set_index("position")["coefficient"]]
                ).sort_index()
                fits[model], positions[model] = (
                    replace(fits[model], coefficients=merged.to_numpy()),
                    merged.index,
                )
        return build_importance_table(spark, design, fits, limit, positions)

    def _held(self) -> pd.DataFrame:
        return pd.concat(
            pd.DataFrame(
                {
                    "model": model,
                    "position": self.positions[model],
                    "coefficient": fit.coefficients,
                }
            )
            for model, fit in self.fits.items()
        )

    def _level_coefficients(self) -> DataFrame:
        df = self.levels.frame.selectExpr(
            "position", "posexplode(effects) AS (place, effect)"
        )
        return project(
            df,
            model=f"{texts(self.fits)}[place]",
            position="position",
            coefficient="nanvl(effect, NULL)",
        )
