"""Summary statistics for a design's terms, and SHAP explanations of a linear model's predictions.

A term's SHAP value in a row is its coefficient times the difference between its value and its mean in
the background data. The SHAP values of all terms sum to the prediction minus the mean prediction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.algebra.moments import SufficientStats
from tabfit.frames import (
    aggregate,
    cached,
    extend,
    collect_to_pandas,
    create_dataframe,
    project,
)
from tabfit.functions import aggregates
from tabfit.functions.sql import array, ident, number, numbers, struct, texts
from tabfit.operators.design import Design
from tabfit.operators.models import LinearModel, top_k_by_magnitude
from tabfit.operators.quantiles import compute_order_statistics

# Avoids division by zero when min-max scaling a constant term.
_RANGE_PADDING = 1e-9


def compute_term_statistics(
    design: Design, df: DataFrame, centres: Sequence[float] = (), taught: bool = False
) -> DataFrame:
    """Compute `mean`, population `std`, `low` and `high` per term `position`. An empty `df` gives no statistics.

    Non-indicator terms also get `distance`, their mean absolute deviation from `centres`. Set `taught` if the
    design was fitted on `df` itself, to reuse its level counts instead of scanning the categorical columns.
    """
    values_expr = array(map(design.term_value, range(len(design.monomials))))
    monomials_df = aggregate(
        design.encode(df).selectExpr(f"posexplode({values_expr}) AS (position, value)"),
        ["position"],
        mean=aggregates.mean("value"),
        std=f"sqrt({aggregates.variance('value')})",
        low="min(value)",
        high="max(value)",
        distance=f"avg(abs(value - get({numbers(centres)}, position)))",
    )
    counted_design = (
        design
        if taught
        else replace(design, vocabulary=design.vocabulary.counted_in(df))
    )
    levels_df = counted_design.level_table(df.sparkSession).where(
        "position IS NOT NULL" if design.indicators else "false"
    )
    frequencies_df = project(
        levels_df, "position", mean=f"try_divide(n_rows, {number(df.count())})"
    )
    indicators_df = extend(
        frequencies_df,
        std="sqrt(mean * (1 - mean))",
        low="double(floor(mean))",
        high="double(ceil(mean))",
    )
    return monomials_df.unionByName(indicators_df, allowMissingColumns=True)


@dataclass(frozen=True)
class Explanation:
    """SHAP explanation of a model's predictions on `rows`, limited to the most important terms.

    `top` has one row per term, in descending order of importance: `rank`, `position`, `term`,
    `coefficient`, `centre` (background mean), `mean_abs_shap`, `low` (minimum) and `high` (maximum).
    All values are on the scale on which the model was fitted.
    """

    model: LinearModel
    rows: DataFrame
    base_value: float
    top: pd.DataFrame

    @classmethod
    def of(
        cls,
        model: LinearModel,
        background: SufficientStats,
        df: DataFrame,
        limit: int,
        taught: bool = False,
    ) -> Explanation:
        """Rank the terms by mean absolute SHAP value over `df`; see `compute_term_statistics` for `taught`."""
        centres = np.append(1.0, background.mean[:-1])
        coefficients = model.fit.coefficients
        stats_df = compute_term_statistics(
            model.design, df, centres[: len(model.design.monomials)], taught
        )
        terms = (
            collect_to_pandas(stats_df)
            .set_index("position")
            .reindex(range(len(centres)))
            .reset_index()
        )
        indicator_distances = terms["mean"] * np.abs(1 - centres) + (
            1 - terms["mean"]
        ) * np.abs(centres)
        mean_abs_shap = terms["distance"].fillna(
            indicator_distances
        ).to_numpy() * np.abs(coefficients)
        terms = terms.assign(
            coefficient=coefficients, centre=centres, mean_abs_shap=mean_abs_shap
        )
        top = terms.iloc[top_k_by_magnitude(mean_abs_shap, limit)]
        top = top.assign(
            rank=range(1, len(top) + 1), term=model.design.names(top["position"])
        )
        return cls(model, df, float(centres @ coefficients), top)

    def importance(self) -> DataFrame:
        """Return the top terms with their rank, coefficient and mean absolute SHAP value."""
        return create_dataframe(
            self.rows.sparkSession,
            self.top.assign(base_value=self.base_value),
            "term string, rank int, coefficient double, mean_abs_shap double, base_value double",
        )

    def by_term(self, id_column: str) -> DataFrame:
        """Return one row per input row and top term, with its `value`, min-max `scaled_value` and `shap`."""
        top, design = self.top, self.model.design
        values_expr = array(map(design.term_value, top["position"]))
        term_exprs = {
            name: f"{numbers(top[name])}[place]"
            for name in ("coefficient", "centre", "low", "high")
        }
        return project(
            design.encode(self.rows).selectExpr(
                ident(id_column), f"posexplode({values_expr}) AS (place, value)"
            ),
            id_column,
            term=f"{texts(top['term'])}[place]",
            value="value",
            scaled_value=_scaled("value", term_exprs["low"], term_exprs["high"]),
            shap=_shap_expr("value", term_exprs["coefficient"], term_exprs["centre"]),
        )

    def by_row(self, id_column: str) -> DataFrame:
        """Return each input row's `prediction`, with `shap_<rank>` and `scaled_<rank>` columns per top term."""
        design, columns = self.model.design, {}
        for term in self.top.itertuples():
            value = design.term_value(term.position)
            columns[f"shap_{term.rank}"] = _shap_expr(
                value, number(term.coefficient), number(term.centre)
            )
            columns[f"scaled_{term.rank}"] = _scaled(
                value, number(term.low), number(term.high)
            )
        scored_df = design.with_linear(
            design.encode(self.rows), {"prediction": self.model.fit.coefficients}
        )
        return project(scored_df, id_column, "prediction", **columns)

    def waterfalls(
        self,
        shap_df: DataFrame,
        id_column: str,
        max_steps: int = 10,
        written: bool = False,
    ) -> DataFrame:
        """Compute running SHAP totals from the base value for the lowest, median and highest prediction.

        `shap_df` is the output of `by_row`. Each example uses its `max_steps` largest contributions by magnitude
        among the top terms, in ascending order of SHAP value. Set `written` if `shap_df` is read directly from
        files, so that only the files containing the examples are read in full.
        """
        shaps_expr = array(f"shap_{rank}" for rank in self.top["rank"])
        first_row_expr = f"min({struct(id=ident(id_column), prediction='prediction', shaps=shaps_expr)})"
        label_expr = _example_label_expr(shap_df)
        candidates_df = (
            _select_example_rows(shap_df, id_column, label_expr) if written else shap_df
        )
        examples_df = aggregate(
            extend(candidates_df, example=label_expr), ["example"], own=first_row_expr
        )
        terms_df = extend(
            examples_df.selectExpr(
                "example", "own", "posexplode(own.shaps) AS (place, shap)"
            ),
            position=f"{array(self.top['position'])}[place]",
        )
        magnitude_rank = (
            "row_number() OVER (PARTITION BY example ORDER BY abs(shap) DESC, position)"
        )
        window_spec = "PARTITION BY example ORDER BY shap, position"
        preceding_sum = f"sum(shap) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return project(
            extend(terms_df, size_rank=magnitude_rank).where(
                f"size_rank <= {max_steps}"
            ),
            "example",
            step=f"row_number() OVER ({window_spec})",
            **{id_column: "own.id"},
            prediction="own.prediction",
            term=f"{texts(self.top['term'])}[place]",
            shap="shap",
            start_value=f"{number(self.base_value)} + coalesce({preceding_sum}, 0D)",
            end_value=f"{number(self.base_value)} + sum(shap) OVER ({window_spec})",
        )


def _shap_expr(value: str, coefficient: str, centre: str) -> str:
    return f"{coefficient} * ({value} - {centre})"


def _scaled(value: str, low: str, high: str) -> str:
    return f"({value} - {low}) / ({high} - {low} + {number(_RANGE_PADDING)})"


def _example_label_expr(df: DataFrame) -> str:
    """Return a SQL expression that labels rows with the lowest, median or highest `prediction` and drops the rest."""

    def get_example_ranks(n: int) -> tuple[int, int, int]:
        return 0, math.ceil(n / 2) - 1, n - 1

    with cached(df.select("prediction")) as predictions_df:
        (order_stats,) = compute_order_statistics(
            predictions_df, {"prediction": "prediction"}, get_example_ranks
        ).values()
    label_exprs = [
        f"if(prediction = {number(order_stats.at.get(rank))}, '{label}', '')"
        for label, rank in zip(
            ("low", "median", "high"), get_example_ranks(order_stats.n)
        )
    ]
    # Use a generator instead of a filter: Catalyst would inline the whole model into the filter predicate.
    return f"explode(array_remove({array(label_exprs)}, ''))"


def _select_example_rows(df: DataFrame, id_column: str, label_expr: str) -> DataFrame:
    """Select the rows with each example's smallest id, using predicates that let the scan skip files and pages."""
    locations_df = project(
        df, "prediction", id=ident(id_column), file="_metadata.file_name"
    )
    per_file_df = aggregate(
        extend(locations_df, example=label_expr),
        ["example", "file"],
        own="min(struct(id, prediction))",
    )
    first_rows = (
        extend(per_file_df, place="rank() OVER (PARTITION BY example ORDER BY own)")
        .where("place = 1")
        .collect()
    )
    row_predicates = [
        F.col(ident(id_column)).eqNullSafe(key) & (F.col("prediction") == prediction)
        for key, prediction in {
            row["example"]: row["own"] for row in first_rows
        }.values()
    ]
    file_predicate = F.col("_metadata.file_name").isin(
        [row["file"] for row in first_rows]
    )
    return df.where(file_predicate & reduce(or_, row_predicates, F.lit(False)))
