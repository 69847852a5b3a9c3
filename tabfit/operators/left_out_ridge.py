"""Exact leave-one-out cross-validation of ridge models with a high-cardinality category.

A row's leave-one-out residual is its residual divided by one minus its leverage, so no refitting is needed.
With the category absorbed, both are computed from the row, its level's sums and one small matrix factor.
Any number of penalties can be evaluated in one pass over the levels and one pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.algebra.least_squares import safe_divide
from tabfit.frames import aggregate, collect_to_pandas
from tabfit.functions.aggregates import error_metrics
from tabfit.functions.sql import array, ident, struct
from tabfit.operators.cross_products import SINGLE_FOLD_SCHEME
from tabfit.operators.level_sums import LevelSums
from tabfit.operators.packed import Block, PackedRows
from tabfit.operators.scoring import predict_columns
from tabfit.operators.validation import loss_sign, mark_lowest

_ALL_ROWS = (SINGLE_FOLD_SCHEME, None)
_PER_ROW_COLUMNS = ("left_out_prediction", "residual", "leverage")


@dataclass(frozen=True)
class LeaveOneOutRidge:
    """One ridge fit per penalty: the non-absorbed terms' `coefficients` and inverse Cholesky `factors`.

    Both are relative to `levels.origin`. The design is held fixed when a row is left out.
    """

    levels: LevelSums
    penalties: np.ndarray
    coefficients: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, packed: PackedRows, penalties: Sequence[float]) -> LeaveOneOutRidge:
        """Fit on the labelled rows; at least two are required. Duplicate rows are left out one at a time."""
        if min(penalties, default=0) <= 0:
            raise ValueError("give at least one penalty, and only positive ones")
        levels, penalties = LevelSums.of_widest(packed), np.array(penalties, float)
        problem = levels.problem(_ALL_ROWS)
        if problem.moments.n < 2:
            raise ValueError("leaving one row out needs at least two with a target")
        totals = levels.totals(
            [
                (_ALL_ROWS, replace(problem.rule(0.0), ridge=penalty))
                for penalty in penalties
            ]
        )
        systems = problem.moments.gram - np.array([total.relief for total in totals])
        hessians = systems[:, :-1, :-1] + penalties[:, None, None] * np.diag(
            problem.terms > 0
        )
        factors = np.linalg.inv(np.linalg.cholesky(hessians)).mT
        return cls(
            levels,
            penalties,
            (factors @ factors.mT @ systems[:, :-1, -1:])[..., 0],
            factors,
        )

    def only(self, step: int) -> LeaveOneOutRidge:
        """Return only the fit for the penalty at index `step`."""
        return LeaveOneOutRidge(
            self.levels,
            *(arr[[step]] for arr in (self.penalties, self.coefficients, self.factors)),
        )

    def rows(self, packed: PackedRows, keep: Sequence[str]) -> DataFrame:
        """Return `left_out_prediction`, `residual`, `leverage` and the `keep` columns per training row and `step`.

        `step` is the penalty's index. The prediction is in the target's original units. The residual comes from
        the fit on all rows and is on the scale used for fitting.
        """
        category = self.levels.table.category
        n_terms = self.coefficients.shape[1]
        target = packed.target
        origin = np.append(0, np.broadcast_to(self.levels.origin, n_terms))
        fits = list(zip(self.penalties, self.coefficients, self.factors))

        def predict_leave_one_out(block: Block) -> np.ndarray:
            responses = target.responses(block.actual)
            columns = []
            values = (
                np.column_stack(
                    [block.without(category).times(np.eye(n_terms)), responses]
                )
                - origin
            )
            sums = block.joined if block.joined.size else np.zeros_like(values)
            for penalty, coefficients, factor in fits:
                level_weight = (sums[:, 0] > 0) / (sums[:, 0] + penalty)
                demeaned = values - sums * level_weight[:, None]
                residual = demeaned[:, -1] - demeaned[:, :-1] @ coefficients
                leverage = level_weight + np.square(demeaned[:, :-1] @ factor).sum(
                    axis=1
                )
                columns += [
                    target.predictions(responses - safe_divide(residual, 1 - leverage)),
                    residual,
                    leverage,
                ]
            return np.column_stack(columns)

        step_columns = [
            {name: f"_{name}{step}" for name in _PER_ROW_COLUMNS}
            for step in range(len(fits))
        ]
        output_columns = [
            column for fields in step_columns for column in fields.values()
        ]
        wide_df = predict_columns(
            self.levels.table.attach(packed.labelled()),
            predict_leave_one_out,
            output_columns,
            keep,
        )
        steps_expr = array(
            struct(step=step, **fields) for step, fields in enumerate(step_columns)
        )
        return wide_df.selectExpr(*map(ident, keep), f"inline({steps_expr})")

    def ranking(self, packed: PackedRows, by: str = "rmse") -> pd.DataFrame:
        """Return leave-one-out metrics, `effective_df`, the `gcv` score and a `chosen` flag per `step` and `penalty`."""
        sign = loss_sign(by)
        metrics_df = aggregate(
            self.rows(packed, ["_actual"]),
            ["step"],
            **error_metrics("_actual", "left_out_prediction"),
            effective_df="sum(leverage)",
            gcv="try_divide(avg(residual * residual), pow(1 - avg(leverage), 2))",
        )
        scores = collect_to_pandas(metrics_df).sort_values("step", ignore_index=True)
        return scores.assign(
            penalty=self.penalties, chosen=mark_lowest(sign * scores[by])
        )
