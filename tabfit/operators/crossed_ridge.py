"""Ridge regression with any number of high-cardinality categorical features, such as customer and product.

Level coefficients stay in a DataFrame, and cross products between levels are never materialized. Each iteration
of preconditioned conjugate gradients (Chronopoulos and Gear, 1989) takes one product with `RowBlocks` and
materializes one table, over the levels shared between blocks. All penalties and folds iterate together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.estimators import Fit
from tabfit.algebra.least_squares import safe_divide
from tabfit.algebra.penalised import solve_positive
from tabfit.frames import extend, project, matrix_to_lists
from tabfit.functions.sql import array
from tabfit.operators.cross_products import FoldMoments, is_narrow
from tabfit.operators.packed import (
    JOINED_COLUMN,
    Block,
    Layout,
    PackedRows,
    from_binary,
    to_binary,
)
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.row_blocks import CrossedLayout, ModelSpec, RowBlocks
from tabfit.operators.summaries import summarise
from tabfit.sources.scratch import stored, successive_tables

MODELS_PER_PASS = 64
MAX_STEPS = 2000
# A model has converged once its residual norm falls to this fraction of its initial value.
TOLERANCE = 1e-8

# Each state array has one row per term and one column per model.
_State = dict[str, np.ndarray]
_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "curved")


def select_wide_categories(layout: Layout) -> tuple[int, ...]:
    """Return the categories to remove to make the design narrow, highest cardinality first."""
    return (
        ()
        if is_narrow(layout)
        else (layout.widest, *select_wide_categories(layout.without(layout.widest)))
    )


@dataclass(frozen=True)
class CrossedEffects:
    """Level coefficients for `n_models` models, keyed by `position`, in the `effects` array and in `JOINED_COLUMN`."""

    frame: DataFrame
    crossing: CrossedLayout
    n_models: int

    def attach(self, packed: PackedRows) -> PackedRows:
        """Join each wide category's coefficients to the rows as `Block.joined`; baseline and unseen levels get 0."""
        df = packed.frame
        names = [f"_effects{category}" for category in self.crossing.wide]
        for name, category in zip(names, self.crossing.wide):
            span = self.crossing.layout.indicators[category]
            category_df = self.frame.filter(
                f"position >= {span.start} AND position < {span.stop}"
            )
            lookup_df = project(
                category_df,
                _slot=f"position - {span.start - 1}L",
                **{name: JOINED_COLUMN},
            )
            df = join_lookup(
                extend(df, _slot=packed.layout.slot(category)),
                lookup_df,
                "_slot",
                "left",
            ).drop("_slot")
        joined_sql = ", ".join(
            f"nvl({name}, unhex(repeat('00', {8 * self.n_models})))" for name in names
        )
        return replace(
            packed,
            frame=extend(df, **{JOINED_COLUMN: f"concat({joined_sql})"}).drop(*names),
        )

    def of(self, models: Sequence[int]) -> CrossedEffects:
        """Select the coefficients of the models at the given indices."""
        joined_sql = ", ".join(
            f"substr({JOINED_COLUMN}, {8 * model + 1}, 8)" for model in models
        )
        columns = {
            JOINED_COLUMN: f"concat({joined_sql})",
            "effects": array(f"effects[{model}]" for model in models),
        }
        return CrossedEffects(
            project(self.frame, "position", **columns), self.crossing, len(models)
        )


@dataclass(frozen=True)
class CrossedPredictor:
    """Scores rows with `CrossedEffects` attached. `narrow` has one coefficient column per index in `models`."""

    crossing: CrossedLayout
    models: list[int]
    narrow: np.ndarray

    def __call__(self, block: Block) -> np.ndarray:
        wide = self.crossing.wide
        effects = block.joined.reshape(len(block), len(wide), -1)[..., self.models].sum(
            axis=1
        )
        return self.crossing.target.predictions(
            reduce(Block.without, wide, block).times(self.narrow) + effects
        )


@dataclass(frozen=True)
class CrossedRidge:
    """Ridge solver over the rows in `blocks`, with the narrow terms' `moments` for each fold of each scheme."""

    blocks: RowBlocks
    moments: FoldMoments
    _known: list[tuple[list[ModelSpec], list[Fit], CrossedEffects]] = field(
        default_factory=list
    )

    @classmethod
    def of(cls, packed: PackedRows, schemes: Sequence[str]) -> CrossedRidge:
        crossing = CrossedLayout(
            packed.layout, select_wide_categories(packed.layout), packed.target
        )
        moments = FoldMoments.collect(replace(packed, layout=crossing.narrow), schemes)
        overall = moments.training(schemes[0])
        return cls(
            RowBlocks.of(packed, replace(crossing, origin=overall.origin), overall.n),
            moments,
        )

    def fit(self, models: Sequence[ModelSpec]) -> tuple[list[Fit], CrossedEffects]:
        """Fit each training set with its positive penalty. The fits hold only the narrow terms' coefficients.

        A level absent from a training set gets a coefficient of 0, and an empty training set gives a failed fit.
        Each penalty is also fitted on all of its scheme's rows and cached, so a later refit needs no iterations.
        """
        if not any(
            set(models) <= set(cached_models) for cached_models, _, _ in self._known
        ):
            specs = list(
                dict.fromkeys(
                    [
                        *models,
                        *(((scheme, None), penalty) for (scheme, _), penalty in models),
                    ]
                )
            )
            self._known.append((specs, *self._solve_in_passes(specs)))
        cached_models, fits, effects = next(
            entry for entry in self._known if set(models) <= set(entry[0])
        )
        indices = list(map(cached_models.index, models))
        return [fits[index] for index in indices], effects.of(indices)

    def predictor(self, fits: Sequence[Fit], models: Sequence[int]) -> CrossedPredictor:
        """Build a predictor for the given indices into `fits`, which must have been fitted together."""
        narrow = np.column_stack([fits[model].coefficients for model in models])
        return CrossedPredictor(self.blocks.crossing, list(models), narrow)

    def _solve_in_passes(
        self, models: Sequence[ModelSpec]
    ) -> tuple[list[Fit], CrossedEffects]:
        results = [
            self._solve(models[i : i + MODELS_PER_PASS])
            for i in range(0, len(models), MODELS_PER_PASS)
        ]
        tables = [
            table.toDF("position", f"joined{i}", f"effects{i}")
            for i, (_, table) in enumerate(results)
        ]
        joined_sql, effects_sql = (
            f"concat({', '.join(table.columns[i] for table in tables)})" for i in (1, 2)
        )
        joined_df = reduce(lambda left, right: left.join(right, "position"), tables)
        df = project(
            joined_df,
            position="int(position)",
            **{JOINED_COLUMN: joined_sql},
            effects=effects_sql,
        )
        effects = CrossedEffects(
            stored(df) if len(results) > 1 else df, self.blocks.crossing, len(models)
        )
        return [fit for fits, _ in results for fit in fits], effects

    def _solve(self, models: Sequence[ModelSpec]) -> tuple[list[Fit], DataFrame]:
        train_sets = [train_set for train_set, _ in models]
        penalties = np.array([penalty for _, penalty in models])
        crossing = self.blocks.crossing
        size = self.moments.n_terms
        moments = [
            self.moments.training(*train_set).around(crossing.origin)
            for train_set in train_sets
        ]
        # Penalise the intercept only for empty training sets, so that every system is solvable.
        ridge = np.vstack(
            [[not stats.n for stats in moments], np.tile(penalties, (size - 1, 1))]
        )
        systems = [
            stats.gram[:-1, :-1] + np.diag(diagonal)
            for stats, diagonal in zip(moments, ridge.T)
        ]

        def init_state(levels: _State) -> _State:
            counts, rhs = np.split(levels["total"], 2, axis=1)
            return dict.fromkeys(_STATE_COLUMNS, np.zeros_like(rhs)) | {
                "diagonal": counts + penalties,
                "residual": rhs,
            }

        def apply_step(levels: _State) -> _State:
            preconditioned = _apply_preconditioner(levels)["value"]
            return _update_state(
                levels,
                preconditioned,
                levels["total"] + penalties * preconditioned,
                beta,
                alpha,
            )

        with successive_tables(self.blocks.frame.sparkSession) as materialize:
            table = materialize(self.blocks.counts_and_pulls(models))
            narrow_state, transform = (
                init_state(
                    {"total": _collect_narrow_totals(table, size, 2 * len(models))}
                ),
                init_state,
            )
            sq_norm = alpha = beta = np.zeros(len(models))
            with self.blocks.passes(
                models,
                _transform_state(table, ["value"], transform, _apply_preconditioner),
            ) as (matvec, solve_private):
                for iteration in range(MAX_STEPS):
                    preconditioned = np.column_stack(
                        list(map(solve_positive, systems, narrow_state["residual"].T))
                    )
                    totals_df = matvec(
                        _transform_state(
                            table, ["value"], transform, _apply_preconditioner
                        ),
                        preconditioned,
                    )
                    table = materialize(
                        totals_df.join(
                            _transform_state(table, _STATE_COLUMNS, transform),
                            "position",
                            "left",
                        )
                    )
                    sums = _InnerProducts.of(table, penalties, size)
                    product = sums.narrow + ridge * preconditioned
                    prev_sq_norm, sq_norm = sq_norm, sums.left + (
                        preconditioned * narrow_state["residual"]
                    ).sum(axis=0)
                    if not iteration:
                        threshold = TOLERANCE**2 * sq_norm
                    if (sq_norm <= threshold).all():
                        fits = [
                            self._fit(stats.n, b, iteration)
                            for stats, b in zip(moments, narrow_state["solution"].T)
                        ]
                        shared_df = project(
                            table.filter("position > 0"), "position", value="solution"
                        )
                        return fits, _materialize_solutions(
                            shared_df.union(
                                solve_private(shared_df, narrow_state["solution"])
                            )
                        )
                    beta, curvature = safe_divide(
                        sq_norm, prev_sq_norm, 0.0
                    ), sums.bend + (preconditioned * product).sum(axis=0)
                    alpha = (sq_norm > threshold) * safe_divide(
                        sq_norm,
                        curvature - beta * safe_divide(sq_norm, alpha, 0.0),
                        0.0,
                    )
                    narrow_state, transform = (
                        _update_state(
                            narrow_state, preconditioned, product, beta, alpha
                        ),
                        apply_step,
                    )
        raise ArithmeticError(
            "conjugate gradients did not converge; choose larger penalties"
        )

    def _fit(self, n: int, centred: np.ndarray, steps: int) -> Fit:
        if not n:
            return Fit(
                np.full(len(centred), np.nan),
                None,
                "there are no rows",
                converged=False,
            )
        intercept = (
            centred[0]
            - (np.append(centred[1:], -1) * self.blocks.crossing.origin).sum()
        )
        return Fit(
            np.append(intercept, centred[1:]),
            self.blocks.crossing.layout.n_terms,
            iterations=steps,
        )


@dataclass(frozen=True)
class _InnerProducts:
    """Partial inner products over a set of levels, plus the `narrow` terms' totals.

    For residual r, preconditioned residual z and system matrix A, `left` is z'r and `bend` is z'Az.
    """

    left: np.ndarray | float
    bend: np.ndarray | float
    narrow: np.ndarray | float

    def __add__(self, other: _InnerProducts) -> _InnerProducts:
        return _InnerProducts(
            self.left + other.left, self.bend + other.bend, self.narrow + other.narrow
        )

    @staticmethod
    def of(table: DataFrame, penalties: np.ndarray, size: int) -> _InnerProducts:
        def summarise_batch(
            terms: pa.RecordBatch,
        ) -> Iterator[tuple[tuple[int], _InnerProducts]]:
            yield (0,), _InnerProducts(
                0.0, 0.0, _scatter_narrow_totals(terms, size, len(penalties))
            )
            if len(wide_terms := terms.filter(terms["position"].to_numpy() > 0)):
                levels = {
                    name: from_binary(wide_terms[name])
                    for name in ("diagonal", "residual", "total")
                }
                preconditioned = _apply_preconditioner(levels)["value"]
                products = preconditioned * [
                    levels["residual"],
                    levels["total"] + penalties * preconditioned,
                ]
                yield (0,), _InnerProducts(*products.sum(axis=1), 0.0)

        input_df = table.select("position", "diagonal", "residual", "total")
        return summarise(input_df, summarise_batch, _InnerProducts).get(
            (0,), _InnerProducts(0.0, 0.0, 0.0)
        )


def _apply_preconditioner(levels: _State) -> _State:
    """Apply the Jacobi (diagonal) preconditioner to each level's residual."""
    return {"value": levels["residual"] / levels["diagonal"]}


def _update_state(
    state: _State,
    preconditioned: np.ndarray,
    curved: np.ndarray,
    turn: np.ndarray,
    step: np.ndarray,
) -> _State:
    direction = preconditioned + turn * state["direction"]
    curved = curved + turn * state["curved"]
    updates = {
        "solution": state["solution"] + step * direction,
        "residual": state["residual"] - step * curved,
    }
    return state | updates | {"direction": direction, "curved": curved}


def _transform_state(
    table: DataFrame, names: Sequence[str], *transforms: Callable[[_State], _State]
) -> DataFrame:
    """Apply `transforms` in order to the levels' state, and return `position` and the columns in `names`."""
    input_columns = table.drop("position").columns

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            state = {name: from_binary(batch[name]) for name in input_columns}
            for transform in transforms:
                state = transform(state)
            yield pa.record_batch(
                {"position": batch["position"]}
                | {name: to_binary(state[name]) for name in names}
            )

    schema = ", ".join(["position bigint", *(f"{name} binary" for name in names)])
    return table.filter("position > 0").mapInArrow(transform_batches, schema)


def _collect_narrow_totals(table: DataFrame, size: int, width: int) -> np.ndarray:
    batches = table.filter("position < 0").toArrow().to_batches()
    return sum(
        (_scatter_narrow_totals(batch, size, width) for batch in batches),
        np.zeros((size, width)),
    )


def _scatter_narrow_totals(terms: pa.RecordBatch, size: int, width: int) -> np.ndarray:
    """Scatter the totals of the batch's narrow terms into a dense matrix with one row per term."""
    narrow_terms = terms.filter(terms["position"].to_numpy() < 0)
    totals = np.zeros((size, width))
    totals[-1 - narrow_terms["position"].to_numpy()] = from_binary(
        narrow_terms["total"]
    ).reshape(len(narrow_terms), width)
    return totals


def _materialize_solutions(table: DataFrame) -> DataFrame:
    def add_effects_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "effects", matrix_to_lists(from_binary(batch["solution"]))
            )
            for batch in batches
        )

    solutions_df = table.toDF("position", "solution")
    return stored(
        solutions_df.mapInArrow(
            add_effects_column,
            "position bigint, solution binary, effects array<double>",
        )
    )
