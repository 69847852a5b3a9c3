"""Cross-validation that refits the preprocessing or the whole model per trial, not just the coefficients."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.estimators import Estimator
from tabfit.algebra.moments import SufficientStats
from tabfit.frames import aggregate, extend, project
from tabfit.functions.aggregates import error_metrics
from tabfit.functions.sql import any_of, array, number
from tabfit.functions.values import finite, level
from tabfit.operators.cross_products import moments_by_part, moments_from_entries
from tabfit.operators.design import Design
from tabfit.operators.numerics import NumericState
from tabfit.operators.packed import (
    Block,
    Layout,
    BlockMultiplier,
    PackedRows,
    Target,
    pack,
)
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.preparation import PreparationConfig, fit_preparations
from tabfit.operators.scoring import LinearPredictor, measure_errors, predict_columns
from tabfit.operators.validation import SCORES
from tabfit.operators.vocabulary import fit_vocabulary
from tabfit.roles import Roles
from tabfit.session import run_concurrently, short_methods

_TRAINING, _HELD_OUT = 0, 1


@dataclass(frozen=True)
class Trial:
    """A preprocessing config with the SQL predicates that select its training and held-out rows."""

    recipe: PreparationConfig
    training: str
    held_out: str


@dataclass(frozen=True)
class _TrialLayout(Layout):
    """A layout that unpacks rows packed with `raw` and preprocesses their numeric features.

    Each entry in `steps` defines one output feature as (raw feature index, fitted state, whether to scale).
    """

    raw: Layout
    steps: tuple[tuple[int, NumericState, bool], ...]

    def unpack(self, batch: pa.RecordBatch | pa.Table) -> Block:
        block = self.raw.unpack(batch)
        numerics = np.empty((self.n_numerics, len(batch)))
        for values, (raw_index, state, scale) in zip(numerics, self.steps):
            values[:] = state.prepare(block.numerics[raw_index], scale)
        return replace(block, layout=self, numerics=numerics)


class Learner(Protocol):
    """Implement this to cross-validate any model that can be fitted on a DataFrame."""

    def fit(self, train: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Fit on `train` and return a function that appends a `prediction` column to a DataFrame."""


@dataclass(frozen=True)
class SegmentMeans:
    """A `Learner` that predicts the mean response grouped by the `segments` columns.

    Each mean is smoothed towards the global mean, using `prior_rows` as the pseudo-count.
    """

    segments: tuple[str, ...]
    target: Target
    prior_rows: float

    def fit(self, train: DataFrame) -> Callable[[DataFrame], DataFrame]:
        segment_key = array(map(level, self.segments))
        responses_df = project(
            train, _segment=segment_key, response=self.target.response
        )
        global_mean = number(
            aggregate(responses_df, mean="avg(response)").first()["mean"]
        )
        effect_expr = f"sum(response - {global_mean}) / (count(response) + {number(self.prior_rows)})"
        effects_df = aggregate(responses_df, ["_segment"], _effect=effect_expr)

        def predict(rows: DataFrame) -> DataFrame:
            joined_df = join_lookup(
                extend(rows, _segment=segment_key), effects_df, "_segment", "left"
            )
            fitted_expr = f"({global_mean} + coalesce(_effect, 0D))"
            return project(
                joined_df, *rows.columns, prediction=self.target.prediction(fitted_expr)
            )

        return predict


def cross_validate_learners(
    df: DataFrame, n_folds: int, learners: Mapping[str, Learner], target: Target
) -> pd.DataFrame:
    """Return the out-of-fold metrics for each `model` (a key of `learners`) and `fold`."""

    def evaluate_fold(model: str, fold: int) -> dict[str, object]:
        predict = learners[model].fit(df.where(f"fold != {fold}"))
        predictions_df = predict(df.where(f"fold = {fold}"))
        scores_df = aggregate(
            predictions_df,
            n_rows="count(*)",
            **error_metrics(target.actual, "prediction"),
        )
        return {"model": model, "fold": fold, **scores_df.first().asDict()}

    jobs = [
        partial(evaluate_fold, model, fold)
        for model in learners
        for fold in range(n_folds)
    ]
    return pd.DataFrame(run_concurrently(df.sparkSession, *jobs))


def run_trials(
    rows: DataFrame,
    roles: Roles,
    target: Target,
    estimator: Estimator,
    trials: Sequence[Trial],
) -> pd.DataFrame:
    """Preprocess, fit and evaluate each trial on its split, sharing passes over the data across trials.

    Returns one row per trial with `n_train`, `n_terms` and the held-out metrics `n_rows`, `mae`, `rmse`,
    `r2` and `n_unseen` (rows with a level not seen in training). Rows are encoded once, with raw numeric
    features and all levels. Per-trial preprocessing runs inside the tasks, so each trial adds only one byte
    to a cached row. The levels a trial has seen are derived from its sufficient statistics.
    """
    variants = [(trial.recipe, trial.training) for trial in trials]
    vocabulary, preparations = run_concurrently(
        rows.sparkSession,
        lambda: fit_vocabulary(rows, roles.categories),
        lambda: fit_preparations(rows, replace(roles, categories=()), variants),
    )
    exprs_by_trial = [
        list(preparation.design.numerics.values()) for preparation in preparations
    ]
    steps = {
        state.prepared(preparation.recipe.scale): (
            raw_index,
            state,
            preparation.recipe.scale,
        )
        for preparation in preparations
        for raw_index, state in enumerate(preparation.numerics)
    }
    numeric_exprs = list(steps)
    raw_design = Design(
        roles.features,
        {name: finite(name) for name in roles.numerics},
        vocabulary,
        drop_first=False,
    )
    shared_design = replace(
        raw_design,
        numerics={f"numeric_{index}": expr for index, expr in enumerate(numeric_exprs)},
    )
    layout = _TrialLayout(
        **vars(Layout.of(shared_design)),
        raw=Layout.of(raw_design),
        steps=tuple(steps.values()),
    )
    splits = {
        f"trial_{index}": (
            f"tinyint(CASE WHEN {trial.training} THEN {_TRAINING} WHEN {trial.held_out} THEN {_HELD_OUT} END)"
        )
        for index, trial in enumerate(trials)
    }
    encoded = replace(
        pack(raw_design, extend(rows, **splits), target, keep=list(splits)),
        layout=layout,
    )
    with short_methods(rows.sparkSession), encoded.cached() as packed:
        moments = moments_by_part(packed, list(splits))
        train_stats = {
            split: moments.get((split, _TRAINING), moments_from_entries(packed.layout))
            for split in splits
        }
        predictors, sizes = {}, []
        for (split, stats), exprs in zip(train_stats.items(), exprs_by_trial):
            terms = [
                0,
                *(1 + numeric_exprs.index(expr) for expr in exprs),
                *_seen_indicator_positions(packed, stats),
            ]
            coefficients = np.zeros((1, shared_design.n_terms))
            coefficients[0, terms] = estimator.fit(stats.select(terms)).coefficients
            predictors[split, _HELD_OUT] = LinearPredictor(coefficients, target)
            sizes.append({"n_train": stats.n, "n_terms": len(terms)})
        held_out = replace(
            packed,
            frame=packed.frame.where(
                any_of(f"{split} = {_HELD_OUT}" for split in splits)
            ),
        )
        errors, unseen_counts = run_concurrently(
            rows.sparkSession,
            lambda: measure_errors(
                held_out,
                predictors,
                target.predictions(train_stats["trial_0"].mean[-1]),
            ),
            lambda: _count_unseen(held_out, train_stats),
        )
    scores = (
        errors.set_index("scheme")
        .reindex(list(splits))[["n_rows", *SCORES]]
        .fillna({"n_rows": 0})
    )
    return (
        scores.reset_index(drop=True)
        .join(pd.DataFrame(sizes))
        .assign(n_unseen=unseen_counts)
    )


def _seen_indicator_positions(
    packed: PackedRows, train_stats: SufficientStats
) -> list[int]:
    """Return the indicator positions of the levels seen in training, dropping the first of each category."""
    seen = np.append(1, train_stats.mean) > 0
    return [
        span.start + offset
        for span in packed.layout.indicators
        for offset in np.flatnonzero(seen[span])[1:]
    ]


def _count_unseen(
    packed: PackedRows, train_stats: Mapping[str, SufficientStats]
) -> list[int]:
    unseen_mask = np.column_stack(
        [np.append(1, stats.mean[:-1]) == 0 for stats in train_stats.values()]
    ).astype(float)
    unseen_mask[: len(packed.layout.monomials)] = 0
    output_columns = [f"in_{split}" for split in train_stats]
    unseen_df = predict_columns(
        packed, BlockMultiplier(unseen_mask), output_columns, keep=list(train_stats)
    )
    counts_expr = array(
        f"count_if({split} = {_HELD_OUT} AND in_{split} > 0)" for split in train_stats
    )
    return aggregate(unseen_df, counts=counts_expr).first()["counts"]
