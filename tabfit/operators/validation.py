"""Cross-validation and tuning of linear models in two passes, regardless of grid size.

The first pass collects the moments of every fold. Training moments are sums of fold moments, so all
candidates are fitted without rescanning the data. The second pass scores them on their held-out folds.

A high-cardinality category is absorbed, so its sums and coefficients stay distributed; see `level_sums`.
This requires built-in estimators and low cardinality in the other categories. Ridge searches keep any
number of high-cardinality categories distributed, at the cost of extra passes; see `crossed_ridge`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tabfit.algebra.absorbed import can_absorb
from tabfit.algebra.estimators import ElasticNet, Estimator, Fit, Ridge
from tabfit.algebra.moments import SufficientStats
from tabfit.operators.cross_products import (
    SINGLE_FOLD_SCHEME,
    FoldMoments,
    with_single_fold,
)
from tabfit.operators.crossed_ridge import CrossedRidge, select_wide_categories
from tabfit.operators.level_sums import LevelSums
from tabfit.operators.packed import PackedRows, FoldKey, Target
from tabfit.operators.refits import Refits
from tabfit.operators.scoring import LinearPredictor, Predictor, measure_errors

SCORES = ("mae", "rmse", "r2")
SCORES_SCHEMA = ", ".join(f"{score} double" for score in SCORES)
SUMMARY_SCHEMA = ", ".join(
    f"{score}_mean double, {score}_std double" for score in SCORES
)

# Up to this many coefficients, fitting on the driver is faster than launching Spark tasks.
MAX_LOCAL_COEFFICIENTS = 30_000
# With several high-cardinality categories, collecting up to this many sums is cheaper than distributed iteration.
MAX_COLLECTED_SUMS = 1 << 22

SearchSums = FoldMoments | LevelSums | CrossedRidge


@dataclass(frozen=True)
class Grid:
    """The candidate estimators for one model.

    Candidates use the design positions in `terms` if set, otherwise all but the product terms in `without`.
    """

    model: str
    candidates: tuple[Estimator, ...]
    terms: tuple[int, ...] | None = None
    without: tuple[int, ...] = ()

    def fit(self, candidate: int, moments: SufficientStats) -> Fit:
        """Fit one candidate. The coefficients cover only this grid's terms."""
        return self.candidates[candidate].fit(self._own(moments))

    def fit_all(self, moments: SufficientStats) -> list[Fit]:
        """Fit all candidates in order of decreasing L1 penalty, warm-starting each from the previous fit."""
        grid_moments = self._own(moments)
        fits = {}
        warm_start = None
        l1_penalties = [getattr(candidate, "l1", 0.0) for candidate in self.candidates]
        for index in np.argsort(l1_penalties)[::-1]:
            fits[index] = warm_start = self.candidates[index].fit(
                grid_moments, warm_start
            )
        return [fits[index] for index in range(len(fits))]

    def positions(self, n_terms: int) -> np.ndarray:
        """Return the positions of this grid's terms in a design with `n_terms` terms."""
        return (
            np.array(self.terms)
            if self.terms
            else np.delete(np.arange(n_terms), list(self.without))
        )

    def widened(self, fit: Fit, n_terms: int) -> np.ndarray:
        """Expand a fit's coefficients to the full design, with 0 for terms outside the grid."""
        coefficients = np.zeros(n_terms)
        coefficients[self.positions(n_terms)] = fit.coefficients
        return coefficients

    def _own(self, moments: SufficientStats) -> SufficientStats:
        return (
            moments.select(self.positions(moments.n_terms))
            if self.terms or self.without
            else moments
        )


def ridge_grid(model: str, penalties: Sequence[float]) -> Grid:
    """Build a grid with one ridge candidate per penalty."""
    return Grid(model, tuple(Ridge(float(penalty)) for penalty in penalties))


def elastic_net_grid(
    model: str, alphas: Sequence[float], l1_ratios: Sequence[float]
) -> Grid:
    """Build a grid of elastic net candidates, ordered by `l1_ratios` and then by `alphas`."""
    return Grid(
        model,
        tuple(
            ElasticNet(float(alpha), ratio) for ratio in l1_ratios for alpha in alphas
        ),
    )


@dataclass(frozen=True)
class Validation:
    """Held-out scores per scheme, fold, model and candidate, with the sufficient statistics used for fitting."""

    scores: pd.DataFrame
    sums: SearchSums
    target: Target
    typical: float

    def of(self, grid: Grid, scheme: str) -> pd.DataFrame:
        """Return the scores of one model's candidates in each fold of a scheme."""
        return self.scores[
            (self.scores["model"] == grid.model) & (self.scores["scheme"] == scheme)
        ]

    def ranking(self, grid: Grid, scheme: str, by: str = "rmse") -> pd.DataFrame:
        """Return each candidate's hyperparameters, score summary and `chosen` flag."""
        return rank_candidates(self.of(grid, scheme), grid.candidates, by)

    def choice(self, grid: Grid, scheme: str, by: str = "rmse") -> tuple[int, float]:
        """Return the index and mean score of the best candidate."""
        means = (
            self.of(grid, scheme)
            .pivot(index="fold", columns="candidate", values=by)
            .to_numpy()
            .mean(axis=0)
        )
        best_index = int(mark_lowest(loss_sign(by) * means).argmax())
        return best_index, means[best_index]

    def nested(
        self,
        grid: Grid,
        outer_scheme: str,
        inner_schemes: Sequence[str],
        by: str = "rmse",
    ) -> pd.DataFrame:
        """Return each outer fold's scores for the candidate selected by its inner cross-validation."""
        outer_scores = self.of(grid, outer_scheme).set_index(
            ["fold", "candidate"], drop=False
        )
        fold_results = []
        for fold, scheme in enumerate(inner_schemes):
            best_index, inner_score = self.choice(grid, scheme, by)
            parameters = vars(grid.candidates[best_index])
            fold_results.append(
                {
                    **outer_scores.loc[fold, best_index],
                    **parameters,
                    f"inner_{by}": inner_score,
                }
            )
        return pd.DataFrame(fold_results)

    def refit(self, chosen: Mapping[Grid, int], scheme: str) -> Refits:
        """Refit the chosen candidate of each validated grid on all rows of a scheme, without rescanning them."""
        return _refit(self.sums, self.target, chosen, scheme)


def cross_validate(
    packed: PackedRows, grids: Mapping[str, Sequence[Grid]]
) -> Validation:
    """Fit and score every candidate in every fold. `grids` maps each scheme to its model grids."""
    sums = _compute_search_sums(packed, grids)
    moments = sums if isinstance(sums, FoldMoments) else sums.moments
    trials = [(key, grid) for key in moments.parts for grid in grids[key[0]]]
    fit_trials = {
        FoldMoments: _fit_collected,
        LevelSums: _fit_absorbed,
        CrossedRidge: _fit_crossed,
    }[type(sums)]
    scoring_rows, predictors, n_terms = fit_trials(packed, sums, trials)

    labels = [
        (*key, grid.model, candidate)
        for key, grid in trials
        for candidate in range(len(grid.candidates))
    ]
    scores = pd.DataFrame(
        labels, columns=["scheme", "fold", "model", "candidate"]
    ).assign(n_terms=n_terms)
    scores["place"] = scores.groupby(["scheme", "fold"]).cumcount()
    typical_target = packed.target.predictions(
        np.mean([stats.mean[-1] for stats in moments.parts.values()])
    )
    errors = measure_errors(scoring_rows, predictors, typical_target)
    scores = scores.merge(errors.rename(columns={"candidate": "place"})).drop(
        columns="place"
    )
    return Validation(scores, sums, packed.target, typical_target)


def fit_each(packed: PackedRows, estimators: Mapping[str, Estimator]) -> Refits:
    """Fit each estimator on all rows, keeping high-cardinality categories distributed when a grid search would."""
    grids = [Grid(model, (estimator,)) for model, estimator in estimators.items()]
    return _refit(
        _compute_search_sums(with_single_fold(packed), {SINGLE_FOLD_SCHEME: grids}),
        packed.target,
        dict.fromkeys(grids, 0),
        SINGLE_FOLD_SCHEME,
    )


def choose_by_squared_error(
    spark: SparkSession, moments: FoldMoments, grids: Sequence[Grid]
) -> dict[str, dict[str, int]]:
    """Select the candidate with the lowest mean held-out MSE of the fitted response, per model and scheme.

    Squared errors are computed from the held-out moments, so no rows are scanned.
    """
    train_stats = {key: moments.training(*key) for key in moments.parts}
    trials = [(grid, key) for grid in grids for key in train_stats]
    results = fit_candidate_grids(
        spark, [(grid, train_stats[key]) for grid, key in trials]
    )
    losses = {grid.model: defaultdict(float) for grid in grids}
    for (grid, (scheme, fold)), (coefficients, _) in zip(trials, results):
        held_out = moments.parts[scheme, fold]
        losses[grid.model][scheme] += held_out.rss(coefficients) / held_out.n
    return {
        model: {
            scheme: int(mark_lowest(loss).argmax())
            for scheme, loss in losses_by_scheme.items()
        }
        for model, losses_by_scheme in losses.items()
    }


def fit_candidate_grids(
    spark: SparkSession, trials: Sequence[tuple[Grid, SufficientStats]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit each trial's candidates and return their full-design coefficients and fitted term counts.

    Large searches are distributed to the executors as a DataFrame, so each task receives only its own trials.
    """
    n_tasks = min(len(trials), spark.sparkContext.defaultParallelism)

    def fit_grid(grid: Grid, moments: SufficientStats) -> np.ndarray:
        fits = grid.fit_all(moments)
        coefficients = np.stack([grid.widened(fit, moments.n_terms) for fit in fits])
        return np.column_stack(
            [coefficients, np.array([fit.n_terms for fit in fits], float)]
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["share"]):
            for index, trial in cloudpickle.loads(shard.as_buffer()).items():
                yield pa.record_batch(
                    {"trial": [index], "fits": [fit_grid(*trial).ravel()]}
                )

    if (
        sum(len(grid.candidates) * moments.n_terms for grid, moments in trials)
        <= MAX_LOCAL_COEFFICIENTS
    ):
        trial_fits = [fit_grid(*trial) for trial in trials]
    else:
        shards = [
            {i: trials[i] for i in indices}
            for indices in np.array_split(range(len(trials)), n_tasks)
        ]
        shards_df = spark.createDataFrame(
            pa.table({"share": list(map(cloudpickle.dumps, shards))})
        )
        results = shards_df.mapInArrow(
            fit_partition, "trial bigint, fits array<double>"
        ).toArrow()
        flat_fits = results.sort_by("trial")["fits"].to_numpy()
        trial_fits = [
            fits.reshape(len(grid.candidates), -1)
            for fits, (grid, _) in zip(flat_fits, trials)
        ]
    return [(fits[:, :-1], fits[:, -1]) for fits in trial_fits]


def summarise_folds(scores: pd.DataFrame, by: str) -> pd.DataFrame:
    """Return each score's mean and population standard deviation across folds, or NaN if any fold lacks it."""
    groups = scores.groupby(by, sort=False)[list(SCORES)]
    is_complete = groups.count().eq(groups.size(), axis=0)
    means = groups.mean().where(is_complete)
    stddevs = groups.std(ddof=0).where(is_complete)
    return means.join(stddevs, lsuffix="_mean", rsuffix="_std").reset_index()


def rank_candidates(
    scores: pd.DataFrame, candidates: Sequence[object], by: str = "rmse"
) -> pd.DataFrame:
    """Summarise fold scores per candidate, add its hyperparameters, and flag the best as `chosen`."""
    summary = summarise_folds(scores.sort_values(["candidate", "fold"]), "candidate")
    parameters = pd.DataFrame([vars(candidate) for candidate in candidates])
    return summary.join(parameters).assign(
        chosen=mark_lowest(loss_sign(by) * summary[f"{by}_mean"])
    )


def loss_sign(score: str) -> int:
    """Return 1 for metrics where lower is better, and -1 for R2."""
    if score not in SCORES:
        raise ValueError(f"unknown score {score!r}; choose from {', '.join(SCORES)}")
    return -1 if score == "r2" else 1


def mark_lowest(losses: Sequence[float]) -> np.ndarray:
    """Return a boolean mask selecting the lowest loss (the first on ties). Raises ValueError if all are NaN."""
    if np.isnan(losses).all():
        raise ValueError("no candidate could be validated")
    return np.arange(len(losses)) == np.nanargmin(np.asarray(losses))


def _compute_search_sums(
    packed: PackedRows, grids: Mapping[str, Sequence[Grid]]
) -> SearchSums:
    """Compute sufficient statistics: distributed if the design is wide and the models allow it, else collected."""
    layout = packed.layout
    all_grids = [grid for scheme_grids in grids.values() for grid in scheme_grids]
    wide_categories = select_wide_categories(layout)
    candidates = [est for grid in all_grids for est in grid.candidates]
    if (
        wide_categories
        and all(grid.terms is None for grid in all_grids)
        and all(map(can_absorb, candidates))
    ):
        if len(wide_categories) == 1:
            return LevelSums.of(packed, layout.widest, list(grids))
        plain_ridge = all(isinstance(est, Ridge) for est in candidates) and not any(
            grid.without for grid in all_grids
        )
        if plain_ridge and not _can_collect_sums(packed):
            return CrossedRidge.of(packed, list(grids))
    return FoldMoments.collect(packed, list(grids))


def _can_collect_sums(packed: PackedRows) -> bool:
    """Check whether the number of cross products, bounded by term count or row count, is small enough to collect."""
    layout = packed.layout
    products_per_row = (len(layout.monomials) + len(layout.indicators) + 1) ** 2
    return (
        layout.n_terms**2 <= MAX_COLLECTED_SUMS
        or packed.frame.count() * products_per_row <= MAX_COLLECTED_SUMS
    )


def _refit(
    sums: SearchSums, target: Target, chosen: Mapping[Grid, int], scheme: str
) -> Refits:
    all_rows_key = (scheme, None)
    names = [grid.model for grid in chosen]
    if isinstance(sums, FoldMoments):
        moments = sums.training(scheme)
        fits = {grid.model: grid.fit(index, moments) for grid, index in chosen.items()}
        coefficients = np.stack(
            [grid.widened(fits[grid.model], sums.n_terms) for grid in chosen]
        )
        positions = {grid.model: grid.positions(sums.n_terms) for grid in chosen}
        return Refits(fits, positions, LinearPredictor(coefficients, target))
    if isinstance(sums, CrossedRidge):
        fits, levels = sums.fit(
            [
                (all_rows_key, grid.candidates[index].penalty)
                for grid, index in chosen.items()
            ]
        )
        positions = dict.fromkeys(names, sums.blocks.crossing.narrow_positions)
        return Refits(
            dict(zip(names, fits)),
            positions,
            sums.predictor(fits, range(len(fits))),
            levels,
        )
    problems = {
        grid: sums.problem(all_rows_key, grid.positions(sums.moments.n_terms))
        for grid in chosen
    }
    solvers = [
        (all_rows_key, problems[grid].fit(grid.candidates[index]))
        for grid, index in chosen.items()
    ]
    fits, rules = zip(*sums.run(solvers))
    positions = {
        grid.model: sums.positions(problem.terms) for grid, problem in problems.items()
    }
    return Refits(
        dict(zip(names, fits)),
        positions,
        sums.predictor(rules),
        sums.effects(rules, all_rows_key),
    )


def _fit_collected(
    packed: PackedRows, moments: FoldMoments, trials: Sequence[tuple[FoldKey, Grid]]
) -> tuple[PackedRows, dict[FoldKey, Predictor], np.ndarray]:
    """Fit all candidates from collected moments.

    Returns the rows to score, one predictor per held-out fold covering all its candidates, and each
    candidate's fitted term count.
    """
    train_stats = {key: moments.training(*key) for key in moments.parts}
    coefs_by_fold = defaultdict(list)
    results = fit_candidate_grids(
        packed.frame.sparkSession, [(grid, train_stats[key]) for key, grid in trials]
    )
    for (key, _), (coefs, _) in zip(trials, results):
        coefs_by_fold[key].append(coefs)
    predictors = {
        key: LinearPredictor(np.vstack(coefs), packed.target)
        for key, coefs in coefs_by_fold.items()
    }
    return packed, predictors, np.concatenate([n_terms for _, n_terms in results])


def _fit_absorbed(
    packed: PackedRows, levels: LevelSums, trials: Sequence[tuple[FoldKey, Grid]]
) -> tuple[PackedRows, dict[FoldKey, Predictor], np.ndarray]:
    """Like `_fit_collected`, for an absorbed category. All candidates share the same passes over the level sums."""
    solvers, rules_by_fold = [], defaultdict(list)
    for key, grid in trials:
        problem = levels.problem(key, grid.positions(levels.moments.n_terms))
        solvers += [(key, problem.fit(candidate)) for candidate in grid.candidates]
    results = levels.run(solvers)
    for (key, _), (_, rule) in zip(solvers, results):
        rules_by_fold[key].append(rule)
    predictors = {
        key: levels.predictor(rules, key) for key, rules in rules_by_fold.items()
    }
    return (
        levels.table.attach(packed),
        predictors,
        np.array([fit.n_terms for fit, _ in results], float),
    )


def _fit_crossed(
    packed: PackedRows, crossed: CrossedRidge, trials: Sequence[tuple[FoldKey, Grid]]
) -> tuple[PackedRows, dict[FoldKey, Predictor], np.ndarray]:
    """Like `_fit_collected`, for ridge candidates with several high-cardinality categories."""
    models = [(key, ridge.penalty) for key, grid in trials for ridge in grid.candidates]
    indices = defaultdict(list)
    fits, levels = crossed.fit(models)
    for index, (key, _) in enumerate(models):
        indices[key].append(index)
    predictors = {
        key: crossed.predictor(fits, model_indices)
        for key, model_indices in indices.items()
    }
    return (
        levels.attach(packed),
        predictors,
        np.array([fit.n_terms for fit in fits], float),
    )
