"""Cross-validate the interaction of one categorical feature with each other feature, in two passes in total.

A term multiplied by an indicator equals that term within the indicator's level, and 0 elsewhere. The base design's
sufficient statistics per fold and level therefore determine those of every interaction design, and an interaction
model is equivalent to one base model per level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Estimator
from tabfit.algebra.moments import SufficientStats
from tabfit.frames import extend, create_dataframe, project
from tabfit.functions.sql import ident
from tabfit.operators.cross_products import moments_by_part, moments_from_entries
from tabfit.operators.design import Design
from tabfit.operators.packed import Block, Layout, PackedRows, Target
from tabfit.operators.scoring import measure_errors

NO_CROSS = "none"


@dataclass(frozen=True)
class InteractionLayout:
    """Term layout: the base terms, then the products of each indicator of category `by` with the `crossed` terms."""

    layout: Layout
    by: int
    crossed: slice

    @property
    def products(self) -> list[slice]:
        """The positions of each indicator's interaction terms."""
        indicators = self.layout.indicators[self.by]
        n_crossed = self.crossed.stop - self.crossed.start
        starts = self.layout.n_terms + n_crossed * np.arange(
            indicators.stop - indicators.start
        )
        return [slice(start, start + n_crossed) for start in starts.tolist()]

    @property
    def n_terms(self) -> int:
        return max(
            [self.layout.n_terms, *(term_slice.stop for term_slice in self.products)]
        )

    def sums(self, stats_by_slot: Mapping[int, SufficientStats]) -> SufficientStats:
        """Derive the interaction design's sufficient statistics from the base design's for each slot of `by`."""
        layout = replace(self.layout, n_terms=self.n_terms)
        return sum(
            (
                self._lifted(layout, slot, stats)
                for slot, stats in stats_by_slot.items()
            ),
            moments_from_entries(layout),
        )

    def by_slot(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert interaction model coefficients to equivalent base design coefficients, one row per slot."""
        base_coefficients = np.tile(
            coefficients[: self.layout.n_terms], (1 + len(self.products), 1)
        )
        for slot_coefficients, term_slice in zip(base_coefficients[1:], self.products):
            slot_coefficients[self.crossed] += coefficients[term_slice]
        return base_coefficients

    def _lifted(
        self, layout: Layout, slot: int, base_stats: SufficientStats
    ) -> SufficientStats:
        """Expand one slot's statistics by copying each crossed term's entries to its interaction term.

        Interaction terms require the terms' origin to be 0.
        """
        n_terms = base_stats.n_terms
        target_origin = np.broadcast_to(base_stats.origin, base_stats.n_terms)[-1]
        i, j, total = (
            base_stats.around(np.append(np.zeros(n_terms - 1), target_origin))
            .entries()
            .values()
        )
        base_idx = np.append(np.arange(n_terms), self.n_terms)
        product_idx = np.full(n_terms + 1, -1)
        if slot:
            product_idx[self.crossed] = np.arange(self.n_terms)[self.products[slot - 1]]
        rows = np.concatenate(
            [
                base_idx[i],
                base_idx[i],
                np.where(i == j, -1, product_idx[i]),
                product_idx[i],
            ]
        )
        columns = np.concatenate([base_idx[j], product_idx[j]] * 2)
        is_valid = (rows >= 0) & (columns >= 0)
        entries = {
            "i": rows[is_valid],
            "j": columns[is_valid],
            "total": np.tile(total, 4)[is_valid],
        }
        return moments_from_entries(
            layout, entries, np.append(np.zeros(self.n_terms - 1), target_origin)
        )


@dataclass(frozen=True)
class SlotPredictor:
    """Linear models that vary with the level of category `by`. `coefficients` is indexed by slot, term and model."""

    by: int
    coefficients: np.ndarray
    target: Target

    def __call__(self, block: Block) -> np.ndarray:
        fitted = np.empty((len(block), self.coefficients.shape[-1]))
        for slot in np.unique(block.slots[self.by]):
            row_indices = np.flatnonzero(block.slots[self.by] == slot)
            fitted[row_indices] = block.take(row_indices).times(self.coefficients[slot])
        return self.target.predictions(fitted)


@dataclass(frozen=True)
class InteractionScreening:
    """Screening results: `crosses` by feature, held-out `scores` per feature and fold, and statistics per fold and slot."""

    design: Design
    estimator: Estimator
    crosses: dict[str, InteractionLayout]
    scores: pd.DataFrame
    cells: dict[int, dict[int, SufficientStats]]

    def refit(self, spark: SparkSession, feature: str) -> DataFrame:
        """Refit one interaction model on all rows and return `position`, `term` and `coefficient`.

        Interaction terms are named like `a * b`.
        """
        interaction = self.crosses[feature]
        n_base_terms = self.design.n_terms
        coefficients = self.estimator.fit(
            sum(map(interaction.sums, self.cells.values()), interaction.sums({}))
        ).coefficients
        crossed, indicators = (
            np.arange(n_base_terms)[term_slice]
            for term_slice in (
                interaction.crossed,
                interaction.layout.indicators[interaction.by],
            )
        )
        columns = {
            "position": range(interaction.n_terms),
            "first": np.append(range(n_base_terms), np.tile(crossed, len(indicators))),
            "second": np.append(
                np.full(n_base_terms, -1), indicators.repeat(len(crossed))
            ),
            "coefficient": coefficients,
        }
        coefficients_df = create_dataframe(
            spark, columns, "position int, first int, second int, coefficient double"
        )
        for factor in ("first", "second"):
            names_df = (
                self.design.term_table(spark)
                .select("position", "term")
                .toDF(factor, f"{factor}_name")
            )
            coefficients_df = coefficients_df.join(names_df, factor, "left")
        return project(
            coefficients_df,
            "position",
            term="concat_ws(' * ', first_name, second_name)",
            coefficient="coefficient",
        )


def screen_crosses(
    design: Design, packed: PackedRows, by: str, fold: str, estimator: Estimator
) -> InteractionScreening:
    """Cross-validate the base design (`NO_CROSS`) and the interaction of category `by` with each other feature.

    Interaction terms are neither scaled nor dropped, however rare. `by` should have low cardinality: each level's
    statistics are collected to the driver for every fold, and each level adds a copy of the crossed terms.
    """
    layout = packed.layout
    category_idx = design.vocabulary.columns.index(by)
    interactions = {
        name: InteractionLayout(layout, category_idx, terms)
        for name, terms in _terms_by_feature(design, layout)
        if name != by
    }
    n_slots = 1 + design.indicator_counts[category_idx]
    cell_stats = {}
    keyed_rows = replace(
        packed,
        frame=extend(
            packed.frame,
            _cell=f"{ident(fold)} * {n_slots} + {layout.slot(category_idx)}",
        ),
    )
    for (_, cell_id), stats in moments_by_part(keyed_rows, ["_cell"]).items():
        cell_stats.setdefault(cell_id // n_slots, {})[cell_id % n_slots] = stats

    models_by_fold = {held_out: [] for held_out in cell_stats}
    for interaction in interactions.values():
        stats_by_fold = {
            fold_id: interaction.sums(stats_by_slot)
            for fold_id, stats_by_slot in cell_stats.items()
        }
        for held_out, models in models_by_fold.items():
            train_stats = sum(
                (
                    stats
                    for fold_id, stats in stats_by_fold.items()
                    if fold_id != held_out
                ),
                interaction.sums({}),
            )
            models.append(interaction.by_slot(estimator.fit(train_stats).coefficients))
    predictors = {
        (fold, fold_id): SlotPredictor(
            category_idx, np.dstack(models_by_fold[fold_id]), packed.target
        )
        for fold_id in models_by_fold
    }
    approx_target_mean = np.mean(
        [
            stats.mean[-1]
            for stats_by_slot in cell_stats.values()
            for stats in stats_by_slot.values()
        ]
    )
    scores = measure_errors(
        packed, predictors, packed.target.predictions(approx_target_mean)
    )
    scores["feature"] = np.take(list(interactions), scores["candidate"])
    return InteractionScreening(design, estimator, interactions, scores, cell_stats)


def _terms_by_feature(design: Design, layout: Layout) -> Iterator[tuple[str, slice]]:
    yield NO_CROSS, slice(0, 0)
    yield from (
        (name, slice(i, i + 1)) for i, name in enumerate(design.numerics, start=1)
    )
    yield from zip(design.vocabulary.columns, layout.indicators)
