"""Linear models with one category whose cardinality grows with the data, such as a series or customer ID.

Per-level sums and coefficients stay distributed, so neither a task nor the driver holds them in full.
Any number of models are fitted in lockstep, with one pass over the sums per iteration. Rows look up their
level's values through a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.absorbed import (
    AbsorbedProblem,
    FitGenerator,
    LevelRule,
    LevelTotals,
    level_effects,
)
from tabfit.algebra.estimators import Fit
from tabfit.frames import extend, matrix_to_lists
from tabfit.operators.cross_products import (
    SINGLE_FOLD_SCHEME,
    FoldMoments,
    with_single_fold,
    is_narrow,
)
from tabfit.operators.packed import (
    JOINED_COLUMN,
    Block,
    Layout,
    PackedRows,
    Target,
    from_binary,
    to_binary,
)
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.summaries import summarise
from tabfit.sources.scratch import stored

# Memory budget for the combined linear systems of the models that share a pass.
PASS_BYTES = 32 << 20
_SUMS_PER_PIECE = 1 << 20

# A fold scheme and its held-out fold, or None to train on all folds.
TrainingSplit = tuple[str, int | None]


@dataclass(frozen=True)
class LevelTable:
    """A lookup table with one row per non-baseline `_slot` of a `category` and its values in `JOINED_COLUMN`."""

    frame: DataFrame
    category: int

    def attach(self, packed: PackedRows) -> PackedRows:
        """Left-join each row to its level's values, exposed as `Block.joined`. Unmatched levels get 0."""
        keyed_df = extend(packed.frame, _slot=packed.layout.slot(self.category))
        joined_df = join_lookup(
            keyed_df, self.frame.select("_slot", JOINED_COLUMN), "_slot", "left"
        )
        return replace(packed, frame=joined_df.drop("_slot"))


@dataclass(frozen=True)
class AbsorbedPredictor:
    """A multi-model predictor for rows joined to a `LevelTable`.

    The table holds either level coefficients or per-fold level sums, in which case `trained` marks the
    training folds.
    """

    category: int
    rules: tuple[LevelRule, ...]
    origin: np.ndarray | float
    target: Target
    trained: np.ndarray | None = None

    def __call__(self, block: Block) -> np.ndarray:
        weights = np.array([rule.weights for rule in self.rules])
        weights[:, 0] -= (weights[:, 1:] * self.origin).sum(axis=1)
        fitted = block.without(self.category).times(weights[:, :-1].T)
        if block.joined.size and self.trained is None:
            fitted += block.joined
        elif block.joined.size:
            fitted += level_effects(
                self.rules,
                self.trained @ block.joined.reshape(len(block), len(self.trained), -1),
            )
        return self.target.predictions(fitted)


@dataclass(frozen=True)
class LevelSums:
    """The `moments` and per-level sums of the terms outside a category, for each fold of each scheme."""

    table: LevelTable
    moments: FoldMoments
    origin: np.ndarray | float
    layout: Layout
    target: Target

    @classmethod
    def of(cls, packed: PackedRows, category: int, schemes: Sequence[str]) -> LevelSums:
        """Compute the sums in two passes and one shuffle. Range partitioning splits skewed levels across tasks."""
        narrow = replace(packed, layout=packed.layout.without(category))
        moments = FoldMoments.collect(narrow, schemes)
        origin = moments.training(schemes[0]).origin
        keyed_df = extend(
            packed.frame,
            _slot=packed.layout.slot(category),
            _source="spark_partition_id()",
        )
        sorted_df = (
            keyed_df.filter("_slot > 0")
            .repartitionByRange("_slot", "_source")
            .sortWithinPartitions("_slot")
        )
        sums_df = _sum_sorted_slots(
            replace(narrow, frame=sorted_df), list(moments.parts), origin
        )
        return cls(
            LevelTable(sums_df, category), moments, origin, packed.layout, packed.target
        )

    @classmethod
    def of_widest(cls, packed: PackedRows) -> LevelSums:
        """Sum the labelled rows by the widest category under `SINGLE_FOLD_SCHEME`. No other category may be wide."""
        layout = packed.layout
        if not layout.indicators or not is_narrow(layout.without(layout.widest)):
            raise ValueError(
                "this fit needs a category, and only one may be wide; see `models.fit_model` otherwise"
            )
        with with_single_fold(packed.labelled()).cached() as single_fold:
            return cls.of(single_fold, layout.widest, [SINGLE_FOLD_SCHEME])

    @property
    def span(self) -> slice:
        """The positions of the category's terms in the design."""
        return self.layout.indicators[self.table.category]

    def problem(
        self, split: TrainingSplit, terms: Sequence[int] | None = None
    ) -> AbsorbedProblem:
        """Build the problem for all levels plus the other `terms` (default: all), indexed without the level terms."""
        moments = self.moments.training(*split).around(self.origin)
        term_indices = (
            np.arange(moments.n_terms) if terms is None else np.asarray(terms)
        )
        return AbsorbedProblem(moments, term_indices, self.span.stop - self.span.start)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Map a problem's term indices to positions in the full design."""
        return terms + (terms >= self.span.start) * (self.span.stop - self.span.start)

    def run(
        self, solvers: Sequence[tuple[TrainingSplit, FitGenerator]]
    ) -> list[tuple[Fit, LevelRule]]:
        """Run the fit generators in lockstep until all finish, and return their results in input order."""
        results, pending = {}, {}

        def advance(index: int, totals: LevelTotals | None) -> None:
            try:
                pending[index] = solvers[index][1].send(totals)
            except StopIteration as stop:
                results[index] = stop.value

        for index in range(len(solvers)):
            advance(index, None)
        while pending:
            indices = list(pending)[: max(PASS_BYTES // (8 * self._width**2), 1)]
            requests = [(solvers[index][0], pending.pop(index)) for index in indices]
            for index, totals in zip(indices, self.totals(requests)):
                advance(index, totals)
        return [results[index] for index in range(len(solvers))]

    def totals(
        self, rules: Sequence[tuple[TrainingSplit, LevelRule]]
    ) -> list[LevelTotals]:
        """Compute each rule's totals over all levels on its training split, in a single pass."""
        masks = {split: self._trained(split) for split in dict(rules)}
        width = self._width

        def summarise_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[tuple[int], LevelTotals]]:
            fold_sums = from_binary(batch[JOINED_COLUMN]).reshape(len(batch), -1, width)
            sums = dict(
                zip(
                    masks,
                    np.tensordot(np.array(list(masks.values())), fold_sums, (1, 1)),
                )
            )
            return (
                ((index,), rule.totals(sums[split]))
                for index, (split, rule) in enumerate(rules)
            )

        by_rule = summarise(
            self.table.frame.select(JOINED_COLUMN), summarise_batch, LevelTotals
        )
        return [
            by_rule.get((index,)) or rule.totals(np.zeros((0, width)))
            for index, (_, rule) in enumerate(rules)
        ]

    def predictor(
        self, rules: Sequence[LevelRule], split: TrainingSplit | None = None
    ) -> AbsorbedPredictor:
        """Build a predictor for rows joined to `table`, or to the rules' `effects` if `split` is omitted."""
        mask = self._trained(split) if split else None
        return AbsorbedPredictor(
            self.table.category, tuple(rules), self.origin, self.target, mask
        )

    def effects(self, rules: Sequence[LevelRule], split: TrainingSplit) -> LevelTable:
        """Materialise each level's coefficients, one per rule, also exposed as an `effects` array with its `position`."""
        mask = self._trained(split)
        width = self._width
        start = self.span.start

        def compute_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                effects = level_effects(
                    rules,
                    mask
                    @ from_binary(batch[JOINED_COLUMN]).reshape(len(batch), -1, width),
                )
                yield pa.record_batch(
                    {
                        "_slot": batch["_slot"],
                        JOINED_COLUMN: to_binary(effects),
                        "effects": matrix_to_lists(effects),
                    }
                )

        effects_df = stored(
            self.table.frame.mapInArrow(
                compute_effects,
                f"_slot bigint, {JOINED_COLUMN} binary, effects array<double>",
            )
        )
        return replace(
            self.table, frame=extend(effects_df, position=f"int(_slot + {start - 1})")
        )

    @property
    def _width(self) -> int:
        return self.moments.n_terms + 1

    def _trained(self, split: TrainingSplit) -> np.ndarray:
        return np.array(
            [
                scheme == split[0] and fold != split[1]
                for scheme, fold in self.moments.parts
            ],
            float,
        )


def _sum_sorted_slots(
    packed: PackedRows, folds: Sequence[tuple[str, int]], origin: np.ndarray | float
) -> DataFrame:
    """Sum slot-sorted rows by `_slot` and fold. Only a partition's first and last slots can span partitions."""
    layout = packed.layout
    target = packed.target
    width = packed.layout.n_terms + 1
    chunk_size = _SUMS_PER_PIECE // (max(len(folds), 1) * width) + 1
    schema = f"_slot bigint, {JOINED_COLUMN} binary, split boolean"
    shift = np.append(0, np.broadcast_to(origin, layout.n_terms))

    def sum_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block, (slots, slot_indices) = layout.unpack(chunk), np.unique(
            chunk["_slot"], return_inverse=True
        )
        values = (
            np.column_stack(
                [block.times(np.eye(layout.n_terms)), target.responses(block.actual)]
            )
            - shift
        )
        sums = np.zeros((len(slots), len(folds), width))
        for fold_index, (scheme, fold) in enumerate(folds):
            row_indices = np.flatnonzero(
                np.asarray(chunk[scheme].fill_null(-1)) == fold
            )
            present, offsets = np.unique(slot_indices[row_indices], return_index=True)
            sums[present, fold_index] = np.add.reduceat(values[row_indices], offsets)
        return slots, sums.reshape(len(slots), -1)

    def to_record_batch(
        slots: np.ndarray, sums: np.ndarray, is_boundary: Sequence[bool]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"_slot": slots, JOINED_COLUMN: to_binary(sums), "split": is_boundary}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_sums = (
            sum_chunk(batch.slice(start, chunk_size))
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        slots, sums = next(chunk_sums, (None, None))
        if slots is None:
            return
        first_slot = slots[0]
        for next_slots, next_sums in chunk_sums:
            if next_slots[0] == slots[-1]:
                next_sums[0] += sums[-1]
                slots, sums = slots[:-1], sums[:-1]
            yield to_record_batch(slots, sums, slots == first_slot)
            slots, sums = next_slots, next_sums
        yield to_record_batch(slots, sums, (slots == first_slot) | (slots == slots[-1]))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += from_binary(batch[JOINED_COLUMN]).sum(axis=0, keepdims=True)
        yield to_record_batch(batch["_slot"][:1], total, [False])

    sums_df = stored(packed.frame.mapInArrow(sum_partition, schema))
    merged_df = stored(
        sums_df.filter("split")
        .groupBy("_slot")
        .applyInArrow(merge_partial_sums, schema)
    )
    return sums_df.filter("NOT split").union(merged_df).drop("split")
