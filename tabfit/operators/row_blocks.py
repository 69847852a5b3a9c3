"""Matrix products for a design with several high-cardinality categorical features.

Rows are persisted in blocks of bounded size, and per-level values live in a DataFrame. A level's values are sent once
to each block that contains it, and its sums are aggregated once per task, so a hot key costs no more than any other.

Blocks are sorted by the highest-cardinality feature. All its levels except a block's first and last are therefore
private to that block, which solves for them exactly: they are never shuffled, and only shared levels are iterated over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, count, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tabfit.frames import cached, extend
from tabfit.operators.level_sums import TrainingSplit
from tabfit.operators.packed import Layout, PackedRows, Target, from_binary, to_binary
from tabfit.operators.partitioning import coalesce_batches, repeated_lookups
from tabfit.sources.scratch import stored

ROWS_PER_BLOCK = 1 << 19
BLOCK_BYTES = 24 << 20

# A training split and a ridge penalty.
ModelSpec = tuple[TrainingSplit, float]
# Takes the shared levels' values as a DataFrame of `position` and `value`, and the narrow terms' values as a matrix.
PassFn = Callable[[DataFrame, np.ndarray], DataFrame]

# Per-term sums, one for each model. The narrow term at index i is encoded as position -1 - i.
_TOTALS_SCHEMA = "position bigint, total binary"


@dataclass(frozen=True)
class CrossedLayout:
    """Splits rows into levels of the high-cardinality (`wide`) features and narrow terms centred on `origin`."""

    layout: Layout
    wide: tuple[int, ...]
    target: Target
    origin: np.ndarray | float = 0.0

    @property
    def narrow(self) -> Layout:
        return reduce(Layout.without, self.wide, self.layout)

    @property
    def narrow_positions(self) -> np.ndarray:
        """Column indices of the narrow terms in the full design matrix."""
        narrow_spans = (
            span
            for category, span in enumerate(self.layout.indicators)
            if category not in self.wide
        )
        return np.r_[: len(self.layout.monomials), *narrow_spans]

    def levels(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a block's levels into shared and private levels.

        Returns the sorted positions of the shared levels, each row's 1-based index into them per feature
        (0 for none), and the position of each row's private level (0 for none).
        """
        slots = self.layout.unpack(rows).slots[list(self.wide)]
        starts = np.array(
            [[self.layout.indicators[category].start] for category in self.wide]
        )
        positions = (slots > 0) * (starts + slots - 1)
        private = positions[0] * (
            (positions[0] > positions[0].min()) & (positions[0] < positions[0].max())
        )
        positions[0] -= private
        codes, shared = pd.factorize(np.append(0, positions), sort=True)
        return shared[1:], codes[1:].reshape(slots.shape), private


@dataclass(frozen=True)
class RowBlocks:
    """Blocks of packed rows with their fold assignments. Each model uses only the rows in its training split."""

    frame: DataFrame
    crossing: CrossedLayout

    @classmethod
    def of(cls, packed: PackedRows, crossing: CrossedLayout, n_rows: int) -> RowBlocks:
        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for chunk in coalesce_batches(batches, BLOCK_BYTES):
                for start in range(0, len(chunk), ROWS_PER_BLOCK):
                    rows = chunk.slice(start, ROWS_PER_BLOCK)
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, rows.schema) as writer:
                        writer.write_batch(rows)
                    block = {
                        "block": next(block_ids),
                        "held": crossing.levels(rows)[0],
                        "rows": bytes(sink.getvalue()),
                    }
                    yield pa.RecordBatch.from_pylist([block])

        # Salt with the source partition id to split hot keys. Range bounds are sampled, so aim just below a full block.
        keyed = extend(
            packed.frame,
            _level=packed.layout.slot(crossing.wide[0]),
            _source="spark_partition_id()",
        )
        partitioned = keyed.repartitionByRange(
            int(1.15 * n_rows / ROWS_PER_BLOCK) + 1, "_level", "_source"
        )
        sorted_df = partitioned.sortWithinPartitions("_level").drop("_level", "_source")
        return cls(
            stored(
                sorted_df.mapInArrow(
                    serialise_blocks, "block bigint, held array<bigint>, rows binary"
                )
            ),
            crossing,
        )

    def counts_and_pulls(self, models: Sequence[ModelSpec]) -> DataFrame:
        """Return a `total` per shared term `position`: its weight in each model, followed by its products with y."""
        crossing = self.crossing

        def compute_block_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (payload for batch in batches for payload in batch["rows"]):
                block = _UnpackedBlock(payload, crossing, models)
                residuals = (
                    block.unexplained(model, block.response) for model in models
                )
                yield block.totals(chain(map(block.weights, models), residuals))

        return _sum_by_position(
            self.frame.select("rows").mapInArrow(compute_block_totals, _TOTALS_SCHEMA)
        )

    @contextmanager
    def passes(
        self, models: Sequence[ModelSpec], template_df: DataFrame
    ) -> Iterator[tuple[PassFn, PassFn]]:
        """Yield two pass functions for DataFrames like `template_df`, with one vector per model.

        Each returns a `total` per `position`. The first multiplies by X'X with the private levels eliminated, and
        the second returns those levels' coefficients. The blocks are shuffled only once across all calls.
        """
        crossing = self.crossing
        routes = self.frame.selectExpr("block AS receiver", "explode(held) AS position")

        def run_pass(
            finalise: Callable[..., pa.RecordBatch],
            levels: DataFrame,
            narrow: np.ndarray,
        ) -> DataFrame:
            def process_block(closed: pa.Table, shared: pa.Table) -> pa.Table:
                block = _UnpackedBlock(closed["rows"][0], crossing, models)
                values = np.zeros((len(models), len(shared) + 1))
                if len(shared):
                    values[:, 1:] = from_binary(
                        shared.sort_by("position")["value"].combine_chunks()
                    ).T
                return pa.table(
                    finalise(block, zip(models, map(block.fitted, narrow.T, values)))
                )

            cogrouped = blocks_df.groupBy("block").cogroup(
                route_levels(levels).groupBy("receiver")
            )
            return cogrouped.applyInArrow(
                lambda closed, shared: process_block(closed, shared), _TOTALS_SCHEMA
            )

        with (
            cached(
                self.frame.select("block", "rows").repartition("block")
            ) as blocks_df,
            repeated_lookups(routes, template_df, "position") as route_levels,
        ):
            yield lambda *vectors: _sum_by_position(
                run_pass(_UnpackedBlock.products, *vectors)
            ), partial(run_pass, _UnpackedBlock.solutions)


class _UnpackedBlock:
    """A block deserialised inside a task. Models are processed one at a time to avoid rows-by-models arrays."""

    def __init__(
        self,
        closed: pa.BinaryScalar,
        crossing: CrossedLayout,
        models: Sequence[ModelSpec],
    ) -> None:
        rows = pa.ipc.open_stream(closed.as_py()).read_next_batch()
        self._positions, self._numbers, private = crossing.levels(rows)
        private_codes, self._private = pd.factorize(np.append(0, private))
        self._owners = private_codes[1:]
        self._trained = {}
        self._counts = {}
        for scheme, fold in dict(models):
            folds = np.asarray(rows[scheme].fill_null(-1))
            self._trained[scheme, fold] = train_mask = (folds >= 0) & (folds != fold)
            self._counts[scheme, fold] = np.append(
                np.inf, np.bincount(self._owners, train_mask)[1:]
            )
        narrow = crossing.narrow.unpack(rows)
        n_dense = len(crossing.layout.monomials)
        origin = np.append(0, np.broadcast_to(crossing.origin, narrow.layout.n_terms))
        self._dense = narrow.monomials() - origin[:n_dense, None]
        self._shares = origin[n_dense:-1]
        spans = zip(narrow.layout.indicators, narrow.slots)
        self._indicators = [
            (span, slots) for span, slots in spans if span.stop > span.start
        ]
        self.response = crossing.target.responses(narrow.actual) - origin[-1]

    def fitted(self, narrow_coefs: np.ndarray, shared_coefs: np.ndarray) -> np.ndarray:
        """Return each row's fitted value from its centred terms, excluding its private level."""
        n_dense = len(self._dense)
        indicators = sum(
            np.append(0, narrow_coefs[span])[slots] for span, slots in self._indicators
        )
        centred = narrow_coefs[:n_dense] @ self._dense + (
            indicators - narrow_coefs[n_dense:] @ self._shares
        )
        return centred + sum(shared_coefs[codes] for codes in self._numbers)

    def weights(self, model: ModelSpec) -> np.ndarray:
        """Return each training row's weight after eliminating the private levels."""
        split, penalty = model
        return (
            self._trained[split]
            * (1 - 1 / (self._counts[split] + penalty))[self._owners]
        )

    def unexplained(self, model: ModelSpec, values: np.ndarray) -> np.ndarray:
        """Return the residuals of a ridge fit of `values` on the private levels; 0 outside the training split."""
        return self._trained[model[0]] * (
            values - self._effects(model, values)[self._owners]
        )

    def products(
        self, fitted: Iterable[tuple[ModelSpec, np.ndarray]]
    ) -> pa.RecordBatch:
        """Return the `totals` of each model's fitted values after partialling out the private levels."""
        return self.totals(starmap(self.unexplained, fitted))

    def solutions(
        self, fitted: Iterable[tuple[ModelSpec, np.ndarray]]
    ) -> pa.RecordBatch:
        """Solve for the private levels' coefficients in each model, given the fitted values of all other terms."""
        effects = np.column_stack(
            [
                self._effects(model, self.response - values)[1:]
                for model, values in fitted
            ]
        )
        return pa.record_batch(
            {"position": self._private[1:], "total": to_binary(effects)}
        )

    def totals(self, weights: Iterable[np.ndarray]) -> pa.RecordBatch:
        """Return the dot product of every narrow term and shared level with each vector in `weights`."""
        positions = np.append(
            -1 - np.arange(len(self._dense) + len(self._shares)), self._positions
        )
        return pa.record_batch(
            {
                "position": positions,
                "total": to_binary(np.array([*map(self._sums, weights)]).T),
            }
        )

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        indicators = [
            np.bincount(slots, weights, span.stop - span.start + 1)[1:]
            for span, slots in self._indicators
        ]
        centred = np.concatenate([[], *indicators]) - self._shares * weights.sum()
        level_sums = sum(
            np.bincount(codes, weights, len(self._positions) + 1)[1:]
            for codes in self._numbers
        )
        return np.concatenate([self._dense @ weights, centred, level_sums])

    def _effects(self, model: ModelSpec, values: np.ndarray) -> np.ndarray:
        split, penalty = model
        return np.bincount(self._owners, self._trained[split] * values) / (
            self._counts[split] + penalty
        )


def _sum_by_position(totals: DataFrame) -> DataFrame:
    """Sum `total` by `position`, with a partial aggregation in each task before the shuffle."""

    def sum_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*carry, batch])
            positions, group_starts = np.unique(combined["position"], return_index=True)
            sums = to_binary(
                np.add.reduceat(from_binary(combined["total"]), group_starts)
            )
            aggregated = pa.record_batch([positions, sums], schema=batch.schema)
            yield aggregated[:-1]
            carry = [aggregated[-1:]]
        yield from carry

    partial_sums = totals.sortWithinPartitions("position").mapInArrow(
        sum_sorted, _TOTALS_SCHEMA
    )
    return (
        partial_sums.repartition("position")
        .sortWithinPartitions("position")
        .mapInArrow(sum_sorted, _TOTALS_SCHEMA)
    )
