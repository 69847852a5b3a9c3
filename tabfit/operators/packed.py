"""A compact representation of design matrix rows for caching and processing with NumPy.

A packed row holds the numeric features, the target and a bit-packed indicator slot for each categorical
feature. Tasks operate on this format directly and never materialize the dense one-hot matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfit.algebra.lookups import LookupTables
from tabfit.frames import aggregate, cached, project
from tabfit.functions.values import MAX_LOG, finite, from_log, to_log
from tabfit.operators.design import Design
from tabfit.operators.partitioning import repartition_if_oversized, spread
from tabfit.session import default_settings

# Optional column added to packed rows by a join. Holds doubles serialized with `to_binary`.
JOINED_COLUMN = "_joined"

_BITS_PER_WORD = 63
# Packed rows can be 20x the size of their Parquet source. Small input splits keep partitions small without a shuffle.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}

# Identifies a subset of rows as (column name, value). The column holds small non-negative integers.
FoldKey = tuple[str, int]


@dataclass(frozen=True)
class Target:
    """The column to predict. With `log`, models fit ln(1 + max(y, 0)) and predict on the original scale."""

    column: str
    log: bool = False

    @property
    def actual(self) -> str:
        """SQL expression for the observed value that predictions are evaluated against."""
        return finite(self.column)

    @property
    def response(self) -> str:
        """SQL expression for the response that models are fitted to."""
        return to_log(self.actual) if self.log else self.actual

    def prediction(self, fitted_expr: str) -> str:
        """Return a SQL expression that converts a fitted response to the target's original scale."""
        return from_log(fitted_expr) if self.log else fitted_expr

    def responses(self, actual: np.ndarray) -> np.ndarray:
        """Apply the same transformation as `response` to a NumPy array inside a Spark task."""
        return np.log1p(np.maximum(actual, 0)) if self.log else actual

    def predictions(self, fitted: np.ndarray) -> np.ndarray:
        """Apply the same transformation as `prediction` to a NumPy array inside a Spark task."""
        if not self.log:
            return fitted
        clipped = np.clip(fitted, 0, MAX_LOG)
        # `expm1` is much slower than `exp` and is only more precise near 0.
        return np.expm1(
            clipped, out=np.asarray(np.exp(clipped) - 1), where=clipped < 1
        )[()]


@dataclass(frozen=True)
class Layout:
    """The design metadata a task needs to read packed rows. `bits` is the width reserved for each category's slot."""

    n_numerics: int
    monomials: tuple[tuple[int, ...], ...]
    indicators: tuple[slice, ...]
    n_terms: int
    bits: tuple[int, ...]

    @classmethod
    def of(cls, design: Design) -> Layout:
        spans = zip(design.indicator_starts, design.indicator_counts)
        indicators = tuple(slice(start, start + count) for start, count in spans)
        bit_widths = tuple(count.bit_length() for count in design.indicator_counts)
        return cls(
            len(design.numerics),
            tuple(design.monomials),
            indicators,
            design.n_terms,
            bit_widths,
        )

    @property
    def widest(self) -> int:
        """Index of the category with the most indicators, taking the first on ties."""
        return int(np.argmax([span.stop - span.start for span in self.indicators]))

    def without(self, category: int) -> Layout:
        """Return a layout for the same packed rows that excludes the indicators of `category`."""
        dropped_span = self.indicators[category]
        n_dropped = dropped_span.stop - dropped_span.start
        shifted_spans = (
            slice(span.start - n_dropped, span.stop - n_dropped)
            for span in self.indicators[category + 1 :]
        )
        indicators = (
            *self.indicators[:category],
            slice(dropped_span.start, dropped_span.start),
            *shifted_spans,
        )
        return replace(self, indicators=indicators, n_terms=self.n_terms - n_dropped)

    def slot(self, category: int) -> str:
        """Return a SQL expression that extracts one category's slot from a packed row."""
        column, shift, n_bits = list(self.bit_fields())[category]
        return f"(shiftright({column}, {shift}) & {(1 << n_bits) - 1}L)"

    def bit_fields(self) -> Iterator[tuple[str, int, int]]:
        """Yield the column name, bit offset and bit width of each category's slot."""
        word_index, shift = 0, 0
        for span, n_bits in zip(self.indicators, self.bits):
            if shift + n_bits > _BITS_PER_WORD:
                word_index, shift = word_index + 1, 0
            yield f"_slots{word_index}", shift, (span.stop - span.start).bit_length()
            shift += n_bits

    def unpack(self, batch: pa.RecordBatch | pa.Table) -> Block:
        """Decode an Arrow batch of packed rows into a `Block` of NumPy arrays."""
        numerics = np.empty((self.n_numerics, len(batch)))
        for i in range(self.n_numerics):
            numerics[i] = np.asarray(batch[f"_x{i}"])
        slots = np.empty((len(self.indicators), len(batch)), np.intp)
        for category, (column, shift, n_bits) in enumerate(self.bit_fields()):
            slots[category] = (np.asarray(batch[column]) >> shift) & ((1 << n_bits) - 1)
        joined = (
            from_binary(batch[JOINED_COLUMN])
            if JOINED_COLUMN in batch.schema.names
            else np.zeros((len(batch), 0))
        )
        return Block(self, numerics, slots, np.asarray(batch["_actual"]), joined)


@dataclass(frozen=True)
class Block:
    """A batch of design matrix rows inside a task. The last axis indexes rows in every array except `joined`."""

    layout: Layout
    numerics: np.ndarray
    slots: np.ndarray
    actual: np.ndarray
    joined: np.ndarray

    def __len__(self) -> int:
        return len(self.actual)

    def take(self, indices: np.ndarray) -> Block:
        """Return a block containing the rows at `indices`."""
        arrays = (self.numerics, self.slots, self.actual)
        return Block(
            self.layout,
            *(values.take(indices, axis=-1) for values in arrays),
            self.joined[indices],
        )

    def pieces(self, chunk_size: int) -> Iterator[Block]:
        """Yield consecutive chunks of at most `chunk_size` rows."""
        for start in range(0, len(self), chunk_size):
            rows = slice(start, start + chunk_size)
            yield Block(
                self.layout,
                self.numerics[:, rows],
                self.slots[:, rows],
                self.actual[rows],
                self.joined[rows],
            )

    def without(self, category: int) -> Block:
        """Return the same rows without the indicators of `category`; see `Layout.without`."""
        keep_mask = np.arange(len(self.slots)) != category
        return replace(
            self,
            layout=self.layout.without(category),
            slots=self.slots * keep_mask[:, None],
        )

    def monomials(self) -> np.ndarray:
        """Evaluate the monomial terms, which precede the indicators in the design matrix."""
        return np.stack(
            [self.numerics[list(term)].prod(0) for term in self.layout.monomials]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the design matrix by `weights`, which has one row per term."""
        product = row_products(
            self.monomials().T, weights[: len(self.layout.monomials)]
        )
        zero_row = np.zeros((1, weights.shape[1]))
        for span, slots in zip(self.layout.indicators, self.slots):
            if span.stop - span.start <= len(self):
                product += np.concatenate([zero_row, weights[span]]).take(slots, axis=0)
            else:
                product += np.where(
                    slots[:, None] > 0, weights[span.start - 1 + slots], zero_row
                )
        return product

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Multiply the transposed design matrix by `values`, which has one entry per row."""
        spans = zip(self.layout.indicators, self.slots)
        indicator_sums = [
            np.bincount(slots, values, span.stop - span.start + 1)[1:]
            for span, slots in spans
        ]
        return np.concatenate([self.monomials() @ values, *indicator_sums])


class BlockMultiplier:
    """Computes `Block.times` for many blocks with the same layout.

    Low-cardinality categories share a lookup table, which is built on the first call.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._effects: LookupTables | None = None

    def __call__(self, block: Block) -> np.ndarray:
        weights, layout = self._weights, block.layout
        if self._effects is None:
            zero_row = np.zeros((1, weights.shape[1]))
            self._effects = LookupTables(
                np.concatenate([zero_row, weights[span]]) for span in layout.indicators
            )
        product = row_products(block.monomials().T, weights[: len(layout.monomials)])
        return self._effects.add_to(product, self._effects.places(block.slots))


@dataclass(frozen=True)
class PackedRows:
    """A DataFrame of packed design matrix rows, with the metadata needed to decode them."""

    frame: DataFrame
    layout: Layout
    target: Target | None

    def labelled(self) -> PackedRows:
        """Filter to rows with a non-null target."""
        return replace(self, frame=self.frame.filter("_actual IS NOT NULL"))

    def only(self, keep: Iterable[str]) -> PackedRows:
        """Select only the `keep` columns and those that `Layout.unpack` reads."""
        numeric_columns = (f"_x{i}" for i in range(self.layout.n_numerics))
        selected_columns = {
            *keep,
            *numeric_columns,
            *(column for column, _, _ in self.layout.bit_fields()),
            "_actual",
            JOINED_COLUMN,
        }
        return replace(
            self,
            frame=project(
                self.frame,
                *(name for name in self.frame.columns if name in selected_columns),
            ),
        )

    def distinct(self) -> PackedRows:
        """Deduplicate the rows, recording each row's number of occurrences in `copies`."""
        return replace(
            self, frame=aggregate(self.frame, self.frame.columns, copies="count(*)")
        )

    def spread(self) -> PackedRows:
        """Ensure at least one partition per core, for work that costs much more than reading the rows."""
        return replace(self, frame=spread(self.frame))

    @contextmanager
    def cached(self) -> Iterator[PackedRows]:
        """Cache the rows in partitions of bounded size, so that multiple passes encode them only once."""
        with default_settings(self.frame.sparkSession, _SMALL_PARTITION_CONF), cached(
            repartition_if_oversized(self.frame)
        ) as cached_df:
            yield replace(self, frame=cached_df)


def pack(
    design: Design,
    df: DataFrame,
    target: Target | None = None,
    keep: Sequence[str] = (),
) -> PackedRows:
    """Encode `df` into packed rows using `design`, retaining only the terms, the target and the `keep` columns."""
    layout = Layout.of(design)
    fields_by_column: dict[str, list[str]] = {}
    for category, (column, shift, _) in enumerate(layout.bit_fields()):
        fields_by_column.setdefault(column, []).append(
            f"shiftleft(bigint({design.slot(category)}), {shift})"
        )
    packed_df = project(
        design.encode(df),
        *keep,
        *(f"_x{i}" for i in range(layout.n_numerics)),
        **{column: " | ".join(fields) for column, fields in fields_by_column.items()},
        _actual=target.actual if target else "double(NULL)",
    )
    return PackedRows(packed_df, layout, target)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles to one binary value, which Spark transfers much faster than an array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 8 * matrix.shape[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def from_binary(values: pa.Array) -> np.ndarray:
    """Deserialize `to_binary` output. Nulls become rows of zeros; if all are null, the matrix has no columns."""
    sizes, (_, offsets, data) = (
        pc.binary_length(values).fill_null(0).to_numpy(),
        values.buffers(),
    )
    matrix = np.zeros((len(values), sizes.max(initial=0) // 8))
    if matrix.size:
        start = np.frombuffer(offsets, np.int32, 1, 4 * values.offset)[0]
        matrix[sizes > 0] = np.frombuffer(data, float, sizes.sum() // 8, start).reshape(
            -1, matrix.shape[1]
        )
    return matrix


def row_products(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `matrix @ weights`.

    BLAS sums in a different order for single-row input, so that row is duplicated to keep results equal for equal rows.
    """
    return (
        (matrix.repeat(2, axis=0) @ weights)[:1]
        if len(matrix) == 1
        else matrix @ weights
    )
