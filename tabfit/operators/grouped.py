"""Fit one regression per group, for any number of groups of any size.

A group's rows can be replaced by the triangular factor of their QR decomposition without changing
any least-squares result, and factors can be stacked and factored again (Demmel et al. 2012,
"Communication-optimal parallel and sequential QR and LU factorizations"). Each task therefore reduces
its large groups to a few rows before the shuffle. Rows of small groups are shuffled unchanged: they
are much smaller than their cross products and avoid the precision loss caused by squaring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.algebra.estimators import ElasticNet
from tabfit.algebra.least_squares import (
    COLLINEARITY_TOLERANCE,
    LeastSquares,
    cholesky_from_rows,
)
from tabfit.algebra.penalised import DenseHessian, minimise_with_l1
from tabfit.frames import project
from tabfit.functions.sql import ident
from tabfit.operators.partitioning import coalesce_batches

# With more input partitions than this, factors are merged in two stages instead of one.
MAX_FAN_IN = 128
# Fraction of the target's sum of squares that can remain after an exact fit due to floating-point error.
_EXACT_FIT_TOLERANCE = 1e-26

# `block` holds a record's flattened rows. Records that aggregate several input rows append two more rows
# with the column minima and maxima. Single-row records omit them, since both equal the row itself.
_RECORD_SCHEMA = "n_terms int, n_seen bigint, n bigint, block array<double>"


@dataclass(frozen=True)
class GroupBatch:
    """A task-local batch of groups with the same number of terms. The first axis indexes groups.

    `rows` has the same cross products as each group's original rows; its columns are the terms, the
    target and a constant 1. `low` and `high` are the minima and maxima of the original columns.
    """

    n: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def n_terms(self) -> int:
        return self.rows.shape[-1] - 2

    @property
    def largest_entries(self) -> np.ndarray:
        """The maximum absolute value of each term."""
        return np.maximum(-self.low, self.high)[:, :-2]

    @property
    def constant(self) -> np.ndarray:
        """A mask of the constant columns, covering the terms followed by the target."""
        return (self.low == self.high)[:, :-1]

    @property
    def centred_squares(self) -> np.ndarray:
        """The sum of squared deviations from the mean for each term, followed by the target."""
        columns = self.rows[:, :, :-1]
        ones = self.rows[:, :, -1:]
        means = (columns * ones).sum(axis=1, keepdims=True) / self.n[:, None, None]
        return np.square(columns - ones * means).sum(axis=1) * ~self.constant

    def least_squares(self, set_aside: np.ndarray | None = None) -> LeastSquares:
        """Regress each group's target on its terms, excluding those flagged in `set_aside`."""
        return LeastSquares.from_factor(
            self._factor(set_aside), self.n, self.centred_squares[:, -1], set_aside
        )

    def shortest_fit(self, set_aside: np.ndarray | None = None) -> LeastSquares:
        """Like `least_squares`, but return the minimum-norm solution and a factor of the Moore-Penrose inverse.

        Both are obtained by projecting the ordinary results onto the row space of the triangular factor.
        """
        factor = self._factor(set_aside)
        solution = LeastSquares.from_factor(
            factor, self.n, self.centred_squares[:, -1], set_aside
        )
        unused = solution.dependent | solution.set_aside
        used_first = np.argsort(unused, axis=-1, kind="stable")
        spanning_vectors = np.take_along_axis(
            factor[:, :-1, :-1], used_first[:, :, None], axis=1
        ).mT
        # Householder reflections preserve the precision of small terms only if the large ones come first.
        magnitude_order = np.argsort(-np.abs(spanning_vectors).max(axis=-1), axis=-1)[
            :, :, None
        ]
        basis = (
            np.linalg.qr(
                np.take_along_axis(spanning_vectors, magnitude_order, axis=1)
            ).Q
            * ~np.sort(unused)[:, None, :]
        )
        basis = np.take_along_axis(basis, np.argsort(magnitude_order, axis=1), axis=1)
        projection = np.where(
            unused.any(axis=-1)[:, None, None], basis @ basis.mT, np.eye(self.n_terms)
        )
        coefficients = (projection @ solution.coefficients[:, :, None])[:, :, 0]
        return replace(
            solution,
            coefficients=coefficients,
            inverse_factor=projection @ solution.inverse_factor,
        )

    def residual_sums(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's sum of residuals and residual sum of squares for `coefficients`."""
        residuals = self.rows[:, :, -2] - np.einsum(
            "ghk,gk->gh", self.rows[:, :, :-2], coefficients
        )
        return (residuals * self.rows[:, :, -1]).sum(axis=1), np.square(residuals).sum(
            axis=1
        )

    def elastic_net(self, model: ElasticNet) -> dict[str, np.ndarray]:
        """Fit `model` to each group. The first term is not penalised; no intercept is added."""
        penalised = np.arange(self.n_terms) > 0
        gram_matrices = (
            np.einsum("ghi,ghj->gij", self.rows, self.rows) / self.n[:, None, None]
        )
        ridge = np.diag(model.l2 * penalised)
        solutions = [
            minimise_with_l1(
                DenseHessian(gram[:-2, :-2] + ridge),
                gram[:-2, -2],
                model.l1 * penalised,
            )
            for gram in gram_matrices
        ]
        coefficients, iterations, converged = map(np.array, zip(*solutions))
        return {
            "coefficients": coefficients,
            "objective": model.objective(
                coefficients, self.residual_sums(coefficients)[1], self.n
            ),
            "iterations": iterations,
            "converged": converged,
        }

    def _factor(self, set_aside: np.ndarray | None) -> np.ndarray:
        columns = self.rows[:, :, :-1].copy()
        if set_aside is not None:
            columns[:, :, :-1] *= ~set_aside[:, None, :]
        return cholesky_from_rows(
            columns,
            np.square(columns).sum(axis=1)
            * ([COLLINEARITY_TOLERANCE] * self.n_terms + [_EXACT_FIT_TOLERANCE]),
        )


def factorise(
    rows: DataFrame, keys: Sequence[str], terms: str, target: str, usable: str = "true"
) -> DataFrame:
    """Reduce `rows` to one record per group and number of terms, as input for `solve_groups`.

    `terms` is an array of doubles. Rows that fail the `usable` predicate are only counted. Each record
    has `n_terms`, the total row count `n_seen` and the usable row count `n`.
    """
    records = project(
        project(rows, *keys, _terms=terms, _target=target, _usable=usable),
        *keys,
        n_terms="size(_terms)",
        n_seen="1L",
        n="if(_usable, 1L, 0L)",
        block="if(_usable, concat(_terms, array(_target, 1D)), array_repeat(0D, size(_terms) + 2))",
    )
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(_RECORD_SCHEMA)]
    )
    group_cols = [*keys, "n_terms"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            yield from (
                _merge_group_records(sub_batch, group_cols)
                for sub_batch in _split_by_width(chunk)
            )

    def sort_and_merge(shuffled_df: DataFrame) -> DataFrame:
        sorted_df = shuffled_df.sortWithinPartitions(*map(ident, group_cols))
        return sorted_df.mapInArrow(
            lambda batches: _merge_sorted_batches(batches, group_cols), schema
        )

    partial_df = records.mapInArrow(pre_aggregate, schema)
    if records.rdd.getNumPartitions() > MAX_FAN_IN:
        partition_bucket = F.expr(f"spark_partition_id() DIV {MAX_FAN_IN}")
        partial_df = sort_and_merge(
            partial_df.repartition(*map(ident, keys), partition_bucket)
        )
    return sort_and_merge(partial_df.repartition(*map(ident, keys)))


def solve_groups(
    factors: DataFrame,
    keep: Sequence[str],
    solve_fn: Callable[[GroupBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `solve_fn` to each group with usable rows and return the `keep` columns followed by the results.

    `schema` describes the result columns. Per-term results become arrays, and NaN becomes null.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_by_width(batch):
                results = solve_fn(_to_group_batch(sub_batch))
                columns = [
                    _to_arrow(results[field.name]).cast(field.type)
                    for field in arrow_schema
                ]
                yield pa.record_batch(
                    [*sub_batch.select(keep).columns, *columns],
                    [*keep, *arrow_schema.names],
                )

    output_schema = StructType(
        [*(factors.schema[name] for name in keep), *result_schema]
    )
    return factors.where("n > 0").mapInArrow(solve_batches, output_schema)


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch], group: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge the records of a partition sorted by group, carrying each batch's last group into the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        records = pa.concat_batches([*pending, batch])
        last_group_start = _find_group_starts(_encode_group_keys(records, group))[-1]
        yield from (
            _merge_group_records(sub_batch, group)
            for sub_batch in _split_by_width(records.slice(0, last_group_start))
        )
        pending = [
            _merge_group_records(records.slice(last_group_start), group).cast(
                batch.schema
            )
        ]
    yield from pending


def _merge_group_records(
    records: pa.RecordBatch, group: Sequence[str]
) -> pa.RecordBatch:
    """Merge equal-width records into one per group, whose block has no more data rows than columns."""
    codes = _encode_group_keys(records, group)
    order = np.lexsort(codes)
    records, starts = records.take(order), _find_group_starts(codes[:, order])
    rows, heights, minima, maxima = _unpack_records(records)
    heights = np.add.reduceat(heights, starts)
    width = rows.shape[1]
    rows = _reduce_tall_blocks(rows, heights)
    heights = np.minimum(heights, width)
    counts = {
        name: np.add.reduceat(np.asarray(records[name]), starts)
        for name in ("n_seen", "n")
    }
    is_multi_row = counts["n_seen"] > 1
    bounds = np.hstack(
        [np.minimum.reduceat(minima, starts), np.maximum.reduceat(maxima, starts)]
    )[is_multi_row]
    rows = np.insert(
        rows,
        np.cumsum(heights)[is_multi_row].repeat(2),
        bounds.reshape(-1, width),
        axis=0,
    )
    keys = {name: records[name].take(starts) for name in group}
    return pa.record_batch(
        {
            **keys,
            **counts,
            "block": _to_list_array(rows, (heights + 2 * is_multi_row) * width),
        }
    )


def _unpack_records(
    records: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack equal-width records into a matrix of rows plus each record's row count, minima and maxima."""
    width = records["n_terms"][0].as_py() + 2
    block_rows = np.asarray(records["block"].flatten()).reshape(-1, width)
    lengths = np.asarray(pc.list_value_length(records["block"])) // width
    is_multi_row = np.asarray(records["n_seen"]) > 1
    is_empty = np.asarray(records["n"]) == 0
    last_row_idx = np.cumsum(lengths) - 1
    minima = block_rows[last_row_idx - is_multi_row]
    maxima = block_rows[last_row_idx]
    minima[is_empty], maxima[is_empty] = np.inf, -np.inf
    rows = np.delete(
        block_rows,
        np.append(last_row_idx[is_multi_row] - 1, last_row_idx[is_multi_row]),
        axis=0,
    )
    return rows, lengths - 2 * is_multi_row, minima, maxima


def _reduce_tall_blocks(rows: np.ndarray, heights: np.ndarray) -> np.ndarray:
    """Replace each block that has more rows than columns with its triangular QR factor."""
    width = rows.shape[1]
    starts = np.cumsum(heights) - heights
    reduced = rows.copy()
    size_buckets = np.where(heights > width, np.ceil(np.log2(heights)), 0)
    for bucket in np.unique(size_buckets[size_buckets > 0]):
        in_bucket = size_buckets == bucket
        factors = np.linalg.qr(
            _pad_and_stack(rows, starts[in_bucket], heights[in_bucket]), mode="r"
        )
        reduced[starts[in_bucket, None] + np.arange(width)] = factors
    return reduced[np.arange(len(rows)) - np.repeat(starts, heights) < width]


def _pad_and_stack(
    rows: np.ndarray, firsts: np.ndarray, heights: np.ndarray
) -> np.ndarray:
    """Stack the row blocks starting at `firsts` into a 3D array, zero-padded to the same height."""
    offsets = np.arange(heights.max())
    stacked = rows.take(firsts[:, None] + offsets, axis=0, mode="clip")
    stacked[offsets >= heights[:, None]] = 0.0
    return stacked


def _to_group_batch(records: pa.RecordBatch) -> GroupBatch:
    rows, heights, minima, maxima = _unpack_records(records)
    return GroupBatch(
        np.asarray(records["n"]),
        _pad_and_stack(rows, np.cumsum(heights) - heights, heights),
        minima,
        maxima,
    )


def _split_by_width(records: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for n_terms in pc.unique(records["n_terms"]):
        yield records.filter(pc.equal(records["n_terms"], n_terms))


def _encode_group_keys(records: pa.RecordBatch, group: Sequence[str]) -> np.ndarray:
    encoded = (
        records[name].dictionary_encode(null_encoding="encode") for name in group
    )
    return np.stack([np.asarray(column.indices) for column in encoded])


def _find_group_starts(codes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), from_pandas=True))


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 2:
        return _to_list_array(values, np.full(len(values), values.shape[1]))
    return pa.array(values, from_pandas=True)
