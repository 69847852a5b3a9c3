"""Ridge regression for designs too wide even for sparse cross products, such as IDs used as categories.

The conjugate gradient method solves the same normal equations using only products of X'X with a vector.
Each product takes one pass over the cached rows, and memory is linear rather than quadratic in the term count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa

from tabfit.algebra.estimators import Fit, Ridge
from tabfit.algebra.penalised import conjugate_gradients
from tabfit.frames import aggregate, collect_to_pandas
from tabfit.operators.packed import Block, PackedRows
from tabfit.operators.partitioning import coalesce_batches


def fit_wide_ridge(packed: PackedRows, ridge: Ridge) -> Fit:
    """Fit `ridge`, whose penalty must be positive. Typically takes a few dozen passes over the data."""
    n_terms = packed.layout.n_terms
    target = packed.target
    penalties = np.full(n_terms, ridge.penalty)
    penalties[0] *= ridge.penalise_intercept

    with packed.cached() as rows:
        diagonal = _sum_over_rows(rows, _squared_terms) + penalties
        if not diagonal[0]:
            return Fit(
                np.full(n_terms, np.nan), None, "there are no rows", converged=False
            )
        # Centre the response so the solver only has to fit the variation around the mean.
        mean = aggregate(
            rows.frame,
            mean=f"nvl(avg({replace(target, column='_actual').response}), 0)",
        ).first()["mean"]
        rhs = _sum_over_rows(
            rows,
            lambda block: block.transposed_times(target.responses(block.actual) - mean),
        )
        rhs[0] -= penalties[0] * mean
        coefficients, n_iter = conjugate_gradients(
            lambda vec: _gram_times(rows, vec) + penalties * vec, diagonal, rhs
        )
    coefficients[0] += mean
    return Fit(coefficients, n_terms, iterations=n_iter)


def _gram_times(rows: PackedRows, vector: np.ndarray) -> np.ndarray:
    return _sum_over_rows(
        rows, lambda block: block.transposed_times(block.times(vector[:, None])[:, 0])
    )


def _squared_terms(block: Block) -> np.ndarray:
    sums_of_squares = block.transposed_times(np.ones(len(block)))
    sums_of_squares[: len(block.layout.monomials)] = np.square(block.monomials()).sum(
        axis=1
    )
    return sums_of_squares


def _sum_over_rows(
    rows: PackedRows, sum_block: Callable[[Block], np.ndarray]
) -> np.ndarray:
    layout = rows.layout

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (sum_block(layout.unpack(chunk)) for chunk in coalesce_batches(batches)),
            np.zeros(layout.n_terms),
        )
        positions = np.flatnonzero(sums)
        yield pa.record_batch({"position": positions, "total": sums[positions]})

    partial_sums_df = rows.frame.mapInArrow(
        sum_partition, "position bigint, total double"
    )
    totals = collect_to_pandas(
        aggregate(partial_sums_df, ["position"], total="sum(total)")
    )
    return np.bincount(totals["position"], totals["total"], layout.n_terms)
