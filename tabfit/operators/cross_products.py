"""Compute a linear model's sufficient statistics (the cross products of its terms) in a single pass.

Each chunk is centred on its own medians, and partial sums can be merged regardless of origin. This avoids losing
precision when numeric features or the target are far from 0, and an outlier only affects its own fold's precision.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from tabfit.algebra.moments import Moments, SufficientStats
from tabfit.algebra.sparse_moments import SparseMoments
from tabfit.frames import aggregate, extend
from tabfit.operators.packed import Layout, PackedRows, FoldKey, Target
from tabfit.operators.partitioning import coalesce_batches
from tabfit.operators.summaries import summarise

# Use a dense matrix for up to this many indicators; above that, store sums only for co-occurring levels.
MAX_DENSE_INDICATORS = 512

# The fold column added by `with_single_fold`.
SINGLE_FOLD_SCHEME = "_everything"


@dataclass(frozen=True)
class FoldMoments:
    """Per-fold moments for a set of fold schemes. A scheme is a column of fold numbers."""

    parts: dict[FoldKey, SufficientStats]
    layout: Layout

    @classmethod
    def collect(cls, packed: PackedRows, schemes: Sequence[str]) -> FoldMoments:
        return cls(moments_by_part(packed, schemes), packed.layout)

    @property
    def n_terms(self) -> int:
        return self.layout.n_terms

    def folds(self, scheme: str) -> list[int]:
        return sorted(fold for column, fold in self.parts if column == scheme)

    def training(self, scheme: str, held_out: int | None = None) -> SufficientStats:
        """Sum the moments of all folds in `scheme`, excluding `held_out` if given."""
        training_moments = (
            self.parts[scheme, fold] for fold in self.folds(scheme) if fold != held_out
        )
        return sum(training_moments, moments_from_entries(self.layout))


def cross_products(packed: PackedRows) -> DataFrame:
    """Return the non-zero uncentred cross products as (`i`, `j`, `total`) for i <= j. The target has the last index."""
    layout, target = packed.layout, packed.target

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            for _, sums in _chunk_sums(
                layout, target, chunk, [SINGLE_FOLD_SCHEME], centred=False
            ):
                yield pa.record_batch(
                    sums.entries(),
                    schema=pa.schema({"i": "int32", "j": "int32", "total": "f8"}),
                )

    partial_sums_df = with_single_fold(packed).frame.mapInArrow(
        compute_entries, "i int, j int, total double"
    )
    return aggregate(partial_sums_df, ["i", "j"], total="sum(total)").where(
        "total != 0"
    )


def design_moments(packed: PackedRows) -> SufficientStats:
    """Compute the moments of all rows."""
    fold_moments = moments_by_part(with_single_fold(packed), [SINGLE_FOLD_SCHEME])
    return fold_moments.get(
        (SINGLE_FOLD_SCHEME, 0), moments_from_entries(packed.layout)
    )


def moments_by_part(
    packed: PackedRows, columns: Sequence[str]
) -> dict[FoldKey, SufficientStats]:
    """Compute the moments of every fold (or other group) in each of `columns`, in a single pass.

    A row with a null in a column belongs to none of that column's groups.
    """
    layout, target = packed.layout, packed.target
    moments_type = Moments if is_narrow(layout) else SparseMoments
    fold_moments = summarise(
        packed.frame,
        lambda chunk: _chunk_sums(layout, target, chunk, columns),
        moments_type,
    )
    return {
        (columns[column_index], fold): fold_moments[column_index, fold]
        for column_index, fold in sorted(fold_moments)
    }


def moments_from_entries(
    layout: Layout,
    sums: Mapping[str, ArrayLike] | None = None,
    origin: np.ndarray | float = 0.0,
) -> SufficientStats:
    """Build moments from `SufficientStats.entries`, summing duplicates. Return empty moments if there are no entries."""
    i, j, total = (
        np.zeros((3, 0), int)
        if sums is None
        else (np.asarray(sums[name]) for name in ("i", "j", "total"))
    )
    if is_narrow(layout):
        upper = Moments.empty(layout.n_terms).gram
        np.add.at(upper, (np.minimum(i, j), np.maximum(i, j)), total)
        return Moments(upper + np.triu(upper, 1).T, origin)
    is_exclusive = np.zeros(layout.n_terms + 1, bool)
    is_exclusive[layout.indicators[layout.widest]] = True
    return SparseMoments.from_entries(i, j, total, is_exclusive, origin)


def is_narrow(layout: Layout) -> bool:
    """Return whether the design has few enough indicators to use a dense Gram matrix."""
    return layout.n_terms - len(layout.monomials) <= MAX_DENSE_INDICATORS


def with_single_fold(packed: PackedRows) -> PackedRows:
    """Assign every row to fold 0 of `SINGLE_FOLD_SCHEME`."""
    return replace(packed, frame=extend(packed.frame, **{SINGLE_FOLD_SCHEME: "0"}))


def _chunk_sums(
    layout: Layout,
    target: Target,
    chunk: pa.RecordBatch,
    columns: Sequence[str],
    centred: bool = True,
) -> Iterator[tuple[tuple[int, int], SufficientStats]]:
    """Yield the moments of each fold in a chunk, keyed by (column index, fold)."""
    block = layout.unpack(chunk)
    origin = np.zeros(layout.n_terms)
    dense = np.vstack([block.monomials(), target.responses(block.actual)])
    if centred:
        medians = np.partition(dense[1:], len(block) // 2)[:, len(block) // 2]
        origin[[*range(len(medians) - 1), -1]] = medians
        dense[1:] -= medians[:, None]

    if is_narrow(layout):
        totals: dict[tuple[int, int], np.ndarray] = defaultdict(float)
        for fold_keys, row_indices in _group_rows_by_parts(chunk, columns):
            products = _upper_products(
                layout,
                dense.take(row_indices, axis=1),
                block.slots.take(row_indices, axis=1),
            )
            for fold_key in fold_keys:
                totals[fold_key] += products
        yield from (
            (fold_key, Moments(upper + np.triu(upper, 1).T, origin))
            for fold_key, upper in totals.items()
        )
        return
    for column_index, column in enumerate(columns):
        for ((_, fold),), row_indices in _group_rows_by_parts(chunk, [column]):
            entries = _sparse_products(
                layout,
                dense.take(row_indices, axis=1),
                block.slots.take(row_indices, axis=1),
            )
            sums = dict(zip(("i", "j", "total"), map(np.concatenate, zip(*entries))))
            yield (column_index, fold), moments_from_entries(layout, sums, origin)


def _group_rows_by_parts(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Group rows with identical fold assignments so that each row is aggregated only once."""
    labels = np.stack([np.asarray(batch[column].fill_null(-1)) for column in columns])
    order = np.lexsort(labels)
    boundaries = np.flatnonzero(np.diff(labels[:, order]).any(axis=0)) + 1
    for row_indices in np.split(order, boundaries):
        fold_keys = [
            (column_index, fold)
            for column_index, fold in enumerate(labels[:, row_indices[0]])
            if fold >= 0
        ]
        if fold_keys:
            yield fold_keys, row_indices


def _upper_products(
    layout: Layout, dense: np.ndarray, all_slots: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix, using counts instead of multiplication for indicators."""
    products = np.zeros((layout.n_terms + 1, layout.n_terms + 1))
    dense_indices = [*range(len(layout.monomials)), layout.n_terms]
    products[np.ix_(dense_indices, dense_indices)] = np.triu(dense @ dense.T)
    for span, slots in zip(layout.indicators, all_slots):
        sums = np.stack(
            [
                np.bincount(slots, values, span.stop - span.start + 1)[1:]
                for values in dense[1:]
            ]
        )
        products[1 : len(dense) - 1, span], products[span, -1] = sums[:-1], sums[-1]
    groups = _merge_categories(layout, all_slots)
    for index, (span, codes, sizes) in enumerate(groups):
        for other_span, other_codes, other_sizes in groups[index:]:
            size = math.prod(sizes)
            other_size = math.prod(other_sizes)
            pair_counts = np.bincount(
                codes * other_size + other_codes, minlength=size * other_size
            ).reshape(size, other_size)
            products[span, other_span] = _marginalise_counts(
                _marginalise_counts(pair_counts, sizes).T, other_sizes
            ).T
        products[span, span] = np.triu(products[span, span])
        products[0, span] = products.diagonal()[span]
    return products


def _merge_categories(
    layout: Layout, all_slots: np.ndarray
) -> list[tuple[slice, np.ndarray, tuple[int, ...]]]:
    """Merge adjacent low-cardinality categoricals into (indicator slice, combined code per row, slot counts) groups.

    The contingency table of two merged groups has no more cells than there are rows, so processing it is cheap
    compared with counting the rows.
    """
    groups = []
    for span, slots in zip(layout.indicators, all_slots):
        size = span.stop - span.start + 1
        if groups and (math.prod(groups[-1][2]) * size) ** 2 <= len(slots):
            previous_span, codes, sizes = groups.pop()
            groups.append(
                (
                    slice(previous_span.start, span.stop),
                    codes * size + slots,
                    (*sizes, size),
                )
            )
        else:
            groups.append((span, slots, (size,)))
    return groups


def _marginalise_counts(counts: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """Reduce joint counts (one row per slot combination) to marginal counts (one row per indicator)."""
    if len(sizes) == 1:
        return counts[1:]
    joint_counts = counts.reshape(*sizes, counts.shape[1])
    axes = range(len(sizes))
    return np.concatenate(
        [
            joint_counts.sum(tuple(other for other in axes if other != axis))[1:]
            for axis in axes
        ]
    )


def _sparse_products(
    layout: Layout, dense: np.ndarray, all_slots: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the Gram matrix's upper triangle as COO arrays (i, j, total). Memory scales with rows, not cardinality."""
    dense_indices = np.append(np.arange(len(dense) - 1), layout.n_terms)
    i, j = np.triu_indices(len(dense))
    yield dense_indices[i], dense_indices[j], (dense @ dense.T)[i, j]
    encoded_columns = []
    for span, slots in zip(layout.indicators, all_slots):
        codes, unique_slots = pd.factorize(slots)
        terms = np.where(unique_slots > 0, unique_slots + span.start - 1, -1)
        for dense_index, values in zip(dense_indices, dense):
            indicator_terms = terms[terms > 0]
            yield np.minimum(indicator_terms, dense_index), np.maximum(
                indicator_terms, dense_index
            ), np.bincount(codes, values)[terms > 0]
        encoded_columns.append((codes, terms))
        for other_codes, other_terms in encoded_columns:
            pair_codes, counts = np.unique(
                other_codes * len(terms) + codes, return_counts=True
            )
            i = other_terms[pair_codes // len(terms)]
            j = terms[pair_codes % len(terms)]
            is_indicator_pair = (i > 0) & (j > 0)
            yield i[is_indicator_pair], j[is_indicator_pair], counts[is_indicator_pair]
