"""Reproducible splits, folds and samples of exact size.

Rows are ordered by the MD5 digest of `<seed>:<id>`, then by id, and divided into contiguous splits.
This needs no sort or shuffle of the table. Counting digest prefixes finds the few boundary keys,
and each row is then assigned to a split by comparing its key with those boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, collect_to_pandas, project
from tabfit.functions.sql import ident, text
from tabfit.operators.ordering import with_running_totals
from tabfit.operators.partitioning import repeat_rows
from tabfit.session import checkpoint

SEED = 42
_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3

RunSizes = Callable[[int], list[int]]


@dataclass(frozen=True)
class SplitSpec:
    """Specifies how to divide the ordered rows into contiguous splits, numbered from 0.

    `sizes` returns the split sizes for n rows, and the `within` predicate selects the rows to split.
    If `limit` is set, only the first `limit` rows of each split are assigned. All other rows get null.
    """

    sizes: RunSizes
    within: str = "true"
    limit: int | None = None


@dataclass
class _SplitBoundary:
    """End of the row range labelled `label`, at offset `skip` among the rows with the prefix `key`.

    `key` is None for a range that extends to the last row.
    """

    cut: int
    label: str
    skip: int
    key: str | None = ""


def balanced_folds(k: int) -> RunSizes:
    """Split into `k` folds whose sizes differ by at most one, with the larger folds first."""

    def compute_sizes(n: int) -> list[int]:
        size = _fold_size(n, k)
        return [size + (fold < n % k) for fold in range(k)]

    return compute_sizes


def folds_with_remainder_last(k: int) -> RunSizes:
    """Split into `k` folds of equal size, adding the remainder to the last fold."""
    return lambda n: [_fold_size(n, k)] * (k - 1) + [n // k + n % k]


def fractional_split(fraction: float) -> RunSizes:
    """Split in two: exactly floor(fraction * n) rows, and the rest."""
    if not 0 <= fraction <= 1:
        raise ValueError("a share must lie between 0 and 1")

    def compute_sizes(n: int) -> list[int]:
        first_size = math.floor(Fraction(str(fraction)) * n)
        return [first_size, n - first_size]

    return compute_sizes


def nested_split(outer: RunSizes, inner: RunSizes) -> RunSizes:
    """Subdivide the first split of `outer` using `inner`."""
    return lambda n: inner(outer(n)[0])


def order_key(id_column: str, seed: int = SEED) -> str:
    """Return the SQL expression for the sort key: the seeded digest followed by the id."""
    id_expr = _id_text(id_column)
    return f"concat(md5(concat('{seed}:', {id_expr})), {id_expr})"


def assign_splits(
    df: DataFrame, id_column: str, specs: Mapping[str, SplitSpec], seed: int = SEED
) -> DataFrame:
    """Append a column of split numbers for each entry in `specs`.

    Rows with duplicate ids are interchangeable. If a boundary falls among them, they are divided
    across it so that the split sizes stay exact.
    """
    keyed = extend(df, _key=order_key(id_column, seed))
    boundaries = _find_boundaries(keyed, list(specs.values()))
    tied_boundaries = [boundary for boundary in boundaries if boundary.skip]
    if tied_boundaries:
        predicates = {
            boundary.cut: list(specs.values())[boundary.cut].within
            for boundary in tied_boundaries
        }
        keyed = _number_duplicates(
            keyed, id_column, {boundary.key for boundary in tied_boundaries}, predicates
        )

    split_exprs = {}
    for index, (name, spec) in enumerate(specs.items()):
        branches = [
            f"WHEN {_before(b)} THEN {b.label}" for b in boundaries if b.cut == index
        ]
        split_exprs[name] = (
            f"int(if({spec.within}, CASE {' '.join(branches)} END, NULL))"
        )
    return project(
        keyed, *(name for name in df.columns if name not in split_exprs), **split_exprs
    )


def with_folds(df: DataFrame, id_column: str, k: int, seed: int = SEED) -> DataFrame:
    """Append a `fold` column that assigns each row to one of `k` balanced folds."""
    return assign_splits(df, id_column, {"fold": SplitSpec(balanced_folds(k))}, seed)


def inner_fold_columns(outer_folds: int) -> list[str]:
    """Return the names of the columns that `with_inner_folds` appends, one per outer fold."""
    return [f"inner_{fold}" for fold in range(outer_folds)]


def with_inner_folds(
    df: DataFrame,
    id_column: str,
    outer_folds: int,
    k: int,
    seed: int = SEED + 1,
    outer_column: str = "fold",
) -> DataFrame:
    """For each fold in `outer_column`, split the rows outside it into `k` balanced inner folds."""
    specs = {
        name: SplitSpec(balanced_folds(k), within=f"{outer_column} != {fold}")
        for fold, name in enumerate(inner_fold_columns(outer_folds))
    }
    return assign_splits(df, id_column, specs, seed)


def sample_rows(
    df: DataFrame, id_column: str, size: int, seed: int = SEED
) -> DataFrame:
    """Return the first `size` rows in hash order, or all if there are fewer, with their `sample_rank`.

    A single pass selects each task's top rows; only those are shuffled and ranked.
    """
    sample_df = extend(df, _key=order_key(id_column, seed)).orderBy("_key").limit(size)
    return project(
        sample_df,
        sample_rank="row_number() OVER (PARTITION BY length(_key) > 0 ORDER BY _key)",
        **{name: ident(name) for name in df.columns},
    )


def _fold_size(n: int, k: int) -> int:
    if not 2 <= k <= n:
        raise ValueError(
            f"cannot make {k} folds of {n} rows: need at least 2, and a row for each"
        )
    return n // k


def _id_text(id_column: str) -> str:
    return f"coalesce(CAST({ident(id_column)} AS STRING), '')"


def _before(boundary: _SplitBoundary) -> str:
    if boundary.key is None:
        return "true"
    key = text(boundary.key)
    if boundary.skip:
        return (
            f"(_key < {key} OR _key = {key} AND _copy_{boundary.cut} < {boundary.skip})"
        )
    return f"_key < {key}"


def _find_boundaries(
    keyed: DataFrame, specs: Sequence[SplitSpec]
) -> list[_SplitBoundary]:
    """Extend each boundary's key prefix until it is a full key or the offset within the prefix is 0."""
    digits: int | None = _DIGITS_PER_PASS
    counts = _count_prefixes(keyed, specs, digits)
    n_rows = counts["n"].sum()
    totals = [int(counts[f"n{index}"].sum()) for index in range(len(specs))]
    boundaries = [
        (
            _SplitBoundary(index, label, end)
            if end < totals[index]
            else _SplitBoundary(index, label, 0, None)
        )
        for index, spec in enumerate(specs)
        for label, end in _label_end_offsets(spec, totals[index])
    ]
    while True:
        for boundary in boundaries:
            if boundary.skip:
                _refine_boundary(boundary, counts)
        prefixes = sorted({boundary.key for boundary in boundaries if boundary.skip})
        if not prefixes or digits is None:
            return boundaries
        candidates = keyed.where(
            f"substring(_key, 1, {digits}) IN ({', '.join(map(text, prefixes))})"
        )
        # Digests of distinct ids are uniformly distributed, so this bounds the number of keys per prefix.
        use_full_keys = n_rows <= 16 ** (digits + _DIGITS_PER_PASS)
        digits = None if use_full_keys else digits + _DIGITS_PER_PASS
        counts = _count_prefixes(candidates, specs, digits)


def _label_end_offsets(spec: SplitSpec, n: int) -> list[tuple[str, int]]:
    """Return the label and end offset of each row range in `spec`, in order."""
    sizes = spec.sizes(n)
    ranges = []
    for split, (size, end) in enumerate(zip(sizes, accumulate(sizes))):
        if spec.limit is not None and size > spec.limit:
            ranges += [(str(split), end - size + spec.limit), ("NULL", end)]
        else:
            ranges.append((str(split), end))
    return ranges


def _count_prefixes(
    keyed: DataFrame, specs: Sequence[SplitSpec], digits: int | None
) -> pd.DataFrame:
    prefixed = extend(
        keyed, _prefix=f"substring(_key, 1, {digits})" if digits else "_key"
    )
    counts = {
        f"n{index}": f"count_if({spec.within})" for index, spec in enumerate(specs)
    }
    return collect_to_pandas(
        aggregate(prefixed, ["_prefix"], n="count(*)", **counts)
    ).sort_values("_prefix")


def _refine_boundary(boundary: _SplitBoundary, counts: pd.DataFrame) -> None:
    prefixes = counts["_prefix"].to_numpy()
    sizes = counts[f"n{boundary.cut}"].to_numpy()
    start = np.searchsorted(prefixes, boundary.key)
    ends = np.cumsum(sizes[start:])
    index = np.searchsorted(ends, boundary.skip, side="right")
    boundary.key = prefixes[start + index]
    boundary.skip -= int(ends[index] - sizes[start + index])


def _number_duplicates(
    keyed: DataFrame, id_column: str, keys: set[str], predicates: Mapping[int, str]
) -> DataFrame:
    """Add `_copy_<index>` to rows with one of `keys`: their row number per key, among the rows that spec selects.

    Identical rows are aggregated to a count and then expanded again rather than collected, so the
    numbering is deterministic across retries and tolerates any amount of key skew.
    """
    ids = ", ".join(text(key[_DIGEST_LENGTH:]) for key in sorted(keys))
    is_boundary_id = f"{_id_text(id_column)} IN ({ids})"
    distinct = aggregate(keyed.where(is_boundary_id), keyed.columns, _copies="count(*)")
    counts = {
        f"_end_{index}": f"if({predicate}, _copies, 0)"
        for index, predicate in predicates.items()
    }
    order_by = [name for name in keyed.columns if name != "_key"]
    expanded = repeat_rows(
        checkpoint(with_running_totals(distinct, "_key", order_by, counts)),
        "_copies",
        "_nth",
    )
    row_numbers = {
        f"_copy_{index}": f"_end_{index} - _copies + _nth" for index in predicates
    }
    numbered = project(expanded, *keyed.columns, **row_numbers)
    return keyed.where(f"NOT ({is_boundary_id})").unionByName(
        numbered, allowMissingColumns=True
    )
