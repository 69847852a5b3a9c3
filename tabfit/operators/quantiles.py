"""Exact order statistics without sorting.

Each pass counts the values in a bounded number of ordered buckets to locate the bucket containing
each target rank. If that bucket has one distinct value, as it does for counts and codes, the rank
is resolved. Otherwise the next pass splits only that bucket into thousands. Only bucket counts are
shuffled, ties add no cost, and a trillion distinct values take about four passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, collect_to_pandas, project
from tabfit.functions.sql import array, number, numbers

# Logarithmic buckets cover all doubles and put each integer up to 250 in a separate bucket.
INITIAL_BUCKET_EXPR = "floor(signum(value) * ln(1 + abs(value)) * 256)"
_BUCKETS_PER_REFINEMENT = 1 << 14

# Maps the index of each non-empty variable to the `size`, `low` and `high` of its buckets, in order.
Buckets = Mapping[int, pd.DataFrame]


@dataclass
class OrderStatistics:
    """A variable's non-null count and its values at the requested zero-based ranks."""

    n: int = 0
    at: dict[int, float] = field(default_factory=dict)


def exact_quantiles(
    df: DataFrame,
    variables: Mapping[str, str],
    probabilities: Sequence[float],
    weight_expr: str = "1L",
    counted: Buckets | None = None,
) -> dict[str, list[float]]:
    """Compute exact quantiles, interpolated at position p * (n - 1); NaN for variables with no values.

    `variables` maps names to finite-or-null SQL expressions. `weight_expr` is each row's frequency weight.
    Pass bucket counts precomputed with `INITIAL_BUCKET_EXPR` as `counted` to skip the first pass.
    """

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, p: float) -> float:
        if not stats.n:
            return math.nan
        position = p * (stats.n - 1)
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        name: [interpolate(stats, p) for p in probabilities]
        for name, stats in compute_order_statistics(
            df, variables, get_bounding_ranks, weight_expr, counted
        ).items()
    }


def compute_order_statistics(
    df: DataFrame,
    variables: Mapping[str, str],
    get_ranks: Callable[[int], Iterable[int]],
    weight_expr: str = "1L",
    counted: Buckets | None = None,
) -> dict[str, OrderStatistics]:
    """Find each variable's values at the ranks `get_ranks(n)`, where n is its non-null count."""
    values_df = project(
        df,
        **{f"v{i}": expr for i, expr in enumerate(variables.values())},
        copies=weight_expr,
    )
    stats = [OrderStatistics() for _ in variables]
    # Maps (variable index, low, high) to its unresolved ranks, as {global rank: rank within the range}.
    pending_ranges: dict[tuple[int, float, float], dict[int, int]] = {}

    def locate_ranks(
        var_index: int, buckets: pd.DataFrame, target_ranks: Mapping[int, int]
    ) -> None:
        sizes, lows, highs = (
            buckets[name].to_numpy() for name in ("size", "low", "high")
        )
        cumulative_sizes = np.cumsum(sizes)
        for rank, local_rank in target_ranks.items():
            bucket_index = np.searchsorted(cumulative_sizes, local_rank, side="right")
            offset = int(
                local_rank - cumulative_sizes[bucket_index] + sizes[bucket_index]
            )
            if offset == 0 or lows[bucket_index] == highs[bucket_index]:
                stats[var_index].at[rank] = float(lows[bucket_index])
            elif offset == sizes[bucket_index] - 1:
                stats[var_index].at[rank] = float(highs[bucket_index])
            else:
                pending_ranges.setdefault(
                    (var_index, lows[bucket_index], highs[bucket_index]), {}
                )[rank] = offset

    if counted is None:
        counted = _count_buckets(values_df, values_df.columns[:-1], INITIAL_BUCKET_EXPR)
    for var_index, buckets in counted.items():
        stats[var_index].n = int(buckets["size"].sum())
        locate_ranks(
            var_index, buckets, {rank: rank for rank in get_ranks(stats[var_index].n)}
        )

    while pending_ranges:
        ranges, target_ranks = zip(*pending_ranges.items())
        pending_ranges.clear()
        for range_index, buckets in _refine_buckets(values_df, ranges).items():
            locate_ranks(ranges[range_index][0], buckets, target_ranks[range_index])
    return dict(zip(variables, stats))


def _refine_buckets(
    values_df: DataFrame, ranges: Sequence[tuple[int, float, float]]
) -> dict[int, pd.DataFrame]:
    in_range_exprs = [
        f"if(v{var_index} BETWEEN {number(low)} AND {number(high)}, v{var_index}, NULL)"
        for var_index, low, high in ranges
    ]
    lows = numbers(low for _, low, _ in ranges)
    widths = numbers(high - low for _, low, high in ranges)
    bucket_expr = (
        f"floor((value - {lows}[slot]) / {widths}[slot] * {_BUCKETS_PER_REFINEMENT})"
    )
    return _count_buckets(values_df, in_range_exprs, bucket_expr)


def _count_buckets(
    values_df: DataFrame, value_exprs: Sequence[str], bucket_expr: str
) -> dict[int, pd.DataFrame]:
    """Return the size, min and max per bucket for each of `value_exprs` with non-null values, keyed by index."""
    if not value_exprs:
        return {}
    long_df = values_df.selectExpr(
        "copies", f"posexplode({array(value_exprs)}) AS (slot, value)"
    )
    bucketed_df = extend(long_df.where("value IS NOT NULL"), bucket=bucket_expr)
    counts_df = aggregate(
        bucketed_df,
        ["slot", "bucket"],
        size="sum(copies)",
        low="min(value)",
        high="max(value)",
    )
    return dict(
        iter(collect_to_pandas(counts_df).sort_values("bucket").groupby("slot"))
    )
