"""The fill, profile and scale that preparation freezes for each numeric feature."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, collect_to_pandas
from tabfit.functions import aggregates
from tabfit.functions.sql import array, number
from tabfit.functions.values import finite, to_log
from tabfit.operators.quantiles import INITIAL_BUCKET_EXPR, Buckets, exact_quantiles


class NumericRequest(NamedTuple):
    """Learn `column` from the rows that meet `within`; `log` scales its logarithm instead."""

    column: str
    log: bool = True
    within: str = "true"


@dataclass(frozen=True)
class NumericState:
    """What was learned about one numeric, with its gaps filled by the median.

    `mean` and the sample deviation `std` describe the raw values. `scaler_mean` and the population
    deviation `scaler_std` describe them as they enter a design; a deviation of 0 is stored as 1.
    """

    feature: str
    log: bool
    n_missing: int
    median: float
    mean: float | None
    std: float | None
    scaler_mean: float
    scaler_std: float

    def prepared(self, scale: bool = True) -> str:
        """The expression that fills the column, takes its logarithm if asked to, and scales it."""
        value = filled(self.feature, self.median)
        value = f"log1p(greatest({value}, 0D))" if self.log else value
        return (
            z_score_expr(value, self.scaler_mean, self.scaler_std) if scale else value
        )

    def prepare(self, values: np.ndarray, scale: bool = True) -> np.ndarray:
        """`prepared`, inside a task."""
        values = np.where(np.isfinite(values), values, self.median)
        values = np.log1p(np.maximum(values, 0)) if self.log else values
        return (values - self.scaler_mean) / self.scaler_std if scale else values


def filled(column: str, fill: float | None) -> str:
    """A column with `fill` in place of null and non-finite values."""
    return f"coalesce({finite(column)}, {number(fill)})"


def z_score_expr(value: str, mean: float, deviation: float) -> str:
    """A z-score; a deviation of 0 counts as 1."""
    return f"(({value} - {number(mean)}) / {number(deviation or 1.0)})"


def compute_medians(
    rows: DataFrame, values: Sequence[str], counted: Buckets | None = None
) -> list[float]:
    """The exact median of each expression, or 0 where it has no values; see `quantiles` for `counted`."""
    medians = exact_quantiles(
        rows, {str(i): value for i, value in enumerate(values)}, [0.5], counted=counted
    )
    return [0.0 if math.isnan(median) else median for (median,) in medians.values()]


def fit_numeric_states(
    rows: DataFrame, requests: Sequence[NumericRequest]
) -> list[NumericState]:
    """Learn all requests together.

    The pass that starts the search for the medians also takes the moments of the present values in each of
    its buckets. The buckets are pooled, and the filled values merged in, afterwards.
    """
    if not requests:
        return []
    values = [
        f"if({request.within}, {finite(request.column)}, NULL)" for request in requests
    ]
    buckets = _bucket_moments(rows, requests)
    sizes = buckets.groupby("slot")["n"].sum()
    present = dict(iter(buckets[buckets["size"] > 0].groupby("slot")))
    return [
        _build_numeric_state(
            request, median, int(sizes.get(slot, 0)), present.get(slot)
        )
        for slot, (request, median) in enumerate(
            zip(requests, compute_medians(rows, values, present))
        )
    ]


def _bucket_moments(
    rows: DataFrame, requests: Sequence[NumericRequest]
) -> pd.DataFrame:
    """Per `slot` (a place in `requests`) and bucket: `n` rows, of which `size` have a value, and their moments."""
    # Null marks the rows outside a request, and NaN its gaps.
    values = array(
        f"if({own.within}, coalesce({finite(own.column)}, double('nan')), NULL)"
        for own in requests
    )
    long = rows.selectExpr(f"posexplode({values}) AS (slot, marked)").where(
        "marked IS NOT NULL"
    )
    entering = (
        f"if({array(own.log for own in requests)}[slot], {to_log('value')}, value)"
    )
    moments = aggregate(
        extend(
            extend(long, value="nanvl(marked, NULL)"),
            entering=entering,
            bucket=INITIAL_BUCKET_EXPR,
        ),
        ["slot", "bucket"],
        n="count(*)",
        size="count(value)",
        low="min(value)",
        high="max(value)",
        raw_mean=aggregates.mean("value"),
        raw_variance=aggregates.variance("value"),
        entering_mean=aggregates.mean("entering"),
        entering_variance=aggregates.variance("entering"),
    )
    return collect_to_pandas(moments).sort_values("bucket")


def _pool_moments(buckets: pd.DataFrame, name: str) -> tuple[float, float]:
    """The mean and population variance over all buckets; exactly the value and 0 if it is constant."""
    sizes, means, variances = (
        buckets[column].to_numpy()
        for column in ("size", f"{name}_mean", f"{name}_variance")
    )
    mean = means[0] if (means == means[0]).all() else np.average(means, weights=sizes)
    return float(mean), float(
        np.average(variances + (means - mean) ** 2, weights=sizes)
    )


def _build_numeric_state(
    request: NumericRequest, median: float, n: int, buckets: pd.DataFrame | None
) -> NumericState:
    if not n:
        return NumericState(
            request.column, request.log, 0, median, None, None, 0.0, 1.0
        )
    present = 0 if buckets is None else int(buckets["size"].sum())

    def with_fills(name: str, fill: float) -> tuple[float, float]:
        mean, variance = _pool_moments(buckets, name) if present else (fill, 0.0)
        if not variance:
            return mean, 0.0
        share, gap = (n - present) / n, fill - mean
        return mean + share * gap, (1 - share) * (variance + share * gap**2)

    mean, variance = with_fills("raw", median)
    entering_fill = math.log1p(max(median, 0)) if request.log else median
    scaler_mean, scaler_variance = with_fills("entering", entering_fill)
    return NumericState(
        feature=request.column,
        log=request.log,
        n_missing=n - present,
        median=median,
        mean=mean,
        std=math.sqrt(variance * n / (n - 1)) if n > 1 else None,
        scaler_mean=scaler_mean,
        scaler_std=math.sqrt(scaler_variance) or 1.0,
    )
