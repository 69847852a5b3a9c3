"""Streaming aggregations by UTC day.

`fit_regressions` and the `compute_*` functions use no watermark: a row counts towards its event day however
late it arrives. They also work on batch DataFrames.
The `run_*_stream` functions emit each closed day once and evict its state; see `windows`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tabfit.algebra.moments import Moments
from tabfit.frames import aggregate, extend, project
from tabfit.functions import aggregates
from tabfit.functions.sql import array, ident, numbers, struct, texts
from tabfit.functions.values import finite
from tabfit.operators.numerics import NumericState
from tabfit.operators.regression import Formula
from tabfit.streaming.windows import WindowAggregator, TumblingWindows

_SECONDS_PER_DAY = 86_400


def fit_regressions(df: DataFrame, time_column: str, formula: Formula) -> DataFrame:
    """Fit a least-squares regression per `day`, returning `n`, `success`, `coefficients`, `sigma2` and `r2`."""
    return _solve_regressions(
        aggregate(
            _with_utc_day(formula.usable(df), time_column),
            ["day"],
            n="count(*)",
            sums=formula.sums,
        )
    )


def run_regression_stream(
    folder: str, stream: DataFrame, windows: TumblingWindows, formula: Formula
) -> DataFrame:
    """Aggregate the stream's usable rows into `folder`, and return each closed day's regression fit and `n_late`."""
    aggregator = WindowAggregator(
        folder, formula.usable(stream), windows, {"sums": formula.sums}
    )
    aggregator.run()
    sums_expr = (
        f"coalesce(sums, {numbers(Moments.empty(len(formula.terms)).centred())})"
    )
    return _solve_regressions(
        project(
            _with_utc_day(aggregator.read(), "window_start"),
            "day",
            "n_on_time",
            "n_late",
            sums=sums_expr,
        )
    )


def compute_drift(
    df: DataFrame, time_column: str, profile: Sequence[NumericState]
) -> DataFrame:
    """Compute each numeric feature's daily null rate, mean, standard deviation and `shift` from `profile`."""
    daily_df = aggregate(
        _with_utc_day(df, time_column),
        ["day"],
        n_messages="count(*)",
        numerics=_numeric_stats_expr(profile),
    )
    return _compare_to_profile(daily_df, profile)


def run_drift_stream(
    folder: str,
    stream: DataFrame,
    windows: TumblingWindows,
    profile: Sequence[NumericState],
) -> DataFrame:
    """Aggregate the stream into `folder`, and return each closed day's drift metrics and `n_late`."""
    aggregator = WindowAggregator(
        folder, stream, windows, {"numerics": _numeric_stats_expr(profile)}
    )
    aggregator.run()
    return _compare_to_profile(
        _with_utc_day(aggregator.read(), "window_start").select(
            "day", "n_on_time", "n_late", "numerics"
        ),
        profile,
    )


def compute_error_metrics(
    df: DataFrame, time_column: str, label_column: str, prediction_column: str
) -> DataFrame:
    """Compute the total and labelled row counts per `day`, with error metrics over the labelled rows."""
    return aggregate(
        _with_utc_day(df, time_column),
        ["day"],
        n_messages="count(*)",
        n_labelled=f"count({ident(label_column)})",
        **aggregates.error_metrics(ident(label_column), ident(prediction_column)),
    )


def _solve_regressions(daily_df: DataFrame) -> DataFrame:
    """Replace each day's sufficient statistics (`sums`) with its least-squares fit."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            summaries = [
                Moments.from_centred(sums).least_squares().summary()
                for sums in batch["sums"]
            ]
            records = [
                {name: value.tolist() for name, value in summary.items()}
                for summary in summaries
            ]
            yield batch.drop(columns="sums").join(pd.DataFrame(records))

    passthrough_schema = ", ".join(map(" ".join, daily_df.drop("sums").dtypes))
    return daily_df.mapInPandas(
        solve,
        f"{passthrough_schema}, success boolean, coefficients array<double>, sigma2 double, r2 double",
    )


def _numeric_stats_expr(profile: Sequence[NumericState]) -> str:
    def build_stats_struct(expr: str) -> str:
        null_rate = f"count_if({expr} IS NULL) / count(*)"
        return struct(
            null_rate=null_rate,
            mean=aggregates.mean(expr),
            std=aggregates.sample_stddev(expr),
        )

    return array(build_stats_struct(finite(state.feature)) for state in profile)


def _compare_to_profile(
    daily_df: DataFrame, profile: Sequence[NumericState]
) -> DataFrame:
    """Explode `numerics` into one row per day and feature, and compare the statistics with the training profile."""
    comparison_df = project(
        extend(daily_df, place=f"explode({array(range(len(profile)), 'INT')})"),
        "day",
        feature=f"{texts(state.feature for state in profile)}[place]",
        **{name: name for name in daily_df.drop("day", "numerics").columns},
        **{name: f"numerics[place].{name}" for name in ("null_rate", "mean", "std")},
        train_mean=f"{numbers(state.mean for state in profile)}[place]",
        train_std=f"{numbers(state.std for state in profile)}[place]",
    )
    return extend(comparison_df, shift="try_divide(mean - train_mean, train_std)")


def _with_utc_day(df: DataFrame, time_column: str) -> DataFrame:
    """Drop rows with a null timestamp and add the UTC `day`, regardless of the session time zone."""
    day_expr = f"date_from_unix_date(int(floor(unix_seconds({ident(time_column)}) / {_SECONDS_PER_DAY})))"
    return extend(df.where(f"{ident(time_column)} IS NOT NULL"), day=day_expr)
