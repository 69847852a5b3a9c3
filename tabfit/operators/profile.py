"""Data quality checks and exact descriptive statistics for profiling a table before modelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence, Sized
from dataclasses import dataclass
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame

from tabfit.frames import (
    aggregate,
    extend,
    collect_to_pandas,
    create_dataframe,
    project,
)
from tabfit.functions import aggregates
from tabfit.functions.sql import array, ident, numbers, struct, text, texts
from tabfit.functions.values import finite, is_missing
from tabfit.operators.quantiles import exact_quantiles
from tabfit.session import run_concurrently

HIGH_MISSING_PCT = 5
FENCE_IQRS = 1.5
Z_LIMIT = 3
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_DISTINCT_SKETCH_BITS = 14


def finite_column_exprs(columns: Sequence[str]) -> dict[str, str]:
    """Map each column name to a finite-or-null SQL expression, for use as `variables` in this module."""
    return {name: finite(name) for name in columns}


def unpivot_values(
    df: DataFrame, variables: Mapping[str, str], *keep_cols: str, copies: str = "1L"
) -> DataFrame:
    """Unpivot to one row per non-null `value`, with its variable index (`place`) and `keep_cols`.

    For pre-aggregated input, `copies` is a SQL expression for the number of source rows each row represents.
    """
    explode_expr = f"posexplode({array(variables.values())}) AS (place, value)"
    return df.selectExpr(
        *map(ident, keep_cols), f"{copies} AS copies", explode_expr
    ).where("value IS NOT NULL")


def collect_per_variable(
    summary_df: DataFrame, variables: Sized, counts: Sequence[str] = ()
) -> pd.DataFrame:
    """Collect one row per `place`; variables without values get 0 in the `counts` columns and NaN elsewhere."""
    summary_pdf = (
        collect_to_pandas(summary_df).set_index("place").reindex(range(len(variables)))
    )
    return summary_pdf.fillna(dict.fromkeys(counts, 0)).astype(
        dict.fromkeys(counts, "int64")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and exact-duplicate row counts.

    Only a 128-bit hash of each row is shuffled. xxhash64 skips nulls, so a null flag is hashed for each column too.
    """
    hash_args = ", ".join(
        f"{ident(name)}, {ident(name)} IS NULL" for name in df.columns
    )
    hashed_df = project(
        df, high=f"xxhash64(0, {hash_args})", low=f"xxhash64(1, {hash_args})"
    )
    hash_counts_df = aggregate(hashed_df, ["high", "low"], _copies="count(*)")
    totals_df = aggregate(
        hash_counts_df, n_rows="coalesce(sum(_copies), 0)", n_distinct="count(*)"
    )
    return extend(totals_df, n_duplicates="n_rows - n_distinct")


def missing_report(df: DataFrame, high_pct: float = HIGH_MISSING_PCT) -> DataFrame:
    """Rank columns with missing values by descending count; `high` flags at least `high_pct` percent missing."""
    count_exprs = [
        struct(minus=f"-count_if({is_missing(field)})", name=text(field.name))
        for field in df.schema
    ]
    ranked_df = aggregate(df, n="count(*)", columns=f"sort_array({array(count_exprs)})")
    missing_df = ranked_df.selectExpr("n", "posexplode(columns) AS (place, own)").where(
        "own.minus < 0"
    )
    report_df = project(
        missing_df,
        "place",
        column_name="own.name",
        missing_count="-own.minus",
        missing_pct="-100D * own.minus / n",
    )
    return extend(report_df, high=f"missing_pct >= {high_pct}", rank="place + 1").drop(
        "place"
    )


@dataclass(frozen=True)
class Profile:
    """Exact per-variable moments and quartiles, used to derive whiskers and outliers.

    `summary` has one row per variable, in order: `variable`, `n`, `min_value`, `max_value`, `mean`,
    the sample `std` and population `deviation`, `skew`, `q1`, `median`, `q3` and `iqr`.
    """

    rows: DataFrame
    variables: Mapping[str, str]
    summary: pd.DataFrame
    copies: str

    @classmethod
    def of(
        cls, df: DataFrame, variables: Mapping[str, str], copies: str = "1L"
    ) -> Profile:
        """Profile `variables` in `df`; see `unpivot_values` for `copies`."""
        summary, quartiles = run_concurrently(
            df.sparkSession,
            lambda: _compute_moments(
                unpivot_values(df, variables, copies=copies), variables
            ),
            lambda: exact_quantiles(df, variables, [0.25, 0.5, 0.75], copies),
        )
        summary[["q1", "median", "q3"]] = list(quartiles.values())
        summary = summary.assign(
            variable=list(variables), iqr=summary["q3"] - summary["q1"]
        )
        return cls(df, variables, summary, copies)

    def with_tails(self) -> pd.DataFrame:
        """Return `summary` with box-plot whiskers and outlier counts, using one extra pass."""
        tails_df = aggregate(
            self._classified(),
            ["place"],
            lowest_inside="min(if(below, NULL, value))",
            highest_inside="max(if(above, NULL, value))",
            n_below="sum(if(below, copies, 0))",
            n_above="sum(if(above, copies, 0))",
            z_outliers=f"sum(if(abs(z_score) > {Z_LIMIT}, copies, 0))",
        )
        stats = self.summary.join(
            collect_per_variable(
                tails_df, self.variables, ["n_below", "n_above", "z_outliers"]
            )
        )
        return stats.assign(
            whisker_low=stats[["lowest_inside", "q1"]].min(axis=1),
            whisker_high=stats[["highest_inside", "q3"]].max(axis=1),
            iqr_outliers=stats["n_below"] + stats["n_above"],
        )

    def outliers(self, *keep_cols: str) -> DataFrame:
        """Return values outside the IQR fences or with an absolute z-score above `Z_LIMIT`, plus `keep_cols`."""
        flagged_df = project(
            self._classified(*keep_cols),
            *keep_cols,
            column_name=f"{texts(self.variables)}[place]",
            value="value",
            z_score="z_score",
            by_iqr="below OR above",
            by_z=f"abs(z_score) > {Z_LIMIT}",
        )
        return flagged_df.where("by_iqr OR by_z")

    def _classified(self, *keep_cols: str) -> DataFrame:
        summary = self.summary

        def lookup_expr(values: pd.Series) -> str:
            return f"{numbers(values)}[place]"

        return extend(
            unpivot_values(self.rows, self.variables, *keep_cols, copies=self.copies),
            below=f"value < {lookup_expr(summary['q1'] - FENCE_IQRS * summary['iqr'])}",
            above=f"value > {lookup_expr(summary['q3'] + FENCE_IQRS * summary['iqr'])}",
            z_score=f"try_divide(value - {lookup_expr(summary['mean'])}, {lookup_expr(summary['deviation'])})",
        )


def count_distinct(df: DataFrame, variables: Mapping[str, str]) -> list[int]:
    """Return the exact distinct count of each variable."""
    counts_df = aggregate(
        unpivot_values(df, variables), ["place"], n="count(DISTINCT value)"
    )
    return collect_per_variable(counts_df, variables, counts=["n"])["n"].tolist()


def compute_correlations(df: DataFrame, variables: Mapping[str, str]) -> pd.DataFrame:
    """Compute the Pearson `correlation` of each (`column_a`, `column_b`) pair over its `n_pairs` complete rows."""
    names = list(variables)
    values_df = project(
        df, **{f"v{index}": expr for index, expr in enumerate(variables.values())}
    )
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    pairs_expr = array(
        struct(place=index, a=f"v{i}", b=f"v{j}") for index, (i, j) in enumerate(pairs)
    )
    stats_df = aggregate(
        values_df.selectExpr(f"inline({pairs_expr})").where(
            "a IS NOT NULL AND b IS NOT NULL"
        ),
        ["place"],
        n_pairs="count(*)",
        correlation=aggregates.correlation("a", "b"),
    )
    upper_pdf = collect_per_variable(stats_df, pairs, counts=["n_pairs"]).assign(
        column_a=[names[i] for i, _ in pairs], column_b=[names[j] for _, j in pairs]
    )
    is_diagonal = upper_pdf["column_a"] == upper_pdf["column_b"]
    upper_pdf.loc[is_diagonal & upper_pdf["correlation"].notna(), "correlation"] = 1.0
    lower_pdf = upper_pdf[~is_diagonal].rename(
        columns={"column_a": "column_b", "column_b": "column_a"}
    )
    return pd.concat([upper_pdf, lower_pdf], ignore_index=True)


def equal_width_bins(
    df: DataFrame,
    variables: Mapping[str, str],
    bins: Mapping[str, int],
    copies: str = "1L",
) -> pd.DataFrame:
    """Build an equal-width histogram over each variable's range with `bins[name]` bins, including empty ones.

    Returns `variable`, `bin`, `left_edge`, `right_edge` and `n`. Only the last bin includes its right
    edge. The range of a constant variable is widened by 0.5 on each side.
    """
    values_df = unpivot_values(df, variables, copies=copies)
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    bounds_df = aggregate(
        values_df,
        ["place"],
        low=f"min(value) - {margin}",
        high=f"max(value) + {margin}",
    )
    ranges_pdf = collect_per_variable(bounds_df, variables).assign(
        variable=list(variables)
    )
    ranges_pdf = ranges_pdf.assign(
        bins=ranges_pdf["variable"].map(bins),
        span=ranges_pdf["high"] - ranges_pdf["low"],
    )
    n_bins, low, span = (
        f"{numbers(ranges_pdf[name])}[place]" for name in ("bins", "low", "span")
    )
    position_expr = f"try_divide({n_bins} * (value - {low}), {span})"
    binned_df = extend(
        values_df, bin=f"bigint(least(floor({position_expr}), {n_bins} - 1))"
    )
    counts_pdf = collect_to_pandas(
        aggregate(binned_df, ["place", "bin"], n="sum(copies)")
    )

    bins_pdf = ranges_pdf.dropna().reset_index()
    bins_pdf = (
        bins_pdf.assign(bin=bins_pdf["bins"].map(range))
        .explode("bin")
        .astype({"bin": "int64"})
    )
    bins_pdf = bins_pdf.merge(counts_pdf, how="left", on=["place", "bin"]).fillna(
        {"n": 0}
    )
    return bins_pdf.assign(
        left_edge=bins_pdf["low"]
        + bins_pdf["bin"] * bins_pdf["span"] / bins_pdf["bins"],
        right_edge=bins_pdf["low"]
        + (bins_pdf["bin"] + 1) * bins_pdf["span"] / bins_pdf["bins"],
    )[["variable", "bin", "left_edge", "right_edge", "n"]]


def sketch_profile(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Compute the exact count, min and max plus approximate quartiles and distinct counts in one pass."""
    quartiles_expr = (
        f"approx_percentile(value, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
    )
    distinct_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {_DISTINCT_SKETCH_BITS}))"
    )
    stats_df = aggregate(
        unpivot_values(df, variables),
        ["place"],
        n="count(*)",
        min_value="min(value)",
        max_value="max(value)",
        **{
            name: f"{quartiles_expr}[{i}]"
            for i, name in enumerate(("q1", "median", "q3"))
        },
        n_unique=f"least({distinct_expr}, count(*))",
    )
    return create_dataframe(
        df.sparkSession,
        collect_per_variable(stats_df, variables, counts=["n", "n_unique"]).assign(
            column_name=list(variables)
        ),
        "column_name string, n bigint, min_value double, max_value double,"
        " q1 double, median double, q3 double, n_unique bigint",
    )


def _compute_moments(values_df: DataFrame, variables: Sized) -> pd.DataFrame:
    """Compute count, min, max and mean in one pass, then standard deviations and skew about the mean in a second."""
    mean = "if(min(value) = max(value), min(value), sum(copies * value) / sum(copies))"
    agg_df = aggregate(
        values_df,
        ["place"],
        n="sum(copies)",
        min_value="min(value)",
        max_value="max(value)",
        mean=mean,
    )
    summary = collect_per_variable(agg_df, variables, counts=["n"])
    centred_df = extend(values_df, offset=f"value - {numbers(summary['mean'])}[place]")
    moment_exprs = {
        f"m{power}": f"sum(copies * pow(offset, {power})) / sum(copies)"
        for power in (2, 3)
    }
    moments_df = project(
        aggregate(centred_df, ["place"], n="double(sum(copies))", **moment_exprs),
        "place",
        std="sqrt(try_divide(m2 * n, n - 1))",
        deviation="sqrt(m2)",
        skew="if(n < 3, NULL, nvl(try_divide(m3, pow(m2, 1.5)), 0) * sqrt(n * (n - 1)) / (n - 2))",
    )
    return summary.join(collect_per_variable(moments_df, variables))
