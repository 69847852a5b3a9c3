"""Two-sample Kolmogorov-Smirnov (KS) tests for detecting distribution drift between two DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import aggregate, extend, create_dataframe, project
from tabfit.functions.distributions import (
    kolmogorov_tail,
    zero_small_pvalues,
    smirnov_pvalue,
)
from tabfit.functions.sql import array, numbers, texts
from tabfit.functions.values import level
from tabfit.operators.ordering import with_running_totals
from tabfit.operators.profile import unpivot_values, collect_per_variable

SIGNIFICANCE_LEVEL = 0.05
MAX_EXACT_ROWS = 10_000
# These bound the error of each sample's CDF by 1/1000 + 1/2000, and that of the KS statistic by 0.003.
_GRID_POINTS = 1000
_GRID_ACCURACY = 2000

_SCHEMA = "variable string, n_first bigint, n_second bigint, ks_stat double"
_ASYMPTOTIC_P_VALUE = kolmogorov_tail(
    "ks_stat * sqrt(try_divide(double(n_first) * n_second, n_first + n_second))"
)


def count_values(
    first_df: DataFrame, second_df: DataFrame, variables: Mapping[str, str]
) -> DataFrame:
    """Count each sample's rows (`in_first`, `in_second`) per variable index (`place`) and distinct `value`."""
    return aggregate(
        _union_samples(first_df, second_df, variables),
        ["place", "value"],
        in_first="count_if(_is_first)",
        in_second="count_if(NOT _is_first)",
    )


def run_ks_tests(counts_df: DataFrame, variables: Collection[str]) -> DataFrame:
    """Compute each variable's exact KS statistic, asymptotic p-value and drift flag from `count_values` output."""
    stats = collect_per_variable(
        _compute_ks_statistics(counts_df, "place"), variables, ["n_first", "n_second"]
    )
    results_df = create_dataframe(
        counts_df.sparkSession, stats.assign(variable=list(variables)), _SCHEMA
    )
    results_df = extend(results_df, p_value=_ASYMPTOTIC_P_VALUE)
    return extend(
        results_df,
        p_value=zero_small_pvalues("p_value"),
        shifted=f"p_value < {SIGNIFICANCE_LEVEL}",
    )


def run_ks_tests_by_level(
    first_df: DataFrame,
    second_df: DataFrame,
    category: str,
    variables: Mapping[str, str],
    max_exact: int = MAX_EXACT_ROWS,
) -> DataFrame:
    """Test every `variable` within each `level` found in either DataFrame, regardless of cardinality or skew.

    Returns `n_first`, `n_second`, `ks_stat`, `is_exact`, `p_value` and `shifted`; the last four are null if either
    sample is empty. The p-value is exact, without tie correction, unless a sample has over `max_exact` values.
    """

    def unpivot_sample(df: DataFrame, is_first: str) -> DataFrame:
        long_df = df.selectExpr(
            f"{level(category)} AS level", f"posexplode({array(variables.values())})"
        )
        return project(
            long_df,
            sample="struct(level, pos)",
            value="col",
            is_first=f"if(col IS NULL, NULL, {is_first})",
        )

    samples_df = unpivot_sample(first_df, "true").union(
        unpivot_sample(second_df, "false")
    )
    counts_df = aggregate(
        samples_df,
        ["sample", "value"],
        in_first="count_if(is_first)",
        in_second="count_if(NOT is_first)",
    )
    # The rows are small but exact tests are expensive, so repartition to stop AQE from coalescing the partitions.
    stats_df = _compute_ks_statistics(counts_df, "sample").repartition(
        first_df.sparkSession.sparkContext.defaultParallelism
    )
    results_df = project(
        stats_df,
        level="sample.level",
        variable=f"{texts(variables)}[sample.pos]",
        **{name: name for name in ("n_first", "n_second", "ks_stat")},
        is_exact=f"if(ks_stat IS NULL, NULL, greatest(n_first, n_second) <= {max_exact})",
    )
    results_df = results_df.withColumn(
        "p_value",
        smirnov_pvalue(F.expr("if(is_exact, ks_stat, NULL)"), "n_first", "n_second"),
    )
    results_df = extend(
        results_df, p_value=f"if(is_exact, p_value, {_ASYMPTOTIC_P_VALUE})"
    )
    # An exact p-value can equal the significance level; the tolerance stops rounding error from flagging drift.
    return extend(
        results_df,
        p_value=zero_small_pvalues("p_value"),
        shifted=f"p_value < {SIGNIFICANCE_LEVEL} - 1e-9",
    )


def approx_ks_statistics(
    first_df: DataFrame, second_df: DataFrame, variables: Mapping[str, str]
) -> DataFrame:
    """Approximate each variable's KS statistic to within 0.003, in a single pass using quantile sketches."""
    probabilities = numbers(np.arange(1, _GRID_POINTS + 1) / _GRID_POINTS)
    quantiles_df = aggregate(
        _union_samples(first_df, second_df, variables),
        ["place", "_is_first"],
        n="count(*)",
        grid=f"approx_percentile(value, {probabilities}, {_GRID_ACCURACY})",
    )
    summaries = {
        (row["place"], row["_is_first"]): row for row in quantiles_df.collect()
    }
    results = []
    for i, name in enumerate(variables):
        a = summaries.get((i, True))
        b = summaries.get((i, False))
        results.append(
            {
                "variable": name,
                "n_first": a["n"] if a else 0,
                "n_second": b["n"] if b else 0,
                "ks_stat": (
                    _ks_statistic_from_quantiles(a["grid"], b["grid"])
                    if a and b
                    else None
                ),
            }
        )
    return create_dataframe(first_df.sparkSession, results, _SCHEMA)


def _compute_ks_statistics(counts_df: DataFrame, group_column: str) -> DataFrame:
    return aggregate(
        with_running_totals(
            counts_df, group_column, ["value"], {"a": "in_first", "b": "in_second"}
        ),
        [group_column],
        n_first="max(a_total)",
        n_second="max(b_total)",
        ks_stat="max(abs(try_divide(a, a_total) - try_divide(b, b_total)))",
    )


def _union_samples(
    first_df: DataFrame, second_df: DataFrame, variables: Mapping[str, str]
) -> DataFrame:
    def unpivot_sample(df: DataFrame, is_first: str) -> DataFrame:
        return unpivot_values(extend(df, _is_first=is_first), variables, "_is_first")

    return unpivot_sample(first_df, "true").unionByName(
        unpivot_sample(second_df, "false")
    )


def _ks_statistic_from_quantiles(a: list[float], b: list[float]) -> float:
    rank_diffs = np.searchsorted(a, a + b, side="right") - np.searchsorted(
        b, a + b, side="right"
    )
    return float(np.abs(rank_diffs).max() / _GRID_POINTS)
