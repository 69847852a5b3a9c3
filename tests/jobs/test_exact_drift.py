"""Compare exact Kolmogorov-Smirnov tests with permutation counts computed in integer arithmetic."""

import math
from itertools import combinations

import numpy as np
import pytest

from tabfit.algebra.tails import smirnov_tail
from tabfit.operators.drift import run_ks_tests_by_level
from tabfit.plans import exploration
from tabfit.sources.trips import NUMERICS
from tests import brute_force as brute
from tests.compare import assert_same


def scaled_ks_statistic(first, second):
    """Return the two-sample KS statistic multiplied by both sample sizes."""
    first, second, combined = np.sort(first), np.sort(second), np.append(first, second)
    cum_counts = np.searchsorted(first, combined, "right"), np.searchsorted(
        second, combined, "right"
    )
    return int(np.abs(cum_counts[0] * len(second) - cum_counts[1] * len(first)).max())


def exact_ks_p_value(scaled_stat, n, m):
    path_counts = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            path_counts[j] = (path_counts[j] + (path_counts[j - 1] if j else 0)) * (
                abs(i * m - j * n) < scaled_stat
            )
    return (math.comb(n + m, n) - path_counts[m]) / math.comb(n + m, n)


@pytest.mark.parametrize("n, m", [(1, 1), (1, 6), (4, 4), (7, 5)])
def test_small_sample_p_values_match_full_enumeration(n, m):
    stats = np.array(
        [
            scaled_ks_statistic(sample, list({*range(n + m)} - {*sample}))
            for sample in combinations(range(n + m), n)
        ]
    )
    thresholds = np.arange(n * m + 1)
    np.testing.assert_allclose(
        smirnov_tail(thresholds / (n * m), n, m),
        [(stats >= t).mean() for t in thresholds],
        rtol=1e-12,
    )


def test_tiny_p_values_keep_precision_and_large_samples_match_closed_form():
    assert smirnov_tail(0.9, 90, 150) == pytest.approx(
        exact_ks_p_value(12150, 90, 150), rel=1e-10, abs=0
    )
    reflections = sum(
        (-1) ** (k + 1) * math.comb(20_000, 10_000 - 200 * k) for k in range(1, 51)
    )
    assert smirnov_tail(0.02, 10_000, 10_000) == pytest.approx(
        2 * reflections / math.comb(20_000, 10_000), rel=1e-9
    )


def test_exact_drift_is_computed_per_country(spark, data_dir):
    tables = [
        brute.read(data_dir, name).fillna({"country": "Unknown"})
        for name in ("trips_train", "trips_test")
    ]
    expected = []
    for country in {*tables[0]["country"], *tables[1]["country"]}:
        for feature in NUMERICS:
            train, test = (
                table.loc[table["country"] == country, feature].dropna()
                for table in tables
            )
            expected.append(
                {
                    "country": country,
                    "feature": feature,
                    "n_train": len(train),
                    "n_test": len(test),
                }
            )
            if len(train) and len(test):
                scaled_stat = scaled_ks_statistic(train, test)
                p_value = brute.zero_small_p_value(
                    exact_ks_p_value(scaled_stat, len(train), len(test))
                )
                expected[-1] |= {
                    "ks_stat": scaled_stat / len(train) / len(test),
                    "is_exact": True,
                    "p_value": p_value,
                }
                expected[-1]["shifted"] = p_value < 0.05
    assert_same(
        exploration.exact_drift_by_country(spark, data_dir),
        expected,
        ["country", "feature"],
    )


def test_p_value_at_threshold_is_not_drift_and_large_samples_use_asymptotic_test(spark):
    first_df = spark.range(79).selectExpr(
        "if(id < 39, 'edge', 'large') AS kind", "double(id) AS x"
    )
    second_df = spark.createDataFrame(
        [("edge", 100.0), ("large", 100.0), (None, None)], first_df.schema.toNullable()
    )
    asymptotic_p_value = 2 * sum(
        (-1) ** (k + 1) * math.exp(-2 * k * k * 40 / 41) for k in range(1, 9)
    )
    for dfs in ((first_df, second_df), (second_df, first_df)):
        result = run_ks_tests_by_level(*dfs, "kind", {"x": "x"}, max_exact=39).drop(
            "variable", "n_first", "n_second"
        )
        assert sorted(result.collect()) == [
            ("Unknown", None, None, None, None),
            ("edge", 1, True, pytest.approx(0.05), False),
            ("large", 1, False, pytest.approx(asymptotic_p_value), False),
        ]
