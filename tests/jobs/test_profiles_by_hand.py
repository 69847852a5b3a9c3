"""Test the profiling jobs against hand-calculated statistics for ten trips."""

import math

import pytest

from tabfit.plans import exploration
from tabfit.sources.trips import CATEGORIES, NUMERICS
from tests import odd_tables

# The nine non-missing costs have quartiles 3, 5 and 7 (IQR fences at -3 and 13), mean 97 / 9 and sum of squares 3925.
COSTS = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 61.0, math.nan]
SQUARED_DEVIATIONS = 3925 - 97**2 / 9


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    defaults = dict.fromkeys(CATEGORIES, "x") | dict.fromkeys(NUMERICS, 0.1)
    train = defaults | {
        "total_cost": COSTS,
        "total_male": [0.0] * 5 + [1.0] * 5,
        "purpose": [None] * 3 + ["x"] * 7,
    }
    test = defaults | {"total_male": [1.0, 1.0, 2.0, 2.0]}
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("ten"),
        trips_train=odd_tables.with_columns(odd_tables.trips(10, 0, "trip"), **train),
        trips_test=odd_tables.with_columns(odd_tables.make_test_trips(4), **test),
    )


def test_target_profile_and_box_statistics(spark, folder):
    cost = (
        exploration.target_profile(spark, folder)
        .filter("variable = 'total_cost'")
        .first()
    )
    assert (
        cost.n,
        cost.q1,
        cost.median,
        cost.q3,
        cost.iqr_outliers,
        cost.z_outliers,
    ) == (9, 3, 5, 7, 1, 0)
    assert (cost.mean, cost.std) == pytest.approx(
        (97 / 9, math.sqrt(SQUARED_DEVIATIONS / 8))
    )
    box_stats = (
        exploration.box_statistics(spark, folder)
        .filter("column_name = 'total_cost'")
        .first()
    )
    assert (
        box_stats.whisker_low,
        box_stats.whisker_high,
        box_stats.n_below,
        box_stats.n_above,
    ) == (1, 8, 0, 1)


def test_outlier_is_flagged_by_iqr_but_not_z_score(spark, folder):
    (outlier,) = exploration.outlier_rows(spark, folder).collect()
    assert (outlier.id, outlier.value, outlier.by_iqr, outlier.by_z) == (
        "trip_8",
        61,
        True,
        False,
    )
    assert outlier.z_score == pytest.approx(
        (61 - 97 / 9) / math.sqrt(SQUARED_DEVIATIONS / 9)
    )


def test_histogram_has_unit_width_bins_with_maximum_in_last_bin(spark, folder):
    bins = (
        exploration.histograms(spark, folder)
        .filter("variable = 'total_cost'")
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in bins] == [1] * 8 + [0] * 51 + [1]
    assert (bins[-1].left_edge, bins[-1].right_edge) == (60, 61)


def test_missing_values_and_drift(spark, folder):
    assert sorted(exploration.missing_values(spark, folder).collect()) == [
        ("train", "purpose", 3, 30, True, 1),
        ("train", "total_cost", 1, 10, True, 2),
    ]
    drift = {
        row.feature: (row.ks_stat, row.p_value)
        for row in exploration.drift_report(spark, folder).collect()
    }
    # The KS statistic is 1/2 and the effective sample size is 10 * 4 / 14, so the series terms are exp(-10 k^2 / 7).
    assert drift["total_male"] == pytest.approx(
        (0.5, 2 * (math.exp(-10 / 7) - math.exp(-40 / 7) + math.exp(-90 / 7)))
    )
    assert drift["total_female"] == (0, 1)


def test_constant_feature_has_exactly_zero_std_and_skew(spark, folder):
    profile = (
        exploration.explore_trips(spark, folder)
        .filter("feature = 'total_female'")
        .first()
    )
    assert (
        profile.mean,
        profile.std,
        profile.skew,
        profile.corr_target,
        profile.n_unique,
    ) == (0.1, 0, 0, None, 1)
