"""Tests for the encoding and counting jobs against hand-computed results for four trips, including one duplicate."""

import math

import pytest

from tabfit.plans import exploration, features
from tabfit.sources.trips import CATEGORIES, NUMERICS
from tests import odd_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the four-trip dataset and return its directory.

    The countries sort as B, Unknown, a. `total_female` has mean 2 and standard deviation 1; `total_male` has median 2.
    """
    defaults = dict.fromkeys(CATEGORIES, "x") | dict.fromkeys(NUMERICS, 5.0)
    train = {
        "country": ["a", None, "B"],
        "total_female": [1.0, 1.0, 3.0],
        "total_male": [8.0, None, 2.0],
    }
    train = odd_tables.with_columns(
        odd_tables.trips(3, 0, "trip"), **defaults | train, total_cost=[0.0, 2.0, 3.0]
    )
    test = odd_tables.with_columns(
        odd_tables.make_test_trips(4), **defaults | {"country": ["a", "A", "A", None]}
    )
    data_dir = tmp_path_factory.mktemp("four")
    feed = odd_tables.make_feed().take([0] * 5)
    return odd_tables.write_tables(
        data_dir, trips_train=train.take([0, 1, 2, 2]), trips_test=test, trip_feed=feed
    )


def test_levels_are_counted_and_indexed_in_code_point_order(spark, folder):
    levels = features.category_vocabulary(spark, folder)
    assert levels.count() == 3 + 16 and sorted(
        levels.filter("column_name = 'country'").collect()
    ) == [
        ("country", "B", 2, 0, None, None),
        ("country", "Unknown", 1, 1, "country_Unknown", 5),
        ("country", "a", 1, 2, "country_a", 6),
    ]
    assert features.unseen_levels(spark, folder).collect() == [("country", "A", 2, 50)]


def test_one_hot_encodes_all_training_levels_and_ignores_unseen_levels(spark, folder):
    encoded = [
        row[1:] for row in sorted(features.one_hot_all_levels(spark, folder).collect())
    ]
    assert encoded == [
        ([*country, *range(3, 19)], 19) for country in ([2], [], [], [1])
    ]


def test_label_encode_indexes_categories_and_imputes_medians(spark, folder):
    rows = sorted(features.label_encode(spark, folder).collect())
    assert [(row.country, row.purpose, row.total_male) for row in rows] == [
        (2, 0, 8),
        (1, 0, 2),
        (0, 0, 2),
        (0, 0, 2),
    ]
    assert [row.log_cost for row in rows] == pytest.approx(
        [0, math.log(3), math.log(4), math.log(4)]
    )


def test_monomials_are_products_of_z_scores(spark, folder):
    row = (
        features.cubic_features(spark, folder).filter("id = 'trip_0'").first().asDict()
    )
    sqrt3 = math.sqrt(3)
    nonzero = {"t1": -1, "t2": sqrt3, "t11": 1, "t12": -sqrt3, "t22": 3}
    nonzero |= {"t111": -1, "t112": sqrt3, "t122": -3, "t222": 3 * sqrt3}
    assert (
        row.pop("id")
        and len(row) == 34
        and row == pytest.approx(dict.fromkeys(row, 0) | nonzero)
    )


def test_duplicate_rows_are_counted(spark, folder):
    counts_df = exploration.duplicate_rows(spark, folder).drop("table_name")
    assert sorted(counts_df.collect()) == [(4, 3, 1), (4, 4, 0), (5, 1, 4)]


def test_correlations_use_pairwise_complete_rows(spark, folder):
    correlations = {
        row[:2]: row[2:]
        for row in exploration.correlation_matrix(spark, folder).collect()
    }
    # After centring, `total_female` is -1, -1, 1, 1 and `total_cost` is -2, 0, 1, 1.
    assert correlations["total_female", "total_cost"] == pytest.approx(
        (4, 4 / math.sqrt(4 * 6))
    )
    assert correlations["total_female", "total_male"] == pytest.approx((3, -1))
    assert correlations["night_mainland", "total_cost"] == (4, None)
