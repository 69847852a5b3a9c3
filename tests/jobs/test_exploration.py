"""Test exploration job behaviour that the corresponding SQL statements do not cover."""

import numpy as np
import pytest

from tabfit.plans import exploration
from tabfit.sources.trips import NUMERICS
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, to_pandas


def test_numeric_vif(spark, data_dir):
    x = brute.add_intercept(
        brute.read(data_dir, "trips_train")[list(NUMERICS)].dropna().to_numpy()
    )
    r2 = np.array([brute.r2_on_others(x, column) for column in range(1, 5)])
    expected = {
        "feature": NUMERICS,
        "n": len(x),
        "r2": r2,
        "vif": 1 / (1 - r2),
        "band": "OK",
    }
    assert_same(exploration.numeric_vif(spark, data_dir), expected, ["feature"])


def test_vif_detects_perfect_collinearity_and_constants_with_large_offsets(
    spark, tmp_path
):
    a, b = np.random.default_rng(0).integers(100, size=(2, 50)).astype(float)
    train = odd_tables.with_columns(
        odd_tables.trips(50, 1, "trip"),
        total_female=a,
        total_male=1e9 - 3 * a,
        night_mainland=0.1,
        night_zanzibar=1e9 + a + 0.4 * b,
    )
    result = exploration.numeric_vif(
        spark, odd_tables.write_tables(tmp_path, trips_train=train)
    )
    r2 = np.corrcoef(a, a + 0.4 * b)[0, 1] ** 2
    expected = {
        "feature": NUMERICS,
        "n": 50,
        "r2": [1, 1, None, r2],
        "vif": [None, None, None, 1 / (1 - r2)],
        "band": ["HIGH", "HIGH", None, "MODERATE"],
    }
    assert_same(result, expected, ["feature"])


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    tables = {
        name: brute.read(data_dir, name) for name in ("trips_train", "observations")
    }
    rows = exploration.approx_profile(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = tables[row.table_name][row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_unique == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for probability, quartile in {
            0.25: row.q1,
            0.5: row.median,
            0.75: row.q3,
        }.items():
            assert (values == quartile).any()
            assert (values < quartile).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * row.n - 1


def test_approx_drift_is_close_to_exact_ks_statistic(spark, data_dir):
    train = brute.read(data_dir, "trips_train")
    feed = brute.read(data_dir, "trip_feed")
    rows = exploration.approx_drift(spark, data_dir).collect()
    assert len(rows) == 5
    for row in rows:
        a, b = (
            np.sort(df[row.column_name].dropna())
            for df in (train, feed.drop_duplicates("message_id"))
        )
        ecdfs = [
            np.searchsorted(sample, np.append(a, b), side="right") / len(sample)
            for sample in (a, b)
        ]
        assert (row.n_train, row.n_feed) == (len(a), len(b))
        assert row.ks_stat == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.003
        )


def test_explore_trips_outputs_match_individual_jobs(spark, odd_dir, out):
    exploration.explore_trips(spark, odd_dir, out)
    keys_by_job = {
        "missing_values": ["split", "rank"],
        "target_profile": ["variable"],
        "histograms": ["variable", "bin"],
        "box_statistics": ["column_name"],
        "correlation_matrix": ["column_a", "column_b"],
        "drift_report": ["feature"],
        "numeric_vif": ["feature"],
    }
    for name, key in keys_by_job.items():
        assert_same(
            getattr(exploration, name)(spark, odd_dir), read_csv(out, name), key
        )
    duplicates = to_pandas(
        exploration.duplicate_rows(spark, odd_dir).where("table_name != 'trip_feed'")
    )
    assert_same(duplicates, read_csv(out, "duplicate_rows"), ["table_name"])
