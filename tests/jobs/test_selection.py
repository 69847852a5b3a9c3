"""Test leave-one-out CV, best subset selection and interaction screening against dense reference fits."""

from itertools import combinations

import numpy as np
import pandas as pd

from tabfit.operators import cross_products, given_folds, subsets
from tabfit.plans import readings, tuning
from tabfit.sources.trips import FEATURES
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, to_pandas
from tests.jobs.test_hard_numbers import make_readings, write_observations
from tests.jobs.test_readings import PREDICTORS, to_xy, usable


def leave_one_out_errors(x, y):
    """Return a matrix whose column j holds the residuals of all rows under the fit that excludes row j."""
    fits = [
        brute.least_squares(np.delete(x, row, axis=0), np.delete(y, row))
        for row in range(len(y))
    ]
    return y[:, None] - x @ np.transpose(fits)


def test_leave_one_out_matches_brute_force_refits(spark, data_dir, monkeypatch):
    for limit, value in {
        "FOLDS_PER_GROUP": 12,
        "FOLDS_PER_TILE": 50,
        "ROWS_PER_TILE": 10,
    }.items():
        monkeypatch.setattr(given_folds, limit, value)
    rows = usable(data_dir)
    errors = np.abs(leave_one_out_errors(*to_xy(rows)))
    result = to_pandas(readings.cv_leave_one_out(spark, data_dir))
    for metric, losses in {"mae": errors, "mse": errors**2}.items():
        train_scores = (losses.sum(axis=0) - np.diag(losses)) / (len(rows) - 1)
        expected = {
            "fold": rows["obs_id"],
            "n_test": 1,
            "train_score": train_scores,
            "test_score": np.diag(losses),
        }
        assert_same(
            result[result["metric"] == metric],
            expected,
            ["fold"],
            1e-9,
            1e-10,
            all_columns=False,
        )


def test_leave_one_out_join_size_scales_linearly(spark, tmp_path, monkeypatch):
    def join_spy(dfs, sizes, join_key, *args):
        pair_counts.append(dfs[0].join(dfs[1], join_key).count())
        return original_join(dfs, sizes, join_key, *args)

    pair_counts = []
    original_join = given_folds.meet_in_tiles
    sizes = (1500, 6000)
    monkeypatch.setattr(given_folds, "meet_in_tiles", join_spy)
    for size in sizes:
        readings.cv_leave_one_out(
            spark, write_observations(tmp_path / str(size), make_readings()[:size])
        )
    assert all(
        size < count < 12 * size for size, count in zip(sizes, pair_counts, strict=True)
    )


def test_subset_scores_match_brute_force_refits(spark, odd_dir, out, monkeypatch):
    monkeypatch.setattr(subsets, "SUBSETS_PER_PASS", 40)
    rows, expected = usable(odd_dir), []
    for subset in (
        combo for size in range(7) for combo in combinations(PREDICTORS, size)
    ):
        x = brute.add_intercept(rows[list(subset)].to_numpy())
        y = rows["y"].to_numpy()
        n = len(rows)
        rss = np.sum((y - x @ brute.least_squares(x, y)) ** 2)
        errors = np.diag(leave_one_out_errors(x, y))
        deviance, k = n * np.log(rss / n), x.shape[1]
        scores = {
            "rss": rss,
            "aic": deviance + 2 * k,
            "bic": deviance + k * np.log(n),
            "loo_mae": np.abs(errors).mean(),
        }
        scores["loo_rmse"] = np.sqrt(np.mean(errors**2))
        expected.append({"predictors": ",".join(subset), "k": k, "n": n, **scores})
    expected = pd.DataFrame(expected)
    best_flags = {
        f"best_{name}": brute.argmin_mask(expected[score])
        for name, score in subsets.CRITERIA.items()
    }
    assert_same(
        readings.select_best_subset(spark, odd_dir, out),
        expected.assign(**best_flags),
        ["predictors"],
    )
    for _, group in read_csv(out, "chosen_coefficients").groupby("criterion"):
        x = brute.add_intercept(rows[group["term"][1:]].to_numpy())
        np.testing.assert_allclose(
            group["coefficient"], brute.least_squares(x, rows["y"])
        )


def test_undefined_scores_are_null_for_degenerate_subsets(spark, tmp_path):
    rows = make_readings()[:30].assign(
        x2=lambda df: 2 * df["x1"], x4=np.eye(30)[0], y=lambda df: 3 + df["x6"]
    )
    result = to_pandas(
        readings.select_best_subset(spark, write_observations(tmp_path, rows))
    ).set_index("predictors")
    missing = result[["rss", "aic", "loo_rmse"]].isna()
    assert missing.loc[["x1", "x1,x2", "x6", "x4"]].to_numpy().tolist() == [
        [0, 0, 0],
        [1, 1, 1],
        [0, 1, 0],
        [0, 0, 1],
    ]
    assert (
        result.index[result["best_loo"]].tolist() == ["x6"] and result["rss"]["x6"] == 0
    )
    empty_input_result = to_pandas(
        readings.select_best_subset(
            spark, write_observations(tmp_path / "empty", rows[:0])
        )
    )
    assert (
        len(empty_input_result) == 64
        and empty_input_result["rss"].isna().all()
        and not empty_input_result["best_aic"].any()
    )


def crossed(encoder, x, feature):
    """Return the design matrix and term names with the feature's `tour_arrangement` interactions appended."""

    def get_term_indices(column):
        names = (
            [column]
            if column in encoder.numerics
            else [f"{column}_{level}" for level in encoder.levels(column)[1:]]
        )
        return list(map(encoder.names.index, names))

    names = encoder.names
    feature_indices = [] if feature == "none" else get_term_indices(feature)
    pairs = [
        (i, j) for j in get_term_indices("tour_arrangement") for i in feature_indices
    ]
    interactions = [x[:, i] * x[:, j] for i, j in pairs]
    return np.column_stack([x, *interactions]), names + [
        f"{names[i]} * {names[j]}" for i, j in pairs
    ]


def test_interactions_are_ranked_like_their_dense_designs(spark, data_dir, out):
    (encoder, x, cost), expected = brute.build_cost_design(brute.labelled(data_dir)), []
    for feature in ["none", *(name for name in FEATURES if name != "tour_arrangement")]:
        design, _ = crossed(encoder, x, feature)
        scores = brute.cv_cost_scores(
            design,
            cost,
            brute.kfold_indices(len(x), 5),
            lambda x_train, y: brute.ridge(x_train, y, 10),
        )
        expected.append(
            {"feature": feature, "n_terms": design.shape[1], **brute.summary(scores)}
        )
    expected = pd.DataFrame(expected).assign(
        rank=lambda df: df["rmse_mean"].rank(method="first").astype(int)
    )
    expected["helps"] = expected["rank"] < expected["rank"][0]
    assert_same(tuning.screen_interactions(spark, data_dir, out), expected, ["feature"])
    design, names = crossed(encoder, x, expected["feature"][expected["rank"].argmin()])
    refit = {
        "position": range(len(names)),
        "term": names,
        "coefficient": brute.ridge(design, brute.to_log(cost), 10),
    }
    assert_same(
        read_csv(out, "coefficients", keep_default_na=False), refit, ["position"]
    )


def test_interaction_ranking_with_sparse_aggregation(spark, odd_dir, out, monkeypatch):
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
    test_interactions_are_ranked_like_their_dense_designs(spark, odd_dir, out)


def test_interactions_with_constant_category_do_not_improve_on_baseline(
    spark, tmp_path
):
    train = odd_tables.with_columns(
        odd_tables.trips(60, 1, "trip"), tour_arrangement="one"
    )
    ranked = tuning.screen_interactions(
        spark, odd_tables.write_tables(tmp_path, trips_train=train)
    ).collect()
    assert [(row["rank"], row.helps) for row in ranked] == [
        (rank, False) for rank in range(1, 22)
    ]
