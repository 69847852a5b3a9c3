import math
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.llm import jobs
from tabfit.llm.secular import rank_one_update
from tabfit.llm.whitening import Spectrum, fit_whitening
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
VALUES = st.sampled_from(
    [0, 1e-20, 1e-9, 1, 1 + 2e-16, 1 + 1e-14, 1 + 1e-8, 2, 3.5, 1e9]
)
WEIGHTS = st.sampled_from([0, 1e-25, 1e-14, -1e-8, 1e-3, 1, -1, 7, 1e6])


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(VALUES, WEIGHTS), min_size=1, max_size=9))
def test_rank_one_update_is_accurate_with_repeated_eigenvalues_and_near_zero_weights(
    pairs,
):
    initial_values, update = np.array(sorted(pairs), float).T
    values, vectors = rank_one_update(initial_values, np.eye(len(pairs)), update)
    matrix = np.diag(initial_values) + np.outer(update, update)
    np.testing.assert_allclose(
        vectors * values @ vectors.T, matrix, rtol=0, atol=1e-13 * matrix.max()
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(pairs)), atol=1e-13)
    assert values.tolist() == sorted(values) and values[0] >= 0


def test_row_wise_chunked_and_merged_updates_match_scatter_matrix_spectrum():
    rows = 1e6 + np.random.default_rng(0).normal(size=(200, 12)) * np.arange(12)
    empty = Spectrum.empty(12)
    scatter = np.cov(rows.T, bias=True) * len(rows)
    for spectrum in (
        reduce(Spectrum.with_rows, rows[:, None], empty),
        reduce(Spectrum.with_rows, np.split(rows, [5, 60]), empty),
        reduce(Spectrum.merged, map(empty.with_rows, np.split(rows, [1, 4, 100]))),
    ):
        np.testing.assert_allclose(spectrum.mean, rows.mean(axis=0), rtol=1e-14)
        np.testing.assert_allclose(
            spectrum.values, np.linalg.eigvalsh(scatter), atol=1e-5
        )
        np.testing.assert_allclose(
            spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter, atol=1e-5
        )


@pytest.mark.parametrize("rows_per_update, batches", [(256, 1), (5, 4)])
def test_small_chunks_are_buffered_into_batched_updates(
    monkeypatch, rows_per_update, batches
):
    def spy_rank_one_update(*args):
        calls.append(args)
        return rank_one_update(*args)

    rows = 1e6 + np.random.default_rng(2).normal(size=(200, 12)).cumsum(axis=0)
    calls = []
    monkeypatch.setattr("tabfit.llm.whitening.rank_one_update", spy_rank_one_update)
    monkeypatch.setattr("tabfit.llm.whitening.ROWS_PER_UPDATE", rows_per_update)
    spectrum = Spectrum.empty(12).with_chunks(np.split(rows, 10))
    scatter = np.cov(rows.T, bias=True) * len(rows)
    np.testing.assert_allclose(spectrum.mean, rows.mean(axis=0), rtol=1e-14)
    np.testing.assert_allclose(
        spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter, atol=1e-5
    )
    assert (spectrum.n, len(calls)) == (200, 13 * batches)


def test_whitening_with_large_mean_matches_numpy_and_returns_null_for_invalid_rows(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = 1e7 + rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))
    vectors[::3] = vectors[0]
    invalid_vectors = [None, [1.0, None], [math.nan] * 20, [math.inf]]
    df = spark.createDataFrame(
        list(enumerate([*vectors.tolist(), *invalid_vectors])), SCHEMA
    ).repartition(7)
    whitening = fit_whitening(
        with_conflicting_columns(df, "width", "task"), components=4, fan_in=2
    )

    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(20)]
    )
    expected = (
        (vectors - vectors.mean(axis=0)) @ eigenvectors[:, :4] / np.sqrt(variances[:4])
    )
    whitened = [
        row.whitened
        for row in collect_sorted_by_id(
            whitening.transform(with_conflicting_columns(df, "whitened"))
        )
    ]
    np.testing.assert_allclose(whitened[:300], expected, atol=1e-7)
    np.testing.assert_allclose(
        whitening.explained, variances[:4] / variances.sum(), rtol=1e-9
    )
    assert whitened[300:] == [None] * 4 and whitening.n == 300
    assert (
        whitening.identity_error(df)
        < 1e-12
        < 0.01
        < whitening.identity_error(df.where("vec_id < 100"))
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None, []], [None, []]),
        ([[0.1, 7.0]] * 3, [[]] * 3),
        ([[3.0, 4.0], [3.0]], [[1], [-1]]),
    ],
)
def test_drops_zero_variance_components_and_pads_short_vectors(
    spark, vectors, expected
):
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    whitening = fit_whitening(df)
    assert [
        row.whitened for row in collect_sorted_by_id(whitening.transform(df))
    ] == expected
    assert whitening.identity_error(df) == 0
    assert (
        whitening.transform(spark.createDataFrame([(0, [1.0] * 3)], SCHEMA))
        .first()
        .whitened
        is None
    )


def test_job_output_has_identity_covariance(spark, given_tables):
    whitened = np.stack(
        jobs.whitened_embeddings(spark, str(given_tables / "sf0.001")).toPandas()[
            "whitened"
        ]
    )
    np.testing.assert_allclose(
        np.cov(whitened.T, bias=True), np.eye(whitened.shape[1]), atol=1e-10
    )
