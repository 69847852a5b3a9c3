"""Tests for co-occurrence counts of low-cardinality categorical features."""

from itertools import accumulate, pairwise

import numpy as np
import pytest

from tabfit.operators.cross_products import _upper_products
from tabfit.operators.packed import Layout


def random_design(counts, n):
    """Build `_upper_products` arguments for one numeric feature and categoricals with the given indicator counts."""
    rng = np.random.default_rng(0)
    offsets = list(accumulate(counts, initial=2))
    layout = Layout(
        1,
        ((), (0,)),
        tuple(slice(*bounds) for bounds in pairwise(offsets)),
        offsets[-1],
        (),
    )
    slots = np.array(
        [rng.integers(count + 1, size=n) for count in counts], np.intp
    ).reshape(len(counts), n)
    return layout, np.vstack([np.ones(n), rng.integers(-9, 9, (2, n))]), slots


@pytest.mark.parametrize("n", [1, 50, 20_000])
@pytest.mark.parametrize("counts", [(), (0, 0), (40, 3, 0, 5, 1, 1, 2, 200, 1)])
def test_merged_counts_match_dense_gram_matrix(counts, n):
    layout, dense, slots = random_design(counts, n)
    indicators = [
        codes == np.arange(1, count + 1)[:, None] for count, codes in zip(counts, slots)
    ]
    matrix = np.vstack([dense[:-1], *indicators, dense[-1]])
    assert np.array_equal(
        _upper_products(layout, dense, slots), np.triu(matrix @ matrix.T)
    )


def test_low_cardinality_features_avoid_one_pass_per_pair(monkeypatch):
    arg_counts, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: arg_counts.append(len(args))
        or bincount(*args, **kwargs),
    )
    _upper_products(*random_design([1] * 14, 1 << 14))
    assert arg_counts.count(1) == 3
