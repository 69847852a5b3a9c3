import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.llm import hard_negatives, jobs
from tabfit.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tabfit.llm.kronecker import PackedVectors, quantise
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>, label string"


def searched(rows, is_anchor, config=MiningConfig()):
    """Compute expected triples by sorting all scores as exact Python integers. Rows must be valid, with unique IDs."""
    quantised = {
        vec_id: [math.floor(config.scale * float(np.float32(x))) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triples = []
    for anchor in filter(is_anchor, quantised):
        scores = {
            other: sum(a * b for a, b in zip(quantised[anchor], quantised[other]))
            for other in quantised
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if labels[other] != labels[anchor]
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], start=1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 29),
    st.integers(0, 29),
    st.integers(1, 40),
    st.integers(0, 6),
    st.integers(0, 99),
)
def test_packed_dot_products_are_exact_for_all_field_widths(
    bits, anchor_bits, n_vectors, dim, seed
):
    rng = np.random.default_rng(seed)
    vectors, max_norm = quantise(
        rng.choice([-1, 1, *rng.uniform(-1, 1, 2)], (n_vectors, dim)), 2**bits
    )
    anchors, max_anchor_norm = quantise(
        rng.choice([-1.0, 0, 1], (5, dim)), 2**anchor_bits
    )
    expected = (
        anchors.astype(object) @ vectors.astype(object).T
        if dim
        else np.zeros((5, n_vectors))
    )
    assert (
        PackedVectors(vectors, max_norm * max_anchor_norm).scores(anchors).tolist()
        == expected.tolist()
    )


def test_packs_three_unit_vectors_per_word_and_raises_on_overflow():
    vectors, max_norm = quantise(np.full((9, 64), 1 / 8), 256)
    assert PackedVectors(vectors, max_norm**2).fields == 3
    with pytest.raises(OverflowError):
        PackedVectors(vectors, 2.0**63)


@pytest.mark.parametrize(
    "mining, block_bytes",
    [(MiningConfig(), 1 << 20), (MiningConfig(2, 2, 3, 50, 100), 1000)],
)
def test_triples_match_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, monkeypatch, mining, block_bytes
):
    monkeypatch.setattr(hard_negatives, "_FIRST_PIECE", 4)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 5))
    vectors[::3] = vectors[0]
    ids = (rng.permutation(300) - 100).tolist()
    rows = list(zip(ids, vectors.tolist(), rng.choice(["a", "b", "é"], 300).tolist()))
    rows += [
        (400, [], "a"),
        (420, [1.5], "b"),
        (440, [1e4] * 5, "a"),
        (460, [1.0] * 5, "alone"),
        (461, [0.0] * 5, "b"),
    ]
    rows += [(480, [1.0] * 5, "opposed"), (481, [-1.0] * 5, "opposed")]
    ignored_rows = [
        (500, None, "a"),
        (520, [1.0, None], "a"),
        (540, [math.nan], "a"),
        (560, [-math.inf], "a"),
    ]
    ignored_rows += [
        (580, [1.0] * 5, None),
        (None, [9.0] * 5, "a"),
        (420, [7.0] * 5, "c"),
        *rows[:30],
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(ignored_rows + rows, SCHEMA).coalesce(3),
        "rank",
        "anchor",
        "row",
    )
    expected = searched(rows, lambda vec_id: vec_id % 20 == 0, mining)
    assert (
        collect_sorted(
            mine_hard_negatives(embeddings_df, "vec_id % 20 = 0", mining, block_bytes)
        )
        == expected
    )
    assert len(expected) > 80


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "a")]]
)
def test_returns_no_triples_without_anchors_positives_or_negatives(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "true").count() == 0


def test_job_uses_every_hundredth_id_as_anchor(spark, given_tables):
    rows = list(
        pd.read_parquet(given_tables / "sf0.001" / "embeddings.parquet").itertuples(
            index=False
        )
    )
    triples_df = jobs.training_triples(spark, str(given_tables / "sf0.001"))
    assert (
        collect_sorted(triples_df)
        == searched(rows, lambda vec_id: vec_id % 100 == 0)
        != []
    )
