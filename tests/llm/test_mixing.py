import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tabfit.llm import mixing
from tabfit.llm.mixing import listed_weights, mix_sources, repeating_weights, resample
from tabfit.operators import partitioning
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    make_documents,
    with_conflicting_columns,
)

WEIGHTS = repeating_weights((5, 2, 1))


def allocate_targets(sizes):
    """Allocate 150% of the word count by weights 5, 2, 1, redistributing the excess one capped source at a time."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(weight * words_per_weight)
                for source, weight in weights.items()
            }
        targets[capped_sources[0]] = 2 * sizes[capped_sources[0]]
        del weights[capped_sources[0]]
    return targets


def totals(rows, value_fn):
    return {
        source: sum(value_fn(row) for row in rows if row.source == source)
        for source in {row.source for row in rows}
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = (
        ["w " * int(rng.lognormvariate(3, 1)) for _ in range(900)]
        + ODD_TEXTS
        + ["w " * 20_000, None, "x y", "x y"]
    )
    sources = rng.choices(
        ["hot", "Zed", "a", "é", "\U0001f600", "￿", None],
        [4, 1, 1, 3, 1, 6, 1],
        k=len(texts) - 4,
    )
    ids = [None, *range(1, len(texts) - 2), 5000, 5000]
    return make_documents(
        spark, texts, source=[*sources, "hot", "blank", "a", "a"], doc_id=ids
    )


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(
        with_conflicting_columns(docs, "size", "target", "tilt", "lane"),
        WEIGHTS,
        budget=1.5,
    ).collect()


def test_targets_follow_weights_and_are_capped_at_two_copies(mixed, docs):
    sizes = totals(mixed, lambda row: len((row.text or "").encode().split()))
    assert (
        len(mixed) == docs.count()
        and {row.source: row.source_size for row in mixed} == sizes
    )
    assert {row.source: row.target for row in mixed} == pytest.approx(
        allocate_targets(sizes)
    )
    assert {(row.tilt, row.lane) for row in mixed} == {("tilt", "lane")}


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(mixed):
    targets = {row.source: row.target for row in mixed}
    assert totals(mixed, lambda row: row.rate * row.size) == pytest.approx(
        targets, rel=1e-4
    )
    unclipped_rows = [row for row in mixed if 1e-9 < row.rate < 2]
    tilts = {row.source: math.log(row.rate) / row.size for row in unclipped_rows}
    assert min(tilts.values()) < 0 < max(tilts.values())
    assert all(
        row.rate == pytest.approx(math.exp(tilts[row.source] * row.size))
        for row in unclipped_rows
    )


def test_copies_are_rounded_rates_within_one_document_of_target(mixed):
    assert all(
        row.copies in (math.floor(row.rate), math.ceil(row.rate)) and row.copies <= 2
        for row in mixed
    )
    for source, error in totals(
        mixed, lambda row: (row.copies - row.rate) * row.size
    ).items():
        assert abs(error) <= max(
            [
                1,
                *(
                    row.size
                    for row in mixed
                    if row.source == source and 1e-6 < row.rate < 2
                ),
            ]
        )


def test_resampling_is_independent_of_partitioning_and_broadcast(
    mixed, docs, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    resampled_df = resample(
        with_conflicting_columns(docs.repartition(5), "copies", "copy"),
        WEIGHTS,
        budget=1.5,
    )
    expected = Counter((*row[:5], "copies") for row in mixed for _ in range(row.copies))
    assert collect_multiset(resampled_df.select(*docs.columns, "copies")) == expected


def test_rounds_skewed_source_across_buckets_and_excludes_unlisted_source(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "LANE_CELLS", 1)
    docs = make_documents(
        spark, ["a b c", "a b c d e"] * 1000 + ["x"], source=["hot"] * 2000 + ["other"]
    )
    weights = listed_weights(
        spark.createDataFrame([("hot", 1), ("absent", 9)], "source string, weight int")
    )
    sampled_words = totals(
        mix_sources(docs, weights, budget=0.37).collect(),
        lambda row: row.copies * row.size,
    )
    assert sampled_words == pytest.approx({"hot": 0.37 * 8001, "other": 0}, rel=0.02)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_returns_no_rows(spark, texts):
    assert resample(make_documents(spark, texts), WEIGHTS).count() == 0


def test_meets_targets_with_skewed_document_lengths_and_duplicate_rows(spark):
    texts = ["w " * size for size in [5000, *range(20, 300, 7)]] + [
        "the same row"
    ] * 300
    docs = make_documents(
        spark,
        texts,
        source=["long"] * 41 + ["same"] * 300,
        doc_id=[*range(41), *[99] * 300],
    )
    weights = listed_weights(
        spark.createDataFrame(
            [("long", 14_500), ("same", 1200)], "source string, weight int"
        )
    )
    rows = mix_sources(
        docs, weights, budget=15_700 / sum(len(text.split()) for text in texts)
    ).collect()
    assert totals(rows, lambda row: row.copies * row.size) == pytest.approx(
        {"long": 14_500, "same": 1200}, abs=10
    )


def bisect_tilted_rates(sizes, target):
    """Compute the sampling rates for one source by bisection on its exponential tilt."""
    low, high = -50.0, 1.0
    for _ in range(100):
        rates = [
            math.exp(min((low + high) / 2 * size, math.log(2))) * (size > 0)
            for size in sizes
        ]
        below_target = sum(rate * size for rate, size in zip(rates, sizes)) < target
        low, high = (
            ((low + high) / 2, high) if below_target else (low, (low + high) / 2)
        )
    return rates


def min_rounding_error(sizes, rates, target):
    """Return the minimum deviation from `target` by enumerating the totals for all roundings of `rates`."""
    reachable_totals = {0}
    for size, rate in zip(sizes, rates):
        reachable_totals = {
            total + size * copies
            for total in reachable_totals
            for copies in (math.floor(rate), math.ceil(rate))
        }
    return min(abs(total - target) for total in reachable_totals)
