import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tabfit.llm import jobs, logistic, toxicity
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "toxic"]
SCHEMA = "text string, insult int, threat int, toxic int"


def example(seed):
    """Return a synthetic labelled row whose toxic words combine two invented stems with rarely repeated suffixes."""
    insult, threat = seed % 5 == 0, seed % 7 == 0
    toxic_words = [
        stem + suffix
        for suffix in generate_text(-seed, 3).split()
        for stem in ["grubz"] * insult + ["zwack"] * threat
    ]
    return (
        " ".join([generate_text(seed, 20 + seed % 90), *toxic_words]),
        int(insult),
        int(threat),
        int(insult or threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (None, 1, 1, 1),
        ("", 0, 0, 0),
        (generate_text("x", 30), None, None, 0),
        example(5),
        example(5),
    ]
    return toxicity.fit_chain(
        spark.createDataFrame([*map(example, range(400)), *edge_cases], SCHEMA),
        CATEGORIES,
    )


def test_predicts_every_category_on_unseen_documents(spark, chain):
    scored = chain.score(
        spark.createDataFrame(list(map(example, range(1000, 1300))), SCHEMA)
    ).toPandas()
    for category in CATEGORIES:
        assert ((scored[f"{category}_probability"] > 0.5) == scored[category]).all()
    assert (scored["rejected"] == scored["toxic"]).all()


def test_chained_classifiers_use_earlier_probabilities_as_features(chain):
    assert [len(model.dense) for model in chain.links] == [2, 3, 4]
    assert (chain.links[-1].dense[2:] > 1).all()


def test_chained_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    """Only fold 0 has the feature that leaks the first label, so its out-of-fold predictions must not benefit."""
    positive_mask = [fold == 0 and i < 15 for fold in range(3) for i in range(60)]
    encoded = {
        "fold": np.repeat(range(3), 60),
        "length": [10] * 180,
        "labels": [[int(is_positive)] * 2 for is_positive in positive_mask],
        "columns": [[0] * is_positive for is_positive in positive_mask],
        "values": [[1.0] * is_positive for is_positive in positive_mask],
    }
    dense_inputs = []
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda *args: dense_inputs.append(args[0]) or logistic.fit_logistic(*args),
    )
    models = toxicity._fit_links(pa.table(encoded), 2, 1, 0.5)
    assert models[0].sparse[0] > 3 and dense_inputs[-1][positive_mask, 2].max() < 0.01


def test_fully_scores_edge_case_and_long_texts_and_preserves_non_toxic_rows(
    spark, chain
):
    long_text = generate_text("long", 50_000)
    texts = [*ODD_TEXTS, long_text, long_text, f"{long_text}{' grubzka' * 50}"]
    ids = [None, *range(1, len(ODD_TEXTS)), 50, 50, 99]
    docs = with_conflicting_columns(
        make_documents(spark, texts, doc_id=ids), "rejected", "toxic_probability"
    )
    assert collect_multiset(toxicity.drop_toxic(docs, chain)) == collect_multiset(
        docs.where("NOT doc_id <=> 99")
    )
    assert [
        row.toxic_probability for row in collect_sorted_by_id(chain.score(docs))[:3]
    ] == [0, 0, 0]
    assert chain.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "examples", [[], [("fine", 0, 0, 0), ("unlabelled", None, None, None)]]
)
def test_rejects_nothing_when_trained_without_toxic_examples(spark, examples):
    chain = toxicity.fit_chain(spark.createDataFrame(examples, SCHEMA), CATEGORIES)
    assert (
        toxicity.drop_toxic(
            make_documents(spark, [*ODD_TEXTS, example(0)[0]]), chain
        ).count()
        == len(ODD_TEXTS) + 1
    )


def test_labelled_sample_respects_max_examples(spark):
    docs = make_documents(spark, ["one", "two", "three", "four"])
    labels = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 1), (3, None), (None, 1)], "doc_id bigint, toxic int"
    )
    assert toxicity.labelled_sample(docs, labels, max_examples=2).count() == 2


def test_categories_are_read_from_labels_or_inferred_from_toxic_examples(spark):
    df = spark.createDataFrame(
        [(*example(seed), seed) for seed in range(400)], f"{SCHEMA}, doc_id bigint"
    )
    labels = df.selectExpr("* EXCEPT (text)", "1 AS quality", "doc_id AS annotator")
    assert list(jobs.fit_toxicity_chain(df, labels).categories) == CATEGORIES
    inferred = jobs.fit_toxicity_chain(df, labels.select("doc_id", "toxic"))
    texts, insults, threats, toxic = zip(
        *(example(seed) for seed in range(1000, 1300) if seed % 35)
    )
    *category_preds, toxic_preds = (
        tuple(probs > 0.5) for probs in inferred.predict(pa.array(texts))
    )
    assert (
        inferred.categories == ("kind_1", "kind_2", "toxic")
        and set(category_preds) == {insults, threats}
        and toxic_preds == toxic
    )


def test_keeps_all_features_that_pass_screening(spark):
    words = [f"{i:04d}" for i in range(3000)]
    rows = [(" ".join([*words, "x" * seed]), 1) for seed in range(3)] + [
        (generate_text(seed, 9), 0) for seed in range(100)
    ]
    chain = toxicity.fit_chain(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    assert len(chain.features) == 2 * len(words)


def predict_probabilities(chain, text):
    """Compute the chain's probabilities for one text using a word-by-word reference implementation."""
    words = [
        word.encode()
        for word in re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    ]
    probs = []
    stems = (
        word[:size]
        for word in words
        for size in toxicity.STEM_BYTES
        if len(word) >= size
    )
    counts = Counter(
        [
            *map(xxhash.xxh3_64_intdigest, words),
            *(int.from_bytes(stem, "little") for stem in stems),
        ]
    )
    values = {feature: math.log2(count + 1) for feature, count in counts.items()}
    values |= {~feature % 2**64: math.log2(count) for feature, count in counts.items()}
    for model in chain.links:
        weights = zip(
            chain.features[model.sparse > 0].tolist(), model.sparse[model.sparse > 0]
        )
        margin = sum(
            weight * values.get(feature % 2**64, 0) for feature, weight in weights
        )
        probs.append(
            bool(words)
            / (
                1
                + math.exp(-margin - model.dense @ [1, math.log1p(len(words)), *probs])
            )
        )
    return probs


def test_job_matches_reference_probabilities_and_keeps_rows_at_threshold(
    spark, given_tables
):
    docs, labels = (
        spark.read.parquet(f"{given_tables}/sf0.001/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = jobs.fit_toxicity_chain(docs, labels)
    rows = collect_sorted_by_id(jobs.toxicity_scores(spark, f"{given_tables}/sf0.001"))
    expected = np.array(
        [predict_probabilities(chain, row.text) for row in collect_sorted_by_id(docs)]
    )
    np.testing.assert_allclose([row[1:-1] for row in rows], expected, atol=1e-9)
    assert [row.toxic for row in rows] == list(expected[:, -1] > 0.5)
    assert toxicity.drop_toxic(
        docs, chain, max(row.toxic_probability for row in rows)
    ).count() == len(rows)


@pytest.mark.parametrize("seed", range(5))
def test_logistic_fit_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    x = (rng.random((300, 60)) < 0.1) * 1.0
    x[:, 1] = x[:, 0]
    labels = (rng.random(300) < 0.1 + 0.8 * x[:, :4].any(axis=1)) * 1.0
    dense = np.ones((300, 1))
    sparse = logistic.CscMatrix.of(*x.nonzero(), x[x > 0], x.shape)
    feature_mask = np.arange(60) != 2
    model = logistic.fit_logistic(dense, sparse, labels, feature_mask, penalty=1.0)
    gradient = (
        x.T @ (model.predict(dense, sparse) - labels)
        + 1
        + logistic.RIDGE * model.sparse
    )
    assert model.sparse.min() == model.sparse[2] == 0 < model.sparse[3]
    assert (
        np.abs(gradient[model.sparse > 0]).max() < 0.01
        and gradient[feature_mask].min() > -0.01
    )
