"""Tests that `Preparation` is fitted on training data only, regardless of vocabulary size."""

import pytest

from tabfit.errors import NotFittedError, SchemaError
from tabfit.operators import partitioning, vocabulary
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.roles import Roles, infer_roles
from tabfit.sources.trips import ROLES, read_test, read_train
from tests.compare import assert_same, to_pandas

MINIMAL_ROLES = Roles("id", "cost", ("nights",), ("purpose",))


@pytest.fixture
def train(spark):
    rows = [
        ("a", 1.0, "work", 10.0),
        ("b", None, "fun", 20.0),
        ("c", 3.0, None, 30.0),
        ("d", 8.0, "fun", 40.0),
    ]
    return spark.createDataFrame(
        rows, "id string, nights double, purpose string, cost double"
    )


def test_transform_imputes_from_training_data_and_ignores_unseen_levels(spark, train):
    preparation = Preparation(
        MINIMAL_ROLES, PreparationConfig(log_numerics=False, scale=False)
    ).fit(train)
    rows = [("not a number", "sport", 1), ("1e9", "work", 2), (None, None, 3)]
    new_df = spark.createDataFrame(rows, "nights string, purpose string, extra int")
    assert preparation.design.terms == [
        "intercept",
        "nights",
        "purpose_fun",
        "purpose_work",
    ]
    assert preparation.transform(new_df).collect() == [(3.0, []), (1e9, [3]), (3.0, [])]


def test_fit_transform_standardises_numeric_features(train):
    nights = to_pandas(Preparation(MINIMAL_ROLES).fit_transform(train)[1])["nights"]
    assert (nights.mean(), nights.std(ddof=0)) == pytest.approx((0, 1))


def test_transform_on_unfitted_instance_raises(train):
    unfitted = Preparation(MINIMAL_ROLES)
    unfitted.fit(train)
    with pytest.raises(NotFittedError):
        unfitted.transform(train)


def test_rejects_missing_columns_and_unknown_imputation_methods(train):
    with pytest.raises(SchemaError, match="cost, nights"):
        Preparation(MINIMAL_ROLES).fit(train.drop("nights", "cost"))
    with pytest.raises(SchemaError, match="purpose"):
        Preparation(MINIMAL_ROLES).fit(train).transform(train.drop("purpose"))
    with pytest.raises(ValueError, match="missing must be"):
        PreparationConfig(missing="guess")


def test_polynomial_expansion_requires_a_numeric_feature(train):
    with pytest.raises(SchemaError, match="numeric"):
        Preparation(Roles("id", "cost", (), ("purpose",))).fit(
            train
        ).design.with_products(2)


def test_roles_are_inferred_from_schema_unless_overridden(train):
    assert infer_roles(train, "id", "cost") == MINIMAL_ROLES
    explicit_roles = infer_roles(
        train, "id", "cost", categories=["id", "nights", "cost"]
    )
    assert (explicit_roles.numerics, explicit_roles.categories) == ((), ("nights",))


@pytest.mark.parametrize(
    "limits",
    [
        {(vocabulary, "MAX_INLINE_LEVELS"): 4},
        {(vocabulary, "MAX_LOCAL_LEVELS"): 10},
        {
            (vocabulary, "MAX_LOCAL_LEVELS"): 10,
            (partitioning, "MAX_BROADCAST_BYTES"): 1000,
        },
    ],
    ids=["joined", "stored", "shuffled"],
)
def test_large_vocabulary_strategies_produce_the_same_design_matrix(
    spark, odd_dir, out, monkeypatch, limits
):
    train_df = read_train(spark, odd_dir)
    test_df = read_test(spark, odd_dir)
    roles = Roles(
        ROLES.id,
        ROLES.target,
        ROLES.numerics,
        ("country", "age_group", "most_impressing"),
    )
    baseline = Preparation(roles).fit(train_df)
    expected_rows = to_pandas(baseline.transform(test_df))
    expected_terms = to_pandas(baseline.design.term_table(spark))
    for (module, name), value in limits.items():
        monkeypatch.setattr(module, name, value)
    Preparation(roles).fit(train_df).save(spark, out)
    loaded = Preparation.load(spark, out)
    assert_same(loaded.transform(test_df), expected_rows, ["id"])
    assert_same(loaded.design.term_table(spark), expected_terms, ["position"])


def test_persisted_vocabulary_names_and_scales_terms_without_collecting(
    train, monkeypatch
):
    baseline = Preparation(MINIMAL_ROLES).fit(train)
    terms = baseline.design.terms
    expected_numerics = baseline.label_design.numerics
    monkeypatch.setattr(vocabulary, "MAX_LOCAL_LEVELS", 2)
    monkeypatch.delattr(vocabulary.Vocabulary, "counts")
    preparation = Preparation(MINIMAL_ROLES).fit(train)
    assert preparation.design.names([len(terms) - 1, 0]) == [terms[-1], terms[0]]
    assert preparation.label_design.numerics == expected_numerics


@pytest.mark.parametrize("max_local_levels", [2, 100])
def test_numeric_levels_are_sorted_by_value_with_nulls_last(
    spark, monkeypatch, max_local_levels
):
    monkeypatch.setattr(vocabulary, "MAX_LOCAL_LEVELS", max_local_levels)
    df = spark.createDataFrame(
        [(10.0,), (None,), (-1.0,), (2.0,), (-3.0,)], "size double"
    )
    assert list(vocabulary.fit_vocabulary(df, ["size"]).counts[0]) == [
        "-3.0",
        "-1.0",
        "2.0",
        "10.0",
        "Unknown",
    ]
