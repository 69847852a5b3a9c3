"""Jobs that impute, scale and encode trip features. All transformers are fitted on the training table."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import aggregate, union_with_labels, create_dataframe, project
from tabfit.functions import aggregates
from tabfit.functions.values import finite
from tabfit.operators.design import Design
from tabfit.operators.explain import compute_term_statistics
from tabfit.operators.imputation import (
    Imputer,
    fit_cross_mean_imputer,
    fit_median_imputer,
    fit_regression_imputer,
)
from tabfit.operators.numerics import NumericRequest, fit_numeric_states
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.vocabulary import code_column, find_unseen_levels, fit_vocabulary
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import (
    CATEGORIES,
    COST,
    FEATURES,
    ID,
    NUMERICS,
    ROLES,
    read_test,
    read_train,
    read_with_log_cost,
)

# Means and standard deviations below this magnitude are floating-point noise and are reported as 0.
MIN_REPORTED_MAGNITUDE = 1e-9


def prepare_train_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the default preparation on the training trips and transform train and test into design rows.

    Writes the prepared `train` and `test` tables, the ordered `terms`, and the fitted
    `preparation`, which can be loaded with `Preparation.load` and applied to new data.
    """
    outputs = OutputFolder(spark, output_dir, "prepare_train_test")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    preparation = Preparation(ROLES).fit(train)
    prepared_train, prepared_test, *_ = run_concurrently(
        spark,
        lambda: outputs.table("train", preparation.transform(train)),
        lambda: outputs.table("test", preparation.transform(test).drop(COST)),
        lambda: outputs.csv("terms", preparation.design.term_table(spark)),
        lambda: preparation.save(spark, outputs.path("preparation")),
    )
    return union_with_labels("split", train=prepared_train, test=prepared_test)


def prepare_listwise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare train and test, dropping incomplete rows instead of imputing. Writes `rows_remaining`."""
    outputs = OutputFolder(spark, output_dir, "prepare_listwise")
    tables = {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}
    config = PreparationConfig(missing="listwise")
    counts = {
        split: aggregate(
            df, n_rows="count(*)", n_remaining=f"count_if({config.keeps(df)})"
        )
        for split, df in tables.items()
    }
    preparation, _ = run_concurrently(
        spark,
        lambda: Preparation(ROLES, config).fit(tables["train"]),
        lambda: outputs.report("rows_remaining", union_with_labels("split", **counts)),
    )
    train, test = map(preparation.transform, tables.values())
    return union_with_labels("split", train=train, test=test.drop(COST))


def impute_median_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test values with training medians or 'Unknown', and count the imputed values per row."""
    imputer = fit_median_imputer(read_train(spark, data_dir), NUMERICS, CATEGORIES)
    return imputer.apply(project(read_test(spark, data_dir), ID, *FEATURES))


def impute_cross_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric feature in train and test with the average of the others' training means."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return _impute_train_and_test(
        fit_cross_mean_imputer(train, NUMERICS), train, test
    ).drop("n_filled")


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each numeric feature in train and test by regression on the other numeric features."""
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    return _impute_train_and_test(fit_regression_imputer(train, NUMERICS), train, test)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test levels not seen in training, which models treat as the baseline level."""
    return find_unseen_levels(
        read_train(spark, data_dir), read_test(spark, data_dir), CATEGORIES
    )


def numeric_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default preparation's fill value, statistics and scaler parameters for each numeric feature."""
    states = fit_numeric_states(
        read_train(spark, data_dir), [NumericRequest(name) for name in NUMERICS]
    )
    return create_dataframe(
        spark,
        [asdict(state) for state in states],
        "feature string, n_missing bigint, median double, mean double, std double,"
        " scaler_mean double, scaler_std double",
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's levels with their counts, codes and positions in the default design."""
    vocabulary = fit_vocabulary(read_train(spark, data_dir), CATEGORIES)
    return Design(
        FEATURES, {name: finite(name) for name in NUMERICS}, vocabulary
    ).level_table(spark)


def one_hot_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test trips using all training levels, without dropping the first."""
    vocabulary = fit_vocabulary(read_train(spark, data_dir), CATEGORIES)
    design = Design(CATEGORIES, {}, vocabulary, drop_first=False)
    encoded = design.encode(read_test(spark, data_dir))
    return project(
        encoded, ID, ones=design.ones(first=0), width=str(sum(vocabulary.sizes))
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled trips with imputed numeric features, label-encoded categoricals and log cost."""
    trips = read_with_log_cost(spark, data_dir)
    vocabulary, imputer = run_concurrently(
        spark,
        lambda: fit_vocabulary(trips, CATEGORIES),
        lambda: fit_median_imputer(trips, NUMERICS),
    )
    code_columns = {name: code_column(index) for index, name in enumerate(CATEGORIES)}
    features = {name: code_columns.get(name, name) for name in FEATURES}
    return project(
        vocabulary.encode(imputer.apply(trips)), ID, **features, log_cost="log_cost"
    )


def polynomial_design(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the test trips' quadratic design, where `t12` is the product of the first two prepared numeric features.

    Writes the ordered `terms`, in which products are named like `a^2` and `a b`.
    """
    outputs = OutputFolder(spark, output_dir, "polynomial_design")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    design = Preparation(ROLES).fit(train).design.with_products(2)
    outputs.csv("terms", design.term_table(spark))
    return project(
        design.encode(test), ID, **_monomial_columns(design), ones=design.ones()
    )


def cubic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the labelled trips' standardised numeric features into all monomials up to degree three."""
    trips = read_with_log_cost(spark, data_dir)
    preparation = Preparation(
        replace(ROLES, categories=()), PreparationConfig(log_numerics=False)
    ).fit(trips)
    design = preparation.design.with_products(3)
    return project(design.encode(trips), ID, **_monomial_columns(design))


def design_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each prepared term's mean and standard deviation between train and test. Writes `target_summary`."""
    outputs = OutputFolder(spark, output_dir, "design_summary")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    design = Preparation(ROLES).fit(train).design
    target_summary = aggregate(
        project(train, cost=finite(COST)),
        min_value="min(cost)",
        mean="avg(cost)",
        std=f"sqrt({aggregates.variance('cost')})",
        max_value="max(cost)",
    )
    outputs.report("target_summary", target_summary)
    summary = design.term_table(spark)
    for split, df in {"train": train, "test": test}.items():
        stat_exprs = {
            f"{split}_{name}": f"if(abs({name}) < {MIN_REPORTED_MAGNITUDE}, 0D, {name})"
            for name in ("mean", "std")
        }
        statistics = compute_term_statistics(design, df, taught=df is train)
        summary = summary.join(
            project(statistics, "position", **stat_exprs), "position", "left"
        )
    return summary


def _impute_train_and_test(
    imputer: Imputer, train: DataFrame, test: DataFrame
) -> DataFrame:
    train, test = (imputer.apply(project(df, ID, *NUMERICS)) for df in (train, test))
    return union_with_labels("split", train=train, test=test)


def _monomial_columns(design: Design) -> dict[str, str]:
    return {
        "t" + "".join(str(index + 1) for index in factors): design.term_value(position)
        for position, factors in enumerate(design.monomials)
        if factors
    }
