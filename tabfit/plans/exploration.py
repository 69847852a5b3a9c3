"""Jobs that audit and profile the trips before modelling. Non-finite values are treated as missing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import (
    aggregate,
    extend,
    union_with_labels,
    create_dataframe,
    project,
)
from tabfit.operators import profile
from tabfit.operators.drift import (
    count_values,
    run_ks_tests,
    run_ks_tests_by_level,
    approx_ks_statistics,
)
from tabfit.operators.profile import Profile, finite_column_exprs
from tabfit.operators.regression import compute_collinearity
from tabfit.plans.settings import LOG_COST
from tabfit.session import run_concurrently
from tabfit.sources.observations import PREDICTORS, RESPONSE, read_observations
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import scratch_tables
from tabfit.sources.tables import read_table
from tabfit.sources.trips import COST, NUMERICS, read_test, read_train

FEATURE_VALUES = finite_column_exprs(NUMERICS)
COST_VALUES = {COST: LOG_COST.actual, "log_cost": LOG_COST.response}
ALL_NUMERIC_VALUES = finite_column_exprs([*NUMERICS, COST])
BINS = dict.fromkeys(FEATURE_VALUES, 50) | dict.fromkeys(COST_VALUES, 60)

_CORRELATIONS_SCHEMA = (
    "column_a string, column_b string, n_pairs bigint, correlation double"
)


def explore_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis and return summary statistics for each numeric feature.

    Writes the reports `duplicate_rows`, `missing_values`, `target_profile`, `histograms`,
    `box_statistics`, `correlation_matrix`, `drift_report` and `numeric_vif`. The training table is scanned
    five times: for value counts, correlations, variance inflation factors, missing values and row hashes.
    """
    outputs = OutputFolder(spark, output_dir, "explore_trips")
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    (profiles, n_unique, n_rows), correlations, *_ = run_concurrently(
        spark,
        lambda: _report_distributions(outputs, train, test),
        lambda: profile.compute_correlations(train, ALL_NUMERIC_VALUES),
        lambda: outputs.report(
            "duplicate_rows",
            _build_duplicates_table(trips_train=train, trips_test=test),
        ),
        lambda: outputs.report("missing_values", _build_missing_table(train, test)),
        lambda: outputs.report("numeric_vif", compute_collinearity(train, NUMERICS)),
    )
    outputs.note("correlation_matrix", correlations, _CORRELATIONS_SCHEMA)
    feature_profiles = profiles[profiles["variable"].isin(NUMERICS)]
    target_correlations = correlations[correlations["column_b"] == COST].set_index(
        "column_a"
    )["correlation"]
    return create_dataframe(
        spark,
        feature_profiles.assign(
            feature=feature_profiles["variable"],
            iqr_outlier_pct=100 * feature_profiles["iqr_outliers"] / n_rows,
            z_outlier_pct=100 * feature_profiles["z_outliers"] / n_rows,
            corr_target=feature_profiles["variable"].map(target_correlations),
            n_unique=n_unique,
        ),
        "feature string, n bigint, mean double, median double, std double, min_value double,"
        " max_value double, skew double, iqr_outlier_pct double, z_outlier_pct double,"
        " corr_target double, n_unique bigint",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each trip table."""
    table_names = ("trips_train", "trips_test", "trip_feed")
    return _build_duplicates_table(
        **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the train and test columns by missing values and flag those with 5% or more missing."""
    return _build_missing_table(read_train(spark, data_dir), read_test(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cost before and after the log transform to assess skewness and outliers."""
    return _build_target_table(
        spark, Profile.of(read_train(spark, data_dir), COST_VALUES).with_tails()
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values outside the IQR fences or more than three standard deviations from the mean."""
    return Profile.of(read_train(spark, data_dir), ALL_NUMERIC_VALUES).outliers("id")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric features and cost, using pairwise-complete rows."""
    return create_dataframe(
        spark,
        profile.compute_correlations(read_train(spark, data_dir), ALL_NUMERIC_VALUES),
        _CORRELATIONS_SCHEMA,
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms, with 50 bins for numeric features and 60 for cost and log cost."""
    return _build_histogram_table(
        read_train(spark, data_dir), FEATURE_VALUES | COST_VALUES
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each numeric feature and the cost."""
    return _build_box_plot_table(
        spark, Profile.of(read_train(spark, data_dir), ALL_NUMERIC_VALUES).with_tails()
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov (KS) test on each numeric feature for drift between train and test."""
    return _build_drift_table(
        count_values(
            read_train(spark, data_dir), read_test(spark, data_dir), FEATURE_VALUES
        )
    )


def exact_drift_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature for drift by home country. P-values are exact except for very large groups."""
    ks_results = run_ks_tests_by_level(
        read_train(spark, data_dir),
        read_test(spark, data_dir),
        "country",
        FEATURE_VALUES,
    )
    return ks_results.toDF(
        "country", "feature", "n_train", "n_test", *ks_results.columns[4:]
    )


def numeric_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the numeric features for collinearity, returning variance inflation factors and severity levels."""
    return compute_collinearity(read_train(spark, data_dir), NUMERICS)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the trips and observations using sketches, in one pass per table."""
    observation_exprs = finite_column_exprs([*PREDICTORS, RESPONSE])
    trip_profile, observation_profile = run_concurrently(
        spark,
        lambda: profile.sketch_profile(read_train(spark, data_dir), ALL_NUMERIC_VALUES),
        lambda: profile.sketch_profile(
            read_observations(spark, data_dir), observation_exprs
        ),
    )
    return union_with_labels(
        "table_name", trips_train=trip_profile, observations=observation_profile
    )


def approx_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift in numeric features and cost between training and the feed, deduplicated by message ID."""
    messages = project(
        read_table(spark, data_dir, "trip_feed"), "message_id", *ALL_NUMERIC_VALUES
    )
    ks_stats = approx_ks_statistics(
        read_train(spark, data_dir),
        messages.dropDuplicates(["message_id"]),
        ALL_NUMERIC_VALUES,
    )
    return ks_stats.toDF("column_name", "n_train", "n_feed", "ks_stat")


def _report_distributions(
    outputs: OutputFolder, train: DataFrame, test: DataFrame
) -> tuple[pd.DataFrame, list[int], int]:
    """Write distribution reports from shared value counts. Returns the profiles, distinct counts and row count."""
    spark = outputs.spark
    variables = FEATURE_VALUES | COST_VALUES
    with scratch_tables(spark) as store:
        # Append a non-null constant variable to get the row count.
        counts = store(
            count_values(
                train, extend(test, **{COST: "NULL"}), variables | {"row": "0D"}
            )
        )
        train_counts = counts.where("in_first > 0")
        value_exprs = {
            name: f"if(place = {index}, value, NULL)"
            for index, name in enumerate(variables)
        }
        profiles, n_unique, n_rows, *_ = run_concurrently(
            spark,
            lambda: Profile.of(train_counts, value_exprs, "in_first").with_tails(),
            lambda: profile.count_distinct(
                train_counts, {name: value_exprs[name] for name in NUMERICS}
            ),
            lambda: aggregate(
                counts.where(f"place = {len(variables)}"), n="nvl(sum(in_first), 0)"
            ).first()["n"],
            lambda: outputs.report(
                "histograms",
                _build_histogram_table(train_counts, value_exprs, "in_first"),
            ),
            lambda: outputs.report(
                "drift_report",
                _build_drift_table(counts.where(f"place < {len(NUMERICS)}")),
            ),
        )
    outputs.reports(
        target_profile=_build_target_table(spark, profiles),
        box_statistics=_build_box_plot_table(spark, profiles),
    )
    return profiles, n_unique, n_rows


def _build_duplicates_table(**tables: DataFrame) -> DataFrame:
    counts = {name: profile.count_duplicates(df) for name, df in tables.items()}
    return union_with_labels("table_name", **counts)


def _build_missing_table(train: DataFrame, test: DataFrame) -> DataFrame:
    return union_with_labels(
        "split", train=profile.missing_report(train), test=profile.missing_report(test)
    )


def _build_histogram_table(
    rows: DataFrame, variables: dict[str, str], copies: str = "1L"
) -> DataFrame:
    return create_dataframe(
        rows.sparkSession,
        profile.equal_width_bins(rows, variables, BINS, copies),
        "variable string, bin int, left_edge double, right_edge double, n bigint",
    )


def _build_drift_table(counts: DataFrame) -> DataFrame:
    column_mapping = {"variable": "feature", "n_first": "n_train", "n_second": "n_test"}
    return run_ks_tests(counts, NUMERICS).withColumnsRenamed(column_mapping)


def _build_target_table(spark: SparkSession, profiles: pd.DataFrame) -> DataFrame:
    return create_dataframe(
        spark,
        profiles[profiles["variable"].isin(COST_VALUES)],
        "variable string, n bigint, min_value double, max_value double, mean double, std double, q1 double,"
        " median double, q3 double, iqr double, skew double, iqr_outliers bigint, z_outliers bigint",
    )


def _build_box_plot_table(spark: SparkSession, profiles: pd.DataFrame) -> DataFrame:
    return create_dataframe(
        spark,
        profiles[profiles["variable"].isin(ALL_NUMERIC_VALUES)].rename(
            columns={"variable": "column_name"}
        ),
        "column_name string, n bigint, q1 double, median double, q3 double,"
        " whisker_low double, whisker_high double, n_below bigint, n_above bigint",
    )
