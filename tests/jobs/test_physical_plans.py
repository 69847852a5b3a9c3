"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from tabfit.cli import JOBS
from tabfit.plans import baselines, exploration, ingestion, sampling, streams
from tabfit.plans.cost_models import fit_ridge_cost_model
from tabfit.sources.trips import NUMERICS, read_labelled, read_test
from tabfit.streaming.upserts import UpsertTable


def get_physical_plan(df):
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    "job",
    [
        "prepare_listwise",
        "impute_by_regression",
        "label_encode",
        "polynomial_design",
        "outlier_rows",
        "shap_values",
        "residual_table",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, odd_dir, job):
    assert not re.search(
        "Exchange|Python|InArrow|InPandas", get_physical_plan(JOBS[job](spark, odd_dir))
    )


def test_scoring_is_a_single_projection(spark, odd_dir):
    predictions = fit_ridge_cost_model(read_labelled(spark, odd_dir)).predict(
        read_test(spark, odd_dir)
    )
    assert set(re.findall(r"^\(\d+\) (\w+)", get_physical_plan(predictions), re.M)) == {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


@pytest.mark.parametrize(
    "job",
    [
        "qq_table",
        "binned_residual_means",
        "ensure_row_ids",
        "kfold_assign",
        "design_rank",
        "series_regressions",
    ],
)
def test_ordered_and_grouped_jobs_avoid_single_partition_and_cross_joins(
    spark, odd_dir, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(JOBS[job](spark, odd_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    cubic_df = JOBS["cubic_features"](spark, odd_dir)
    assert get_scanned_columns(cubic_df) == [{"id", *NUMERICS, "total_cost"}]
    assert (
        "GreaterThan(total_cost,-1.0)"
        in re.search("PushedFilters: .*", get_physical_plan(cubic_df))[0]
    )
    assert (
        get_scanned_columns(JOBS["impute_cross_mean"](spark, odd_dir))
        == [{"id", *NUMERICS}] * 2
    )


def test_upserts_deduplicate_within_partitions_before_shuffle(spark, out):
    df = spark.range(10).selectExpr("id % 2 AS key", "id AS version", "id AS _batch")
    plan = get_physical_plan(
        UpsertTable(spark, out, df.schema, ["key"], ["version"]).latest(df)
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)


def count_table_scans(spark, monkeypatch, module, reader_name, run_job):
    """Count how many times `run_job` scans the table returned by the module's `reader_name` function."""
    original_reader = getattr(module, reader_name)
    rows_read = spark.sparkContext.accumulator(0)
    source_dfs = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_reader(*args):
        source_dfs.append(original_reader(*args))
        return source_dfs[0].mapInArrow(count_rows, source_dfs[0].schema)

    monkeypatch.setattr(module, reader_name, spy_reader)
    run_job().collect()
    return rows_read.value / source_dfs[0].count()


@pytest.mark.parametrize(
    "module, job, scans",
    [(exploration, "explore_trips", 5), (sampling, "bounded_sample", 1)],
)
def test_training_table_scan_count(spark, odd_dir, monkeypatch, module, job, scans):
    assert (
        count_table_scans(
            spark, monkeypatch, module, "read_train", lambda: JOBS[job](spark, odd_dir)
        )
        == scans
    )


def test_frozen_model_scans_once_each_for_levels_numerics_and_sums(
    spark, odd_dir, monkeypatch
):
    job = streams.stream_closed_windows
    assert (
        count_table_scans(
            spark, monkeypatch, streams, "read_labelled", lambda: job(spark, odd_dir)
        )
        == 3
    )


@pytest.mark.parametrize("job", ["ingest_trip_files", "score_trip_files"])
def test_input_lines_are_parsed_once(spark, odd_dir, monkeypatch, job):
    assert (
        count_table_scans(
            spark,
            monkeypatch,
            ingestion.ingest,
            "_data_lines",
            lambda: JOBS[job](spark, odd_dir),
        )
        == 1
    )


@pytest.mark.parametrize("own, limit", [(None, "8000"), ("3000", "3000")])
def test_encoding_too_large_to_jit_sets_huge_method_limit_unless_configured(
    spark, odd_dir, own, limit
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    if own:
        session.conf.set(conf_key, own)
    predictions = fit_ridge_cost_model(read_labelled(session, odd_dir)).predict(
        read_test(session, odd_dir)
    )
    codegen = session._jvm.PythonSQLUtils.explainString(
        predictions._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) > 8000
        and session.conf.get(conf_key) == limit
    )


@pytest.mark.parametrize("n, mae", [(4, [float("nan"), 1, 2]), (0, [float("nan")] * 3)])
def test_baselines_are_scored_in_one_query_without_exploding_rows(
    spark, monkeypatch, n, mae
):
    df = spark.range(n).selectExpr(
        "double(id) actual", "double(NULL) ols", "id + 1D ridge", "id - 2D lasso"
    )
    plans, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: plans.append(get_physical_plan(self)) or to_arrow(self),
    )
    scores = baselines._score_baselines(df)
    assert list(scores["rows"]) == [n] * 3 and list(scores["mae"]) == pytest.approx(
        mae, nan_ok=True
    )
    assert len(plans) == 1 and not re.search("explode|hashpartitioning", plans[0])
