"""Test that each job with a SQL statement matches the result of running that statement in DuckDB."""

from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from tabfit.cli import JOBS
from tabfit.plans import sql
from tests import odd_tables
from tests.compare import assert_same

SQL_JOBS = sorted(
    file.name.removesuffix(".sql")
    for file in files(sql).iterdir()
    if file.name.endswith(".sql")
)


def assert_matches_statement(spark, input_dir, job):
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql.load_statement(job)).to_arrow_table()
    result = JOBS[job](spark, input_dir)
    assert result.columns == expected.column_names
    key_columns = [
        name
        for name, dtype in result.dtypes
        if dtype != "double" and not dtype.startswith("array")
    ]
    assert_same(result, expected.to_pandas(), key=key_columns)


@pytest.fixture(scope="module")
def degenerate_dir(tmp_path_factory):
    """Write a dataset of five training trips whose numeric columns are constant or have 0, 1 or 2 non-null values."""
    train = odd_tables.with_columns(
        odd_tables.trips(5, 1, "trip"),
        total_female=None,
        total_male=[3.0, None, None, None, None],
        night_mainland=[1.0, 4.0, None, None, None],
        night_zanzibar=0.1,
        country=None,
        total_cost=0.7,
    )
    tables = odd_tables.make_all_tables() | {"trips_train": train}
    tables |= {name: tables[name].slice(0, 0) for name in ("design_rows", "trip_feed")}
    return odd_tables.write_tables(tmp_path_factory.mktemp("degenerate"), **tables)


@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_statement(spark, data_dir, job)


@pytest.mark.parametrize("job", [job for job in SQL_JOBS if job != "prepare_listwise"])
def test_job_matches_sql_on_null_and_constant_columns(spark, degenerate_dir, job):
    assert_matches_statement(spark, degenerate_dir, job)
