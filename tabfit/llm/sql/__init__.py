"""Reference DuckDB queries over the input tables, used by the tests to verify the output of some corpus jobs."""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
