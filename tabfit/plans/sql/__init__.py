"""Reference DuckDB queries over the input tables, which the tests use to verify the output of some jobs."""

from __future__ import annotations

from importlib.resources import files


def load_statement(job_name: str) -> str:
    """Load the reference SQL for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
