"""Entry point for `python -m tabfit.llm`: run a corpus job with the given input and output directories."""

from tabfit.cli import discover_jobs, main
from tabfit.llm import jobs

main(jobs=discover_jobs(jobs))
