"""Entry point for `python -m tabfit` and `spark-submit`."""

from tabfit.cli import main

main()
