"""Output folder for a job's tables and reports."""

from __future__ import annotations

import logging
import uuid
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import create_dataframe, project
from tabfit.functions.sql import ident
from tabfit.session import run_concurrently, get_shared_folder

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder:
    """Writes each output to a subfolder named after it, overwriting any previous run's output.

    If `root` is omitted, a new folder inside the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None, job_name: str) -> None:
        self.spark = spark
        self.root = str(
            root or f"{get_shared_folder(spark)}/tabfit/{job_name}-{uuid.uuid4().hex}"
        )
        logger.info("%s writes to %s", job_name, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table of any size and read it back to avoid recomputation."""
        rows.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def csv(self, name: str, rows: DataFrame) -> None:
        """Write a table of any size as CSV part files, each with a header."""
        rows.write.csv(self.path(name), mode="overwrite", **_CSV_OPTIONS)

    def report(self, name: str, summary: DataFrame) -> None:
        """Write a summary of bounded size as a single CSV part file."""
        self.csv(name, summary.coalesce(1))

    def reports(self, **summaries: DataFrame) -> None:
        """Write several summaries concurrently."""
        run_concurrently(
            self.spark, *(partial(self.report, *item) for item in summaries.items())
        )

    def note(self, name: str, data: Any, schema: str) -> None:
        """Write driver-side data as a report."""
        self.report(name, create_dataframe(self.spark, data, schema))

    def submission(
        self, name: str, predictions: DataFrame, header: tuple[str, str]
    ) -> None:
        """Write ids and predictions as CSV with the given `header`, clipping negative predictions to 0."""
        id_column, prediction_column = map(ident, predictions.columns)
        columns = {
            header[0]: id_column,
            header[1]: f"if({prediction_column} < 0, 0D, {prediction_column})",
        }
        self.csv(name, project(predictions, **columns))
