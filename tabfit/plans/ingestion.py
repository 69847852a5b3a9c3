"""Jobs that validate, load and score trip questionnaires delivered as CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import cached, project
from tabfit.operators import ingest
from tabfit.operators.partitioning import join_lookup, spread
from tabfit.plans.cost_models import fit_ridge_cost_model
from tabfit.session import run_concurrently
from tabfit.sources.files import exists
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import releasing_tables, scratch_tables, stored
from tabfit.sources.tables import read_numbered_csv, read_table
from tabfit.sources.trips import COST, CSV_ID, FEATURES, ID, NUMERICS, read_labelled

TRIP_FILE_FORMAT = ingest.FileFormat(CSV_ID, FEATURES, COST, numbers=(*NUMERICS, COST))


def ingest_trip_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the input files into one typed table, using each file's own header.

    Every non-empty data line is written either to `trips` or, with a rejection reason, to `quarantine`.
    `rejected_files` lists the features missing from each rejected file. All three outputs are fully
    overwritten, so reruns are idempotent.
    """
    outputs = OutputFolder(spark, output_dir, "ingest_trip_files")
    lines = _read_trip_lines(spark, data_dir)
    with (
        cached(ingest.read_headers(lines)) as headers,
        cached(ingest.parse_lines(headers, spread(lines), TRIP_FILE_FORMAT)) as parsed,
    ):
        # Materialise the cache first so the three concurrent writers do not each parse the same lines.
        parsed.count()
        valid_records = parsed.filter("reason IS NULL").select(
            "file_name", "line_no", *TRIP_FILE_FORMAT.columns
        )
        rejected_lines = parsed.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "reason", "line"
        )
        rejected_files = project(
            ingest.check_headers(headers, rejected_lines, TRIP_FILE_FORMAT).filter(
                "NOT can_score"
            ),
            "file_name",
            "n_lines",
            missing_columns="array_join(missing_columns, ' ')",
        )
        trips, _, _ = run_concurrently(
            spark,
            lambda: outputs.table("trips", valid_records.withColumnRenamed(CSV_ID, ID)),
            lambda: outputs.table("quarantine", rejected_lines),
            lambda: outputs.csv("rejected_files", rejected_files),
        )
    return trips


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header for the columns required for training and scoring, and list any missing."""
    lines = _read_trip_lines(spark, data_dir)
    return ingest.check_headers(ingest.read_headers(lines), lines, TRIP_FILE_FORMAT)


def infer_column_roles(
    spark: SparkSession,
    data_dir: str,
    numerics: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Infer each file's column roles from all of its values, and flag the columns found in the data dictionary.

    Pass `numerics` and `categories` to override the inferred roles.
    """
    roles = ingest.infer_roles(
        _read_trip_lines(spark, data_dir), CSV_ID, COST, numerics, categories
    )
    data_dictionary = read_table(spark, data_dir, "variable_definitions")
    documented_columns = project(data_dictionary, "column_name", documented="true")
    joined = join_lookup(roles, documented_columns, "column_name", "left")
    return project(joined, *roles.columns, documented="documented IS NOT NULL")


def ensure_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record an ID for predictions: its source ID if present, otherwise its number within the file."""
    return ingest.extract_record_ids(_read_trip_lines(spark, data_dir), CSV_ID)


def score_trip_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cost of every record that `ingest_trip_files` accepts, keyed by its source or generated ID.

    Uses the ridge model fitted on the training trips. Writes the result to `predictions`.
    """
    outputs = OutputFolder(spark, output_dir, "score_trip_files")
    lines = _read_trip_lines(spark, data_dir)
    with scratch_tables(spark) as store:
        model, parsed = run_concurrently(
            spark,
            lambda: fit_ridge_cost_model(read_labelled(spark, data_dir)),
            lambda: ingest.parse_lines(
                store(ingest.read_headers(lines)), lines, TRIP_FILE_FORMAT
            ),
        )
        predictions = model.predict(parsed.filter("reason IS NULL"), "predicted_cost")
        records = store(
            predictions.select(
                "file_name", "line_no", "own_id", "generated", "predicted_cost"
            )
        )
        return outputs.table("predictions", ingest.with_record_ids(records))


def load_large_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file: str = "trips_test.csv",
) -> DataFrame:
    """Load a CSV `file` of any size in parallel, even with multiline quoted values. Writes the result to `table`.

    Columns are inferred as numeric if all their values are numeric, and as strings otherwise. Each row
    includes its `record_no` and starting `line_no`, so it can be traced back to the source file.
    """
    outputs = OutputFolder(spark, output_dir, "load_large_csv")
    with releasing_tables(spark):
        return outputs.table("table", read_numbered_csv(spark, f"{data_dir}/{file}"))


def _read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the `trip_files` directory if it exists, otherwise from the `trip_csv_lines` table."""
    input_dir = f"{data_dir}/trip_files"
    if exists(spark, input_dir):
        return stored(ingest.read_lines(spark, input_dir))
    return read_table(spark, data_dir, "trip_csv_lines")
