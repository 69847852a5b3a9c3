"""Jobs on the table of precomputed design matrices. Each design is processed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import ElasticNet
from tabfit.frames import aggregate
from tabfit.operators import matrices
from tabfit.operators.residuals import binned_means
from tabfit.roles import require_columns
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.tables import read_table

DESIGN_ELASTIC_NET = ElasticNet(alpha=0.02, l1_ratio=0.7)

_EXPLODE_COEFFICIENTS = "posexplode(coefficients) AS (position, coefficient)"


def validate_design_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each matrix is rectangular and finite, and has an intercept and enough rows.

    Writes the results to `audit`, and invalid rows with their rejection reason to `quarantine`.
    """
    outputs = OutputFolder(spark, output_dir, "validate_design_rows")
    design_rows = _read(spark, data_dir)
    audit = outputs.table("audit", matrices.audit_designs(design_rows))
    outputs.table("quarantine", matrices.find_unusable_rows(design_rows, audit))
    return audit


def design_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each matrix's rank and find the columns that are linearly dependent on earlier ones."""
    return matrices.compute_ranks(matrices.factorise_designs(_read(spark, data_dir)))


def ols_per_design(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS to each matrix. Fits fail if it is singular or has too few rows; `fits` records the reason."""
    outputs = OutputFolder(spark, output_dir, "ols_per_design")
    factors = matrices.factorise_designs(_read(spark, data_dir))
    fits = outputs.table(
        "fits", matrices.fit_least_squares_by_design(factors)
    ).selectExpr("*", _EXPLODE_COEFFICIENTS)
    return fits.select(
        "design", "position", "n_rows", "success", "coefficient", "rss", "dof", "sigma2"
    )


def select_rank_aware(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Select each matrix's significant columns and refit on them, even if the matrix is rank-deficient."""
    return matrices.select_significant_columns(
        matrices.factorise_designs(_read(spark, data_dir)), threshold
    )


def design_vif(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each column's variance inflation factor. Writes `factors`, and the per-matrix maximum to `largest`."""
    outputs = OutputFolder(spark, output_dir, "design_vif")
    factors = matrices.factorise_designs(_read(spark, data_dir))
    vif_df = outputs.table("factors", matrices.compute_vif(factors))
    max_vif_df = aggregate(
        vif_df,
        ["design"],
        max_vif="max(if(status = 'infinite', double('inf'), vif))",
        collinear="bool_or(status IN ('infinite', 'high'))",
    )
    outputs.csv("largest", max_vif_df)
    return vif_df


def elasticnet_per_design(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an elastic net to each matrix, including those where OLS fails.

    The `fits` table records each fit's iteration count and convergence status.
    """
    outputs = OutputFolder(spark, output_dir, "elasticnet_per_design")
    factors = matrices.factorise_designs(_read(spark, data_dir))
    fits = outputs.table(
        "fits", matrices.fit_elastic_net_by_design(factors, DESIGN_ELASTIC_NET)
    )
    return fits.selectExpr("*", _EXPLODE_COEFFICIENTS).select(
        "design", "position", "n_rows", "coefficient", "objective"
    )


def assumption_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the testable Gauss-Markov assumptions for each matrix.

    Linearity has no pass/fail result: inspect `binned_residual_means` for curvature instead.
    """
    outputs = OutputFolder(spark, output_dir, "assumption_checks")
    design_rows = _read(spark, data_dir)
    checks = outputs.table(
        "checks", matrices.check_assumptions(matrices.factorise_designs(design_rows))
    )
    residuals = matrices.compute_design_residuals(design_rows, checks)
    outputs.table(
        "binned_residual_means", binned_means(residuals, "row_id", by="design")
    )
    return checks.drop("coefficients")


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    design_rows = read_table(spark, data_dir, "design_rows")
    return require_columns(design_rows, ["row_id", "design", "x", "y"], "design_rows")
